"""Tests for autoregressive models against a reference implementation in exact rational arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from faremill.models.autoregression import (
    WINDOW_COLUMN,
    backtest_windows,
    forecast_best_lag,
    forecast_lag1,
    forecast_recursively,
)
from faremill.session import literal_table
from tests.builders import collect_sorted_rows, values


def _windows(spark, windows):
    records = [
        (taxi_id, [float(value) for value in window])
        for taxi_id, window in enumerate(windows)
    ]
    return literal_table(spark, records, f"taxi_id long, {WINDOW_COLUMN} array<double>")


def _solve_exact_least_squares(window, order):
    """Return the minimum-norm least-squares parameters and RSS, using conjugate gradients in exact arithmetic."""
    lagged = np.array(
        [window[end - order : end][::-1] for end in range(order, len(window))]
    )
    targets = np.array(window[order:])
    lag_means = lagged.sum(axis=0) / len(targets)
    target_mean = targets.sum() / len(targets)
    centred = lagged - lag_means
    residuals = targets - target_mean
    coefficients = np.array([Fraction(0)] * order)
    direction = gradient = centred.T @ residuals
    while any(gradient):
        prediction_delta = centred @ direction
        step_size = (gradient @ gradient) / (prediction_delta @ prediction_delta)
        coefficients = coefficients + step_size * direction
        residuals = residuals - step_size * prediction_delta
        prev_gradient = gradient
        gradient = centred.T @ residuals
        direction = (
            gradient
            + (gradient @ gradient) / (prev_gradient @ prev_gradient) * direction
        )
    return [
        target_mean - coefficients @ lag_means,
        *coefficients,
    ], residuals @ residuals


def fit_exact_autoregression(amounts):
    """Return the lag order, parameters and raw forecast for a window of dollar amounts rounded to cents."""
    window = [Fraction(round(value * 100), 100) for value in amounts]
    aic_by_order = {
        order: math.log(
            max(_solve_exact_least_squares(window[5 - order :], order)[1], 1e-6) / 7
        )
        + 2 * (order + 2) / 7
        for order in range(1, 6)
    }
    order = min(aic_by_order, key=aic_by_order.get)
    params, _ = _solve_exact_least_squares(window, order)
    forecast = params[0] + sum(
        weight * value for weight, value in zip(params[1:], window[::-1])
    )
    return order, [float(param) for param in params], float(forecast)


def test_best_lag_forecast_matches_exact_reference(spark):
    rng = np.random.default_rng(5)
    amounts = rng.lognormal(4, 1, (150, 12)).round(2)
    with_idle_months = amounts * (rng.random((150, 12)) < rng.random((150, 1)))
    edge_cases = [
        [0] * 12,
        [10.1] * 12,
        range(10, 130, 10),
        [0] * 11 + [50],
        [5, 9] * 6,
        [0.1] * 11 + [7],
    ]
    windows = [*with_idle_months.tolist(), *edge_cases]
    fits = forecast_best_lag(_windows(spark, windows)).orderBy("taxi_id").collect()
    for window, fit in zip(windows, fits, strict=True):
        order, params, raw_forecast = fit_exact_autoregression(window)
        expected = pytest.approx(
            [*params, raw_forecast, max(raw_forecast, 0)], rel=1e-6, abs=1e-6
        )
        assert (fit.lag_order, [*fit.params, fit.raw_forecast, fit.forecast]) == (
            order,
            expected,
        )


def test_coefficients_are_ordered_by_increasing_lag(spark):
    window = [100.0, 200.0]
    while len(window) < 13:
        window.append(8 + 0.5 * window[-1] + 0.25 * window[-2])
    ((params, forecast),) = collect_sorted_rows(
        forecast_best_lag(_windows(spark, [window[:12]])), "params", "forecast"
    )
    assert [*params, forecast] == pytest.approx([8, 0.5, 0.25, window[12]])


def test_lag1_forecasts_extrapolate_trend_and_are_floored_at_zero(spark):
    windows = _windows(
        spark,
        [range(10, 130, 10), range(115, 0, -10), [0.1 + 0.2] * 5 + [0.3] * 6 + [11.3]],
    )
    forecasts = forecast_lag1(windows)
    assert values(forecasts, "slope") == pytest.approx([1, 1, 0])
    assert values(forecasts, "raw_forecast") == pytest.approx([130, -5, 1.3])
    assert values(forecasts, "forecast") == pytest.approx([130, 0, 1.3])


def test_recursive_forecasts_feed_back_the_floored_value(spark):
    forecasts = forecast_recursively(_windows(spark, [range(135, 20, -10)]), steps=4)
    expected = [(1, 15, 15), (2, 5, 20), (3, 0, 20), (4, 0, 20)]
    assert np.allclose(
        collect_sorted_rows(forecasts, "step", "forecast", "forecast_to_date"), expected
    )


def test_backtest_does_not_leak_future_months(spark):
    series = np.random.default_rng(6).lognormal(4, 1, 24)
    perturbed_series = np.where(np.arange(24) >= 17, 999.0, series)
    forecasts = forecast_best_lag(
        backtest_windows(_windows(spark, [series, perturbed_series]), WINDOW_COLUMN)
    )
    original, perturbed = np.reshape(
        [
            row[2]
            for row in collect_sorted_rows(forecasts, "taxi_id", "step", "raw_forecast")
        ],
        (2, 12),
    )
    assert list(original == perturbed) == [True] * 6 + [False] * 6
