"""Autoregressive forecasts from a short window of each taxi's revenue history.

The forecast functions take rows with a ``window_revenue`` array, oldest value first. Each row is fitted
independently, so the work parallelizes across partitions without a shuffle.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.series import array_dot, array_mean, array_sum
from faremill.operators.matrix import rolling_windows
from faremill.operators.profiling import EQUALITY_TOLERANCE
from faremill.shipping import ship_package

WINDOW_COLUMN = "window_revenue"
# With twelve points, five lags plus an intercept is the largest model that leaves a residual degree of freedom.
MAX_LAG = 5
# A sum of squared errors below this counts as a perfect fit when comparing lag orders.
PERFECT_FIT_TOLERANCE = 1e-6
# Singular values this small relative to a window's values are treated as floating-point noise.
NOISE_TOLERANCE = 1e-13


def backtest_windows(series: DataFrame, column: str, length: int = 12) -> DataFrame:
    """Split each taxi's series into rolling windows, each with its ``step`` and the ``actual`` next value."""
    windows = rolling_windows(series, [column], column, length)
    return windows.withColumnsRenamed({column: WINDOW_COLUMN, "label": "actual"})


def forecast_lag1(windows: DataFrame) -> DataFrame:
    """Fit an AR(1) model to each window by least squares and add its coefficients and one-step ``forecast``.

    If the lagged values are constant, the slope is 0 and the intercept is the mean of the targets.
    """
    num_pairs = F.array_size(WINDOW_COLUMN) - 1
    lagged = F.slice(WINDOW_COLUMN, 1, num_pairs)
    targets = F.slice(WINDOW_COLUMN, 2, num_pairs)
    has_variance = F.array_max(lagged) - F.array_min(lagged) > EQUALITY_TOLERANCE
    slope = F.when(
        has_variance, array_dot("_before", "_after") / array_dot("_before", "_before")
    ).otherwise(0.0)
    fitted = (
        windows.withColumns(
            {"_before": _subtract_mean(lagged), "_after": _subtract_mean(targets)}
        )
        .withColumn("slope", slope)
        .withColumn(
            "intercept", array_mean(targets) - F.col("slope") * array_mean(lagged)
        )
        .withColumn("raw_forecast", _predict_next(F.element_at(WINDOW_COLUMN, -1)))
        .drop("_before", "_after")
    )
    return _with_floored_forecast(fitted)


def forecast_best_lag(windows: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Add the ``lag_order`` with the lowest AIC, along with its ``params`` and ``forecast``.

    ``params`` holds the intercept, then the coefficients starting at lag 1. Rank-deficient fits use the
    minimum-norm solution. All windows must have the same length.
    """
    ship_package(windows.sparkSession)

    @F.arrow_udf("lag_order int, params array<double>, raw_forecast double")
    def fit(batch: pa.Array) -> pa.Array:
        return _fit_best_lags(
            batch.flatten().to_numpy().reshape(len(batch), -1), max_lag
        )

    return _with_floored_forecast(
        windows.withColumn("_fit", fit(WINDOW_COLUMN)).select(
            *windows.columns, "_fit.*"
        )
    )


def forecast_recursively(windows: DataFrame, steps: int = 12) -> DataFrame:
    """Forecast multiple steps ahead by fitting AR(1) once and using each forecast as the next input.

    Returns one row per window and ``step`` with its ``forecast`` and the cumulative ``forecast_to_date``.
    """

    def append_forecast(acc: Column, _: Column) -> Column:
        return F.array_append(
            acc, F.greatest(_predict_next(F.element_at(acc, -1)), F.lit(0.0))
        )

    initial = F.slice(WINDOW_COLUMN, -1, 1).cast("array<double>")
    forecasts = F.slice(
        F.aggregate(F.sequence(F.lit(1), F.lit(steps)), initial, append_forecast),
        2,
        steps,
    )
    step = F.col("_index") + 1
    return (
        forecast_lag1(windows)
        .select(*windows.columns, forecasts.alias("_path"))
        .select("*", F.posexplode("_path").alias("_index", "forecast"))
        .select(
            *windows.columns,
            step.alias("step"),
            "forecast",
            array_sum(F.slice("_path", 1, step)).alias("forecast_to_date"),
        )
    )


def with_abs_error(forecasts: DataFrame) -> DataFrame:
    """Add ``abs_error``, the absolute difference between ``forecast`` and ``actual``."""
    return forecasts.withColumn("abs_error", F.abs(F.col("forecast") - F.col("actual")))


def _subtract_mean(values: Column) -> Column:
    means = F.array_repeat(array_mean(values), F.array_size(values))
    return F.zip_with(values, means, lambda value, mean: value - mean)


def _predict_next(previous: Column) -> Column:
    return F.col("intercept") + F.col("slope") * previous


def _with_floored_forecast(fitted: DataFrame) -> DataFrame:
    return fitted.withColumn("forecast", F.greatest("raw_forecast", F.lit(0.0)))


def _fit_best_lags(windows: np.ndarray, max_lag: int) -> pa.StructArray:
    num_windows, length = windows.shape
    # Compare all lag orders on the same targets: those with enough history for the longest lag.
    num_targets = length - max_lag
    if not 0 < max_lag < num_targets - 1:
        raise ValueError(
            f"windows of {length} values cannot compare lags up to {max_lag}"
        )
    aic_scores = []
    for order in range(1, max_lag + 1):
        _, sse = _regress_on_lags(windows[:, max_lag - order :], order)
        aic_scores.append(
            np.log(np.maximum(sse, PERFECT_FIT_TOLERANCE) / num_targets)
            + 2 * (order + 2) / num_targets
        )
    orders = np.argmin(aic_scores, axis=0).astype(np.int32) + 1

    params = np.zeros((num_windows, max_lag + 1))
    for order in np.unique(orders):
        params[orders == order, : order + 1], _ = _regress_on_lags(
            windows[orders == order], order
        )
    forecasts = params[:, 0] + np.vecdot(params[:, 1:], windows[:, ::-1][:, :max_lag])
    param_mask = np.arange(max_lag + 1) <= orders[:, None]
    param_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(orders + 1)), params[param_mask]
    )
    return pa.StructArray.from_arrays(
        [orders, param_lists, forecasts], ["lag_order", "params", "raw_forecast"]
    )


def _regress_on_lags(windows: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum-norm least-squares parameters and sum of squared errors."""
    lagged = sliding_window_view(windows[:, :-1], order, axis=1)[:, :, ::-1]
    targets = windows[:, order:]
    lag_means = lagged.mean(axis=1)
    target_means = targets.mean(axis=1)
    centered_targets = targets - target_means[:, None]
    u, singular_values, vh = np.linalg.svd(
        lagged - lag_means[:, None, :], full_matrices=False
    )
    above_cutoff = (
        singular_values > NOISE_TOLERANCE * np.abs(lagged).max(axis=(1, 2))[:, None]
    )
    projections = np.einsum("wtk,wt->wk", u, centered_targets) * above_cutoff
    residuals = centered_targets - np.einsum("wtk,wk->wt", u, projections)
    coefficients = np.einsum(
        "wkl,wk->wl", vh, projections / np.where(above_cutoff, singular_values, 1.0)
    )
    intercepts = target_means - np.vecdot(coefficients, lag_means)
    return np.column_stack([intercepts, coefficients]), np.vecdot(residuals, residuals)
