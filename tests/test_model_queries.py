"""Check queries that have no SQL equivalent against invariants and exact-arithmetic reference results."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from faremill.plans.backtests import walk_forward_backtest
from faremill.queries import forecasts, forecasts_sql, models, taxis, taxis_sql
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.test_autoregression import fit_exact_autoregression


@pytest.fixture
def result_of(run_query, data_dir):
    return lambda query: run_query(query, data_dir).to_pandas()


@pytest.fixture
def split(result_of):
    return result_of(taxis.training_split).set_index("taxi_id").sort_index()


@pytest.fixture(scope="module")
def exact_forecasts(data_dir):
    records = []
    for taxi in run_sql(taxis_sql.YEAR_OVER_YEAR_REVENUE, data_dir).to_pylist():
        for step in range(1, 13):
            lag_order, _, raw_forecast = fit_exact_autoregression(
                taxi["monthly_revenue"][step - 1 : step + 11]
            )
            actual = taxi["monthly_revenue"][step + 11]
            records.append(
                (
                    taxi["taxi_id"],
                    step,
                    lag_order,
                    raw_forecast,
                    actual,
                    abs(max(raw_forecast, 0) - actual),
                )
            )
    columns = ["taxi_id", "step", "lag_order", "raw_forecast", "actual", "abs_error"]
    return pd.DataFrame(sorted(records), columns=columns)


def _compute_error_ratios(forecasts_by_step):
    sums = forecasts_by_step.groupby("step")[["abs_error", "actual"]].sum()
    return sums.abs_error / sums.actual


def test_training_split_contains_taxis_active_in_both_years(run_query, data_dir):
    result = run_query(taxis.training_split, data_dir)
    labelled_sql = f"SELECT * EXCLUDE (has_label) FROM ({taxis_sql.LABELS_WITH_LEAVERS}) WHERE has_label"
    assert_same_rows(result.drop_columns("split"), run_sql(labelled_sql, data_dir))
    assert result["split"].to_pylist().count("test") == math.ceil(len(result) / 5)


def test_baseline_ranks_and_histograms_match_training_split(result_of, split):
    ranked = result_of(models.rank_by_actual).sort_values(["actual", "taxi_id"])
    histograms = (
        result_of(models.prediction_histograms)
        .sort_values("bin_no")
        .groupby(["split", "series"])
        .taxis
    )
    for split_name, split_taxis in split.groupby("split"):
        assert list(ranked.actual_rank[ranked.split == split_name]) == list(
            range(len(split_taxis))
        )
        assert list(histograms.get_group((split_name, "actual"))) == list(
            np.histogram(split_taxis.y_total, 30)[0]
        )
        assert histograms.get_group((split_name, "prediction")).sum() == len(
            split_taxis
        )


def test_cross_validation_uses_only_train_taxis(result_of, split):
    cv_metrics = result_of(models.linear_cross_validation).set_index("side")
    assert cv_metrics.fold_taxis["validation"].sum() == (split.split == "train").sum()
    assert cv_metrics.rmse["train"] < cv_metrics.rmse["validation"]


def test_model_trains_on_zero_revenue_labels_for_churned_taxis(result_of, split):
    scored = result_of(models.leaver_aware_model)
    assert set(scored.taxi_id[scored.has_label]) == set(split.index)
    assert set(scored.actual[~scored.has_label]) == {0.0}
    assert (scored.split == "test").sum() == math.ceil(len(scored) / 5)
    # With fewer taxis than features, least squares fits every training label exactly.
    assert scored.residual[scored.split == "train"].abs().max() < 0.01


def test_top_tree_candidates_include_ties(result_of):
    top_candidates = result_of(models.top_tree_candidates)
    candidates = result_of(models.decision_tree_search)
    assert len(candidates) == 45
    assert (
        len(top_candidates)
        == (candidates.mean_score.rank(method="min", ascending=False) <= 5).sum()
    )


def test_ar_backtest_matches_exact_reference(result_of, exact_forecasts):
    result = result_of(forecasts.rolling_ar_backtest).sort_values(["taxi_id", "step"])
    assert np.allclose(
        result[exact_forecasts.columns], exact_forecasts, rtol=1e-6, atol=1e-6
    )


def test_ar_backtest_reports_match_exact_reference(
    result_of, exact_forecasts, data_dir
):
    errors_by_step = exact_forecasts.groupby("step").abs_error
    worst_forecasts = result_of(forecasts.ar_blowup_report).sort_values("step")
    assert list(worst_forecasts.taxi_id) == list(
        exact_forecasts.taxi_id[errors_by_step.idxmax()]
    )
    assert np.allclose(
        worst_forecasts.error_share, errors_by_step.max() / errors_by_step.sum()
    )

    excluded_ids = run_sql("SELECT taxi_id FROM taxi_exclusions", data_dir)[
        "taxi_id"
    ].to_pylist()
    cohorts = {
        "all": exact_forecasts,
        "kept": exact_forecasts[~exact_forecasts.taxi_id.isin(excluded_ids)],
    }
    monthly_errors = result_of(forecasts.forecast_error_by_month).sort_values("step")
    for cohort, cohort_forecasts in cohorts.items():
        assert np.allclose(
            monthly_errors.error_ratio[monthly_errors.cohort == cohort],
            _compute_error_ratios(cohort_forecasts),
        )

    expected_by_method = {
        "chosen_lag": exact_forecasts,
        "lag1": run_sql(forecasts_sql.LAG1_AR_BACKTEST, data_dir).to_pandas(),
    }
    scorecard = result_of(forecasts.forecast_scorecard).sort_values("step")
    for method, expected in expected_by_method.items():
        assert np.allclose(
            scorecard.ratio2[scorecard.method == method],
            _compute_error_ratios(expected),
        )


def test_forest_and_ar_backtests_are_compared_on_test_split(
    result_of, exact_forecasts, split
):
    forest_results = result_of(forecasts.rolling_forest_backtest)
    assert len(forest_results) == 12 * len(split)
    assert list(forest_results.split) == list(forest_results.taxi_id.map(split.split))
    train_labels = (
        forest_results[forest_results.split == "train"].groupby("step").actual
    )
    assert forest_results.forecast.between(
        forest_results.step.map(train_labels.min()),
        forest_results.step.map(train_labels.max()),
    ).all()
    forest_errors = _compute_error_ratios(
        forest_results[forest_results.split == "test"].eval(
            "abs_error = abs(forecast - actual)"
        )
    )
    assert np.allclose(
        forest_results.step_error, forest_results.step.map(forest_errors)
    )

    comparison = result_of(forecasts.backtest_comparison).sort_values("step")
    holdout_forecasts = exact_forecasts[
        exact_forecasts.taxi_id.map(split.split) == "test"
    ]
    assert np.allclose(comparison.forest_error, forest_errors)
    assert np.allclose(comparison.ar_error, _compute_error_ratios(holdout_forecasts))
    holdout_errors = result_of(forecasts.holdout_forecast_errors).sort_values("step")
    assert np.allclose(
        holdout_errors.error_ratio[holdout_errors.cohort == "all"],
        _compute_error_ratios(holdout_forecasts),
    )


def test_walk_forward_backtest_does_not_leak_future_labels(spark, result_of, data_dir):
    baseline = (
        result_of(forecasts.forward_forest_backtest)
        .set_index(["step", "taxi_id"])
        .sort_index()
    )
    windows = spark.createDataFrame(
        run_sql(taxis_sql.ROLLING_FEATURE_WINDOWS, data_dir)
    )
    perturbed_windows = windows.withColumn(
        "label", windows.label * (1 + (windows.step >= 6).cast("int"))
    )
    perturbed_result = (
        walk_forward_backtest(perturbed_windows)
        .toPandas()
        .set_index(["step", "taxi_id"])
        .sort_index()
    )
    assert list(baseline.index.unique("step")) == list(range(2, 13))
    assert np.allclose(perturbed_result.forecast.loc[:6], baseline.forecast.loc[:6])
    assert np.allclose(perturbed_result.forecast.loc[7:], 2 * baseline.forecast.loc[7:])


@pytest.mark.parametrize(
    "query",
    [
        models.prediction_histograms,
        models.model_comparison,
        models.top_features,
        models.saved_model_forecast,
        models.adaboost_search,
        forecasts.forward_forest_backtest,
        forecasts.backtest_comparison,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_training_set_returns_no_rows(query, run_query, empty_dir):
    assert len(run_query(query, empty_dir)) == 0
