"""Holdout accuracy tests on about 3,000 taxis, with the data heavily skewed toward one taxi."""

from dataclasses import replace

import pytest

from faremill.models.evaluation import ACTUAL
from faremill.plans.backtests import (
    build_feature_windows,
    walk_forward_backtest,
    holdout_backtest,
)
from faremill.queries.inputs import create_study
from faremill.schema import TAXI


@pytest.fixture(scope="module")
def study(spark, sample_dir):
    return create_study(spark, str(sample_dir.parent / "sf0.1"))


def _rank_correlation(pdf, left_col, right_col):
    return pdf[left_col].rank().corr(pdf[right_col].rank())


@pytest.mark.parametrize("held_out", ["months", "taxis"])
def test_monthly_forest_rank_correlation_is_at_least_half_of_naive_baseline(
    study, held_out
):
    windows = build_feature_windows(study)
    baseline_df = windows.selectExpr(TAXI, "step", "total_sum[11] AS latest")
    backtest_df = (
        walk_forward_backtest(windows)
        if held_out == "months"
        else holdout_backtest(study).where("split = 'test'")
    )
    forecasts = backtest_df.join(baseline_df, [TAXI, "step"])
    for _, step_pdf in forecasts.toPandas().groupby("step"):
        assert (
            _rank_correlation(step_pdf, "forecast", ACTUAL)
            >= _rank_correlation(step_pdf, "latest", ACTUAL) / 2
        )
