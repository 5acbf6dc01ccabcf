"""Monthly revenue forecasts for the second year and their error metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.models.autoregression import (
    WINDOW_COLUMN,
    forecast_lag1,
    forecast_recursively,
    with_abs_error,
)
from faremill.models.evaluation import ACTUAL, compute_metrics, worst_forecasts
from faremill.operators.joins import keep_taxis
from faremill.operators.matrix import label_series
from faremill.plans import backtests
from faremill.queries.inputs import create_study, read_table
from faremill.schema import TAXI

_OUTCOME = ("raw_forecast", "forecast", ACTUAL, "abs_error")


def lag1_ar_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an AR(1) model for every taxi, predicting each month's revenue from the previous month's."""
    forecasts = with_abs_error(
        forecast_lag1(backtests.revenue_windows(create_study(spark, data_dir)))
    )
    return forecasts.select(TAXI, "step", "intercept", "slope", *_OUTCOME)


def rolling_ar_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest autoregressive forecasts for every taxi, selecting among five lag orders in each window."""
    forecasts = backtests.autoregressive_backtest(create_study(spark, data_dir))
    return forecasts.select(TAXI, "step", "lag_order", "params", *_OUTCOME)


def ar_blowup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the taxi with the largest autoregressive error in each month, along with its fitted parameters."""
    largest_errors = worst_forecasts(
        backtests.autoregressive_backtest(create_study(spark, data_dir))
    )
    return largest_errors.select(
        "step", TAXI, "lag_order", "params", WINDOW_COLUMN, *_OUTCOME, "error_share"
    )


def forecast_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the autoregressive backtest per month, with and without the excluded taxis."""
    forecasts = backtests.autoregressive_backtest(create_study(spark, data_dir))
    return backtests.errors_by_cohort(
        forecasts, read_table(spark, data_dir, "taxi_exclusions")
    )


def holdout_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the autoregressive backtest on the test set only, with and without the excluded taxis."""
    study = create_study(spark, data_dir)
    forecasts = keep_taxis(backtests.autoregressive_backtest(study), study.test())
    return backtests.errors_by_cohort(
        forecasts, read_table(spark, data_dir, "taxi_exclusions")
    )


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly error metrics for fixed-lag and selected-lag forecasts, handling zero-revenue months."""
    study = create_study(spark, data_dir)
    forecasts = {
        "lag1": forecast_lag1(backtests.revenue_windows(study)),
        "chosen_lag": backtests.autoregressive_backtest(study),
    }
    dfs = [
        df.select(F.lit(method).alias("method"), "step", "forecast", ACTUAL)
        for method, df in forecasts.items()
    ]
    return compute_metrics(DataFrame.union(*dfs), ["method", "step"], "forecast").drop(
        "actual_mean"
    )


def recursive_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each taxi's second year from its first, using each forecast as the next step's input."""
    study = create_study(spark, data_dir)
    first_year_labels, second_year_labels = study.per_year(study.labels)
    taxis = first_year_labels.select(TAXI, label_series().alias(WINDOW_COLUMN)).join(
        second_year_labels.select(TAXI, label_series().alias("_actuals")), TAXI, "left"
    )
    actual = F.coalesce(F.element_at("_actuals", F.col("step")), F.lit(0.0)).alias(
        ACTUAL
    )
    return forecast_recursively(taxis, steps=12).select(
        TAXI, "step", "forecast", "forecast_to_date", actual
    )


def rolling_forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a random forest, refitting it on the training set for each rolling feature window."""
    return backtests.holdout_backtest(create_study(spark, data_dir))


def forward_forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the monthly random forest, training only on earlier months as in production."""
    return backtests.walk_forward_backtest(
        backtests.build_feature_windows(create_study(spark, data_dir))
    )


def backtest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly errors of the autoregressive and random forest backtests on the same test set."""
    return backtests.compare_backtests(create_study(spark, data_dir))
