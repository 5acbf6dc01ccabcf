"""One-month-ahead backtests over a study's second year, using a rolling 12-month window."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.functions.periods import Every
from faremill.models.autoregression import (
    backtest_windows,
    forecast_best_lag,
    with_abs_error,
)
from faremill.models.evaluation import (
    ACTUAL,
    PREDICTION,
    error_ratio,
    compute_metrics,
    with_step_error,
)
from faremill.models.trees import RandomForest, TreeRegressor
from faremill.models.trees.binning import DATASET
from faremill.models.trees.ensembles import Ensembles
from faremill.operators.joins import with_cohorts
from faremill.operators.matrix import (
    LABEL,
    SERIES_COLUMNS,
    concat_series,
    label_series,
    matrix_to_series,
    rolling_windows,
)
from faremill.operators.splits import SPLIT, TEST, TRAIN
from faremill.plans.study import Study
from faremill.schema import TAXI
from faremill.session import run_concurrently, materialize, spread

REVENUES = "monthly_revenue"
MONTHLY_FOREST = RandomForest(n_trees=10)


def build_revenue_series(study: Study) -> DataFrame:
    """Return both annual revenue totals and the 24-month revenue series for each taxi active in both years."""
    _require_monthly_period(study.settings.label_period)
    first_year_revenue, second_year_revenue = (
        labels.select(
            TAXI, F.col(LABEL).alias(f"revenue_{year}"), label_series().alias(REVENUES)
        )
        for labels, year in zip(study.per_year(study.labels), study.settings.years)
    )
    return concat_series(first_year_revenue, second_year_revenue, [REVENUES])


def revenue_windows(study: Study) -> DataFrame:
    """Return each taxi's 12 rolling windows of monthly revenue, paired with the following month's revenue."""
    return backtest_windows(build_revenue_series(study), REVENUES)


def build_feature_windows(study: Study) -> DataFrame:
    """Return each taxi's 12 rolling windows of features, labelled with the following month's revenue."""
    return rolling_windows(_build_feature_series(study))


def autoregressive_backtest(study: Study) -> DataFrame:
    """Forecast each window with an autoregressive model, using the best lag for that window."""
    return with_abs_error(forecast_best_lag(spread(revenue_windows(study), TAXI)))


def errors_by_cohort(forecasts: DataFrame, excluded_taxis: DataFrame) -> DataFrame:
    """Return each step's mean absolute error and error ratio, with and without ``excluded_taxis``."""
    metrics = compute_metrics(
        with_cohorts(forecasts, excluded_taxis), ["cohort", "step"], "forecast"
    )
    return metrics.select(
        "cohort",
        "step",
        "taxis",
        "mae",
        "actual_mean",
        F.col("ratio2").alias("error_ratio"),
    )


def holdout_backtest(
    study: Study, regressor: TreeRegressor = MONTHLY_FOREST
) -> DataFrame:
    """Fit one model per step on the training taxis and forecast all taxis for that step.

    The holdout is by taxi, not by time: each model is trained on other taxis' revenue for the month it forecasts.
    ``step_error`` is computed on the test set.
    """
    series, split = run_concurrently(
        study.workspace.spark, [partial(_build_feature_series, study), study.split]
    )
    # Build the windows last because they overlap and are six times the size of the series.
    series_with_split = materialize(series.join(split.select(TAXI, SPLIT), TAXI))
    examples = _build_examples(rolling_windows(series_with_split, keep=[SPLIT]), SPLIT)
    train = examples.where(F.col(SPLIT) == TRAIN).withColumn(DATASET, F.col("step"))
    forecasts = _forecast(Ensembles.grow(train, [regressor]), examples)
    return with_step_error(
        forecasts.select(TAXI, "step", SPLIT, ACTUAL, "forecast"), F.col(SPLIT) == TEST
    )


def walk_forward_backtest(
    windows: DataFrame, regressor: TreeRegressor = MONTHLY_FOREST
) -> DataFrame:
    """Forecast each step of ``build_feature_windows`` with a model trained on the previous step, as in production."""
    examples = materialize(_build_examples(windows))
    last_step = examples.agg(F.max("step")).first()[0]
    train = examples.where(F.col("step") < F.lit(last_step)).withColumn(
        DATASET, F.col("step") + 1
    )
    forecasts = _forecast(Ensembles.grow(train, [regressor]), examples)
    return with_step_error(forecasts.select(TAXI, "step", ACTUAL, "forecast"))


def compare_backtests(study: Study) -> DataFrame:
    """Return per-step error ratios for the autoregressive and random forest models on the same test set."""
    jobs = [partial(holdout_backtest, study), partial(revenue_windows, study)]
    forest_forecasts, windows = run_concurrently(study.workspace.spark, jobs)
    test_forecasts = forest_forecasts.where(F.col(SPLIT) == TEST).select(
        TAXI, "step", F.col("forecast").alias("_forest")
    )
    actual = F.col(ACTUAL)
    return (
        forecast_best_lag(windows.join(test_forecasts, [TAXI, "step"]))
        .groupBy("step")
        .agg(
            F.count("*").alias("taxis"),
            F.avg(actual).alias("actual_mean"),
            error_ratio(F.col("forecast"), actual).alias("ar_error"),
            error_ratio(F.col("_forest"), actual).alias("forest_error"),
        )
    )


def _require_monthly_period(period: Every) -> None:
    if (period.count, period.unit) != (1, "month"):
        raise ValueError(
            f"backtests step by single months, not by {period.count} {period.unit}"
        )


def _build_feature_series(study: Study) -> DataFrame:
    _require_monthly_period(study.settings.feature_period)
    return concat_series(*map(matrix_to_series, study.per_year(study.features)))


def _build_examples(windows: DataFrame, *extra_cols: str) -> DataFrame:
    features = F.concat(
        *(F.col(series_col).cast("array<double>") for series_col in SERIES_COLUMNS)
    )
    return windows.select(
        TAXI, "step", "label", features.alias("features"), *extra_cols
    )


def _forecast(ensembles: Ensembles, examples: DataFrame) -> DataFrame:
    predictions = ensembles.predict(examples.withColumn(DATASET, F.col("step")))
    forecasts = predictions.select(
        TAXI, F.col(DATASET).alias("step"), F.col(PREDICTION).alias("forecast")
    )
    return examples.withColumnRenamed("label", ACTUAL).join(forecasts, [TAXI, "step"])
