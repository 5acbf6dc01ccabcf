"""Error metrics for predictions. All metrics are aggregate expressions, so they work with any grouping."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.operators.joins import broadcast_if_small
from faremill.operators.ranking import with_position
from faremill.schema import TAXI
from faremill.session import materialize

ACTUAL = "actual"
PREDICTION = "prediction"

# An error metric takes the prediction and actual columns and returns an aggregate expression.
Metric = Callable[[Column, Column], Column]


def mse(prediction: Column, actual: Column) -> Column:
    """Return the mean squared error."""
    return F.avg(F.pow(prediction - actual, 2))


def mae(prediction: Column, actual: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(prediction - actual))


def mean_relative_error(prediction: Column, actual: Column) -> Column:
    """Return the mean ratio of absolute error to actual value, skipping rows where the actual is 0."""
    return F.avg(F.try_divide(F.abs(prediction - actual), actual))


def error_ratio(prediction: Column, actual: Column) -> Column:
    """Return the MAE divided by the mean actual value, or null if that mean is 0."""
    return F.try_divide(mae(prediction, actual), F.avg(actual))


def with_residual(predictions: DataFrame) -> DataFrame:
    """Add ``residual``, which is positive where the prediction is too high."""
    return predictions.withColumn("residual", F.col(PREDICTION) - F.col(ACTUAL))


def compute_metrics(
    predictions: DataFrame, by: Sequence[str], column: str = PREDICTION, **extra: Metric
) -> DataFrame:
    """Return each group's row count, zero-actual count, mean actual, four default metrics and any ``extra`` metrics."""
    prediction, actual = F.col(column), F.col(ACTUAL)
    metrics = {
        "mse": mse,
        "mae": mae,
        "ratio": mean_relative_error,
        "ratio2": error_ratio,
        **extra,
    }
    return predictions.groupBy(*by).agg(
        F.count("*").alias("taxis"),
        F.count_if(actual == 0).alias("zero_actuals"),
        F.avg(actual).alias("actual_mean"),
        *(metric(prediction, actual).alias(name) for name, metric in metrics.items()),
    )


def with_step_error(forecasts: DataFrame, condition: Column | None = None) -> DataFrame:
    """Add ``step_error``, each step's ``error_ratio`` over the rows matching ``condition`` (all rows by default)."""
    forecasts = materialize(forecasts)
    filtered = forecasts if condition is None else forecasts.where(condition)
    errors = filtered.groupBy("step").agg(
        error_ratio(F.col("forecast"), F.col(ACTUAL)).alias("step_error")
    )
    return forecasts.join(broadcast_if_small(errors), "step", "left").select(
        *forecasts.columns, "step_error"
    )


def worst_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each step's row with the largest ``abs_error`` (rounded to cents) and its share of the step's error."""
    sort_key = F.struct(-F.round("abs_error", 2), TAXI)
    return (
        forecasts.groupBy("step")
        .agg(
            F.min_by(F.struct(*forecasts.columns), sort_key).alias("_row"),
            F.sum("abs_error").alias("_all"),
        )
        .select("_row.*", F.try_divide("_row.abs_error", "_all").alias("error_share"))
    )


def with_actual_rank(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``actual_rank``, each taxi's zero-based rank within its group by actual value rounded to cents."""
    ranked = with_position(predictions, [F.round(ACTUAL, 2), TAXI], by)
    return ranked.select(*predictions.columns, F.col("position").alias("actual_rank"))


def rank_correlation(
    df: DataFrame, col1: str = PREDICTION, col2: str = ACTUAL
) -> float:
    """Return the Spearman correlation of two columns, or 0 if it is undefined because either is constant."""
    pairs = materialize(df.select(array_to_vector(F.array(col1, col2)).alias("pair")))
    if len(pairs.take(2)) < 2:
        return 0.0
    correlation = Correlation.corr(pairs, "pair", "spearman").first()[0][0, 1]
    return 0.0 if math.isnan(correlation) else float(correlation)
