"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory, so it is only used when
cardinality is known to be low. All other groups use distributed ranking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.operators.joins import broadcast_if_small
from faremill.operators.ranking import with_position
from faremill.session import materialize

QUARTILES = (0.25, 0.5, 0.75)
MAX_VALUES_IN_TASK = 250_000


def exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    distinct_values: int | None = None,
) -> DataFrame:
    """Return the ``by`` columns and a ``quantiles`` array for each group with a non-null value.

    Intended for large groups. ``distinct_values`` is a known upper bound on the cardinality of any group. If
    it is small enough, distributed ranking is skipped.
    """
    counts = (
        rows.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("_copies"))
    )
    if _fits_in_task(distinct_values):
        return counts.groupBy(*by).agg(
            F.percentile(column, probabilities, F.col("_copies")).alias("quantiles")
        )
    ranked = with_position(counts, [column], by, weight="_copies")
    quantiles = F.array(
        *(_interpolate_quantile(column, probability) for probability in probabilities)
    )
    return (
        ranked.groupBy(*by, "group_size")
        .agg(quantiles.alias("quantiles"))
        .drop("group_size")
    )


def aggregate_with_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    agg_exprs: Sequence[Column],
    distinct_values: int | None = None,
) -> DataFrame:
    """Group by non-null keys and compute ``agg_exprs`` plus a ``quantiles`` array.

    Intended for many small groups, whose quantiles are computed in the main aggregation. Oversized groups are
    handled separately, unless the column's overall cardinality (``distinct_values``) is low, as with amounts in
    cents. If not given, the cardinality is estimated by a narrow scan without a shuffle. Group sizes are only
    computed when it is high.
    """
    by = list(by)
    if distinct_values is None:
        distinct_values = rows.agg(F.approx_count_distinct(column)).first()[0]
    size_flags = rows.groupBy(*by).agg(
        (F.count(column) > MAX_VALUES_IN_TASK).alias("_crowded")
    )
    if (
        _fits_in_task(distinct_values)
        or (large_groups := materialize(size_flags.where("_crowded"))).isEmpty()
    ):
        return rows.groupBy(*by).agg(
            *agg_exprs, F.percentile(column, probabilities).alias("quantiles")
        )

    flagged = rows.join(broadcast_if_small(large_groups), by, "left")
    large_group_quantiles = exact_quantiles(
        flagged.where("_crowded"), by, column, probabilities
    )
    small_group_quantiles = F.percentile(
        F.when(F.col("_crowded").isNull(), F.col(column)), probabilities
    )
    return (
        flagged.groupBy(*by)
        .agg(*agg_exprs, small_group_quantiles.alias("_of_others"))
        .join(large_group_quantiles, by, "left")
        .withColumn("quantiles", F.coalesce("quantiles", "_of_others"))
        .drop("_of_others")
    )


def tukey_fences(
    first_quartile: Column, third_quartile: Column, spread: float
) -> tuple[Column, Column]:
    """Return the outlier bounds ``Q1 - spread * IQR`` and ``Q3 + spread * IQR``."""
    margin = spread * (third_quartile - first_quartile)
    return first_quartile - margin, third_quartile + margin


def _fits_in_task(distinct_values: int | None) -> bool:
    return distinct_values is not None and distinct_values <= MAX_VALUES_IN_TASK


def _interpolate_quantile(column: str, probability: float) -> Column:
    target_rank = (F.col("group_size") - 1) * probability
    lower, upper = (
        F.max(F.when(F.col("position") <= rank, F.col(column)))
        for rank in (F.floor(target_rank), F.ceil(target_rank))
    )
    return lower + (upper - lower) * (target_rank - F.floor(target_rank))
