"""IQR outlier detection (Tukey fences) for trip totals, per duration bucket.

Totals are skewed, so the fences are computed from the quartiles of the log totals. Comparisons also use log
space: converting a fence back to dollars adds floating-point error that could flag a bucket of identical totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.durations import bucket_end, bucket_label, bucket_start
from faremill.functions.logic import all_of, flag
from faremill.operators.fares import Tariff, add_modelled_fares
from faremill.operators.joins import broadcast_if_small
from faremill.operators.quantiles import exact_quantiles, tukey_fences
from faremill.schema import SECONDS, TOTAL
from faremill.session import materialize

BUCKET = "bucket_start"
FENCE_FLAG = "iqr_outlier"
SPREAD = 1.5
MAX_BROADCAST_FENCES = 100_000


@dataclass(frozen=True)
class Fences:
    """Lookup table of ``log_lower`` and ``log_upper`` bounds, keyed by the ``by`` columns and ``bucket_start``."""

    table: DataFrame
    by: Sequence[str] = ()

    def attach(self, trips: DataFrame) -> DataFrame:
        """Add each trip's duration bucket, its fences and ``iqr_outlier``. Supports streaming.

        The flag is 1 if the total is outside the fences or non-positive. It is 0 if the total, the bucket
        or the fences are missing.
        """
        key_aliases = {name: f"_fence_{name}" for name in (*self.by, BUCKET)}
        # Null-safe join keys stop the optimizer from adding a filter to only one side, which would prevent
        # shuffle reuse between the trips and their fences.
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        )
        is_outlier = (F.col(TOTAL) <= 0) | ~_log_total().between(
            F.col("log_lower"), F.col("log_upper")
        )
        return (
            _with_bucket(trips)
            .join(self.table.withColumnsRenamed(key_aliases), join_condition, "left")
            .withColumn(FENCE_FLAG, flag(F.col("log_lower").isNotNull() & is_outlier))
            .drop(*key_aliases.values())
        )

    def flag(self, trips: DataFrame) -> DataFrame:
        """Add only ``bucket_start`` and ``iqr_outlier``."""
        return self.attach(trips).drop("log_lower", "log_upper")


def fit_fences(
    trips: DataFrame,
    by: Sequence[str] = (),
    spread: float = SPREAD,
    superset: DataFrame | None = None,
) -> Fences:
    """Compute exact fences per group for every bucket that has a positive total.

    A narrow scan first estimates the cardinality of the buckets and totals. If both are low, as they are for real
    durations and amounts in cents, the fences stay part of the caller's query plan and are broadcast. If
    ``trips`` is expensive to compute, pass a cheap ``superset`` of its rows for that scan.
    """
    keys = [*by, BUCKET]
    num_buckets, distinct_totals = (
        _with_bucket(trips if superset is None else superset)
        .agg(F.approx_count_distinct(F.xxhash64(*keys)), F.approx_count_distinct(TOTAL))
        .first()
    )
    log_totals = _with_bucket(trips).withColumn(
        "_log", F.when(F.col(BUCKET).isNotNull(), _log_total())
    )
    quartiles = exact_quantiles(
        log_totals, keys, "_log", (0.25, 0.75), distinct_values=distinct_totals
    )
    lower, upper = tukey_fences(F.col("quantiles")[0], F.col("quantiles")[1], spread)
    table = quartiles.select(*keys, lower.alias("log_lower"), upper.alias("log_upper"))
    if num_buckets <= MAX_BROADCAST_FENCES:
        return Fences(F.broadcast(table), by)
    return Fences(broadcast_if_small(materialize(table)), by)


def fence_report(
    trips: DataFrame, spread: float = SPREAD, tariff: Tariff = Tariff()
) -> DataFrame:
    """Return each bucket's fences in dollars, mean actual and modelled fares, and outlier count and share."""
    start = F.col(BUCKET)
    return (
        fit_fences(trips, spread=spread)
        .attach(add_modelled_fares(trips, tariff))
        .where(start.isNotNull())
        .groupBy(BUCKET)
        .agg(
            bucket_end(start).alias("bucket_end"),
            bucket_label(start).alias("time_label"),
            F.exp(F.first("log_lower")).alias("lower_fence"),
            F.exp(F.first("log_upper")).alias("upper_fence"),
            F.avg("fare").alias("avg_fare"),
            F.avg("model_fare").alias("avg_model_fare"),
            F.count("*").alias("row_count"),
            F.sum(FENCE_FLAG).alias("outside_rows"),
            F.avg(FENCE_FLAG).alias("outside_share"),
        )
    )


def approximate_fences(
    trips: DataFrame, spread: float = SPREAD, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate the fences in dollars in a single pass, using approximate quartiles within a relative rank error."""
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    factor = F.pow(q3 / q1, spread)
    return (
        _with_bucket(trips)
        .where(F.col(BUCKET).isNotNull() & (F.col(TOTAL) > 0))
        .groupBy(BUCKET)
        .agg(
            F.count("*").alias("positive_totals"),
            F.percentile_approx(TOTAL, [0.25, 0.75], round(1 / rank_error)).alias(
                "quartiles"
            ),
        )
        .select(
            BUCKET,
            "positive_totals",
            q1.alias("total_25p"),
            q3.alias("total_75p"),
            (q1 / factor).alias("lower_fence"),
            (q3 * factor).alias("upper_fence"),
        )
    )


def _with_bucket(trips: DataFrame) -> DataFrame:
    return trips.withColumn(BUCKET, bucket_start(F.col(SECONDS)))


def _log_total() -> Column:
    """Return the natural log of the total, or null if the total is not positive."""
    return F.log(TOTAL)
