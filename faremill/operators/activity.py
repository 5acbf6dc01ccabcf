"""Taxi activity metrics: idle time between trips, working areas and active fleet size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faremill.functions.geo import great_circle_miles
from faremill.functions.logic import all_of
from faremill.functions.periods import Frequency, hours_between
from faremill.operators.panel import PANEL_KEY, with_period
from faremill.schema import END, PICKUP, START, TAXI

IDLE_FAMILIES = ("max_idle_hrs", "avg_idle_hrs")
AREA_FAMILIES = ("centre_latitude", "centre_longitude", "radius_miles")
AREA_SALT_BUCKETS = 256
# Theta sketches with 2**14 entries are exact up to that cardinality, and accurate to about 1% beyond it.
SKETCH_BITS = 14


def idle_times(trips: DataFrame, frequency: Frequency = "month") -> DataFrame:
    """Return the maximum and mean idle hours between consecutive trips, per taxi and period.

    Trips with a null start or end, or a negative duration, are excluded. Overlapping trips have 0 idle hours.
    To avoid sorting a taxi's whole period in one task, gaps are computed within each day first, and then
    between the daily spans.
    """
    # Trips with the same start overlap, so the gap to the next start is measured from the latest end.
    spans = (
        with_period(trips.where(F.col(END) >= F.col(START)), frequency)
        .groupBy(*PANEL_KEY, START)
        .agg(F.count("*").alias("timed_trips"), F.max(END).alias(END))
        .withColumns(
            {"_day": F.to_date(START), "_longest": F.lit(0.0), "_waited": F.lit(0.0)}
        )
    )
    periods = _merge_spans(_merge_spans(spans, [*PANEL_KEY, "_day"]), list(PANEL_KEY))
    gap_count = F.col("timed_trips") - 1
    return periods.select(
        *PANEL_KEY,
        "timed_trips",
        F.when(gap_count > 0, F.col("_longest")).alias("max_idle_hrs"),
        F.try_divide("_waited", gap_count).alias("avg_idle_hrs"),
    )


def working_areas(trips: DataFrame, frequency: Frequency = "month") -> DataFrame:
    """Return the centroid of the pickups and their mean great-circle distance from it, per taxi and period.

    The join between pickup points and centroids is salted to avoid skew from high-volume taxis.
    """
    latitude, longitude = map(F.col, PICKUP)
    visits = F.col("_visits")
    points = (
        with_period(trips, frequency)
        # Filtering null join keys here lets both sides of the join reuse one scan and one shuffle.
        .where(all_of(F.col(name).isNotNull() for name in (*PANEL_KEY, *PICKUP)))
        .groupBy(*PANEL_KEY, *PICKUP)
        .agg(F.count("*").alias("_visits"))
        .withColumn("_salt", F.xxhash64(*PICKUP).bitwiseAND(AREA_SALT_BUCKETS - 1))
    )
    period_window = Window.partitionBy(*PANEL_KEY)
    centroid_cols = {"centre_latitude": latitude, "centre_longitude": longitude}
    centroids = points.groupBy(*PANEL_KEY, "_salt").agg(
        *(
            (
                F.sum(F.sum(coord * visits)).over(period_window)
                / F.sum(F.sum(visits)).over(period_window)
            ).alias(name)
            for name, coord in centroid_cols.items()
        )
    )
    radius = F.sum(great_circle_miles(PICKUP, list(centroid_cols)) * visits) / F.sum(
        visits
    )
    return (
        points.join(centroids, [*PANEL_KEY, "_salt"])
        .groupBy(*PANEL_KEY)
        .agg(
            F.sum(visits).alias("located_trips"),
            F.count("*").alias("pickup_points"),
            *(F.first(name).alias(name) for name in centroid_cols),
            F.when(F.count("*") > 1, radius).otherwise(0.0).alias("radius_miles"),
        )
    )


def estimate_active_taxis(trips: DataFrame) -> DataFrame:
    """Estimate the distinct taxi count per day, month and year by merging fixed-size daily theta sketches."""
    day = F.col("_day")
    period_starts = {
        "day": day,
        "month": F.trunc(day, "month"),
        "year": F.trunc(day, "year"),
    }
    periods = [
        F.struct(
            F.lit(frequency).alias("frequency"), period_start.alias("period_start")
        )
        for frequency, period_start in period_starts.items()
    ]
    return (
        trips.where(F.col(START).isNotNull())
        .groupBy(F.to_date(START).alias("_day"))
        .agg(
            F.count("*").alias("_rows"),
            F.theta_sketch_agg(TAXI, SKETCH_BITS).alias("_taxis"),
        )
        .select("_rows", "_taxis", F.inline(F.array(*periods)))
        .groupBy("frequency", "period_start")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("_taxis", SKETCH_BITS)).alias(
                "active_taxis"
            ),
        )
    )


def _merge_spans(spans: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge each group's consecutive trip spans into one, accumulating the idle time between them."""
    previous_end = F.lag(END).over(Window.partitionBy(*group_cols).orderBy(START))
    return (
        spans.withColumn(
            "_wait", F.greatest(hours_between(previous_end, F.col(START)), F.lit(0.0))
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("timed_trips").alias("timed_trips"),
            F.max(F.greatest("_longest", "_wait")).alias("_longest"),
            F.sum(F.col("_waited") + F.col("_wait")).alias("_waited"),
            F.max_by(END, START).alias(END),
            F.min(START).alias(START),
        )
    )
