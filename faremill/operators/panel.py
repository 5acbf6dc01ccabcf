"""Features in long format: one row per taxi and calendar period.

A panel is keyed by ``taxi_id`` and ``period``, an index from ``functions.periods``. Every feature supports
partial aggregation with bounded state, so one shuffle builds all fourteen families, and a taxi with a large
share of the trips is pre-aggregated map-side instead of overloading a single task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.functions.logic import sum_or_zero
from faremill.functions.periods import (
    FREQUENCIES,
    Frequency,
    period_first_day,
    period_index,
    period_start,
)
from faremill.operators.calendars import flag_calendar
from faremill.operators.quantiles import QUARTILES, aggregate_with_quantiles
from faremill.schema import MILES, SECONDS, START, TAXI, TOTAL

PERIOD = "period"
PANEL_KEY = (TAXI, PERIOD)

QUARTILE_FAMILIES = ("total_25p", "total_50p", "total_75p")
STAT_FAMILIES = (
    "trip_count",
    "total_sum",
    "total_mean",
    *QUARTILE_FAMILIES,
    "seconds_mean",
    "miles_mean",
)
SHARE_FAMILIES = (
    "total_daytime0",
    "total_daytime1",
    "total_workday0",
    "total_workday1",
)
BREAK_FAMILIES = ("max_break_hrs", "avg_break_hrs")
FAMILIES = (*STAT_FAMILIES, *SHARE_FAMILIES, *BREAK_FAMILIES)

# Default break lengths when no gap can be measured: half a month for one active hour, a full month for none.
SINGLE_HOUR_BREAK_HOURS = 360
IDLE_BREAK_HOURS = 720
HALF_CENT = 0.005


def idle_value(family: str) -> int:
    """Return a family's fill value for a period without trips."""
    return IDLE_BREAK_HOURS if family in BREAK_FAMILIES else 0


def with_period(trips: DataFrame, frequency: Frequency = "month") -> DataFrame:
    """Add ``period`` based on each trip's start time, dropping trips where it is null."""
    return trips.where(F.col(START).isNotNull()).withColumn(
        PERIOD, period_index(START, frequency)
    )


def with_month_start(panel: DataFrame) -> DataFrame:
    """Replace a monthly panel's ``period`` with ``month_start``, the first day of the month."""
    first_day = period_first_day(F.col(PERIOD), "month")
    return panel.withColumn(PERIOD, first_day).withColumnRenamed(PERIOD, "month_start")


def period_span(trips: DataFrame, frequency: Frequency = "month") -> range:
    """Return the range of periods from the earliest to the latest start time, inclusive."""
    first, last = trips.agg(
        *(period_index(agg_fn(START), frequency) for agg_fn in (F.min, F.max))
    ).first()
    return range(0) if first is None else range(first, last + 1)


def revenue_aggregates() -> list[Column]:
    """Return aggregates for ``trip_count`` (trips with a non-null total) and ``total_sum`` (their revenue)."""
    return [F.count(TOTAL).alias("trip_count"), sum_or_zero(TOTAL).alias("total_sum")]


def share_aggregates(*flags: str) -> list[Column]:
    """Return aggregates for the revenue share of each value of each 0/1 flag. All are 0 if there is no revenue."""
    revenue = F.sum(TOTAL)
    return [
        F.when(
            F.abs(revenue) > HALF_CENT,
            sum_or_zero(F.when(F.col(flag) == value, F.col(TOTAL))) / revenue,
        )
        .otherwise(0.0)
        .alias(f"total_{flag}{value}")
        for flag in flags
        for value in (0, 1)
    ]


def period_revenue(trips: DataFrame, frequency: Frequency = "month") -> DataFrame:
    """Return each active period's ``trip_count`` and ``total_sum``. Supports streaming."""
    return with_period(trips, frequency).groupBy(*PANEL_KEY).agg(*revenue_aggregates())


def period_stats(trips: DataFrame, frequency: Frequency = "month") -> DataFrame:
    """Return each active period's trip count, revenue, exact revenue quartiles, and mean duration and distance."""
    return _with_stats(with_period(trips, frequency), []).select(
        *PANEL_KEY, *STAT_FAMILIES
    )


def period_shares(trips: DataFrame, frequency: Frequency = "month") -> DataFrame:
    """Return each active period's revenue shares for day versus night and workdays versus non-workdays."""
    flagged = with_period(flag_calendar(trips), frequency)
    return flagged.groupBy(*PANEL_KEY).agg(*share_aggregates("daytime", "workday"))


def period_breaks(
    trips: DataFrame,
    frequency: Frequency = "month",
    default_break_hours: int = SINGLE_HOUR_BREAK_HOURS,
) -> DataFrame:
    """Return each active period's ``active_hours`` and the maximum and mean gap between them.

    A clock hour is active if a trip starts in it. Gaps are whole hours and never cross period boundaries; the
    mean is rounded down. Supports streaming.
    """
    return _with_break_stats(
        with_period(trips, frequency).groupBy(*PANEL_KEY).agg(_collect_active_hours()),
        default_break_hours,
    )


def feature_panel(
    trips: DataFrame, frequency: Frequency = "month", distinct_totals: int | None = None
) -> DataFrame:
    """Return all fourteen feature families for each active period.

    To use a custom calendar or daytime bounds, flag the trips first with ``operators.calendars``.
    Passing the ``distinct_totals`` count can avoid the scan that measures group sizes.
    """
    flagged = with_period(flag_calendar(trips), frequency)
    panel = _with_stats(
        flagged,
        [*share_aggregates("daytime", "workday"), _collect_active_hours()],
        distinct_totals,
    )
    return _with_break_stats(panel).select(*PANEL_KEY, *FAMILIES)


def approximate_period_quartiles(
    trips: DataFrame, frequency: Frequency = "month", rank_error: float = 0.001
) -> DataFrame:
    """Estimate each period's revenue quartiles in a single pass, within a relative rank error."""
    estimates = F.percentile_approx(TOTAL, QUARTILES, round(1 / rank_error))
    return (
        with_period(trips.where(F.col(TOTAL).isNotNull()), frequency)
        .groupBy(*PANEL_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            *(
                estimates[index].alias(family)
                for index, family in enumerate(QUARTILE_FAMILIES)
            ),
        )
    )


def fill_idle_periods(
    panel: DataFrame, periods: range, fill: Callable[[str], float] = idle_value
) -> DataFrame:
    """Add rows for the missing periods of each taxi active in ``periods``, filled with ``fill(column_name)``."""
    window = Window.partitionBy(TAXI).orderBy(PERIOD)
    current_period = F.col(PERIOD)
    # Each row generates the periods up to the next row; a taxi's first row also covers any leading gap.
    first = F.when(F.row_number().over(window) == 1, periods.start).otherwise(
        current_period
    )
    last = F.lead(current_period, default=periods.stop).over(window) - 1
    features = [
        F.when(F.col("_filled") == current_period, F.col(name))
        .otherwise(fill(name))
        .alias(name)
        for name in panel.columns
        if name not in PANEL_KEY
    ]
    return (
        panel.where(current_period.between(periods.start, periods.stop - 1))
        .withColumn("_covered", F.sequence(first, last))
        .withColumn("_filled", F.explode("_covered"))
        .select(TAXI, F.col("_filled").alias(PERIOD), *features)
    )


def resample_revenue(
    trips: DataFrame, frequencies: Sequence[str] = FREQUENCIES
) -> DataFrame:
    """Return each taxi's trip count and revenue at several frequencies, rolled up from hourly aggregates.

    ``period_no`` numbers calendar periods, including empty ones, from the period of the earliest start time.
    """
    first_periods = trips.agg(
        *(period_index(F.min(START), frequency) for frequency in frequencies)
    ).first()
    hourly_revenue = period_revenue(trips, "hour")
    # Hourly rows per taxi are bounded by the date range. Repartition once so no rollup needs its own shuffle.
    hourly_by_taxi = hourly_revenue.repartition(TAXI)

    def roll_up(frequency: str, first_period: int | None) -> DataFrame:
        resampled = hourly_revenue
        if frequency != "hour":
            index = period_index(period_start(F.col(PERIOD), "hour"), frequency)
            sums = (F.sum(name).alias(name) for name in ("trip_count", "total_sum"))
            resampled = hourly_by_taxi.groupBy(TAXI, index.alias(PERIOD)).agg(*sums)
        return resampled.select(
            F.lit(frequency).alias("frequency"),
            TAXI,
            period_start(F.col(PERIOD), frequency).alias("period_start"),
            (F.col(PERIOD) - F.lit(first_period).cast("long") + 1).alias("period_no"),
            "trip_count",
            F.col("total_sum").alias("revenue"),
        )

    return reduce(DataFrame.union, map(roll_up, frequencies, first_periods))


def _with_stats(
    trips: DataFrame, extra_aggs: Sequence[Column], distinct_totals: int | None = None
) -> DataFrame:
    means = {"total_mean": TOTAL, "seconds_mean": SECONDS, "miles_mean": MILES}
    aggregates = [
        *revenue_aggregates(),
        *(F.avg(column).alias(name) for name, column in means.items()),
        *extra_aggs,
    ]
    quartiles = {
        family: F.col("quantiles")[index]
        for index, family in enumerate(QUARTILE_FAMILIES)
    }
    return (
        aggregate_with_quantiles(
            trips, PANEL_KEY, TOTAL, QUARTILES, aggregates, distinct_totals
        )
        .withColumns(quartiles)
        .fillna(0, [*means, *quartiles])
    )


def _collect_active_hours() -> Column:
    """Collect distinct active hours into a sorted array. Its size is bounded: a month has at most 744 hours."""
    return F.sort_array(F.collect_set(period_index(START, "hour"))).alias("_hours")


def _with_break_stats(
    panel: DataFrame, default_break_hours: int = SINGLE_HOUR_BREAK_HOURS
) -> DataFrame:
    hours = F.col("_hours")
    num_gaps = F.array_size(hours) - 1
    max_gap = F.array_max(
        F.zip_with(
            hours, F.slice(hours, 2, num_gaps), lambda hour, next_hour: next_hour - hour
        )
    )
    mean_gap = F.floor((F.array_max(hours) - F.array_min(hours)) / num_gaps)
    return panel.withColumns(
        {
            "active_hours": F.array_size(hours).cast("long"),
            "max_break_hrs": F.when(num_gaps > 0, max_gap).otherwise(
                default_break_hours
            ),
            "avg_break_hrs": F.when(num_gaps > 0, mean_gap).otherwise(
                default_break_hours
            ),
        }
    ).drop("_hours")
