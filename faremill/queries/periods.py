"""Calendar flags and per-taxi, per-period features computed from the raw trips."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.operators.activity import idle_times, working_areas
from faremill.operators.calendars import (
    HOLIDAY,
    flag_calendar,
    flag_workdays,
    summarize_holiday_trips,
    mark_listed_holidays,
)
from faremill.operators.joins import join_feature_blocks
from faremill.operators.panel import (
    PANEL_KEY,
    approximate_period_quartiles,
    fill_idle_periods,
    period_breaks,
    period_shares,
    period_span,
    period_stats,
    resample_revenue,
    share_aggregates,
    with_month_start,
    with_period,
)
from faremill.operators.profiling import columns_with_nulls
from faremill.queries.inputs import read_table, read_trips
from faremill.session import materialize

log = logging.getLogger(__name__)


def federal_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and revenue for each observed US federal holiday in the trips' date range."""
    return summarize_holiday_trips(read_trips(spark, data_dir))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add workday and daytime flags to each trip based on its start time."""
    return flag_calendar(read_trips(spark, data_dir))


def monthly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue, revenue quartiles, and mean duration and distance per taxi and month."""
    return with_month_start(period_stats(read_trips(spark, data_dir)))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each taxi's monthly revenue quartiles in a single pass."""
    return with_month_start(approximate_period_quartiles(read_trips(spark, data_dir)))


def revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi's monthly revenue shares for day vs. night and workdays vs. non-workdays."""
    return with_month_start(period_shares(read_trips(spark, data_dir)))


def local_workday_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi's monthly workday and non-workday revenue shares using the ``local_holidays`` table."""
    flagged = mark_listed_holidays(
        read_trips(spark, data_dir), read_table(spark, data_dir, "local_holidays")
    )
    grouped = with_period(flag_workdays(flagged)).groupBy(*PANEL_KEY)
    return with_month_start(
        grouped.agg(
            *share_aggregates("workday"), F.count_if(HOLIDAY).alias("holiday_rows")
        )
    )


def break_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest and mean break between active hours per taxi and month, including inactive months."""
    return with_month_start(_dense_monthly_breaks(read_trips(spark, data_dir)))


def idle_time_between_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate idle time from the end of one trip to the start of the next, per taxi and month."""
    return with_month_start(idle_times(read_trips(spark, data_dir)))


def working_area_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi's monthly working-area features from its pickup locations."""
    return with_month_start(working_areas(read_trips(spark, data_dir)))


def revenue_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each taxi's trips and revenue by hour, day, week, month, quarter and year."""
    return resample_revenue(read_trips(spark, data_dir))


def merge_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join five monthly feature tables and log the columns that contain nulls."""
    trips = read_trips(spark, data_dir)
    builders = (
        period_stats,
        period_shares,
        _dense_monthly_breaks,
        idle_times,
        working_areas,
    )
    merged = materialize(
        with_month_start(
            join_feature_blocks([build(trips) for build in builders], PANEL_KEY)
        )
    )
    log.info("merged columns with nulls: %s", columns_with_nulls(merged))
    return merged


def _dense_monthly_breaks(trips: DataFrame) -> DataFrame:
    return fill_idle_periods(
        period_breaks(trips).drop("active_hours"), period_span(trips)
    )
