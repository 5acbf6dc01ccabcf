"""Calendar flags for trips, and holiday trip and revenue summaries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.functions.calendar import (
    federal_holiday,
    is_daytime,
    is_federal_holiday,
    is_weekday,
)
from faremill.operators.joins import broadcast_if_small
from faremill.schema import START, TOTAL
from faremill.session import materialize

HOLIDAY = "on_holiday"


def mark_federal_holidays(
    trips: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Add ``on_holiday`` for trips starting on an observed federal holiday, within an optional inclusive date range."""
    trip_date = F.to_date(START)
    is_holiday = is_federal_holiday(trip_date)
    if start_date is not None:
        is_holiday &= trip_date >= start_date
    if end_date is not None:
        is_holiday &= trip_date <= end_date
    return trips.withColumn(HOLIDAY, is_holiday)


def mark_listed_holidays(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``on_holiday`` for trips starting on a ``holiday_date`` in the given calendar."""
    holiday_dates = calendar.select(F.col("holiday_date").alias("_listed")).distinct()
    return (
        trips.join(
            broadcast_if_small(holiday_dates),
            F.to_date(START) == F.col("_listed"),
            "left",
        )
        .withColumn(HOLIDAY, F.col("_listed").isNotNull())
        .drop("_listed")
    )


def flag_workdays(trips: DataFrame) -> DataFrame:
    """Add ``workday``: 1 from Monday to Friday except on holidays, else 0; null if the start time is null.

    Uses the existing ``on_holiday`` column if present, and federal holidays otherwise.
    """
    if HOLIDAY not in trips.columns:
        return flag_workdays(mark_federal_holidays(trips)).drop(HOLIDAY)
    return trips.withColumn(
        "workday", (is_weekday(F.to_date(START)) & ~F.col(HOLIDAY)).cast("int")
    )


def flag_daytime(
    trips: DataFrame, night_end: int = 6, night_start: int = 19
) -> DataFrame:
    """Add ``daytime``: 1 for trips starting strictly between the two hours, else 0; null if the start time is null."""
    return trips.withColumn(
        "daytime", is_daytime(F.col(START), night_end, night_start).cast("int")
    )


def flag_calendar(trips: DataFrame) -> DataFrame:
    """Add ``workday`` and ``daytime`` with default settings, preserving either column if it already exists."""
    with_workday = trips if "workday" in trips.columns else flag_workdays(trips)
    return with_workday if "daytime" in trips.columns else flag_daytime(with_workday)


def summarize_holiday_trips(trips: DataFrame) -> DataFrame:
    """Return the trip count and revenue for every observed federal holiday in the range of trip start dates."""
    day = F.col("holiday_date")
    daily_totals = materialize(
        trips.groupBy(F.to_date(START).alias("holiday_date")).agg(
            F.count("*").alias("row_count"), F.sum(TOTAL).alias("revenue")
        )
    )
    return (
        daily_totals.agg(F.sequence(F.min(day), F.max(day)).alias("_span"))
        .select(F.explode("_span").alias("holiday_date"))
        .withColumn("holiday_name", federal_holiday(day))
        .where(F.col("holiday_name").isNotNull())
        .join(daily_totals, "holiday_date", "left")
        .fillna(0)
    )
