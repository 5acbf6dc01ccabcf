"""Queries that inspect the trip store, validate exports and apply late-arriving batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faremill.operators.activity import estimate_active_taxis
from faremill.operators.filters import count_duplicates
from faremill.operators.profiling import profile_columns, preview_trips
from faremill.plans.batches import (
    append_batches,
    maintain_monthly_stats,
    merge_batches,
    refresh_cleaned_years,
)
from faremill.plans.study import clean_year
from faremill.queries.inputs import (
    FIRST_YEAR,
    YEARS,
    new_store,
    new_workspace,
    read_table,
    read_trips,
)
from faremill.schema import MILES, SECONDS, TAXI
from faremill.session import run_concurrently
from faremill.sources.exports import REJECT_COLUMNS, validate_lines, rejected_lines
from faremill.sources.trip_store import slice_trips


def load_trip_range(
    spark: SparkSession, data_dir: str, start: str = "20150101", end: str = "20150201"
) -> DataFrame:
    """Store the trips, then read a start-time range (midnight to midnight), pruning other month partitions."""
    return slice_trips(new_store(new_workspace(spark), data_dir).scan(), start, end)


def load_trip_year(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR
) -> DataFrame:
    """Store the trips, then read a calendar year, including all of its last day."""
    return slice_trips(
        new_store(new_workspace(spark), data_dir).scan(), year=year, whole_last_day=True
    )


def trip_health_report(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR
) -> DataFrame:
    """Profile a year of raw trips, reporting the row count and each column's data type and null rate."""
    return profile_columns(slice_trips(read_trips(spark, data_dir), year=year))


def preview_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first trips and a later row range in a deterministic order, for spot checks."""
    return preview_trips(
        read_trips(spark, data_dir),
        [TAXI, SECONDS, MILES, "fare"],
        [range(10), range(7180, 7191)],
    )


def repeated_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trips with their counts. Cleaning drops every copy of these trips."""
    return count_duplicates(read_trips(spark, data_dir))


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active taxis per day, month and year."""
    return estimate_active_taxis(read_trips(spark, data_dir))


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export lines that fail validation, along with their rejection reasons."""
    validated = validate_lines(
        read_table(spark, data_dir, "export_lines"),
        read_table(spark, data_dir, "taxi_codes"),
    )
    quarantine = new_workspace(spark).table("quarantine")
    quarantine.append(rejected_lines(validated).select(*REJECT_COLUMNS))
    return quarantine.read()


def merge_trip_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming batches into the store, skipping duplicate trips; return the inserted rows."""
    return merge_batches(
        new_store(new_workspace(spark), data_dir),
        read_table(spark, data_dir, "trip_batches"),
    )


def refresh_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming batches and refresh each year's cleaned table; return the added and removed rows."""
    workspace = new_workspace(spark)
    trips = read_trips(spark, data_dir)
    cleaned_tables = {year: workspace.table(f"clean_trips_{year}") for year in YEARS}
    cleaning_jobs = (
        partial(clean_year, trips, year, table)
        for year, table in cleaned_tables.items()
    )
    store, *_ = run_concurrently(
        spark, [partial(new_store, workspace, data_dir), *cleaning_jobs]
    )
    append_batches(store, read_table(spark, data_dir, "trip_batches"))
    return refresh_cleaned_years(store, cleaned_tables)


def upsert_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the monthly statistics affected by incoming batches; return the final table."""
    workspace = new_workspace(spark)
    batches = read_table(spark, data_dir, "trip_batches")
    return maintain_monthly_stats(
        new_store(workspace, data_dir), workspace.table("monthly_stats"), batches
    )
