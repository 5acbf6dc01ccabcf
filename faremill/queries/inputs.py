"""Query input helpers. Queries that materialize stages get a new workspace in the session's shared directory."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.logic import any_of
from faremill.plans.study import YEAR, Study, StudySettings
from faremill.schema import BATCH_SCHEMA, START, TRIP_SCHEMA
from faremill.session import (
    set_default_partition_sizes,
    literal_table,
    make_scratch_path,
    scale_shuffle_partitions,
)
from faremill.sources.tables import Workspace
from faremill.sources.trip_store import TripStore, starts_between

YEARS = FIRST_YEAR, SECOND_YEAR = StudySettings().years

SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_batches": BATCH_SCHEMA,
    "export_lines": "file_name string, line_no long, line_text string",
    "taxi_codes": "taxi_id long, raw_id string",
    "taxi_exclusions": "taxi_id long, note string",
    "fare_rules": "rule_id long, rule_set string, max_total double, metric string, min_value double",
    "local_holidays": "holiday_date date, holiday_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema and bounded partition sizes."""
    set_default_partition_sizes(spark)
    return scale_shuffle_partitions(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips."""
    return read_table(spark, data_dir, "trips")


def read_study_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both study years' trips, using the same year boundaries as ``slice_trips``, and add ``trip_year``."""
    in_study_years = any_of(
        starts_between(date(year, 1, 1), date(year, 12, 31)) for year in YEARS
    )
    return (
        read_trips(spark, data_dir)
        .where(in_study_years)
        .withColumn(YEAR, F.year(START))
    )


def new_workspace(spark: SparkSession) -> Workspace:
    """Return an empty workspace."""
    return Workspace(spark, make_scratch_path(spark, "workspace"))


def new_store(workspace: Workspace, data_dir: str) -> TripStore:
    """Create a trip store in the workspace and load the trips from ``data_dir`` into it."""
    store = TripStore(workspace.spark, workspace.path)
    store.append(read_trips(workspace.spark, data_dir))
    return store


def create_study(
    spark: SparkSession, data_dir: str, settings: StudySettings = StudySettings()
) -> Study:
    """Create a study of the trips in ``data_dir``, with no stages materialized yet."""
    return Study(read_trips(spark, data_dir), new_workspace(spark), settings)


def fill_missing_keys(report: DataFrame, **key_values: Sequence) -> DataFrame:
    """Left-join a report onto a small grid of all key combinations, leaving nulls where it has no row."""
    grid = literal_table(
        report.sparkSession,
        product(*key_values.values()),
        report.select(*key_values).schema.toDDL(),
    )
    return grid.join(report, list(key_values), "left")
