"""Tests for the physical plan properties that performance at scale depends on."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from faremill.operators import joins
from faremill.operators.activity import working_areas
from faremill.operators.cleaning import kept_trips, screen_trips
from faremill.operators.panel import feature_panel
from faremill.queries import store
from faremill.queries.inputs import read_table, read_trips
from faremill.sources.exports import validate_lines, unknown_taxis
from tests.builders import HEADER, make_export_line

# The JVM does not JIT-compile methods above this size; it interprets them, which is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def final_plan(settings, capsys):
    """Disable auto-broadcast joins and provide a function that runs a DataFrame and returns its executed plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_executed_plan(df, mode="simple"):
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def test_load_trip_range_prunes_month_partitions(spark, data_dir, final_plan):
    plan = final_plan(store.load_trip_range(spark, data_dir))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 201501[^\]]*<= 201502", plan)


def test_cleaning_scans_and_shuffles_trips_once(spark, data_dir, final_plan):
    plan = final_plan(kept_trips(screen_trips(read_trips(spark, data_dir))))
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("BroadcastHashJoin"),
    ) == (1, 1, 1)
    assert "Python" not in plan and "SortMergeJoin" not in plan


def test_feature_panel_reads_five_columns_and_shuffles_once(
    spark, data_dir, final_plan
):
    plan = final_plan(feature_panel(read_trips(spark, data_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert re.search(r"ReadSchema: struct<([^>]*)>", plan)[1].count(":") == 5


@pytest.mark.parametrize(
    ("build", "scans"),
    [
        (screen_trips, 2),
        (feature_panel, 2),
        (partial(feature_panel, distinct_totals=1000), 1),
    ],
    ids=["cleaning", "features", "features of counted totals"],
)
def test_scan_count_across_plan_construction_and_execution(
    spark, data_dir, build, scans
):
    trips = read_trips(spark, data_dir)
    records_read = spark.sparkContext.accumulator(0)
    instrumented_trips = trips.mapInArrow(
        lambda batches: (records_read.add(len(batch)) or batch for batch in batches),
        trips.schema,
    )
    build(instrumented_trips).collect()
    assert records_read.value == scans * trips.count()


def test_working_areas_scans_trips_once(spark, data_dir, final_plan):
    assert final_plan(working_areas(read_trips(spark, data_dir))).count("FileScan") == 1


def test_hot_path_codegen_stays_below_jit_method_limit(spark, data_dir, final_plan):
    trips = read_trips(spark, data_dir)
    validated_lines = validate_lines(
        read_table(spark, data_dir, "export_lines"),
        read_table(spark, data_dir, "taxi_codes"),
    )
    for df in (
        validated_lines,
        unknown_taxis(validated_lines),
        kept_trips(screen_trips(trips)),
        feature_panel(trips),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", final_plan(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_large_dictionary_uses_sort_merge_join_with_aqe_skew_handling(
    spark, data_dir, final_plan, settings, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    line_text = F.when(F.col("id") == 1, HEADER).otherwise(make_export_line("odd-cab"))
    lines = spark.range(1, 20_000, numPartitions=8).select(
        F.lit("a.csv"), "id", line_text
    )
    validated_lines = validate_lines(
        lines.toDF("file_name", "line_no", "line_text"),
        read_table(spark, data_dir, "taxi_codes"),
    )
    assert "SortMergeJoin(skew=true)" in final_plan(validated_lines)


def test_dictionary_join_salts_hot_key_without_aqe(
    spark, data_dir, settings, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    line_text = F.when(F.col("id") == 1, HEADER).otherwise(make_export_line("odd-cab"))
    lines = spark.range(1, 10_000, numPartitions=8).select(
        F.lit("a.csv"), "id", line_text
    )
    validated_lines = validate_lines(
        lines.toDF("file_name", "line_no", "line_text"),
        read_table(spark, data_dir, "taxi_codes"),
    )
    partition_sizes = [
        matched_count
        for _, matched_count in validated_lines.groupBy(F.spark_partition_id())
        .agg(F.count("taxi_id"))
        .collect()
    ]
    assert (
        sum(partition_sizes) >= 9_998
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
