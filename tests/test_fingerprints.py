"""Verify that fingerprint prefiltering affects only which trips are shuffled, not the results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from faremill.operators import fingerprints
from faremill.operators.filters import count_copies, count_rare_copies
from faremill.plans import batches
from faremill.schema import START, TRIP_COLUMNS, TRIP_SCHEMA


def make_trips(spark, row_overrides):
    """Build a DataFrame with one synthetic trip per dict of overrides to the default values."""
    defaults = {
        "taxi_id": 1,
        START: datetime(2015, 3, 2),
        "trip_seconds": 600.0,
        "fare": 9.0,
        "trip_total": 9.0,
    }
    return spark.createDataFrame(
        [
            dict.fromkeys(TRIP_COLUMNS) | defaults | overrides
            for overrides in row_overrides
        ],
        TRIP_SCHEMA,
    )


@pytest.mark.parametrize("words", [1, fingerprints.BITMAP_WORDS])
def test_duplicate_counts_are_exact_for_any_bitmap_size(spark, monkeypatch, words):
    monkeypatch.setattr(fingerprints, "BITMAP_WORDS", words)
    edge_cases = [
        {"tips": 0.0},
        {"tips": -0.0},
        {"tolls": -0.0},
        {"tips": float("nan")},
        {"tips": float("nan")},
    ]
    trips = make_trips(
        spark, [*edge_cases, *({"taxi_id": i % 170} for i in range(200))]
    )
    actual, expected = (
        sorted(map(repr, count_fn(trips).collect()))
        for count_fn in (count_rare_copies, count_copies)
    )
    assert actual == expected


def test_filter_candidates_has_few_false_positives(spark):
    target_fingerprints = spark.range(100).select(fingerprints.fingerprint(["id"]))
    candidate_ids = {
        row_id
        for (row_id,) in fingerprints.filter_candidates(
            spark.range(100_000), ["id"], target_fingerprints
        ).collect()
    }
    assert candidate_ids >= set(range(100)) and len(candidate_ids) < 105


def test_false_positives_stay_low_with_more_fingerprints_than_bitmap_words(
    spark, monkeypatch
):
    monkeypatch.setattr(fingerprints, "BITMAP_WORDS", 64)
    target_fingerprints = spark.range(128).select(fingerprints.fingerprint(["id"]))
    candidate_ids = {
        row_id
        for (row_id,) in fingerprints.filter_candidates(
            spark.range(100_000), ["id"], target_fingerprints
        ).collect()
    }
    assert candidate_ids >= set(range(128)) and len(candidate_ids) < 500


def test_net_changes_detect_value_moved_to_null_column(spark):
    unchanged = [{"taxi_id": taxi_id} for taxi_id in range(50)]
    old = make_trips(spark, [*unchanged, {"tips": 1.0}]).withColumn("_sign", F.lit(-1))
    new = make_trips(spark, [*unchanged, {"tolls": 1.0}]).withColumn("_sign", F.lit(1))
    changes = (
        batches._find_net_changes(old.union(new))
        .select("_sign", "tips", "tolls")
        .collect()
    )
    assert sorted(map(tuple, changes)) == [(-1, 1.0, None), (1, None, 1.0)]
