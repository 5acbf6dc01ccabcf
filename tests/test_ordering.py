"""Tests for operators that depend on a global ordering: row positions, quantiles, splits and profiling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faremill.operators import profiling
from faremill.operators.quantiles import exact_quantiles
from faremill.operators.ranking import with_position
from faremill.operators.splits import (
    assign_folds,
    assign_split,
    attach_labels,
    count_attrition,
    count_incomplete_examples,
)
from faremill.schema import TAXI
from faremill.session import literal_table
from tests.builders import collect_sorted_rows, make_trip, make_trip_df, values


@pytest.fixture(autouse=True)
def several_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def _taxis(spark, count):
    return spark.range(count).select(F.col("id").alias(TAXI))


def test_positions_are_contiguous_within_each_group(spark):
    records = [(None if i % 3 else "hot", (i * 37) % 1000) for i in range(1000)]
    df = literal_table(spark, records, "g string, x int")
    ranked_rows = collect_sorted_rows(
        with_position(df, ["x"], by=["g"]), "g", "x", "position", "group_size"
    )
    for group, size in ((None, 666), ("hot", 334)):
        assert [row[2:] for row in ranked_rows if row[0] == group] == [
            (position, size) for position in range(size)
        ]


@pytest.mark.parametrize("distinct_values", [None, 1000], ids=["ranked", "in one task"])
def test_exact_quantiles_match_numpy(spark, distinct_values):
    rng = np.random.default_rng(3)
    groups = {
        "many": rng.normal(size=501),
        "ties": rng.integers(0, 4, 200) * 1.0,
        "one": np.array([7.0]),
    }
    records = [(name, value) for name, sample in groups.items() for value in sample] + [
        ("one", None),
        ("none", None),
    ]
    probabilities = (0.0, 0.25, 0.333, 0.5, 1.0)
    result = exact_quantiles(
        literal_table(spark, records, "g string, x double"),
        ["g"],
        "x",
        probabilities,
        distinct_values,
    )
    assert dict(collect_sorted_rows(result)) == {
        name: pytest.approx(np.quantile(sample, probabilities))
        for name, sample in groups.items()
    }


@pytest.mark.parametrize(
    ("count", "share", "tested"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (11, 0.2, 3),
        (25, 0.28, 7),
        (9, 0.0, 0),
        (9, 1.0, 9),
        (400_001, 0.2, 80_001),
    ],
)
def test_holdout_size_is_exact_and_rounded_up(spark, count, share, tested):
    sizes = Counter(
        dict(
            collect_sorted_rows(
                assign_split(_taxis(spark, count), share).groupBy("split").count()
            )
        )
    )
    assert (sizes["test"], sizes["train"]) == (tested, count - tested)


def test_split_depends_only_on_seed_and_ids(spark):
    taxis = _taxis(spark, 2000)
    split = values(assign_split(taxis), "split")
    assert (
        values(assign_split(taxis.orderBy(F.desc(TAXI)).repartition(3)), "split")
        == split
    )
    assert values(assign_split(taxis, seed=1), "split") != split
    assert all(
        70 <= split[offset : offset + 500].count("test") <= 130
        for offset in range(0, 2000, 500)
    )


def test_fold_sizes_differ_by_at_most_one_with_larger_folds_first(spark):
    assert collect_sorted_rows(
        assign_folds(_taxis(spark, 17), 5).groupBy("fold").count()
    ) == [(0, 4), (1, 4), (2, 3), (3, 3), (4, 3)]
    assert assign_folds(_taxis(spark, 4), 5).isEmpty()


def test_unlabelled_taxis_are_dropped_or_zero_filled(spark):
    features = literal_table(spark, [(1, 0.5), (2, 0.7)], "taxi_id long, x double")
    labels = literal_table(
        spark,
        [(1, 100.0, 9.0), (3, 300.0, 9.0)],
        "taxi_id long, y_total double, y_1 double",
    )
    assert collect_sorted_rows(attach_labels(features, labels)) == [(1, 0.5, 100.0)]
    assert collect_sorted_rows(attach_labels(features, labels, keep_leavers=True)) == [
        (1, 0.5, 100.0, True),
        (2, 0.7, 0.0, False),
    ]
    assert collect_sorted_rows(count_attrition(features, labels)) == [(2, 1, 0.5)]


def test_taxis_with_a_null_feature_can_be_dropped_and_are_counted(spark):
    features = literal_table(
        spark, [(1, 0.0), (2, None), (3, None), (4, 1.0)], "taxi_id long, x double"
    )
    labels = literal_table(
        spark, [(1, 5.0), (2, 6.0), (4, None)], "taxi_id long, y_total double"
    )
    assert collect_sorted_rows(attach_labels(features, labels, drop_nulls=True)) == [
        (1, 0.0, 5.0)
    ]
    assert collect_sorted_rows(count_incomplete_examples(features, labels)) == [
        (4, 2, 1)
    ]


def test_histograms_match_numpy(spark):
    groups = {
        "spread": np.random.default_rng(4).lognormal(size=300),
        "constant": np.full(3, 7.0),
    }
    records = [(name, value) for name, sample in groups.items() for value in sample] + [
        ("none", None)
    ]
    result = collect_sorted_rows(
        profiling.compute_histograms(
            literal_table(spark, records, "g string, x double"), ["g"], "x", bins=8
        )
    )
    assert len(result) == 16
    for name, sample in groups.items():
        counts, edges = np.histogram(sample, 8)
        assert np.allclose(
            [row[1:] for row in result if row[0] == name],
            list(zip(range(8), edges, edges[1:], counts)),
        )


def test_box_plot_whiskers_include_values_on_fence(spark):
    df = literal_table(
        spark,
        [("g", value) for value in (-9.0, 2.0, 3.0, 4.0, 7.0, None)],
        "g string, x double",
    )
    assert collect_sorted_rows(profiling.compute_box_plot_stats(df, ["g"], "x")) == [
        ("g", 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1)
    ]


@pytest.mark.parametrize(
    "deep",
    [range(17, 21), range(38, 45)],
    ids=["within the days", "into the null starts"],
)
def test_preview_uses_global_row_numbers(spark, deep):
    trips = [
        make_trip(taxi, f"2015-01-{taxi // 4 + 1:02d} 10:00") for taxi in range(40)
    ] + [make_trip(40, None), make_trip(41, None)]
    preview = profiling.preview_trips(
        make_trip_df(spark, trips[::-1]), [TAXI], [range(2), deep]
    )
    assert collect_sorted_rows(preview, "row_no", TAXI) == [
        (row_no, row_no) for row_no in (0, 1, *deep) if row_no < 42
    ]


def test_linear_fit_requires_two_distinct_x_values(spark):
    points = [
        ("line", 1.0, 5.0),
        ("line", 3.0, 9.0),
        ("flat", 0.1 + 0.2, 1.0),
        ("flat", 0.3, 2.0),
        ("lone", 1.0, 1.0),
    ]
    df = literal_table(spark, points, "g string, x double, y double")
    fits = collect_sorted_rows(
        df.groupBy("g").agg(*profiling.linear_fit_aggregates("y", "x"))
    )
    assert fits == [("flat", None, None), ("line", 2.0, 3.0), ("lone", None, None)]


def test_only_nulls_count_as_missing(spark):
    df = literal_table(
        spark, [(0, "", None), (1, " ", math.pi)], "a int, b string, c double"
    )
    assert profiling.columns_with_nulls(df) == ["c"]
