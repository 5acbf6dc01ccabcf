import numpy as np
import pytest
from pyspark.sql import functions as F

from faremill.operators import fences, filters, joins, quantiles, rule_lists
from faremill.operators.cleaning import STEPS, VERDICT, CleaningRules, screen_trips
from faremill.operators.fares import (
    FARE_FLAG,
    FareRule,
    Tariff,
    flag_fare_outliers,
    add_modelled_fares,
)
from faremill.plans.study import clean_year
from faremill.queries import cleaning, cleaning_sql
from faremill.schema import DROPOFF, MILES, PICKUP, TAXI
from faremill.session import literal_table
from tests.builders import collect_sorted_rows, make_trip, make_trip_df, values
from tests.compare import assert_same_rows, run_sql


def test_drops_all_occurrences_of_duplicate_rows(spark):
    trips = make_trip_df(
        spark,
        [
            make_trip(1),
            make_trip(1),
            make_trip(2),
            make_trip(3, company="a"),
            make_trip(3, company="A"),
        ],
    )
    assert values(filters.drop_all_duplicated(trips), TAXI) == [2, 3, 3]


def test_threshold_filters_are_inclusive_and_keep_nulls(spark):
    miles = [999.9, 1000.0, None, 0.0, -1.0]
    trips = make_trip_df(
        spark,
        [make_trip(taxi_id, trip_miles=value) for taxi_id, value in enumerate(miles)],
    )
    assert values(filters.drop_at_least(trips, MILES, 1000), MILES) == [
        999.9,
        None,
        0.0,
        -1.0,
    ]
    assert values(filters.drop_at_most(trips, MILES, 0), MILES) == [999.9, 1000.0, None]
    assert values(filters.drop_missing(trips, MILES), MILES) == [
        999.9,
        1000.0,
        0.0,
        -1.0,
    ]
    assert values(filters.drop_zero_or_missing(trips, MILES), MILES) == [
        999.9,
        1000.0,
        -1.0,
    ]


def test_drops_only_rows_with_all_flags_set(spark):
    flags = literal_table(
        spark, [(0, 0), (1, 0), (0, 1), (1, 1), (1, None)], "a int, b int"
    )
    assert collect_sorted_rows(filters.drop_all_flagged(flags, ["a", "b"])) == [
        (0, 0),
        (0, 1),
        (1, None),
        (1, 0),
    ]


def test_audit_attributes_each_drop_to_first_matching_step(spark):
    numbers = literal_table(spark, [(1,), (2,), (3,), (None,)], "n int")
    steps = {"large": F.col("n") >= 2, "any": F.lit(True), "again": F.lit(True)}
    assert collect_sorted_rows(filters.audit_drops(numbers, steps)) == [
        (1, "large", 4, 2, 0.5),
        (2, "any", 2, 0, 1.0),
        (3, "again", 0, 0, None),
    ]


def test_modelled_fare_uses_greater_of_reported_and_coordinate_distance(spark):
    one_degree_coords = dict(zip((*PICKUP, *DROPOFF), (0.0, 0.0, 1.0, 0.0)))
    trips = make_trip_df(
        spark,
        [
            make_trip(1),
            make_trip(2, trip_miles=None, trip_seconds=0.0),
            make_trip(3, trip_seconds=0.0, **one_degree_coords),
            make_trip(4, trip_seconds=None),
        ],
    )
    assert values(add_modelled_fares(trips), "model_fare") == pytest.approx(
        [13.75, 6.75, 6.75 + 2.25 * 69.097585, None]
    )
    assert (
        values(
            add_modelled_fares(trips, Tariff(per_mile=0, allowance=0)), "model_fare"
        )[0]
        == 5.75
    )


def test_fare_rule_bounds_are_inclusive(spark):
    long_ride = {"trip_miles": 40.0, "trip_seconds": 3600.0, "fare": 171.75}
    trips = make_trip_df(
        spark,
        [
            make_trip(1, total=27.5),
            make_trip(2, total=27.49),
            make_trip(3, total=200.0, **long_ride),
            make_trip(4, total=200.01, **long_ride),
            make_trip(5, total=None, fare=500.0),
        ],
    )
    assert values(flag_fare_outliers(trips), FARE_FLAG) == [1, 0, 1, 0, 0]
    assert values(flag_fare_outliers(trips, [FareRule(MILES, 40)]), FARE_FLAG) == [
        0,
        0,
        1,
        1,
        0,
    ]
    assert values(flag_fare_outliers(trips, []), FARE_FLAG) == [0] * 5


def test_outlier_fences_use_log_scale_iqr(spark):
    totals = [1.0, 10.0, 20.0, 40.0, 400.0, 0.0, None]
    trips = make_trip_df(
        spark, [make_trip(taxi_id, total=total) for taxi_id, total in enumerate(totals)]
    )
    assert values(fences.fit_fences(trips).flag(trips), fences.FENCE_FLAG) == [
        1,
        0,
        0,
        0,
        1,
        1,
        0,
    ]
    assert collect_sorted_rows(
        fences.fence_report(trips), "lower_fence", "upper_fence"
    ) == [pytest.approx((1.25, 320.0))]


def test_bucket_with_identical_totals_has_no_outliers(spark):
    bucket_trips = [
        make_trip(total=cents / 100, trip_seconds=3600.0 * cents)
        for cents in range(1, 500)
    ]
    trips = make_trip_df(spark, bucket_trips * 4)
    assert set(values(fences.fit_fences(trips).flag(trips), fences.FENCE_FLAG)) == {0}


def test_cleaning_matches_sql_with_small_data_optimizations_disabled(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_TASK", 0)
    monkeypatch.setattr(fences, "MAX_BROADCAST_FENCES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    expected = run_sql(cleaning_sql.OUTLIER_FLAG_AGREEMENT, data_dir)
    assert_same_rows(cleaning.outlier_flag_agreement(spark, data_dir), expected)


def test_multi_pass_rule_evaluation_matches_sql(spark, data_dir, monkeypatch):
    monkeypatch.setattr(rule_lists, "CONDITIONS_PER_PASS", 5)
    assert_same_rows(
        cleaning.fare_rule_hit_rates(spark, data_dir),
        run_sql(cleaning_sql.FARE_RULE_HIT_RATES, data_dir),
    )


def _make_trips_for_all_cleaning_outcomes():
    invalid_trips = [
        make_trip(1),
        make_trip(1),
        make_trip(2, total=0.1, trip_miles=1000.0),
        make_trip(3, trip_miles=1000.0, extras=100.0),
        make_trip(4, extras=100.0, trip_seconds=None),
        make_trip(5, total=None, trip_seconds=None),
        make_trip(6, total=None),
        make_trip(7, total=900.0),
    ]
    return invalid_trips + [
        make_trip(taxi_id, total=float(taxi_id)) for taxi_id in range(10, 20)
    ]


def test_drop_reason_is_first_failed_cleaning_step(spark):
    trips = make_trip_df(spark, _make_trips_for_all_cleaning_outcomes())
    assert values(screen_trips(trips), VERDICT) == [*STEPS, *["kept"] * 10]
    custom_rules = CleaningRules(low_total=10, fare_rules=())
    assert values(screen_trips(trips, custom_rules), VERDICT)[6:9] == [
        "kept",
        "low_total",
        "kept",
    ]


def test_clean_year_overwrites_table_and_reports_row_counts_per_step(spark, workspace):
    trips = make_trip_df(
        spark,
        [*_make_trips_for_all_cleaning_outcomes(), make_trip(99, "2016-06-01 12:00")],
    )
    table = workspace.table("cleaned")
    clean_year(trips, 2016, table)
    audit = clean_year(trips, 2015, table)
    assert list(audit.values()) == [
        (18, 16),
        (16, 15),
        (15, 14),
        (14, 13),
        (13, 12),
        (12, 11),
        (11, 10),
    ]
    assert values(table.read(), TAXI) == list(range(10, 20))
    assert set(clean_year(trips, 1999, table).values()) == {(0, 0)}


def test_approximate_fences_stay_within_rank_error(spark):
    totals = np.random.default_rng(1).lognormal(2.5, 0.7, 30_000)
    trips = make_trip_df(
        spark, [make_trip(total=total) for total in (*totals, 0.0, None)]
    ).repartition(4)
    (estimate,) = fences.approximate_fences(trips, rank_error=0.001).collect()
    assert estimate.positive_totals == len(totals)
    ranks = [
        np.mean(totals <= quartile)
        for quartile in (estimate.total_25p, estimate.total_75p)
    ]
    assert ranks == pytest.approx([0.25, 0.75], abs=0.001)
    assert estimate.upper_fence == pytest.approx(
        estimate.total_75p * (estimate.total_75p / estimate.total_25p) ** 1.5
    )
    assert estimate.lower_fence * estimate.upper_fence == pytest.approx(
        estimate.total_25p * estimate.total_75p
    )
