from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from faremill.functions.periods import periods_of_year
from faremill.operators import calendars, joins, matrix, panel, quantiles
from faremill.operators.activity import estimate_active_taxis, idle_times
from faremill.queries import periods, periods_sql
from faremill.schema import END, START, TAXI
from faremill.session import literal_table
from tests.builders import collect_sorted_rows, make_trip, make_trip_df, values
from tests.compare import assert_same_rows, run_sql

MONTHS = periods_of_year(2015, "month")


def test_period_stats_ignore_null_totals(spark):
    trips = make_trip_df(
        spark, [make_trip(total=total) for total in (10.0, 20.0, 30.0, 40.0, None)]
    )
    assert collect_sorted_rows(panel.period_stats(trips), *panel.STAT_FAMILIES) == [
        (4, 100, 25, 17.5, 25, 32.5, 360, 2)
    ]


def test_monthly_quartiles_match_sql_when_groups_exceed_task_limit(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_TASK", 5)
    assert_same_rows(
        periods.monthly_trip_stats(spark, data_dir),
        run_sql(periods_sql.MONTHLY_TRIP_STATS, data_dir),
    )


def test_flag_workdays_uses_selected_holiday_calendar(spark):
    days = ("2015-07-02", "2015-07-03", "2015-07-04", "2016-12-26")
    trips = make_trip_df(
        spark,
        [
            *(make_trip(taxi, f"{day} 12:00") for taxi, day in enumerate(days)),
            make_trip(9, None),
        ],
    )
    with_2015_holidays = calendars.mark_federal_holidays(
        trips, date(2015, 1, 1), date(2015, 12, 31)
    )
    custom_holidays = literal_table(
        spark, [(date(2015, 7, 2),), (date(2015, 7, 2),), (None,)], "holiday_date date"
    )
    assert values(calendars.flag_workdays(trips), "workday") == [1, 0, 0, 0, None]
    assert values(calendars.flag_workdays(with_2015_holidays), "workday") == [
        1,
        0,
        0,
        1,
        None,
    ]
    assert values(
        calendars.flag_workdays(calendars.mark_listed_holidays(trips, custom_holidays)),
        "workday",
    ) == [0, 1, 0, 1, None]


def test_period_shares_split_revenue_and_respect_existing_flags(spark):
    trips = make_trip_df(
        spark,
        [
            make_trip(1, "2015-01-10 20:00", 10.0),
            make_trip(1, "2015-01-12 12:00", 30.0),
        ],
    )
    assert collect_sorted_rows(panel.period_shares(trips), *panel.SHARE_FAMILIES) == [
        (0.25, 0.75, 0.25, 0.75)
    ]
    flagged_trips = calendars.flag_daytime(trips, night_start=22)
    assert collect_sorted_rows(
        panel.period_shares(flagged_trips), *panel.SHARE_FAMILIES
    ) == [(0, 1, 0.25, 0.75)]


def test_breaks_are_whole_hours_within_a_period(spark):
    starts = (
        "02-28 08:00",
        "02-28 08:45",
        "02-28 10:15",
        "02-28 15:00",
        "03-01 01:00",
        "03-01 01:59",
        "06-01 00:00",
    )
    breaks = panel.period_breaks(
        make_trip_df(spark, [make_trip(1, f"2015-{start}") for start in starts])
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(panel.fill_idle_periods(breaks, MONTHS[:4]))
    ] == [
        (0, 720, 720),
        (3, 5, 3),
        (1, 360, 360),
        (0, 720, 720),
    ]


def test_idle_time_is_measured_from_previous_trip_end_across_days(spark):
    intervals = [
        ("05 08:00", "06 09:00"),
        ("05 08:00", "05 08:30"),
        ("05 22:00", "05 23:30"),
        ("07 01:00", "07 01:00"),
    ]
    trips = [
        make_trip(
            1, f"2015-01-{start}", **{END: datetime.fromisoformat(f"2015-01-{end}")}
        )
        for start, end in intervals
    ]
    idle_stats = idle_times(
        make_trip_df(spark, [*trips, make_trip(2), make_trip(3, **{END: None})])
    )
    assert collect_sorted_rows(
        idle_stats, TAXI, "timed_trips", "max_idle_hrs", "avg_idle_hrs"
    ) == [(1, 4, 25.5, 8.5), (2, 1, None, None)]


def test_matrix_has_168_features_ordered_by_family(spark):
    features = matrix.build_matrix(
        make_trip_df(spark, [make_trip(7, "2015-03-02 12:00", 20.0)]), MONTHS
    )
    feature_names = features.columns[1:]
    assert len(set(feature_names)) == 168
    assert feature_names[11:16] == [
        "count_12",
        "total_daytime0_1",
        "total_daytime1_1",
        "total_daytime0_2",
        "total_daytime1_2",
    ]
    assert feature_names[47:49] == ["max_break_hrs_12", "avg_break_hrs_1"]
    assert feature_names[-1] == "total_workday1_12"
    selected_columns = (
        "count_2",
        "count_3",
        "total_sum_3",
        "max_break_hrs_2",
        "max_break_hrs_3",
    )
    assert collect_sorted_rows(features, *selected_columns) == [(0, 1, 20.0, 720, 360)]
    assert_same_rows(
        matrix.series_to_matrix(matrix.matrix_to_series(features)), features
    )


def test_period_labels_sum_to_total_label(spark):
    trips = make_trip_df(
        spark,
        [
            make_trip(1, "2015-02-01 00:00", 5.0),
            make_trip(1, "2015-12-01 00:00", 7.0),
            make_trip(2, total=None),
        ],
    )
    assert collect_sorted_rows(matrix.build_total_labels(trips)) == [(1, 12), (2, 0)]
    quarterly_labels = matrix.build_period_labels(
        trips, periods_of_year(2015, "quarter"), "quarter"
    )
    assert collect_sorted_rows(quarterly_labels) == [
        (1, 12, 5, 0, 0, 7),
        (2, 0, 0, 0, 0, 0),
    ]


def test_rolling_windows_include_only_taxis_in_both_series(spark):
    earlier = literal_table(
        spark, [(1, [1.0, 2.0]), (2, [9.0, 9.0])], "taxi_id long, x array<double>"
    )
    later = literal_table(
        spark, [(1, [3.0, 4.0]), (3, [9.0, 9.0])], "taxi_id long, x array<double>"
    )
    windows = matrix.rolling_windows(
        matrix.concat_series(earlier, later, ["x"]), ["x"], "x", length=2
    )
    assert collect_sorted_rows(windows) == [
        (1, 1, 3.0, [1.0, 2.0]),
        (1, 2, 4.0, [2.0, 3.0]),
    ]


def test_join_feature_blocks_outer_joins_and_rejects_duplicate_columns(spark):
    left = literal_table(spark, [(1, 10), (2, None)], "taxi_id long, a int")
    right = literal_table(spark, [(2, 20), (3, 30)], "taxi_id long, b int")
    assert collect_sorted_rows(joins.join_feature_blocks([left, right], [TAXI])) == [
        (1, 10, None, 1),
        (2, None, 20, 2),
        (3, None, 30, 1),
    ]
    with pytest.raises(ValueError, match="share columns"):
        joins.join_feature_blocks([left, left], [TAXI])


def test_taxi_lists_allow_nulls_and_duplicates(spark):
    taxis = literal_table(spark, [(1,), (2,), (3,)], "taxi_id long")
    filter_ids = literal_table(spark, [(2,), (2,), (None,), (9,)], "taxi_id long")
    assert values(joins.keep_taxis(taxis, filter_ids), TAXI) == [2]
    assert values(joins.drop_taxis(taxis, filter_ids), TAXI) == [1, 3]
    assert collect_sorted_rows(joins.with_cohorts(taxis, filter_ids)) == [
        (1, "all"),
        (1, "kept"),
        (2, "all"),
        (3, "all"),
        (3, "kept"),
    ]


def test_approximate_quartiles_within_rank_error(spark):
    totals = np.random.default_rng(2).normal(15, 10, 20_000)
    trips = make_trip_df(
        spark,
        [
            *(make_trip(1, total=total) for total in totals),
            make_trip(2, total=3.0),
            make_trip(3, total=None),
        ],
    )
    multi_trip_row, single_trip_row = collect_sorted_rows(
        panel.approximate_period_quartiles(trips.repartition(4)).drop(panel.PERIOD)
    )
    assert [
        np.mean(totals <= quartile) for quartile in multi_trip_row[2:]
    ] == pytest.approx([0.25, 0.5, 0.75], abs=0.001)
    assert single_trip_row == (2, 1, 3.0, 3.0, 3.0)


def test_active_taxi_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    start = F.make_timestamp_ntz(
        F.lit(2015), F.col("id") % 2 + 1, *map(F.lit, (1, 0, 0, 0))
    )
    trips = spark.range(120_000).select(F.col("id").alias(TAXI), start.alias(START))
    estimates = collect_sorted_rows(estimate_active_taxis(trips))
    assert [row[:3:2] for row in estimates] == [
        *[("day", 60_000)] * 2,
        *[("month", 60_000)] * 2,
        ("year", 120_000),
    ]
    assert all(
        active_taxis == pytest.approx(count, rel=0.03)
        for *_, count, active_taxis in estimates
    )
    estimates_with_duplicates = collect_sorted_rows(
        estimate_active_taxis(trips.union(trips).repartition(5))
    )
    assert [row[-1] for row in estimates_with_duplicates] == [
        row[-1] for row in estimates
    ]
