from datetime import date

import pytest

from faremill.plans.batches import (
    append_batches,
    maintain_monthly_stats,
    merge_batches,
    refresh_cleaned_years,
)
from faremill.plans.study import clean_year
from faremill.schema import BATCH_DATE, TAXI
from faremill.sources.trip_store import TripStore
from tests.builders import collect_sorted_rows, make_trip, make_trip_df, values

FIRST = date(2017, 2, 6)
SECOND = date(2017, 2, 13)


@pytest.fixture
def store_of(spark, workspace):
    def create_store(trips):
        store = TripStore(spark, workspace.path)
        store.append(make_trip_df(spark, trips))
        return store

    return create_store


def test_merge_inserts_new_trips_exactly_once_after_interruption(
    spark, store_of, stop_before_commit
):
    store = store_of(
        [make_trip(1), make_trip(1), make_trip(2, None), make_trip(3, "2016-06-01")]
    )
    initial_files = set(store.read().inputFiles())
    batches_by_date = {
        SECOND: [make_trip(4), make_trip(2, None), make_trip(5, None)],
        FIRST: [make_trip(4), make_trip(4), make_trip(1)],
    }
    batches = make_trip_df(
        spark,
        [
            row | {BATCH_DATE: batch_date}
            for batch_date, batch in batches_by_date.items()
            for row in batch
        ],
    )
    stop_before_commit("trips", nth=2)
    with pytest.raises(InterruptedError):
        merge_batches(store, batches)
    for _ in range(2):
        assert collect_sorted_rows(merge_batches(store, batches), TAXI, BATCH_DATE) == [
            (4, FIRST),
            (5, SECOND),
        ]
    assert values(store.read(), TAXI) == [1, 1, 2, 3, 4, 5]
    assert initial_files < set(store.read().inputFiles())
    assert sum("201606" in path for path in store.read().inputFiles()) == 1
    store.trips.compact()
    assert collect_sorted_rows(merge_batches(store, batches), TAXI, BATCH_DATE) == [
        (4, FIRST),
        (5, SECOND),
    ]


def test_monthly_stats_recover_from_interruption_between_commits(
    spark, workspace, store_of, stop_before_commit
):
    store = store_of([make_trip(1, total=10.0), make_trip(2, total=5.0)])
    batches = make_trip_df(
        spark,
        [
            make_trip(1, total=20.0, batch_date=FIRST),
            make_trip(3, total=7.0, batch_date=SECOND),
        ],
    )
    table = workspace.table("stats")
    stop_before_commit("stats", nth=2)
    with pytest.raises(InterruptedError):
        maintain_monthly_stats(store, table, batches)
    for _ in range(2):
        stats = maintain_monthly_stats(store, table, batches)
        assert collect_sorted_rows(
            stats, TAXI, "trip_count", "total_25p", "last_batch_date"
        ) == [
            (1, 2, 12.5, FIRST),
            (2, 1, 5.0, None),
            (3, 1, 7.0, SECOND),
        ]
    assert values(table.read(), TAXI) == [1, 1, 2, 3]


def test_late_arriving_trips_shift_outlier_fences_and_remove_stored_duplicates(
    spark, workspace, store_of
):
    store = store_of(
        [
            *(make_trip(taxi_id, total=10.0 + taxi_id) for taxi_id in range(1, 8)),
            make_trip(8, total=90.0),
        ]
    )
    table = workspace.table("cleaned")
    clean_year(store.scan(), 2015, table)
    late_trips = [
        make_trip(1, total=11.0),
        *(make_trip(taxi_id, total=80.0) for taxi_id in (20, 21, 22)),
    ]
    for _ in range(2):
        append_batches(
            store,
            make_trip_df(spark, [row | {BATCH_DATE: FIRST} for row in late_trips]),
        )
    changes = collect_sorted_rows(
        refresh_cleaned_years(store, {2015: table}), TAXI, "change_kind"
    )
    assert changes == [
        (1, "removed"),
        *((taxi_id, "added") for taxi_id in (8, 20, 21, 22)),
    ]
    assert values(table.read(), TAXI) == [*range(2, 9), 20, 21, 22]
    assert refresh_cleaned_years(store, {2015: table}).isEmpty()
    assert table.latest().number == 2
