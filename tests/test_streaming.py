"""Streaming job tests. The job is restarted for every input batch, so each test also covers checkpoint recovery."""

import itertools
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faremill.plans.ingest import ExportLoader
from faremill.schema import BATCH_DATE, TAXI
from faremill.streaming.cleaning import OutlierFilter, NonDuplicatedTrips
from faremill.streaming.exports import watch_exports
from faremill.streaming.features import MonthlyBreaks, MonthlyRevenue, NextMonthForecast
from faremill.streaming.inbox import STATE_STORE_CONF, Inbox
from tests.builders import (
    HEADER,
    make_export_line,
    collect_sorted_rows,
    make_trip,
    make_trip_df,
    make_trip_table,
    values,
    write_codes,
    write_lines,
)

BATCH_PARTITION = {BATCH_DATE: date(2017, 2, 6)}


@pytest.fixture
def deliver(tmp_path):
    inbox_dir = tmp_path / "inbox"
    file_counter = itertools.count()
    inbox_dir.mkdir()

    def run_job(job, *trips):
        if trips:
            pq.write_table(
                make_trip_table(list(trips)),
                inbox_dir / f"{next(file_counter)}.parquet",
            )
        job.start(Inbox(str(inbox_dir))).awaitTermination()

    return run_job


def test_revenue_counts_late_trips_once_after_failed_write(
    workspace, deliver, stop_before_commit
):
    job = MonthlyRevenue(workspace)
    deliver(
        job,
        make_trip(1, "2017-01-01", 5.0),
        make_trip(1, "2015-01-01", 1.0),
        make_trip(2, None),
    )
    stop_before_commit("monthly_revenue")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        deliver(job, make_trip(1, "2015-01-31", 2.0), make_trip(1, "2015-01-31", None))
    deliver(job)
    assert collect_sorted_rows(job.table.read()) == [
        (1, date(2015, 1, 1), 2, 3.0),
        (1, date(2017, 1, 1), 1, 5.0),
    ]


def test_batch_replay_after_write_is_idempotent(workspace, deliver, monkeypatch):
    job = MonthlyRevenue(workspace)
    original_upsert = job.table.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(job.table, "upsert", upsert_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        deliver(job, make_trip(total=1.0))
    restarted_job = MonthlyRevenue(workspace)
    deliver(restarted_job)
    deliver(restarted_job, make_trip(total=2.0))
    assert collect_sorted_rows(
        restarted_job.table.versions.read(), "trip_count", "total_sum"
    ) == [(1, 1.0), (2, 3.0)]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, workspace, tmp_path
):
    pq.write_to_dataset(make_trip_table([make_trip()]), tmp_path / "inbox")
    query = MonthlyRevenue(workspace).start(Inbox(str(tmp_path / "inbox")))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_CONF)


def test_late_trip_splits_idle_gap(workspace, deliver):
    job = MonthlyBreaks(workspace)
    deliver(job, make_trip(1, "2015-01-05 08:00"), make_trip(1, "2015-01-05 20:00"))
    assert collect_sorted_rows(job.table.read()) == [(1, date(2015, 1, 1), 2, 12, 12)]
    deliver(job, make_trip(1, "2015-01-05 13:10"), make_trip(1, "2015-01-05 08:30"))
    assert collect_sorted_rows(job.table.read()) == [(1, date(2015, 1, 1), 3, 7, 6)]


def test_duplicate_permanently_retracts_trip(workspace, deliver):
    job = NonDuplicatedTrips(workspace)
    duplicate_trip = make_trip(1, None, **BATCH_PARTITION)
    deliver(job, duplicate_trip, make_trip(2, **BATCH_PARTITION))
    assert values(job.table.read(), TAXI) == [1, 2]
    for day in (13, 20):
        deliver(job, duplicate_trip | {BATCH_DATE: date(2017, 2, day)})
        assert values(job.table.read(), TAXI) == [2]


def test_outlier_filter_reuses_initial_bounds(spark, workspace, deliver):
    history_df = make_trip_df(
        spark, [make_trip(total=float(total)) for total in range(10, 20)]
    )
    deliver(
        OutlierFilter(workspace, history_df),
        make_trip(1, **BATCH_PARTITION),
        make_trip(2, total=0.0, **BATCH_PARTITION),
    )
    job = OutlierFilter(workspace, make_trip_df(spark, [make_trip(total=900.0)]))
    deliver(
        job,
        make_trip(3, total=900.0, **BATCH_PARTITION),
        make_trip(4, total=900.0, trip_seconds=700.0, **BATCH_PARTITION),
    )
    assert collect_sorted_rows(
        job.kept.read(), TAXI, "model_outliers", "iqr_outlier"
    ) == [(1, 0, 0), (4, 1, 0)]
    assert collect_sorted_rows(job.refused.read(), TAXI, "verdict") == [
        (2, "low_total"),
        (3, "both_flags"),
    ]


def test_forecasts_change_only_for_taxis_with_new_trips(spark, workspace, deliver):
    history = [
        make_trip(1, f"2016-{month:02d}-15", 10.0 * month) for month in range(1, 12)
    ] + [make_trip(2, "2016-01-01", 8.0)]
    job = NextMonthForecast(workspace, make_trip_df(spark, history), date(2017, 1, 1))
    new_trips = [
        make_trip(1, "2016-12-31 23:59", 120.0),
        make_trip(2, "2017-01-01", 99.0),
        make_trip(3, "2016-12-01", 22.0),
    ]
    deliver(job, *(row | BATCH_PARTITION for row in new_trips))
    assert values(job.table.read(), "forecast") == pytest.approx([130.0, 0.0, 2.0])
    assert values(job.table.versions.read(), TAXI) == [1, 1, 2, 3]


def test_exports_are_loaded_once_across_batch_and_streaming(spark, tmp_path):
    exports_dir = tmp_path / "exports 100%"
    store_path = str(tmp_path / "store")
    codes_path = write_codes(tmp_path / "codes.json", {0: "cab-a"})
    write_lines(exports_dir / "by batch.csv", HEADER, make_export_line(tips="1"))
    loader = ExportLoader(spark, str(exports_dir), codes_path, store_path)
    loader.load()
    for file_name, tips in (
        ("a+b c:d.csv", "2"),
        ("folder.csv/inner.csv", "9"),
        ("a.csv", "3"),
        ("_a.csv", "4"),
    ):
        write_lines(
            exports_dir / file_name,
            HEADER,
            make_export_line(tips=tips),
            make_export_line("unknown"),
        )
        watch_exports(
            spark, Inbox(str(exports_dir)), codes_path, store_path
        ).awaitTermination()
    assert values(loader.store.read(), "tips", "tips") == [1, 2, 3, 4]
    rejected_rows = collect_sorted_rows(
        loader.store.quarantine.read(), "file_name", "line_no"
    )
    assert rejected_rows == [("_a.csv", 3), ("a+b c:d.csv", 3), ("a.csv", 3)]
