from types import SimpleNamespace

import pytest

from faremill import session
from faremill.schema import TAXI, TRIP_COLUMNS
from faremill.session import literal_table
from faremill.sources import tables
from faremill.sources.files import Folder, staged
from faremill.sources.tables import ConcurrentWriteError, KeyedTable, Workspace
from faremill.sources.trip_store import TripStore, slice_trips
from tests.builders import collect_sorted_rows, make_trip, make_trip_df, values


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "name with [brackets]"))
    table = workspace.table("numbers")
    table.append(spark.range(2), ["first"])
    table.append(spark.range(2, 3), ["second"])
    snapshot_df = table.read()
    assert table.labels() == {"first", "second"}
    table.replace(spark.range(9, 10), ["third"])
    assert (collect_sorted_rows(workspace.table("numbers").read()), table.labels()) == (
        [(9,)],
        {"third"},
    )
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,), (2,)]


def test_incomplete_commit_is_not_visible(spark, workspace, stop_before_commit):
    table = workspace.table("numbers")
    stop_before_commit("numbers")
    with pytest.raises(InterruptedError):
        table.append(spark.range(5), ["batch"])
    assert (workspace.table_names(), table.labels()) == ([], set())
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1), ["batch"])
    assert (workspace.table_names(), collect_sorted_rows(table.read())) == (
        ["numbers"],
        [(0,)],
    )


def test_concurrent_writer_that_commits_last_fails(spark, workspace):
    slow_writer = workspace.table("numbers")
    fast_writer = workspace.table("numbers")
    with pytest.raises(ConcurrentWriteError), slow_writer.transaction() as commit:
        slow_writer.write(commit, spark.range(5))
        fast_writer.append(spark.range(1))
    assert collect_sorted_rows(slow_writer.read()) == [(0,)]
    commit_numbers = session.run_concurrently(
        spark, [workspace.table("other")._claim_number] * 8
    )
    assert sorted(commit_numbers) == list(range(1, 9))


def test_append_rejects_file_already_loaded_by_another_writer(spark, workspace):
    TripStore(spark, workspace.path).append(
        make_trip_df(spark, [make_trip()]), ["a.csv"]
    )
    with pytest.raises(ConcurrentWriteError, match="a.csv"):
        TripStore(spark, workspace.path).append(
            make_trip_df(spark, [make_trip()]), ["a.csv"]
        )


def test_keyed_table_returns_latest_records_before_and_after_compaction(
    spark, workspace
):
    table = KeyedTable(workspace.table("entries"), ["key"])
    table.upsert(
        literal_table(spark, [(None, 1), ("a", 1), ("b", 1)], "key string, n int"),
        ["one"],
    )
    changes = [(None, 2, False), ("b", 2, True), ("c", 2, False), ("d", 2, True)]
    table.upsert(
        literal_table(spark, changes, "key string, n int, withdrawn boolean"), ["two"]
    )
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 1), ("c", 2)]
    table.compact()
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 1), ("c", 2)]
    assert (len(table.versions.commits()), table.labels()) == (1, {"one", "two"})


def test_upsert_compacts_table_after_max_versions(spark, workspace, monkeypatch):
    monkeypatch.setattr(tables, "MAX_VERSIONS", 2)
    table = KeyedTable(workspace.table("entries"), ["key"])
    for version in "123":
        table.upsert(
            literal_table(spark, [("a", version)], "key string, version string"),
            [version],
        )
    assert (
        collect_sorted_rows(table.read()),
        len(table.versions.commits()),
        table.labels(),
    ) == ([("a", "3")], 1, set("123"))


@pytest.mark.parametrize("key_type", ["long", "double"])
def test_read_sorts_once_and_scales_partitions_with_row_versions(
    spark, workspace, monkeypatch, capsys, key_type
):
    monkeypatch.setattr(tables, "VERSIONS_PER_TASK", 200, raising=False)
    table = KeyedTable(workspace.table("entries"), ["key"])
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    for version in (1, 2):
        table.upsert(
            spark.range(100 * num_tasks).selectExpr(
                f"CAST(id AS {key_type}) AS key", f"{version} AS version"
            )
        )
    latest_df = table.read()
    latest_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("- Sort"),
        plan.count("- Exchange"),
        latest_df.rdd.getNumPartitions(),
    ) == (1, 1, num_tasks)
    assert sorted(latest_df.collect()) == [(key, 2) for key in range(100 * num_tasks)]


def test_signed_zero_and_nan_keys_are_normalized(spark, workspace):
    table = KeyedTable(workspace.table("entries"), ["key"])
    for version, keys in enumerate(
        [(0.0, float("nan"), None), (-0.0, -float("nan"), None)]
    ):
        table.upsert(
            literal_table(
                spark, [(key, version) for key in keys], "key double, version int"
            )
        )
    assert collect_sorted_rows(table.read(), "version") == [(1,)] * 3


def test_date_range_filters_end_at_midnight(spark, workspace):
    start_times = (
        "2014-12-31 23:59:59",
        "2015-01-01",
        "2015-12-31",
        "2015-12-31 00:15",
        "2016-01-01",
        None,
    )
    store = TripStore(spark, workspace.path)
    store.create()
    assert store.read().isEmpty()
    store.append(
        make_trip_df(
            spark,
            [make_trip(taxi_id, start) for taxi_id, start in enumerate(start_times)],
        )
    )
    for trips_df in (store.scan(), store.read()):
        assert slice_trips(trips_df, year=2015).columns == list(TRIP_COLUMNS)
        assert values(
            slice_trips(trips_df, "20140101", "20140102", year=2015), TAXI
        ) == [1, 2]
        assert values(slice_trips(trips_df, year=2015, whole_last_day=True), TAXI) == [
            1,
            2,
            3,
        ]
        assert values(slice_trips(trips_df, start="2015-12-31"), TAXI) == [2, 3, 4]
        assert values(slice_trips(trips_df, end="20150101"), TAXI) == [0, 1]
    assert values(
        store.months_of(
            make_trip_df(spark, [make_trip(start=None), make_trip(start="2015-12-01")])
        ),
        TAXI,
    ) == [2, 3, 5]


def test_staging_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    shared_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    names_before = set(shared_dir.names())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert len(set(shared_dir.names()) - names_before) == 1
    assert set(shared_dir.names()) == names_before


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("local[2]", "file:/warehouse"), ("yarn", "hdfs:///warehouse")],
)
def test_shared_folder_defaults_to_warehouse_accessible_to_all_executors(
    master, warehouse
):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )
    assert session.get_shared_folder(spark) == f"{warehouse}/_scratch"


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_tables_are_written_with_zstd(spark, workspace, partition_by):
    table = workspace.table("numbers", partition_by)
    table.append(spark.range(4).selectExpr("id", "int(id % 2) AS part"))
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}
