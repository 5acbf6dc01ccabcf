"""Tests for ingesting export files from disk. The malformed lines are synthetic."""

import os
from datetime import datetime

import pytest

from faremill.plans import ingest
from faremill.plans.ingest import ExportLoader
from faremill.schema import TAXI
from faremill.session import literal_table
from faremill.sources import dictionary
from tests.builders import (
    HEADER,
    make_export_line,
    collect_sorted_rows,
    values,
    write_codes,
    write_lines,
)


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports 100%"
    export_dir.mkdir()
    return export_dir


@pytest.fixture
def new_loader(spark, tmp_path, exports):
    codes_path = write_codes(
        tmp_path / "codes.json", {0: "cab-a", 1: "cab-b", 2**40: "cab-b", 3: None}
    )
    return lambda: ExportLoader(
        spark, str(exports), codes_path, str(tmp_path / "store")
    )


def test_each_file_is_parsed_using_its_own_header(exports, new_loader):
    def reverse_and_quote_fields(line, extra_field):
        return ",".join(f'"{field}"' for field in [*line.split(","), extra_field][::-1])

    write_lines(
        exports / "plain+1.csv",
        "\N{BYTE ORDER MARK}" + HEADER,
        make_export_line(),
        end="\r\n",
    )
    write_lines(
        exports / "other.csv",
        reverse_and_quote_fields(HEADER, "Trip ID"),
        reverse_and_quote_fields(make_export_line(), "x"),
    )
    for ignored_path in ("old/trips.csv", "TRIPS.CSV", "trips.csv.tmp"):
        write_lines(exports / ignored_path, HEADER, make_export_line())
    loader = new_loader()
    assert loader.load() == ["other.csv", "plain+1.csv"]
    timestamps = datetime(2015, 1, 5, 8, 15), datetime(2015, 1, 5, 8, 21)
    expected_row = (
        0,
        *timestamps,
        360,
        2,
        13.75,
        2,
        0,
        1,
        16.75,
        "Credit Card",
        "Fleet 3",
        41.881,
        -87.633,
        41.9,
        -87.626,
    )
    assert collect_sorted_rows(loader.store.read()) == [expected_row, expected_row]
    assert loader.store.quarantine.read().isEmpty()


def test_loads_long_headers_and_special_filenames_and_skips_corrupt_non_csv_files(
    exports, new_loader, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    names = [".c.csv", "_b.csv", "long [1].csv", "trips 08:15.csv"]
    for name in names:
        write_lines(
            exports / name, f"{'x' * 70_000},{HEADER}", f"y,{make_export_line()}"
        )
    write_lines(exports / "old.csv.gz", "not", "compressed", "at all")
    loader = new_loader()
    assert loader.load(max_files=1) == names[:1]
    expected_report = [(name, "loaded", 1) for name in names[1:]] + [
        ("old.csv.gz", "skipped", 2)
    ]
    assert collect_sorted_rows(
        loader.load_strictly(), "file_name", "status", "data_lines"
    ) == sorted(expected_report)
    assert loader.store.read().count() == 4


@pytest.mark.parametrize("stopped_at", ["dictionaries", "quarantine", "trips"])
def test_recovery_matches_fresh_load_after_interruption(
    spark, tmp_path, exports, new_loader, stop_before_commit, stopped_at
):
    write_lines(
        exports / "a.csv",
        HEADER,
        make_export_line(),
        *[make_export_line("new")] * 2,
        make_export_line(""),
        "cut",
    )
    write_lines(
        exports / "b.csv",
        f"Trip ID,{HEADER}",
        f"7,{make_export_line('newer', tips='9')}",
    )
    new_loader().load()
    stop_before_commit(stopped_at)
    with pytest.raises(InterruptedError):
        new_loader().recover()
    store = new_loader().store
    assert store.quarantine.read().count() == 5
    extended_path = new_loader().recover()
    commits = store.trips.commits()
    assert (new_loader().recover(), store.trips.commits()) == (extended_path, commits)
    fresh_loader = ExportLoader(
        spark, str(exports), extended_path, str(tmp_path / "fresh")
    )
    fresh_loader.load()
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        fresh_loader.store.read()
    )
    assert collect_sorted_rows(store.quarantine.read()) == collect_sorted_rows(
        fresh_loader.store.quarantine.read()
    )
    assert values(store.read_with_recovered(), "recovered") == [False, True, True, True]


def test_recovery_skips_lines_from_uncommitted_files(
    spark, tmp_path, exports, new_loader, stop_before_commit
):
    write_lines(exports / "a.csv", HEADER, make_export_line("new"))
    stop_before_commit("trips", nth=2)
    with pytest.raises(InterruptedError):
        new_loader().load()
    loader = ExportLoader(
        spark, str(exports), new_loader().recover(), str(tmp_path / "store")
    )
    assert loader.store.read().count() == 0
    loader.load()
    loader.recover()
    assert (loader.store.read().count(), loader.store.quarantine.read().count()) == (
        1,
        0,
    )


def test_missing_export_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="export folder"):
        ExportLoader(
            spark,
            str(tmp_path / "mistyped"),
            str(tmp_path / "codes.json"),
            str(tmp_path / "store"),
        )


def test_quarantine_preserves_line_numbers_across_file_splits(
    exports, new_loader, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    invalid_lines = {
        2: ("fields", "cut,line"),
        77: ("number", make_export_line(fare="ten")),
        200: ("unknown_taxi", make_export_line("cab-z")),
    }
    line_overrides = {51: "", 101: "", 151: ""} | {
        line_no: text for line_no, (_, text) in invalid_lines.items()
    }
    lines = [
        line_overrides.get(line_no, make_export_line()) for line_no in range(2, 201)
    ]
    for name in ("a.csv", "b.csv"):
        write_lines(exports / name, HEADER, *lines)
    loader = new_loader()
    loader.load()
    assert collect_sorted_rows(loader.store.quarantine.read()) == [
        (name, line_no, *reject)
        for name in ("a.csv", "b.csv")
        for line_no, reject in invalid_lines.items()
    ]
    assert loader.store.read().count() == 2 * (199 - 3 - 3)


def test_resumed_load_ingests_each_file_exactly_once(
    exports, new_loader, stop_before_commit, monkeypatch
):
    monkeypatch.setattr(ingest, "FILES_PER_COMMIT", 2)
    for i in range(4):
        write_lines(
            exports / f"{i}.csv", HEADER, make_export_line(tips=str(i)), "cut,line"
        )
    assert new_loader().load(max_files=1) == ["0.csv"]
    stop_before_commit("trips")
    with pytest.raises(InterruptedError):
        new_loader().load(names=["2.csv"])
    loader = new_loader()
    assert loader.load() == ["1.csv", "2.csv", "3.csv"]
    commits = loader.store.trips.commits()
    assert (new_loader().load(), loader.store.trips.commits()) == ([], commits)
    assert values(loader.store.read(), "tips", "tips") == [0, 1, 2, 3]
    assert loader.store.quarantine.read().count() == 4


def test_strict_load_rejects_entire_file_until_fixed(exports, new_loader):
    write_lines(
        exports / "good.csv",
        HEADER,
        make_export_line("cab-b"),
        "",
        make_export_line("cab-z"),
    )
    write_lines(exports / "cut.csv", HEADER, make_export_line(), "cut", "line")
    write_lines(exports / "headless.csv", make_export_line())
    write_lines(exports / "notes.txt", "one", "", "three")
    write_lines(exports / "zero_bytes.csv")
    loader = new_loader()
    assert collect_sorted_rows(loader.load_strictly()) == [
        ("cut.csv", "malformed", 3, 2, 3, 0, 0),
        ("good.csv", "loaded", 2, 0, None, 1, 2),
        ("headless.csv", "bad_header", 0, 0, None, 0, 0),
        ("notes.txt", "skipped", 1, 0, None, 0, 0),
        ("zero_bytes.csv", "bad_header", 0, 0, None, 0, 0),
    ]
    assert values(loader.store.read(), TAXI) == [1, 2**40]
    write_lines(exports / "cut.csv", HEADER, make_export_line())
    assert ("cut.csv", "loaded") in collect_sorted_rows(
        new_loader().load_strictly(), "file_name", "status"
    )
    assert values(loader.store.read(), TAXI) == [0, 1, 2**40]


def test_extend_dictionary_assigns_codes_to_unknown_taxis_idempotently(
    spark, tmp_path, exports, new_loader
):
    lines = [
        make_export_line(raw_id)
        for raw_id in ("cab-a", "CAB-A", "CAB-A", "", '"a,""b\\"')
    ]
    write_lines(
        exports / "a.csv", HEADER, *lines, make_export_line("malformed-too", fare="ten")
    )
    extended_path = str(tmp_path / "extended")
    rerun_path = str(tmp_path / "again")
    assert collect_sorted_rows(new_loader().extend_dictionary(extended_path)) == [
        ("CAB-A", 2**40 + 1, 2),
        ('a,"b\\', 2**40 + 2, 1),
    ]
    assert (
        ExportLoader(spark, str(exports), extended_path, str(tmp_path / "store"))
        .extend_dictionary(rerun_path)
        .isEmpty()
    )
    saved_codes = dictionary.read_dictionary(spark, rerun_path)
    assert values(saved_codes, "raw_id") == [
        "cab-a",
        "cab-b",
        None,
        "cab-b",
        "CAB-A",
        'a,"b\\',
    ]


def test_large_dictionary_is_sharded_across_json_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dictionary, "ENTRIES_PER_DOCUMENT", 10)
    codes = literal_table(
        spark,
        [(code, f"cab-{code}") for code in range(-5, 40)],
        "taxi_id long, raw_id string",
    )
    dictionary.write_dictionary(codes, str(tmp_path / "codes"))
    assert sum(name.endswith(".json") for name in os.listdir(tmp_path / "codes")) == 5
    assert collect_sorted_rows(
        dictionary.read_dictionary(spark, str(tmp_path / "codes"))
    ) == collect_sorted_rows(codes)
