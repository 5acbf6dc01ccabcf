"""Tests for the staged study pipeline and its CLI, using a small synthetic fleet."""

import numpy as np
import pytest

from faremill import cli
from faremill.plans import study as study_module
from faremill.plans.batches import refresh_study
from faremill.plans.study import FEATURES, Study, StudySettings, predict_from_exports
from faremill.schema import START, TAXI, TOTAL
from faremill.sources.trip_store import TripStore
from tests.builders import (
    HEADER,
    make_export_line,
    collect_sorted_rows,
    make_trip,
    make_trip_df,
    values,
    write_codes,
    write_lines,
)


def _get_latest_commit_numbers(workspace):
    return {
        name: workspace.table(name).latest().number for name in workspace.table_names()
    }


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, tmp_path, workspace, stop_before_commit
):
    exports_dir = str(tmp_path / "exports")
    codes_path = write_codes(
        tmp_path / "codes.json", {taxi_id: f"cab-{taxi_id}" for taxi_id in range(7)}
    )
    for year, taxi_ids, factor in ((2015, range(7), 1), (2016, range(1, 7), 2)):
        lines = [
            make_export_line(
                f"cab-{taxi_id}",
                **{
                    START: f"3/2/{year} 9:00:00 AM",
                    TOTAL: str(factor * (10 + taxi_id)),
                },
            )
            for taxi_id in taxi_ids
        ]
        write_lines(tmp_path / "exports" / f"{year}.csv", HEADER, *lines)

    stop_before_commit("test_labels")
    with pytest.raises(InterruptedError):
        predict_from_exports(spark, exports_dir, codes_path, workspace.path)
    commits_before_resume = _get_latest_commit_numbers(workspace)
    assert {
        "trips",
        "features_2015",
        "labels_2016",
        "train_labels",
    } <= commits_before_resume.keys()
    assert "test_labels" not in commits_before_resume

    output_path = str(tmp_path / "output")
    cli.main(
        [
            "predict",
            workspace.path,
            "--exports",
            exports_dir,
            "--dictionary",
            codes_path,
            "--output",
            output_path,
        ]
    )
    assert commits_before_resume.items() < _get_latest_commit_numbers(workspace).items()
    predictions_df = spark.read.parquet(output_path)
    revenues = collect_sorted_rows(predictions_df, TAXI, "revenue_2015", "actual")
    assert revenues == [
        (taxi_id, 10 + taxi_id, 20 + 2 * taxi_id) for taxi_id in range(1, 7)
    ]
    assert sorted(values(predictions_df, "split")) == ["test"] * 2 + ["train"] * 4
    assert np.allclose(values(predictions_df, "residual"), 0, atol=1e-3)
    assert workspace.table("train_features").read().columns == [TAXI, *FEATURES]
    assert workspace.table("test_labels").read().columns == [TAXI, "y_total"]


def test_stage_is_rebuilt_when_store_or_settings_change(spark, workspace):
    store = TripStore(spark, workspace.path)
    store.append(make_trip_df(spark, [make_trip(1)]))
    assert values(Study.of_store(store, workspace).cleaned(2015), TAXI) == [1]
    store.append(make_trip_df(spark, [make_trip(2, trip_miles=3.0)]))
    assert values(Study.of_store(store, workspace).cleaned(2015), TAXI) == [1, 2]
    strict_settings = StudySettings(cleaning=study_module.CleaningRules(long_miles=3))
    assert values(
        Study.of_store(store, workspace, strict_settings).cleaned(2015), TAXI
    ) == [1]


def test_cleaned_year_is_not_rebuilt_when_other_years_or_seed_change(spark, workspace):
    store = TripStore(spark, workspace.path)
    store.append(make_trip_df(spark, [make_trip(1)]))
    Study.of_store(store, workspace).cleaned(2015)
    store.append(make_trip_df(spark, [make_trip(2, "2016-01-01"), make_trip(3, None)]))
    Study.of_store(store, workspace, StudySettings(seed=1)).cleaned(2015)
    assert _get_latest_commit_numbers(workspace) == {"trips": 2, "clean_trips_2015": 1}


def _create_two_year_store(spark, workspace):
    store = TripStore(spark, workspace.path)
    trips = [
        make_trip(taxi_id, f"{year}-03-02", 10.0 + taxi_id)
        for taxi_id in range(10)
        for year in (2015, 2016)
    ]
    store.append(make_trip_df(spark, trips))
    return store


def test_interrupted_refresh_keeps_old_predictions_and_noop_refresh_writes_nothing(
    spark, workspace, stop_before_commit
):
    store = _create_two_year_store(spark, workspace)
    refresh_study(store, workspace)
    store.append(make_trip_df(spark, [make_trip(0, "2016-07-01", 15.0)]))
    stop_before_commit("linear_model")
    with pytest.raises(InterruptedError):
        refresh_study(store, workspace)
    refreshed_rows = collect_sorted_rows(
        refresh_study(store, workspace), TAXI, "actual", "old_actual"
    )
    commits = _get_latest_commit_numbers(workspace)
    assert refreshed_rows[:2] == [(0, 25.0, 10.0), (1, 11.0, 11.0)]
    assert (commits["features_2015"], commits["features_2016"]) == (1, 2)
    assert (
        collect_sorted_rows(
            refresh_study(store, workspace), TAXI, "actual", "old_actual"
        )
        == refreshed_rows
    )
    assert _get_latest_commit_numbers(workspace) == commits


def test_features_with_nulls_are_not_saved(spark, workspace, monkeypatch):
    original_build_matrix = study_module.build_matrix
    monkeypatch.setattr(
        study_module,
        "build_matrix",
        lambda *args: original_build_matrix(*args).replace(720, None),
    )
    with pytest.raises(ValueError, match="incomplete"):
        Study(make_trip_df(spark, [make_trip()]), workspace).features(2015)
    assert workspace.table_names() == ["clean_trips_2015"]


def test_cli_loads_cleans_and_analyzes(spark, tmp_path, workspace, data_dir, capsys):
    write_lines(
        tmp_path / "exports" / "a.csv",
        HEADER,
        make_export_line(),
        make_export_line(trip_total="0"),
    )
    codes_path = write_codes(tmp_path / "codes.json", {5: "cab-a"})
    cli.main(
        [
            "load",
            workspace.path,
            "--exports",
            str(tmp_path / "exports"),
            "--dictionary",
            codes_path,
            "--strict",
        ]
    )
    assert "loaded" in capsys.readouterr().out
    cli.main(["clean", workspace.path, "2015", "tidy"])
    assert collect_sorted_rows(workspace.table("tidy").read(), TAXI, TOTAL) == [
        (5, 16.75)
    ]
    with pytest.raises(SystemExit, match="trip store"):
        cli.main(["clean", workspace.path, "2015", "trips"])
    cli.main(["analyze", "federal_holidays", data_dir])
    assert "thanksgiving" in capsys.readouterr().out
