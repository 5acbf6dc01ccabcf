"""Test the shuffle, memory and driver collection costs of tree models. Optimizations must not change predictions."""

import tracemalloc
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from faremill.models.base import feature_array
from faremill.models.store import load_model, save_model
from faremill.models.trees import (
    RandomForest,
    binning,
    ensembles,
    forest,
    model,
    nodes,
    passes,
)
from faremill.models.trees.taxis import Block
from faremill.operators.matrix import rolling_windows
from tests.builders import collect_sorted_rows, make_taxi_df, values


def make_synthetic_taxis(num_taxis, num_features=12):
    """Return a block of synthetic taxis whose features and label are a shared latent value plus noise."""
    rng = np.random.default_rng(3)
    latent = rng.uniform(0, 31, num_taxis)
    bins = (
        (latent[:, None] + rng.normal(0, 3, (num_taxis, num_features)))
        .clip(0, 31)
        .astype(np.uint8)
    )
    return Block(np.arange(num_taxis), bins, latent + rng.normal(0, 2, num_taxis))


def fit_single_block(regressor, block):
    """Run all of a regressor's training passes over a single block and return the fit."""
    (fit,) = type(regressor).plan([regressor], {0: len(block)}, block.bins.shape[1])
    steps, results = fit.steps(passes.FitUpdateLog(0), []), None
    with suppress(StopIteration):
        while True:
            partials_by_request = [
                request.ask(block) for request in steps.send(results)
            ]
            results = [
                np.concatenate(
                    [partial.conclude(partial.added_to(None)) for partial in partials]
                )
                for partials in partials_by_request
            ]
    return fit


def test_shuffled_rows_are_shared_across_trees():
    block = make_synthetic_taxis(20_000)
    fit = fit_single_block(RandomForest(max_features=3), block)
    training_counts, scoring_counts = (
        [len(taxis) for _, taxis in fit.route(block, is_training)]
        for is_training in (True, False)
    )
    assert max(sum(training_counts), sum(scoring_counts)) < 30 * len(block)
    assert max(training_counts) <= len(block) // 2


def test_bundle_batch_and_task_sizes_do_not_change_predictions(spark, monkeypatch):
    block = make_synthetic_taxis(300)
    regressor = RandomForest(n_trees=12, max_features=3, bootstrap=True)
    df, feature_cols = make_taxi_df(spark, block.bins, block.labels)
    monkeypatch.setattr(forest, "MAX_SHARDS_PER_BUNDLE", 1)
    expected = values(regressor.fit(df, feature_cols, "y").transform(df), "prediction")
    for name, value in {
        "MAX_SHARDS_PER_BUNDLE": 8,
        "MIN_BUNDLES": 1,
        "SMALL_BRANCH": 40,
    }.items():
        monkeypatch.setattr(forest, name, value)
    monkeypatch.setattr(ensembles, "TAXIS_PER_TURN", 400)
    monkeypatch.setattr(ensembles, "TAXIS_PER_SCORING_TASK", 8)
    assert values(
        regressor.fit(df, feature_cols, "y").transform(df), "prediction"
    ) == pytest.approx(expected)


def test_load_model_rejects_deep_trees_with_legacy_layout(
    spark, workspace, monkeypatch
):
    block = make_synthetic_taxis(60)
    df, feature_cols = make_taxi_df(spark, block.bins, block.labels)
    with monkeypatch.context() as patch:
        patch.setattr(model, "_LAYOUT", None)
        save_model(
            RandomForest(n_trees=2).fit(df, feature_cols, "y"), workspace.table("model")
        )
    with pytest.raises(ValueError, match="earlier layout"):
        load_model(workspace.table("model"))


def test_holdout_set_is_scored_without_storing_nodes(spark, monkeypatch):
    block = make_synthetic_taxis(200)
    df, feature_cols = make_taxi_df(spark, block.bins, block.labels)
    examples_df = df.withColumns(
        {
            "dataset": F.lit(0),
            "features": feature_array(feature_cols),
            "label": F.col("y"),
        }
    )
    train_df = examples_df.where("taxi_id < 150")
    holdout_df = examples_df.where("taxi_id >= 150")
    hyperparams = (2, 2, False), (30, 2, True), (30, 90, True), (30, 2, False)
    candidates = [
        RandomForest(20, depth, 3, min_samples, bootstrap=bootstrap)
        for depth, min_samples, bootstrap in hyperparams
    ]
    columns = "candidate", "taxi_id", "prediction"
    expected = np.array(
        collect_sorted_rows(
            ensembles.Ensembles.grow(train_df, candidates).predict(holdout_df), *columns
        )
    )
    monkeypatch.setattr(ensembles, "TAXIS_PER_TURN", 5_000)
    monkeypatch.setattr(
        ensembles, "_node_rows", lambda *_: pytest.fail("nodes were stored")
    )
    assert np.array(
        collect_sorted_rows(
            ensembles.predict_held_out(train_df, holdout_df, candidates), *columns
        )
    ) == pytest.approx(expected)


def test_fit_and_transform_clean_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    block = make_synthetic_taxis(1_000)
    files_before = list_shuffle_files()
    remaining_bytes = 0
    df, feature_cols = make_taxi_df(spark, block.bins, block.labels)
    predictions_df = (
        RandomForest(n_trees=100, max_features=3)
        .fit(df, feature_cols, "y")
        .transform(df)
    )
    assert len(predictions_df.collect()) == len(block)
    for file in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            remaining_bytes += file.stat().st_size
    assert remaining_bytes < 500_000


def test_fit_does_not_leave_unbinned_features_on_disk(spark, tmp_path_factory):
    def list_part_files():
        return set(tmp_path_factory.getbasetemp().glob("shared*/**/part-*"))

    rng = np.random.default_rng(1)
    features = rng.choice(rng.random(100), (20_000, 40))
    df, feature_cols = make_taxi_df(spark, features, features[:, 0])
    files_before = list_part_files()
    remaining_bytes = 0
    fitted_model = RandomForest(n_trees=1, max_depth=1).fit(df, feature_cols, "y")
    for file in list_part_files() - files_before:
        with suppress(FileNotFoundError):
            remaining_bytes += file.stat().st_size
    assert 0 < remaining_bytes < features.nbytes / 3
    assert fitted_model.transform(df).count() == len(features)


@pytest.mark.parametrize("weighted", [False, True])
def test_histograms_shared_by_similar_trees_match_per_node_histograms(weighted):
    block = make_synthetic_taxis(2_000)
    open_node_ids = np.arange(8)
    limits = nodes.TreeLimits(12, 32, 12, 1)
    row_indices, chain_ids = nodes.assign_rows_to_roots(np.arange(4), len(block))
    node_ids = 2 * chain_ids + (block.bins[row_indices, 0] > 10 + chain_ids)
    weights = 1 / (1 + row_indices + chain_ids) if weighted else None
    samples = nodes.Samples(
        row_indices, node_ids, block.labels[row_indices] - chain_ids, weights
    ).where((chain_ids > 0) | (row_indices > 50))
    expected = nodes.build_histograms(
        open_node_ids, np.tile(np.arange(12), (8, 1)), limits, samples, block.bins
    )
    assert nodes.build_shared_histograms(
        open_node_ids, open_node_ids // 2, limits, samples, block.bins
    ) == pytest.approx(expected)


def test_pass_over_full_block_has_bounded_peak_memory():
    block = make_synthetic_taxis(passes.TAXIS_PER_BLOCK)
    tracemalloc.start()
    try:
        fit_single_block(RandomForest(max_depth=2, max_features=1), block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50e6


@pytest.mark.parametrize(("passes_per_tree", "trees"), [(1, 16), (5, 4)])
def test_multi_pass_trees_are_checkpointed_sooner(passes_per_tree, trees):
    update_log = passes.FitUpdateLog(0)
    while not update_log.needs_checkpoint():
        update_log.updates.append(lambda block: block.state)
        update_log.replays += [len(update_log.updates)] * passes_per_tree
    assert len(update_log.updates) == trees


def test_bin_edges_are_exact_without_ranking_all_values(spark, monkeypatch):
    rng = np.random.default_rng(5)
    ranked_counts = []
    original_with_position = binning.with_position
    signed_values = rng.lognormal(3, 1, 30_000) * rng.choice(
        [-1, 0, 1], 30_000, p=[0.2, 0.1, 0.7]
    )
    clustered_values = 41.8 + rng.integers(0, 5, 30_000) / 1e6
    df, feature_cols = make_taxi_df(
        spark, np.column_stack([signed_values, clustered_values]), signed_values
    )

    def spy_with_position(input_df, *args, **kwargs):
        ranked_counts.append(input_df.count())
        return original_with_position(input_df, *args, **kwargs)

    monkeypatch.setattr(binning, "with_position", spy_with_position)
    fitted_binning = binning.Binning.learn(
        df.withColumns({"dataset": F.lit(0), "features": feature_array(feature_cols)})
    )
    (distinct_signed, counts), distinct_clustered = np.unique(
        signed_values, return_counts=True
    ), np.unique(clustered_values)
    bins = np.floor(
        np.arccos(1 - 2 * (counts.cumsum() - counts / 2) / 30_000)
        / np.pi
        * binning.BINS
    )
    expected_edges = ((distinct_signed[:-1] + distinct_signed[1:]) / 2)[
        np.diff(bins) > 0
    ]
    assert fitted_binning.edges[0] == [
        expected_edges.tolist(),
        ((distinct_clustered[:-1] + distinct_clustered[1:]) / 2).tolist(),
    ]
    assert sum(ranked_counts) < len(distinct_signed) / 5


def test_features_are_binned_before_shuffling_into_blocks(spark, monkeypatch, capsys):
    block = make_synthetic_taxis(50)
    df, feature_cols = make_taxi_df(spark, block.bins, block.labels)
    examples_df = df.withColumns(
        {
            "dataset": F.lit(0),
            "features": feature_array(feature_cols),
            "label": F.col("y"),
        }
    )
    monkeypatch.setattr(passes, "materialize", lambda blocks_df: blocks_df)
    blocks_df = passes.BlockedTrainingData(
        examples_df, binning.Binning({0: [np.arange(0.5, 31)] * 12}), {0: 50}
    ).blocks
    blocks_df.explain()
    assert "features" not in capsys.readouterr().out.partition("Exchange")[0]
    output_blocks = [
        output_block
        for _, output_block, _ in passes.deserialize_batches([blocks_df.toArrow()])
    ]
    assert len(output_blocks) == 2 and np.array_equal(
        Block.joined(output_blocks).bins, block.bins
    )


def test_rolling_windows_keep_split_column_without_join(spark):
    series_df = spark.createDataFrame(
        [(1, "test", [1.0, 2.0, 3.0, 4.0])], ["taxi_id", "split", "total_sum"]
    )
    windows_df = rolling_windows(series_df, ["total_sum"], length=2, keep=["split"])
    assert sorted(map(tuple, windows_df.collect())) == [
        (1, 1, 3.0, [1.0, 2.0], "test"),
        (1, 2, 4.0, [2.0, 3.0], "test"),
    ]


def test_block_histograms_are_merged_before_collect(spark, monkeypatch):
    monkeypatch.setattr(passes, "TAXIS_PER_BLOCK", 50)
    block = make_synthetic_taxis(400)
    collected_rows = []
    df, feature_cols = make_taxi_df(spark, block.bins, block.labels)
    examples_df = df.withColumns(
        {
            "dataset": F.lit(0),
            "features": feature_array(feature_cols),
            "label": F.col("y"),
        }
    )
    training_data = passes.BlockedTrainingData(
        examples_df, binning.Binning({0: [np.arange(0.5, 31)] * 12}), {0: 400}
    )
    (fit,), update_log, original_collect = (
        RandomForest.plan([RandomForest(30)], {0: 400}, 12),
        passes.FitUpdateLog(0),
        type(df).collect,
    )
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected_rows.extend(original_collect(self)) or collected_rows,
    )
    results = training_data.answer(
        {0: next(fit.steps(update_log, []))}, {0: update_log}
    )
    assert np.concatenate(results[0])["taxis"][:, 2].tolist() == [400] * 30
    assert sum(len(row.content) for row in collected_rows) < 10_000


def test_task_count_scales_with_total_bundle_rows(spark):
    bundle_sizes = {(0, bundle_id): forest.BUNDLE_TAXIS for bundle_id in range(60)}
    routed_df = spark.createDataFrame(list(bundle_sizes), "fit int, bundle int")
    grouped = ensembles._group_by_bundle(
        routed_df, bundle_sizes, dict.fromkeys(bundle_sizes, 1)
    )
    assert len({row.task for row in grouped.count().collect()}) == len(bundle_sizes)


def test_histogram_reducer_count_scales_with_block_count(spark, monkeypatch):
    block = make_synthetic_taxis(400)
    reducer_counts = []
    num_cores = spark.sparkContext.defaultParallelism
    df, feature_cols = make_taxi_df(spark, block.bins, block.labels)
    examples_df = df.withColumns(
        {
            "dataset": F.lit(0),
            "features": feature_array(feature_cols),
            "label": F.col("y"),
        }
    )
    monkeypatch.setattr(passes, "TAXIS_PER_BLOCK", 100)
    training_data = passes.BlockedTrainingData(
        examples_df, binning.Binning({0: [np.arange(0.5, 31)] * 12}), {0: 400}
    )
    (fit,), update_log = RandomForest.plan(
        [RandomForest(32 * num_cores)], {0: 400}, 12
    ), passes.FitUpdateLog(0)
    requests = next(fit.steps(update_log, []))
    original_repartition = type(df).repartitionById
    monkeypatch.setattr(passes, "CELLS_PER_REDUCER", 4 * requests[0].cells())
    monkeypatch.setattr(
        type(df),
        "repartitionById",
        lambda *args: reducer_counts.append(args[1]) or original_repartition(*args),
    )
    results = training_data.answer({0: requests}, {0: update_log})
    assert reducer_counts == [len(requests)] == [2 * num_cores]
    assert np.concatenate(results[0])["taxis"][:, 2].tolist() == [400] * 32 * num_cores
