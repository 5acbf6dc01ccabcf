"""Tests that tree models match exhaustive search and MLlib, regardless of partitioning and task size."""

from contextlib import suppress
from dataclasses import replace

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from faremill.models.base import feature_array
from faremill.models.store import load_model, save_model
from faremill.models.trees import (
    AdaBoost,
    DecisionTree,
    GradientBoosting,
    RandomForest,
    ensembles,
    forest,
    passes,
)
from faremill.models.trees.binning import BINS, Binning
from faremill.models.trees.ensembles import Ensembles
from faremill.models.trees.nodes import create_roots
from faremill.models.trees.taxis import Block
from tests.builders import collect_sorted_rows, make_taxi_df, values

# Binning is lossless for low-cardinality features, so exhaustive search must find the same trees.
_RANDOM = np.random.default_rng(7)
X = _RANDOM.integers(0, 12, (300, 5))
Y = 50 + 6.0 * X[:, 0] + 20 * (X[:, 1] > 5) * (X[:, 2] < 4) + _RANDOM.normal(0, 3, 300)
X[:, 4] = 3

ALL_REGRESSORS = [
    DecisionTree(4, 3),
    RandomForest(n_trees=8, max_features=2, bootstrap=True),
    AdaBoost(4, 0.5, "linear"),
    GradientBoosting(4, 0.3, 2, 5, 0.5),
]


@pytest.fixture
def predict(spark):
    def fit_predict(regressor, features=X, labels=Y):
        df, feature_cols = make_taxi_df(spark, features, labels)
        return np.array(
            values(regressor.fit(df, feature_cols, "y").transform(df), "prediction")
        )

    return fit_predict


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Return a function that lowers the task, collect and broadcast size limits so the test data hits them all."""

    def lower_limits():
        monkeypatch.setattr(forest, "SHARD_TAXIS", 70)
        monkeypatch.setattr(ensembles, "TAXIS_PER_SCORING_TASK", 70)
        monkeypatch.setattr(ensembles, "MAX_NODES_AT_ONCE", 1500)
        monkeypatch.setattr(passes, "TAXIS_PER_BLOCK", 70)
        monkeypatch.setattr(passes, "MAX_COLLECTED_CELLS", 0)
        monkeypatch.setattr(passes, "UPDATES_PER_CHECKPOINT", 2)

    return lower_limits


def predict_exhaustive_tree(
    features, labels, weights, max_depth, min_leaf=1, min_split=2
):
    """Fit a reference tree by trying every threshold of every feature and return its in-sample predictions."""

    def squared_error(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    predictions = np.full(len(labels), np.average(labels, weights=weights))
    left_masks = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    left_masks = [
        left for left in left_masks if min_leaf <= left.sum() <= len(labels) - min_leaf
    ]
    if max_depth and left_masks and len(labels) >= min_split:
        best_split = min(
            left_masks, key=lambda left: squared_error(left) + squared_error(~left)
        )
        for mask in (best_split, ~best_split):
            child_data = features[mask], labels[mask], weights[mask]
            predictions[mask] = predict_exhaustive_tree(
                *child_data, max_depth - 1, min_leaf, min_split
            )
    return predictions


def test_bin_edges_handle_long_tails_and_frequent_values_for_any_partitioning(spark):
    skewed = np.random.default_rng(1).lognormal(0, 2, 5000)
    features = np.column_stack(
        [skewed, -np.minimum(skewed, 1), np.arange(5000) % 3, np.zeros(5000)]
    )
    df, feature_cols = make_taxi_df(spark, features, skewed)
    examples_df = df.withColumns(
        {"dataset": F.lit(0), "features": feature_array(feature_cols)}
    )
    binning = Binning.learn(examples_df)
    long_tail, half_at_minimum, three_values, constant = binning.edges[0]
    assert len(long_tail) == BINS - 1 and 0 < np.mean(skewed > long_tail[-1]) < 0.005
    assert -1 < half_at_minimum[0] < -0.99
    assert (three_values, constant) == ([0.5, 1.5], [])
    assert Binning.learn(examples_df.repartition(7)) == binning


def test_decision_tree_matches_exhaustive_search_and_mllib(spark, predict):
    predictions = predict(DecisionTree(max_depth=5, min_leaf=4))
    assert predictions == pytest.approx(
        predict_exhaustive_tree(X, Y, np.ones(300), 5, min_leaf=4)
    )
    df, feature_cols = make_taxi_df(spark, X, Y)
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(df)
    mllib_model = DecisionTreeRegressor(
        labelCol="y", maxDepth=5, minInstancesPerNode=4
    ).fit(assembled_df)
    assert predictions == pytest.approx(
        values(mllib_model.transform(assembled_df), "prediction")
    )


def test_forest_without_randomness_matches_single_tree_and_respects_min_split(predict):
    predictions = predict(
        RandomForest(n_trees=3, max_features=99, min_split=25, min_leaf=2)
    )
    assert predictions == pytest.approx(
        predict_exhaustive_tree(X, Y, np.ones(300), 30, min_leaf=2, min_split=25)
    )


def test_gradient_boosting_adds_scaled_residual_trees_to_the_mean(predict):
    expected = np.full(300, Y.mean())
    for _ in range(6):
        expected += 0.3 * predict_exhaustive_tree(
            X, Y - expected, np.ones(300), 2, min_leaf=5
        )
    assert predict(GradientBoosting(6, 0.3, 2, 5, 1.0)) == pytest.approx(expected)


def predict_reference_adaboost(labels, n_trees, learning_rate, loss_fn):
    """Fit AdaBoost.R2 with exhaustive-search trees and return its predictions and the number of trees retained."""
    sample_weights = np.ones(300)
    tree_predictions = []
    tree_weights = []
    for _ in range(n_trees):
        predictions = predict_exhaustive_tree(X, labels, sample_weights, 3)
        losses = loss_fn(
            np.abs(predictions - labels) / np.abs(predictions - labels).max()
        )
        mean_loss = np.average(losses, weights=sample_weights)
        if mean_loss >= 0.5:
            break
        beta = mean_loss / (1 - mean_loss)
        sample_weights = sample_weights * beta ** ((1 - losses) * learning_rate)
        tree_predictions.append(predictions)
        tree_weights.append(learning_rate * np.log(1 / beta))
    return np.quantile(
        tree_predictions, 0.5, axis=0, weights=tree_weights, method="inverted_cdf"
    ), len(tree_weights)


@pytest.mark.parametrize(
    ("loss", "shape"),
    [
        ("linear", np.abs),
        ("square", lambda r: r * r),
        ("exponential", lambda r: 1 - np.exp(-r)),
    ],
)
def test_adaboost_predicts_weighted_median_of_reweighted_trees(predict, loss, shape):
    assert predict(AdaBoost(12, 0.5, loss)) == pytest.approx(
        predict_reference_adaboost(Y, 12, 0.5, shape)[0]
    )


def test_adaboost_matches_reference_when_weights_span_thirty_orders_of_magnitude(
    predict,
):
    """Compare only ten trees: after that, split gains tie to twelve digits, so the best split is ambiguous."""
    assert predict(AdaBoost(10, 6.0, "linear")) == pytest.approx(
        predict_reference_adaboost(Y, 10, 6.0, np.abs)[0]
    )


def test_adaboost_stops_early_when_mean_loss_reaches_one_half(predict):
    rng = np.random.default_rng(0)
    noise = rng.integers(0, 2, 300) + rng.normal(0, 0.2, 300)
    expected, n_retained_trees = predict_reference_adaboost(noise, 40, 1.0, np.abs)
    assert 1 < n_retained_trees < 40
    assert predict(AdaBoost(40, 1.0, "linear"), labels=noise) == pytest.approx(expected)


def test_adaboost_keeps_first_tree_with_zero_or_high_loss(predict):
    labels = np.array([1.1, 1.1, 1.1, 9.0, 9.0, 9.0])
    assert predict(AdaBoost(), labels[:, None], labels) == pytest.approx(labels)
    assert predict(AdaBoost(loss="linear"), np.zeros((6, 1)), labels) == pytest.approx(
        [labels.mean()] * 6
    )


@pytest.mark.parametrize(
    "regressor", ALL_REGRESSORS, ids=lambda regressor: type(regressor).__name__
)
def test_saved_model_is_independent_of_task_size(
    spark, workspace, predict, tiny_tasks, regressor
):
    expected = predict(regressor)
    tiny_tasks()
    df, feature_cols = make_taxi_df(spark, X, Y)
    save_model(
        regressor.fit(df.repartition(3), feature_cols, "y"), workspace.table("model")
    )
    loaded = load_model(workspace.table("model"))
    assert (loaded.settings, loaded.features) == (regressor, feature_cols)
    assert values(
        loaded.transform(df.select(*df.columns[::-1])), "prediction"
    ) == pytest.approx(expected)
    importances = dict(
        collect_sorted_rows(loaded.importances(), "feature", "importance")
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert (max(importances, key=importances.get), importances["x4"]) == ("x0", 0)


def test_large_group_with_identical_features_becomes_leaf_in_top_levels(
    predict, tiny_tasks
):
    tiny_tasks()
    features = np.where(np.arange(300)[:, None] < 200, 0, X)
    assert predict(DecisionTree(3, 1), features) == pytest.approx(
        predict_exhaustive_tree(features, Y, np.ones(300), 3)
    )


@pytest.mark.parametrize(
    "candidates",
    [
        [
            replace(ALL_REGRESSORS[1], max_depth=depth, min_split=size)
            for depth, size in ((2, 2), (30, 40), (30, 2))
        ],
        [
            replace(ALL_REGRESSORS[3], n_trees=n, learning_rate=rate)
            for n, rate in ((2, 0.3), (3, 0.1), (5, 0.3))
        ],
    ],
    ids=["prunings of a forest", "prefixes of chains"],
)
def test_candidates_that_share_trees_match_separate_fits(spark, predict, candidates):
    df, feature_cols = make_taxi_df(spark, X, Y)
    examples_df = df.withColumns(
        {
            "dataset": F.lit(0),
            "features": feature_array(feature_cols),
            "label": F.col("y"),
        }
    )
    joint_fit = Ensembles.grow(examples_df, candidates)
    assert len(joint_fit.fits) == 1
    predictions = np.reshape(
        collect_sorted_rows(
            joint_fit.predict(examples_df), "candidate", "taxi_id", "prediction"
        ),
        (3, -1, 3),
    )
    for candidate, candidate_predictions in zip(candidates[:2], predictions[..., 2]):
        assert candidate_predictions == pytest.approx(predict(candidate))


@pytest.mark.parametrize(
    "regressor",
    [DecisionTree(), RandomForest(n_trees=30), AdaBoost(), GradientBoosting()],
    ids=lambda regressor: type(regressor).__name__,
)
def test_model_recovers_synthetic_signal_on_holdout_set(spark, regressor):
    rng = np.random.default_rng(8)
    features = rng.lognormal(0, 0.6, (1500, 20))
    labels = 100 * features[:, 3] + 60 * (features[:, 11] > 1) + rng.normal(0, 10, 1500)
    df, feature_cols = make_taxi_df(spark, features, labels)
    model = regressor.fit(df.where("taxi_id < 1200"), feature_cols, "y")
    predictions = values(model.transform(df.where("taxi_id >= 1200")), "prediction")
    assert np.mean((predictions - labels[1200:]) ** 2) < 0.25 * labels[1200:].var()


def test_feature_importances_include_normalized_per_tree_values(spark):
    df, feature_cols = make_taxi_df(spark, X, Y)
    model = RandomForest(n_trees=20, max_features=1).fit(df, feature_cols, "y")
    ranked_pdf = model.importances().orderBy("feature_rank").toPandas()
    tree_importances = np.stack(ranked_pdf.tree_importances)
    # Trees that sampled the constant feature at the root have no splits.
    assert set(tree_importances.sum(axis=0).round(9)) == {0.0, 1.0}
    assert np.allclose(
        ranked_pdf.importance,
        tree_importances.mean(axis=1) / tree_importances.mean(axis=1).sum(),
    )
    assert np.allclose(ranked_pdf.importance_std, tree_importances.std(axis=1))
    assert (
        tree_importances.shape == (5, 20)
        and ranked_pdf.importance.is_monotonic_decreasing
    )


def test_model_fitted_on_single_row_predicts_its_label(predict):
    for regressor in ALL_REGRESSORS:
        assert predict(regressor, X[:1], Y[:1]) == pytest.approx(Y[:1])


def test_invalid_hyperparameters_raise_value_error():
    with pytest.raises(ValueError, match="loss"):
        AdaBoost(loss="huber")
    with pytest.raises(ValueError, match="max_depth"):
        RandomForest(max_depth=31).limits(features=5)
    with pytest.raises(ValueError, match="bins"):
        AdaBoost(bins=257).limits(features=5)


def test_narrow_range_feature_is_split_at_full_bin_resolution(predict):
    latitudes = np.linspace(41.83, 41.93, 200)[:, None]
    labels = np.arange(200.0)
    assert len(np.unique(predict(DecisionTree(9, 1), latitudes, labels))) > 25
    assert predict(DecisionTree(9, 1, bins=256), latitudes, labels) == pytest.approx(
        labels
    )


def test_feature_sampling_varies_by_node_and_seed():
    roots = create_roots(np.arange(6000))
    seed0_subsets, seed1_subsets = (
        RandomForest(seed=seed).limits(168).draw_features(roots) for seed in (0, 1)
    )
    assert (
        len(
            {
                frozenset(subset)
                for subset in [*seed0_subsets, *seed1_subsets]
                if len(set(subset)) == 10
            }
        )
        == 12_000
    )
    assert np.bincount(seed0_subsets.ravel()) == pytest.approx(
        [60_000 / 168] * 168, rel=0.2
    )


def test_overlapped_boosting_preserves_mean_and_approximates_sequential_boosting(
    spark, predict
):
    sequential_predictions = np.full(300, Y.mean())
    for _ in range(30):
        sequential_predictions += 0.1 * predict_exhaustive_tree(
            X, Y - sequential_predictions, np.ones(300), 4, min_leaf=20
        )
    df, feature_cols = make_taxi_df(spark, X, Y)
    model = GradientBoosting(30, 0.1, 4, 20, 1.0, overlap=True).fit(
        df, feature_cols, "y"
    )
    predictions = np.array(values(model.transform(df), "prediction"))
    assert predictions.mean() == pytest.approx(Y.mean())
    assert (
        np.mean((predictions - Y) ** 2)
        < np.mean((sequential_predictions - Y) ** 2) + 0.01 * Y.var()
    )
    # Later trees fit mostly noise, so they must contribute less to feature importance than the first.
    assert (
        dict(collect_sorted_rows(model.importances(), "feature", "importance"))["x0"]
        > 0.8
    )


def test_deep_forest_trees_do_not_share_top_levels_by_default(spark):
    df, feature_cols = make_taxi_df(spark, X, Y)
    model = RandomForest(n_trees=40, max_features=2, bootstrap=True).fit(
        df, feature_cols, "y"
    )
    top_nodes_df = model.ensembles.nodes.where(F.col("shard") == ensembles.CROWN)
    roots = (
        top_nodes_df.select(F.inline(F.arrays_zip("tree", "path", "gain")))
        .where("path = 1")
        .collect()
    )
    assert (
        sorted(root.tree for root in roots) == list(range(40))
        and len({root.gain for root in roots}) == 40
    )
    assert RandomForest().distinct_crowns() == RandomForest().n_trees


def test_trees_with_shared_top_levels_differ_and_preserve_mean(spark):
    df, feature_cols = make_taxi_df(spark, X, Y)
    model = RandomForest(n_trees=11, max_features=2, crowns=3).fit(
        df, feature_cols, "y"
    )
    assert np.mean(values(model.transform(df), "prediction")) == pytest.approx(Y.mean())
    importances = np.stack(values(model.importances(), "tree_importances", "feature"))
    assert (
        importances.sum(axis=0) == pytest.approx(np.ones(11))
        and len(np.unique(importances.round(9), axis=1).T) == 11
    )


@pytest.mark.parametrize(
    "regressor",
    [*ALL_REGRESSORS, RandomForest(40, crowns=4)],
    ids=lambda r: type(r).__name__,
)
def test_no_task_receives_the_full_training_set(spark, regressor):
    """Instrument the fit so that each task records the taxi IDs it receives in an accumulator."""
    ids_per_block = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def record_block(block):
        ids_per_block.add([block.ids.tolist()])
        return block

    class InstrumentedRegressor(type(regressor)):
        @classmethod
        def plan(cls, candidates, sizes, features):
            (fit,) = type(regressor).plan([regressor], sizes, features)

            class InstrumentedFit(type(fit)):
                def steps(self, update_log, finished):
                    update_log.updates.append(lambda block: record_block(block).state)
                    return super().steps(update_log, finished)

                def finish(self, shard, block):
                    return super().finish(shard, record_block(block))

            fit.__class__ = InstrumentedFit
            return [fit]

    df, feature_cols = make_taxi_df(spark, X, Y)
    InstrumentedRegressor().fit(df, feature_cols, "y")
    assert {taxi_id for ids in ids_per_block.value for taxi_id in ids} == set(
        range(300)
    )
    assert max(len(ids) for ids in ids_per_block.value) < 0.6 * 300


def test_rows_are_shuffled_at_most_once_per_shared_top_tree():
    block = Block(np.arange(300), X.astype(np.uint8), Y)
    (fit,) = RandomForest.plan(
        [RandomForest(n_trees=300, crowns=5)], {0: 300}, features=5
    )
    steps = fit.steps(passes.FitUpdateLog(0), [])
    results = None
    with suppress(StopIteration):
        while True:
            (partial_agg,) = steps.send(results)[0].ask(block)
            results = [partial_agg.conclude(partial_agg.added_to(None))]
    assert 0 < sum(len(rows) for _, rows in fit.route(block, growing=True)) <= 5 * 300
