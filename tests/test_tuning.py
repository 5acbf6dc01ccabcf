"""Tests for the linear model, cross-validation, grid search and evaluation metrics."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from faremill.models.evaluation import (
    mae,
    rank_correlation,
    compute_metrics,
    with_residual,
)
from faremill.models.mllib import LeastSquares, MLlibRegressor
from faremill.models.store import load_model, save_model
from faremill.models.trees import GradientBoosting, RandomForest
from faremill.models.trees.passes import BlockedTrainingData
from faremill.models.tuning import GridSearch, cross_validate
from faremill.operators.splits import assign_folds
from faremill.session import literal_table
from tests.builders import collect_sorted_rows, make_taxi_df, values


def predict_least_squares(features, labels, train_rows):
    """Fit ordinary least squares on the training rows and return predictions for all rows."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    return (
        design_matrix
        @ np.linalg.lstsq(design_matrix[train_rows], labels[train_rows])[0]
    )


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(9)
    features = rng.lognormal(size=(200, 4))
    return features, features @ [30, -5, 0, 2] + rng.normal(0, 4, 200)


def test_least_squares_handles_collinearity_constant_features_and_outliers(
    spark, workspace, sample
):
    features = np.column_stack(
        [sample[0], 1 - sample[0][:, 0], np.full(200, 720), np.zeros(200)]
    )
    labels = sample[1].copy()
    features[17, 1:4] *= 3000
    labels[17] = 1e6
    df, feature_cols = make_taxi_df(spark, features, labels)
    save_model(LeastSquares().fit(df, feature_cols, "y"), workspace.table("model"))
    predictions = values(
        load_model(workspace.table("model")).transform(df), "prediction"
    )
    assert predictions == pytest.approx(
        predict_least_squares(features, labels, slice(None)), abs=0.1
    )


def test_any_mllib_estimator_can_be_fitted_and_saved(spark, workspace, sample):
    df, feature_cols = make_taxi_df(spark, *sample)
    regressor = MLlibRegressor("GeneralizedLinearRegression", {"family": "gaussian"})
    save_model(regressor.fit(df, feature_cols, "y"), workspace.table("model"))
    loaded = load_model(workspace.table("model"))
    assert loaded.settings == regressor
    assert values(loaded.transform(df), "prediction") == pytest.approx(
        predict_least_squares(*sample, slice(None))
    )


def test_cross_validation_reports_train_and_validation_scores_per_fold(spark, sample):
    df, feature_cols = make_taxi_df(spark, *sample)
    folds = np.array(values(assign_folds(df, 3), "fold"))
    squared_errors = [
        (predict_least_squares(*sample, folds != fold) - sample[1]) ** 2
        for fold in range(3)
    ]
    split_filters = {"train": np.not_equal, "validation": np.equal}
    for split, sizes, fold_mse, *rmse_stats in collect_sorted_rows(
        cross_validate(LeastSquares(), df, feature_cols, "y")
    ):
        expected = np.array(
            [
                squared_errors[fold][split_filters[split](folds, fold)].mean()
                for fold in range(3)
            ]
        )
        rmse = np.sqrt(expected.mean())
        assert sizes == ([133, 133, 134] if split == "train" else [67, 67, 66])
        assert fold_mse == pytest.approx(expected)
        assert rmse_stats == pytest.approx(
            [rmse, rmse - np.sqrt(expected.min()), np.sqrt(expected.max()) - rmse]
        )


def test_grid_search_matches_separate_fits_and_ranks_ties_equally(spark, sample):
    df, feature_cols = make_taxi_df(spark, *sample)
    train_df = df.where("taxi_id < 160")
    test_df = df.where("taxi_id >= 160")
    # With at least three rows per leaf, min_split values of 2 and 3 are equivalent.
    search = GridSearch(
        RandomForest(n_trees=4),
        {"max_depth": (1, 6), "min_split": (2, 3)},
        folds=2,
        metric=mae,
    )
    result = search.run(train_df, test_df, feature_cols, "y")
    scores_pdf = result.candidates.orderBy("max_depth", "min_split").toPandas()
    assert list(scores_pdf.score_rank) == [3, 3, 1, 1]
    assert (
        list(scores_pdf.test_mae.notna())
        == list(scores_pdf.test_rank_corr.notna())
        == [False, False, True, False]
    )
    assert np.allclose(
        scores_pdf.mean_score, np.mean(list(scores_pdf.fold_scores), axis=1)
    )
    assert np.allclose(
        scores_pdf.std_score, np.std(list(scores_pdf.fold_scores), axis=1)
    )
    assert replace(search, reported_ranks=1).leaders(result.candidates).count() == 2

    folds_df = assign_folds(train_df, 2)
    first_model = search.candidates()[0].fit(
        folds_df.where("fold = 0"), feature_cols, "y"
    )
    val_pdf = first_model.transform(folds_df.where("fold = 1")).toPandas()
    assert scores_pdf.fold_scores[0][1] == pytest.approx(
        -(val_pdf.prediction - val_pdf.y).abs().mean()
    )
    test_pdf = result.best.transform(test_df).toPandas()
    assert scores_pdf.test_mae[2] == pytest.approx(
        (test_pdf.prediction - test_pdf.y).abs().mean()
    )
    assert scores_pdf.test_rank_corr[2] == pytest.approx(
        test_pdf.prediction.rank().corr(test_pdf.y.rank())
    )


def test_all_folds_and_candidates_share_one_pass_per_tree_level(
    spark, sample, monkeypatch
):
    df, feature_cols = make_taxi_df(spark, *sample)
    grid = {
        "learning_rate": (0.1, 0.3),
        "max_depth": (2, 3),
        "min_leaf": (3, 9),
        "feature_fraction": (1.0, 0.5),
    }
    search = GridSearch(GradientBoosting(n_trees=4), grid)
    original_answer = BlockedTrainingData.answer
    passes = []
    monkeypatch.setattr(
        BlockedTrainingData,
        "answer",
        lambda *args: passes.append(1) or original_answer(*args),
    )
    scores = search.cross_validate(df, feature_cols, "y").orderBy("candidate").collect()
    assert (len(scores), len(passes)) == (16, 1 + 4 * 3)

    folds_df = assign_folds(df, 3)
    val_df = (
        search.candidates()[-1]
        .fit(folds_df.where("fold > 0"), feature_cols, "y")
        .transform(folds_df.where("fold = 0"))
    )
    assert scores[-1].fold_scores[0] == pytest.approx(
        -val_df.agg(F.avg((val_df.prediction - val_df.y) ** 2)).first()[0]
    )


def test_compute_metrics_skips_zero_actuals_in_ratio_metrics(spark):
    records = [
        ("a", 100, 120),
        ("a", 200, 180),
        ("a", 300, 320),
        ("b", 0, 5),
        ("b", 10, 5),
        ("c", 0, 1),
    ]
    predictions_df = literal_table(
        spark, records, "g string, actual double, prediction double"
    )
    assert values(
        with_residual(predictions_df.where("g = 'a'")), "residual", "actual"
    ) == [20, -20, 20]
    assert collect_sorted_rows(compute_metrics(predictions_df, ["g"])) == [
        ("a", 3, 0, 200, 400, 20, pytest.approx(0.122222, abs=1e-6), 0.1),
        ("b", 2, 1, 5, 25, 5, 0.5, 1),
        ("c", 1, 1, 0, 1, 1, None, None),
    ]
    custom_metrics_df = compute_metrics(
        predictions_df, ["g"], worst=lambda predicted, actual: F.max(predicted - actual)
    )
    assert values(custom_metrics_df, "worst", "g") == [20, 5, 1]


def test_rank_correlation_is_zero_for_empty_single_row_or_constant_input(spark):
    for pairs in ([], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 3.0)]):
        assert (
            rank_correlation(
                literal_table(spark, pairs, "prediction double, actual double")
            )
            == 0
        )
