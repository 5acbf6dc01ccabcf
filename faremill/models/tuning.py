"""Cross-validation and grid search."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faremill.functions.series import array_mean
from faremill.models.base import Regressor, feature_array
from faremill.models.evaluation import PREDICTION, Metric, mae, mse, rank_correlation
from faremill.models.trees import (
    AdaBoost,
    DecisionTree,
    GradientBoosting,
    RandomForest,
    TreeModel,
    TreeRegressor,
)
from faremill.models.trees.binning import DATASET
from faremill.models.trees.ensembles import CANDIDATE, predict_held_out
from faremill.operators.splits import FOLD, assign_folds
from faremill.schema import TAXI
from faremill.session import run_concurrently, literal_table, materialize

_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}


@dataclass(frozen=True)
class SearchResult:
    """One row per candidate and the refitted best model; no rows and no model if there were too few taxis."""

    candidates: DataFrame
    best: TreeModel | None


@dataclass(frozen=True)
class GridSearch:
    """Exhaustive search over the hyperparameter combinations in ``grid`` for the ``base`` regressor."""

    base: TreeRegressor
    grid: Mapping[str, Sequence]
    folds: int = 3
    metric: Metric = mse
    reported_ranks: int = 3

    def candidates(self) -> list[TreeRegressor]:
        """Return one regressor per hyperparameter combination."""
        return [
            replace(self.base, **dict(zip(self.grid, values)))
            for values in product(*self.grid.values())
        ]

    def leaders(self, scores: DataFrame) -> DataFrame:
        """Return the scored candidates ranked up to ``reported_ranks``, ties included, best first."""
        return scores.where(F.col("score_rank") <= self.reported_ranks).orderBy(
            "score_rank"
        )

    def run(
        self, train: DataFrame, test: DataFrame, features: Sequence[str], label: str
    ) -> SearchResult:
        """Cross-validate all candidates on the training set, refit the best and evaluate it on the test set.

        Scores are negated errors, so higher is better. ``test_<metric>`` and ``test_rank_corr`` are
        populated only for the refitted candidate.
        """
        scores = materialize(self.cross_validate(train, features, label))
        best_row = scores.orderBy("score_rank", CANDIDATE).first()
        best_model, is_best, error, correlation = None, F.lit(False), None, None
        if best_row is not None:
            best_model = self.candidates()[best_row[CANDIDATE]].fit(
                train, features, label
            )
            is_best = F.col(CANDIDATE) == best_row[CANDIDATE]
            test_predictions = materialize(best_model.transform(test))
            error = test_predictions.agg(
                self.metric(F.col(PREDICTION), F.col(label))
            ).first()[0]
            correlation = rank_correlation(test_predictions, PREDICTION, label)
        test_metrics = {
            f"test_{self.metric.__name__}": error,
            "test_rank_corr": correlation,
        }
        columns = {
            name: F.when(is_best, F.lit(value).cast("double"))
            for name, value in test_metrics.items()
        }
        return SearchResult(scores.withColumns(columns).drop(CANDIDATE), best_model)

    def cross_validate(
        self, taxis: DataFrame, features: Sequence[str], label: str
    ) -> DataFrame:
        """Return each candidate's hyperparameters, fold scores and rank. All folds and candidates share each pass."""
        examples = taxis.select(
            TAXI, feature_array(features).alias("features"), F.col(label).alias("label")
        )
        with_folds = assign_folds(materialize(examples), self.folds)
        other_folds = F.explode(
            F.array_remove(F.sequence(F.lit(0), F.lit(self.folds - 1)), F.col(FOLD))
        )

        def predict_for_bins(bins: int) -> DataFrame:
            matching = {
                idx: candidate
                for idx, candidate in enumerate(self.candidates())
                if candidate.bins == bins
            }
            splits = with_folds.withColumn(
                DATASET, other_folds
            ), with_folds.withColumnRenamed(FOLD, DATASET)
            predictions = predict_held_out(*splits, list(matching.values()))
            return predictions.withColumn(
                CANDIDATE, F.lit(list(matching))[F.col(CANDIDATE)]
            )

        prediction_dfs = map(
            predict_for_bins, {candidate.bins for candidate in self.candidates()}
        )
        held_out = reduce(DataFrame.union, prediction_dfs).join(
            with_folds.drop("features"), TAXI
        )
        score = _round_significant_digits(
            -self.metric(F.col(PREDICTION), F.col("label"))
        )
        per_candidate = (
            held_out.groupBy(CANDIDATE, FOLD)
            .agg(score.alias("score"))
            .groupBy(CANDIDATE)
            .agg(
                _collect_in_fold_order("score").alias("fold_scores"),
                F.stddev_pop("score").alias("std_score"),
            )
            .withColumn("mean_score", array_mean("fold_scores"))
            # The unpartitioned window is safe because there is only one row per candidate.
            .withColumn(
                "score_rank", F.rank().over(Window.orderBy(F.desc("mean_score")))
            )
        )
        scores = per_candidate.select(
            CANDIDATE, "fold_scores", "mean_score", "std_score", "score_rank"
        )
        return self._settings_table(taxis.sparkSession).join(scores, CANDIDATE)

    def _settings_table(self, spark: SparkSession) -> DataFrame:
        columns = (
            f"{name} {_SQL_TYPES[type(getattr(self.base, name))]}" for name in self.grid
        )
        rows = (
            (idx, *values) for idx, values in enumerate(product(*self.grid.values()))
        )
        return literal_table(spark, rows, f"{CANDIDATE} int, {', '.join(columns)}")


DECISION_TREE_SEARCH = GridSearch(
    DecisionTree(),
    {"max_depth": range(5, 14), "min_leaf": range(1, 6)},
    folds=5,
    reported_ranks=5,
)
ADABOOST_SEARCH = GridSearch(
    AdaBoost(),
    {
        "n_trees": (20, 25, 30, 35, 40),
        "learning_rate": (0.001, 0.004, 0.007, 0.01),
        "loss": ("linear", "square", "exponential"),
    },
    folds=5,
    reported_ranks=5,
)
RANDOM_FOREST_SEARCH = GridSearch(
    RandomForest(),
    {
        "max_depth": (3, 30),
        "max_features": (1, 3, 10),
        "min_split": (2, 3, 10),
        "min_leaf": (1, 3, 10),
        "bootstrap": (True, False),
    },
    metric=mae,
)
GRADIENT_BOOSTING_SEARCH = GridSearch(
    GradientBoosting(overlap=True),
    {
        "n_trees": (100, 500),
        "learning_rate": (0.1, 0.05, 0.02, 0.01),
        "max_depth": (4, 6),
        "min_leaf": (3, 5, 9, 17),
        "feature_fraction": (1.0, 0.3),
    },
    metric=mae,
)


def cross_validate(
    regressor: Regressor,
    taxis: DataFrame,
    features: Sequence[str],
    label: str,
    folds: int = 3,
) -> DataFrame:
    """Estimate a regressor's error and its range across folds; empty if there are fewer taxis than folds.

    ``side`` is 'train' for scores on the training folds and 'validation' for the held-out fold. ``rmse_below``
    and ``rmse_above`` are the distances from ``rmse`` to the RMSE of the best and worst folds.
    """
    with_folds = assign_folds(taxis, folds)

    def fit_and_predict(fold: int) -> DataFrame:
        held_out = F.col(FOLD) == fold
        predictions = regressor.fit(
            with_folds.where(~held_out), features, label
        ).transform(with_folds)
        return predictions.withColumns(
            {
                "side": F.when(held_out, "validation").otherwise("train"),
                FOLD: F.lit(fold),
            }
        )

    predictions = run_concurrently(
        taxis.sparkSession, (partial(fit_and_predict, fold) for fold in range(folds))
    )
    rmse = F.sqrt(F.avg("mse"))
    return (
        reduce(DataFrame.union, predictions)
        .groupBy("side", FOLD)
        .agg(
            F.count("*").alias("taxis"),
            mse(F.col(PREDICTION), F.col(label)).alias("mse"),
        )
        .groupBy("side")
        .agg(
            _collect_in_fold_order("taxis").alias("fold_taxis"),
            _collect_in_fold_order("mse").alias("fold_mse"),
            rmse.alias("rmse"),
            (rmse - F.sqrt(F.min("mse"))).alias("rmse_below"),
            (F.sqrt(F.max("mse")) - rmse).alias("rmse_above"),
        )
    )


def _collect_in_fold_order(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(FOLD, column)))[column]


def _round_significant_digits(score: Column) -> Column:
    """Round to 11 significant digits so candidates with identical predictions tie regardless of summation order."""
    return F.format_string("%.10e", score).cast("double")
