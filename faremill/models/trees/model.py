"""A single fitted tree model: predictions, feature importances, saving and loading."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faremill.models.base import feature_array
from faremill.models.evaluation import PREDICTION
from faremill.models.trees.binning import BINS, DATASET, Binning
from faremill.models.trees.ensembles import CROWN, Ensembles, Fit
from faremill.models.trees.nodes import NO_SPLIT
from faremill.schema import TAXI
from faremill.sources.tables import Commit, Table

_ONLY_DATASET = 0
# Version of the scheme used to partition crowns into shards.
_LAYOUT = 2


@dataclass(frozen=True, kw_only=True)
class TreeRegressor(ABC):
    """Base class for tree model hyperparameters. Each feature is discretized into at most ``bins`` bins."""

    bins: int = BINS

    @classmethod
    @abstractmethod
    def plan(
        cls, candidates: Sequence[Self], sizes: Mapping[int, int], features: int
    ) -> list[Fit]:
        """Return the fits needed to train all candidates on datasets of the given sizes."""

    def fit(self, taxis: DataFrame, features: Sequence[str], label: str) -> "TreeModel":
        """Train a model that predicts ``label`` from the given feature columns."""
        examples = _build_examples(taxis, features).withColumn("label", F.col(label))
        return TreeModel(self, features, Ensembles.grow(examples, [self]))

    def trees_under(self, crown: Column) -> Column:
        """Return the IDs of the trees that share the given crown."""
        return F.array(crown)

    def tree_weight(self, vote: Column, gain: Column) -> Column:
        """Return a tree's weight in feature importances, given its vote weight and squared error reduction."""
        return vote


@dataclass(frozen=True)
class TreeModel:
    """The trees fitted with one set of hyperparameters on one training set."""

    settings: TreeRegressor
    features: Sequence[str]
    ensembles: Ensembles

    def transform(self, taxis: DataFrame) -> DataFrame:
        """Replace the feature columns with a ``prediction`` column. The input must have one row per taxi."""
        predictions = self.ensembles.predict(_build_examples(taxis, self.features))
        return taxis.drop(*self.features).join(
            predictions.select(TAXI, PREDICTION), TAXI
        )

    def importances(self) -> DataFrame:
        """Return one row per feature, ranked by the squared error reduction from its splits.

        ``tree_importances`` lists the feature's share of each tree's gain, and ``importance_std`` is their standard
        deviation. ``importance`` is their weighted mean, normalized to sum to 1. Trees are weighted equally in a
        forest, by vote weight in AdaBoost, and by error reduction in gradient boosting.
        """
        fields = F.inline(F.arrays_zip("tree", "vote", "feature", "gain", "path"))
        tree_ids = F.when(
            F.col("shard") == CROWN, self.settings.trees_under(F.col("tree"))
        ).otherwise(F.array("tree"))
        nodes = self.ensembles.nodes.select("shard", fields).withColumn(
            "tree", F.explode(tree_ids)
        )
        split_gains = nodes.where(F.col("feature") != NO_SPLIT).select(
            "tree", "vote", "feature", "gain"
        )
        feature_ids = F.explode(F.sequence(F.lit(0), F.lit(len(self.features) - 1)))
        zero_gains = nodes.where(F.col("path") == 1).select(
            "tree", "vote", feature_ids, F.lit(0.0)
        )
        gains = (
            split_gains.union(zero_gains)
            .groupBy("tree", "vote", "feature")
            .agg(F.sum("gain").alias("gain"))
        )
        tree_window = Window.partitionBy("tree")
        weight = self.settings.tree_weight(
            F.col("vote"), F.sum("gain").over(tree_window)
        )
        shares = gains.withColumns(
            {"share": _normalize_over_window("gain", tree_window), "weight": weight}
        )
        per_feature = shares.groupBy(
            F.lit(list(self.features))[F.col("feature")].alias("feature")
        ).agg(
            F.sum(F.col("share") * F.col("weight")).alias("importance"),
            F.stddev_pop("share").alias("importance_std"),
            F.sort_array(F.collect_list(F.struct("tree", "share")))["share"].alias(
                "tree_importances"
            ),
        )
        # Only one row per feature remains, so it is safe to normalize and rank in a single partition.
        return per_feature.withColumn(
            "importance", _normalize_over_window("importance", Window.partitionBy())
        ).select(
            "feature",
            F.row_number()
            .over(Window.orderBy(F.desc("importance"), "feature"))
            .alias("feature_rank"),
            "importance",
            "importance_std",
            "tree_importances",
        )

    def write(self, table: Table, commit: Commit) -> None:
        """Write the nodes to the table, and store the bin edges and training row count in the commit metadata."""
        commit.notes["edges"] = self.ensembles.binning.edges.get(_ONLY_DATASET)
        commit.notes["taxis"] = self.ensembles.sizes.get(_ONLY_DATASET)
        commit.notes["layout"] = _LAYOUT
        table.write(commit, self.ensembles.nodes)

    @classmethod
    def read(
        cls, table: Table, settings: TreeRegressor, features: Sequence[str]
    ) -> "TreeModel":
        """Load the most recently saved model. Its nodes are read lazily from the table."""
        metadata = table.latest().notes
        sizes, edges = (
            {_ONLY_DATASET: metadata[name]} if metadata["taxis"] else {}
            for name in ("taxis", "edges")
        )
        if (
            metadata.get("layout") != _LAYOUT
            and not table.read().where(F.col("shard") > 0).isEmpty()
        ):
            raise ValueError(
                f"the trees at {table.folder.path} have an earlier layout; fit and save them again"
            )
        return cls(
            settings,
            features,
            Ensembles([settings], sizes, Binning(edges), table.read()),
        )


def _build_examples(taxis: DataFrame, features: Sequence[str]) -> DataFrame:
    return taxis.withColumns(
        {DATASET: F.lit(_ONLY_DATASET), "features": feature_array(features)}
    )


def _normalize_over_window(column: str, window: WindowSpec) -> Column:
    return F.coalesce(F.try_divide(column, F.sum(column).over(window)), F.lit(0.0))
