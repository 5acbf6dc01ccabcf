"""Discretize features into a few ordered bins, so that each row needs only one byte per feature."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.models.trees.taxis import Block
from faremill.operators.ranking import with_position
from faremill.schema import TAXI
from faremill.session import materialize_and_free_shuffles

DATASET = "dataset"
BINS = 32

_CELLS_PER_UNIT = 64
_LINEAR_BELOW = 0.01


@dataclass(frozen=True)
class Binning:
    """Sorted bin edges (candidate split thresholds) for each dataset and feature."""

    edges: Mapping[int, list[list[float]]]

    @classmethod
    def learn(cls, examples: DataFrame, bins: int = BINS) -> "Binning":
        """Compute each dataset's bin edges from the exact ranks of its ``features``, independent of partitioning.

        A feature with at most ``bins`` distinct values gets an edge between each adjacent pair. Other features are
        split at quantiles that are denser towards both ends, because revenue is long-tailed.
        """
        key = [DATASET, "feature"]
        values = examples.select(
            DATASET, F.posexplode("features").alias("feature", "value")
        )
        ranked = with_position(
            _compute_value_ranges(values, key, bins), ["low"], key, weight="count"
        )
        # Small enough to broadcast: one row per dataset and feature.
        cardinality_flags = F.broadcast(
            ranked.groupBy(key).agg((F.count("*") <= bins).alias("few"))
        )
        quantile = (F.col("position") + F.col("count") / 2) / F.col("group_size")
        bin_id = F.when(F.col("few"), F.col("position")).otherwise(
            _quantile_to_bin(quantile, bins)
        )
        edge = (
            F.max("high")
            + F.lead(F.min("low")).over(Window.partitionBy(key).orderBy("bin"))
        ) / 2
        edges_df = (
            ranked.join(cardinality_flags, key)
            .withColumn("bin", bin_id)
            .groupBy(*key, "bin")
            .agg(edge.alias("edge"))
            .groupBy(key)
            .agg(F.sort_array(F.collect_list("edge")))
        )
        edges = {}
        for dataset, _, feature_edges in sorted(edges_df.collect()):
            edges.setdefault(dataset, []).append(feature_edges)
        edges_df.rdd.cleanShuffleDependencies()
        return cls(edges)

    def blocks(self, batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
        """Yield the binned examples of each known dataset in a batch."""
        values = _to_matrix(batch["features"])
        datasets = batch[DATASET].to_numpy()
        labels = (
            batch["label"].to_numpy()
            if "label" in batch.column_names
            else np.zeros(len(batch))
        )
        for dataset in self.edges.keys() & set(datasets.tolist()):
            rows = np.flatnonzero(datasets == dataset)
            bins = np.column_stack(
                list(map(np.searchsorted, self.edges[dataset], values[rows].T))
            ).astype(np.uint8)
            yield dataset, Block(batch[TAXI].to_numpy()[rows], bins, labels[rows])


def _quantile_to_bin(quantile: Column, bins: int) -> Column:
    return F.floor(F.acos(1 - 2 * quantile) / math.pi * bins)


def _compute_value_ranges(values: DataFrame, key: list[str], bins: int) -> DataFrame:
    """Return the ``count``, ``low`` and ``high`` of contiguous value ranges that contain no bin edge.

    Values are first counted in log-scale histogram cells, whose number is bounded for doubles. Only the cells that
    may contain an edge, at most ``bins`` per feature, are then expanded into their distinct values.
    """
    cell = F.signum("value") * F.rint(
        F.log1p(F.abs("value") / _LINEAR_BELOW) * _CELLS_PER_UNIT
    )
    values = values.withColumn("cell", cell)
    count = F.col("count")
    aggs = [
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    feature_window = Window.partitionBy(key)
    cum_count = F.sum(count).over(feature_window.orderBy("cell"))
    total = F.sum(count).over(feature_window)
    spans_bins = _quantile_to_bin(
        (cum_count - count) / total, bins
    ) != _quantile_to_bin(cum_count / total, bins)
    needs_split = (F.col("low") != F.col("high")) & (
        spans_bins | (F.count("*").over(feature_window) <= bins)
    )
    cells = materialize_and_free_shuffles(
        values.groupBy(*key, "cell").agg(*aggs).withColumn("divided", needs_split)
    )
    boundary_values = values.join(
        F.broadcast(cells.where("divided").select(*key, "cell")), [*key, "cell"]
    )
    unsplit_cells = cells.where("NOT divided").drop("cell", "divided")
    return unsplit_cells.union(
        boundary_values.groupBy(*key, "value").agg(*aggs).drop("value")
    )


def _to_matrix(arrays: pa.ListArray) -> np.ndarray:
    values = arrays.flatten()
    if values.null_count:
        raise ValueError("features must not be null")
    return values.to_numpy().reshape(len(arrays), -1)
