"""Connected components: a distributed algorithm and an in-memory union-find for use within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.frames import stored
from faremill.operators.joins import skew_join_with_sampling


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has the columns ``left`` and ``right``. Large-star and small-star steps alternate (Kiveris et
    al., 2014), so even a chain converges in few iterations. Each step uses a pre-aggregated minimum and a salted
    join, so the neighbours of a high-degree node are never collected in one task.
    """
    oriented_edges = input_edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    # A checkpoint would inherit the joins' size estimate, whose digit count would multiply with every iteration.
    edges = stored(oriented_edges.where("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stored(_large_star(edges).distinct(), "edges")
        edges = stored(_small_star(edges).distinct(), "edges")
    return edges


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (left, right) index pair, and return each index's root, its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .toDF(join_key, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = skew_join_with_sampling(
        edges,
        _get_min_neighbours(edges, "root"),
        ["root"],
        spread_by=["node"],
        how="left",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    node_to_relink = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_join_with_sampling(
        edges, _get_min_neighbours(edges, "node"), ["node"], spread_by=["root"]
    )
    return joined.select(node_to_relink.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.where("is_leaf = 1 AND degree > 1").count() == 0
