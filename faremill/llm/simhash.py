"""SimHash near-duplicate detection, using anchor points to generate candidate pairs.

The anchors are the codewords of the Hamming code of length 31, which has covering radius 1. Two fingerprints within
Hamming distance ``d`` are within ``d // 2`` on at least one half. Each half is therefore replicated to every anchor
within the covering radius plus that threshold, and compared with all fingerprints for which that anchor is nearest
(Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014). No pair is missed.
For ``d = 3`` a fingerprint has about 31 replicas among 2**27 anchors; one code over all 64 bits would need 10,000.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.llm.batches import (
    concat_ranges,
    find_run_starts,
    slice_by_size,
    rebatch_by_key,
)
from faremill.llm.components import connected_components, union_sets
from faremill.llm.text import shingle_hashes, text_bytes
from faremill.operators.joins import KEY_ROWS, broadcast_if_small, skew_join_with_counts
from faremill.session import materialize
from faremill.shipping import ship_package

CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
TILE_ROWS = 2048
PAIR_BATCH_SIZE = 2**20
# Only a few hundred distinct halves map to an anchor, so halves this rare cannot cause skew and need not be counted.
RARE_HALF_THRESHOLD = 4


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Fingerprints are deduplicated before the search, an anchor with more
    than ``tile_rows`` of them is split into tiles, and large groups are salted when component ids are joined back.

    Null, empty and blank texts have fingerprint zero and are matched like any other. A bit set in exactly half of
    the shingles is 0. Duplicate rows are preserved. Rows with a null id are matched too, and ``component_id`` is
    null only if every member's id is null. Columns other than ``doc_id`` and ``text`` are ignored. Empty input
    produces an empty result.
    """
    ship_package(docs.sparkSession)
    fingerprints = materialize(
        docs.select("doc_id", _simhash(text_bytes(), shingle_words).alias("bits"))
    )
    distinct = materialize(
        fingerprints.groupBy("bits").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias(KEY_ROWS)
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, tile_rows)
    ).withColumnRenamed("node", "bits")
    members = materialize(
        distinct.join(roots, "bits", "left").withColumn(
            "root", F.coalesce("root", "bits")
        )
    )
    component_ids = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias(KEY_ROWS)
    )
    labelled = skew_join_with_counts(
        members, materialize(component_ids), ["root"], spread_by=["bits"]
    ).drop("root", "first_id")
    return skew_join_with_counts(
        fingerprints, materialize(labelled), ["bits"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each component from ``simhash_components``, with all its columns.

    If several rows share that id, the one with the smallest text is kept. Rows with a null id are always kept.
    """
    representatives = simhash_components(docs, shingle_words, max_distance).where(
        "doc_id = component_id"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        representatives, "doc_id", "left_semi"
    )
    ranked = rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return (
        ranked.where("copy = 1")
        .select("row.*")
        .union(docs.where(F.col("doc_id").isNull()))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``left``, ``right``) over distinct ``bits`` with the same connectivity as all near-duplicate pairs.

    Each tile emits a spanning forest, so there are never more edges than replicas.
    """
    ship_package(fingerprints.sparkSession)
    half_columns = (
        F.shiftrightunsigned("bits", shift).bitwiseAND(2**CODE_BITS - 1)
        for shift in (0, 32)
    )
    halves = fingerprints.select(
        "bits", F.posexplode(F.array(*half_columns)).alias("side", "half")
    )
    radius = COVERING_RADIUS + max_distance // 2
    grids = broadcast_if_small(
        materialize(_find_skewed_anchors(halves, radius, tile_rows))
    )
    replicas = (
        _replicate_to_anchors(halves, radius)
        .join(grids, "anchor", "left")
        .fillna(1, ["height", "width"])
    )

    # Copy ``resident`` replicas across a grid row and all replicas down a column, so each such pair shares a cell.
    height, width = F.col("height"), F.col("width")
    row = F.pmod(F.xxhash64("bits"), height)
    column = F.pmod(F.hash("bits"), width)
    column_cells = F.sequence(column, height * width - 1, width)
    row_cells = F.sequence(row * width, (row + 1) * width - 1)
    cells = F.when(
        F.col("resident") & (width > 1), F.array_union(column_cells, row_cells)
    ).otherwise(column_cells)
    tiles = replicas.withColumn("cell", F.explode(cells)).select(
        (F.shiftleft("cell", 32) + F.col("anchor")).alias("tile"),
        "bits",
        (F.col("resident") & (F.floor(F.col("cell") / width) == row)).alias("resident"),
    )
    compare = partial(_compare_in_tiles, max_distance=max_distance)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "bits")
        .mapInArrow(compare, "left long, right long")
    )


def _simhash(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _bitwise_majority(shingle_hashes(text.as_py(), shingle_words))
                for text in texts
            ],
            pa.int64(),
        )

    return simhash(text)


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _replicate_to_anchors(halves: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to every ``anchor`` within ``radius`` of its half; ``resident`` flags the nearest anchor."""
    # Flipping bit i XORs the syndrome with i + 1, and codewords are the bit strings with syndrome 0.
    flip_masks = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(CHECK_BITS)
    ]
    half = F.col("half")
    syndrome = sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(parity_masks)
    )
    masks_by_syndrome = F.from_json(F.lit(str(flip_masks)), "array<array<long>>")
    return halves.withColumn(
        "flip", F.explode(F.get(masks_by_syndrome, syndrome))
    ).withColumns(
        {
            "anchor": half.bitwiseXOR(F.col("flip")) * 2 + F.col("side"),
            "resident": F.bit_count("flip") <= COVERING_RADIUS,
        }
    )


def _find_skewed_anchors(halves: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    frequent_halves = (
        halves.groupBy("side", "half")
        .count()
        .where(F.col("count") > RARE_HALF_THRESHOLD)
    )
    resident_count = F.sum(F.when(F.col("resident"), F.col("count")))
    grids = (
        _replicate_to_anchors(frequent_halves, radius)
        .groupBy("anchor")
        .agg(
            F.ceil(resident_count / tile_rows).alias("height"),
            F.ceil(F.sum("count") / tile_rows).alias("width"),
        )
    )
    return grids.where("width > 1")


def _compare_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        bits = batch["bits"].to_numpy()
        tile_starts = find_run_starts(batch["tile"].to_numpy())
        tile_sizes = np.diff(tile_starts, append=len(bits))
        resident_idx = np.flatnonzero(batch["resident"].to_numpy(zero_copy_only=False))
        tile_idx = np.searchsorted(tile_starts, resident_idx, side="right") - 1
        roots = np.arange(len(bits))
        for chunk in slice_by_size(tile_sizes[tile_idx], PAIR_BATCH_SIZE):
            n_pairs = tile_sizes[tile_idx[chunk]]
            left = np.repeat(resident_idx[chunk], n_pairs)
            right = concat_ranges(tile_starts[tile_idx[chunk]], n_pairs)
            is_match = (
                np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64))
                <= max_distance
            )
            roots = union_sets(roots, left[is_match], right[is_match])
        is_non_root = bits != bits[roots]
        yield pa.record_batch(
            {"left": bits[is_non_root], "right": bits[roots[is_non_root]]}
        )
