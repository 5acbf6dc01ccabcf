"""Approximate nearest neighbour search by inner product, using windows on shifted Hilbert curves.

Queries and candidates are range-sorted along each curve. Each query is scored against the candidate blocks that
overlap its window, and the top-k results are merged across all blocks and curves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.batches import to_list_array, concat_ranges, find_run_starts
from faremill.llm.hilbert import compute_curve_keys
from faremill.operators.joins import broadcast_if_small
from faremill.operators.ranking import with_position
from faremill.session import materialize, spread
from faremill.shipping import ship_package

QUERY_BATCH_SIZE = 256
TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class CurveSearchSettings:
    """Settings for the Hilbert curve search.

    ``window`` is the number of candidates on either side of a query. If unset, the exact neighbours of ``probes``
    sampled queries are computed in one pass, and the smallest window that reaches ``target_recall`` on them is used.
    The calibrated window is narrow for clustered vectors and wide for unstructured ones. A task buffers
    ``block_rows`` candidates at a time, and a block with more than ``block_rows`` queries is split across tasks.
    """

    curves: int = 4
    window: int | None = None
    target_recall: float = 0.95
    probes: int = 256
    block_rows: int = 2048
    seed: int = 0


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    settings: CurveSearchSettings = CurveSearchSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top ``k`` candidates found for each query.

    Both inputs need ``vec_id`` and ``embedding``. The score is the inner product of the original vectors in double
    precision, and ties are broken by the smaller id. A query never matches its own id. If there are fewer than ``k``
    candidates, all of them are returned.

    Rows with a null id are dropped, as are vectors that are null, all zero or have a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the smallest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    ship_package(candidates.sparkSession)
    vectors = materialize(
        _get_valid_vectors(candidates, False).union(_get_valid_vectors(queries, True))
    )
    dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    positions = materialize(_compute_curve_positions(vectors, dimensions, settings))
    window = settings.window or _calibrate_window(
        vectors, positions, dimensions, k, settings
    )
    assignments = _assign_tiles(
        positions, max(window, k + 1), settings.block_rows
    ).join(vectors, ["id", "is_query"])
    tiles = spread(assignments, "tile").sortWithinPartitions("tile", "is_query")
    return _merge_top_k(
        tiles.mapInArrow(
            partial(_search_tiles, dimensions=dimensions, k=k), TOP_K_SCHEMA
        ),
        k,
    )


def _get_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    vector = F.col("vector")
    typed_df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_df = typed_df.where(
        F.col("id").isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min(vector).alias("vector"))
        .withColumn("is_query", F.lit(is_query))
    )


def _compute_curve_positions(
    vectors: DataFrame, dimensions: int, settings: CurveSearchSettings
) -> DataFrame:
    """Return each vector's ``position`` on each curve, defined as the number of candidates that precede it."""

    @F.arrow_udf("array<long>")
    def curve_keys_udf(embeddings: pa.Array) -> pa.Array:
        matrix = _to_matrix(embeddings, dimensions)
        keys_by_curve = [
            compute_curve_keys(matrix, curve, settings.seed)
            for curve in range(settings.curves)
        ]
        return to_list_array(
            np.column_stack(keys_by_curve).ravel(),
            np.full(len(matrix), settings.curves),
        )

    weight = (~F.col("is_query")).cast("int").alias("weight")
    keyed_df = vectors.select(
        "id",
        "is_query",
        weight,
        F.posexplode(curve_keys_udf("vector")).alias("curve", "key"),
    )
    # Sort a query before candidates with the same key so that it is adjacent to the smallest ids, which win ties.
    return with_position(
        keyed_df, ["key", "weight", "id"], by=["curve"], weight="weight"
    ).drop("key", "weight")


def _calibrate_window(
    vectors: DataFrame,
    positions: DataFrame,
    dimensions: int,
    k: int,
    settings: CurveSearchSettings,
) -> int:
    probes = (
        vectors.where("is_query")
        .orderBy(F.xxhash64("id"), "id")
        .limit(settings.probes)
        .toArrow()
    )
    probe_ids = probes["id"].to_numpy()
    probe_matrix = _to_matrix(probes["vector"].combine_chunks(), dimensions)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block_top_k(
                probe_ids, probe_matrix, *_unpack_vectors(batch, dimensions), k
            )

    def select_positions(is_query: bool, id_column: str) -> DataFrame:
        df = positions.where(F.col("is_query") == is_query)
        return df.select(
            F.col("id").alias(id_column),
            "curve",
            F.col("position").alias(f"{id_column}_at"),
        )

    # At most probes * k * curves rows are broadcast.
    exact_neighbours = _merge_top_k(
        vectors.where("NOT is_query").mapInArrow(search_exact, TOP_K_SCHEMA), k
    )
    with_query_positions = F.broadcast(exact_neighbours).join(
        select_positions(True, "query_id"), "query_id"
    )
    pairs = F.broadcast(with_query_positions).join(
        select_positions(False, "vec_id"), ["vec_id", "curve"]
    )
    distance = F.abs(F.col("query_id_at") - F.col("vec_id_at")) + 1
    min_windows = pairs.groupBy("query_id", "vec_id").agg(
        F.min(distance).alias("window")
    )
    return (
        min_windows.agg(F.ceil(F.percentile("window", settings.target_recall))).first()[
            0
        ]
        or 0
    )


def _assign_tiles(positions: DataFrame, window: int, block_rows: int) -> DataFrame:
    """Assign each candidate to all tiles of its block, and each query to one tile of each block in its window."""
    position = F.col("position")
    is_query = F.col("is_query")
    first_position = F.when(
        is_query, F.greatest(position - window, F.lit(0))
    ).otherwise(position)
    last_position = F.when(
        is_query, F.least(position + window, "group_size") - 1
    ).otherwise(position)
    blocks = F.sequence(
        F.floor(first_position / block_rows), F.floor(last_position / block_rows)
    )
    assignments = positions.where("group_size > 0").select(
        "id", "is_query", "curve", F.explode(blocks).alias("block")
    )
    tile_counts = (
        assignments.where(is_query)
        .groupBy("curve", "block")
        .agg(F.ceil(F.count("*") / block_rows).alias("tiles"))
    )
    salts = F.when(is_query, F.array(F.pmod(F.xxhash64("id"), "tiles"))).otherwise(
        F.expr("sequence(0, tiles - 1)")
    )
    salted_df = assignments.join(
        broadcast_if_small(materialize(tile_counts)), ["curve", "block"]
    ).withColumn("part", F.explode(salts))
    return salted_df.select(
        "id", "is_query", F.struct("curve", "block", "part").alias("tile")
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's candidates, which sort first, then score its queries against them batch by batch."""
    current_tile, candidate_batches = None, []
    for batch in batches:
        keys = [
            column.to_numpy(zero_copy_only=False)
            for column in (*batch["tile"].flatten(), batch["is_query"])
        ]
        for start, stop in pairwise([*find_run_starts(*keys).tolist(), len(batch)]):
            rows = batch[start:stop]
            if rows["tile"][0].as_py() != current_tile:
                current_tile = rows["tile"][0].as_py()
                candidate_batches = []
            if rows["is_query"][0].as_py():
                yield from _search_block_top_k(
                    *_unpack_vectors(rows, dimensions),
                    *_unpack_vectors(pa.concat_batches(candidate_batches), dimensions),
                    k,
                )
            else:
                candidate_batches.append(rows)


def _search_block_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates in a block for each query."""
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch_ids, batch_matrix = (
            query_ids[start : start + QUERY_BATCH_SIZE],
            queries[start : start + QUERY_BATCH_SIZE],
        )
        approx_scores = np.where(
            batch_ids[:, None] == candidate_ids, -np.inf, batch_matrix @ candidates.T
        )
        kth = max(len(candidate_ids) - k, 0)
        tolerance = 1e-12 * np.abs(batch_matrix).sum(axis=1) * np.abs(candidates).max()
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
        )
        # Matrix product rounding varies between blocks. Sum in a fixed order so that equal vectors get equal scores.
        scores = sum(
            left[query_idx] * right[candidate_idx]
            for left, right in zip(batch_matrix.T, candidates.T)
        )
        top_idx, _ = _select_top_k(query_idx, candidate_ids[candidate_idx], scores, k)
        sizes = np.bincount(query_idx[top_idx], minlength=len(batch_ids))
        columns = {
            "vec_ids": to_list_array(candidate_ids[candidate_idx[top_idx]], sizes),
            "scores": to_list_array(scores[top_idx], sizes),
        }
        yield pa.record_batch({"query_id": batch_ids} | columns)


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = None
        for batch in batches:
            query_ids = batch["query_id"].take(pc.list_parent_indices(batch["vec_ids"]))
            columns = {
                "query_id": query_ids,
                "vec_id": batch["vec_ids"].flatten(),
                "score": batch["scores"].flatten(),
            }
            pairs = pa.record_batch(columns)
            if carryover:
                pairs = pa.concat_batches([carryover.drop_columns("rank"), pairs])
            top_idx, ranks = _select_top_k(
                *(column.to_numpy() for column in pairs.columns), k
            )
            ranked = pairs.take(top_idx).add_column(
                1, "rank", pa.array(ranks, pa.int32())
            )
            last_query_start = np.flatnonzero(ranks == 1).max(initial=0)
            carryover = ranked[last_query_start:]
            yield ranked[:last_query_start]
        if carryover:
            yield carryover

    return (
        partial_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, RESULT_SCHEMA)
    )


def _select_top_k(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's top ``k`` distinct candidates."""
    order = np.lexsort((candidate_ids, -scores, query_ids))
    order = order[find_run_starts(query_ids[order], candidate_ids[order])]
    ranks = concat_ranges(
        1, np.diff(find_run_starts(query_ids[order]), append=len(order))
    )
    return order[ranks <= k], ranks[ranks <= k]


def _unpack_vectors(
    batch: pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    return batch["id"].to_numpy(), _to_matrix(batch["vector"], dimensions)


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return matrix
