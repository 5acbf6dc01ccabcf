"""Spark jobs that train and score many tree ensembles at once.

Examples are rows of ``dataset``, ``taxi_id``, a ``features`` array and a ``label``. Datasets are independent
training sets, such as cross-validation folds or backtest steps, and every candidate configuration is
fitted on each of them. Training has the same two phases regardless of data size:

1. All fits advance together by one tree level per pass, using histograms aggregated across partitions.
   This fully trains boosted models and shallow forests, and builds the top levels (*crowns*) of deep forests.
2. The subtrees below a crown are partitioned into *shards*, and consecutive shards are grouped into *bundles*, each
   covering a bounded fraction of its training set. A row is shuffled once to each bundle that needs it, where a
   single task trains the shards sequentially.

Nodes are stored in a table. For prediction, rows are routed to bundles again and cogrouped with the nodes. Bundles are
processed in batches of bounded size, and each batch's shuffle files are freed before the next batch starts.
"""

import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import (
    Callable,
    Container,
    Generator,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faremill.models.evaluation import PREDICTION
from faremill.models.trees.binning import DATASET, Binning
from faremill.models.trees.nodes import EMPTY_NODES, NODE_DTYPE
from faremill.models.trees.passes import (
    FitUpdateLog,
    BlockedTrainingData,
    to_record_batches,
    build_blocks,
    deserialize_batches,
)
from faremill.models.trees.taxis import Block, Parcel, Question
from faremill.schema import TAXI
from faremill.session import literal_table, materialize, materialize_and_free_shuffles
from faremill.shipping import ship_package
from faremill.sources.files import staged

CANDIDATE = "candidate"
CROWN = -1
# Maximum number of nodes (60 bytes each) buffered for writing or sent to all tasks at a time.
MAX_NODES_AT_ONCE = 1_000_000
TAXIS_PER_SCORING_TASK = 50_000
# Rows per scoring task scale with the shards per bundle, up to this factor, as more nodes cost more to replicate.
MAX_SCORING_FACTOR = 12
TASKS_PER_CORE = 2
TAXIS_PER_TASK = 2**18
TAXIS_PER_TURN = 2**25

_NODES_PER_ROW = 10_000
_NODES = pa.schema(
    {"fit": pa.int32(), "shard": pa.int32()}
    | {
        name: pa.list_(pa.from_numpy_dtype(NODE_DTYPE[name]))
        for name in NODE_DTYPE.names
    }
)
_BUNDLE = ["fit", "bundle"]
_ROUTED = pa.schema(
    {
        "fit": pa.int32(),
        "bundle": pa.int32(),
        "taxis": pa.int64(),
        "content": pa.binary(),
    }
)
_OPINIONS = pa.schema(
    {
        DATASET: pa.int32(),
        TAXI: pa.int64(),
        CANDIDATE: pa.int32(),
        "total": pa.float64(),
        "opinions": pa.int64(),
    }
)

# A generator that yields the aggregators for each pass and receives their results.
type Steps = Generator[Sequence[Question], Sequence[np.ndarray], None]
# Maps each (fit, bundle) key to a count.
type PerBundle = Mapping[tuple[int, int], int]


class Fit(ABC):
    """The trees trained on one dataset for one or more candidates that can share them."""

    def __init__(self, dataset: int):
        self.dataset = dataset
        # The top tree levels, which every task needs in order to route rows to shards.
        self.crown = EMPTY_NODES

    @abstractmethod
    def steps(
        self, update_log: FitUpdateLog, finished_nodes: list[np.ndarray]
    ) -> Steps:
        """Grow trees from histograms. Nodes outside the crown are appended to ``finished_nodes``, as shard 0."""

    @abstractmethod
    def predict(
        self, shard: int, nodes: np.ndarray, block: Block
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each candidate with the per-row sum and count of the shard's predictions."""

    def max_crown_nodes(self) -> int:
        """Return an upper bound on the number of crown nodes."""
        return 0

    @cached_property
    def shard_of(self) -> np.ndarray:
        """The shard ID of each crown leaf. A fit without a crown has a single leaf and a single shard."""
        return np.zeros(1, np.int32)

    @cached_property
    def bundle_of(self) -> np.ndarray:
        """The bundle ID of each shard."""
        return np.arange(self.shard_of.max() + 1, dtype=np.int32) // self.bundle_width()

    def bundle_width(self) -> int:
        """Return the maximum number of shards per bundle."""
        return 1

    def route(self, block: Block, growing: bool) -> Iterator[tuple[int, Parcel]]:
        """Yield each bundle that needs rows from the block, for training or prediction, along with those rows."""
        if not growing:
            yield 0, Parcel.of_walks(block, np.arange(len(block)), np.zeros(len(block)))

    def finish(self, shard: int, block: Block) -> np.ndarray:
        """Train a shard's subtrees on its rows and return their nodes."""
        return EMPTY_NODES


class Candidate(Protocol):
    """The hyperparameters for one type of tree ensemble."""

    bins: int

    @classmethod
    def plan(
        cls, candidates: Sequence[Self], sizes: Mapping[int, int], features: int
    ) -> list[Fit]:
        """Return the fits needed to train all candidates on datasets of the given sizes."""


@dataclass(frozen=True)
class Ensembles:
    """The fitted trees of every candidate on every dataset.

    Each row of ``nodes`` stores a chunk of nodes: a ``fit``, a ``shard`` (or ``CROWN``), and one array per node field.
    """

    candidates: Sequence[Candidate]
    sizes: Mapping[int, int]
    binning: Binning
    nodes: DataFrame

    @classmethod
    def grow(cls, examples: DataFrame, candidates: Sequence[Candidate]) -> "Ensembles":
        """Fit the candidates on each dataset in ``examples``. All must have the same type and ``bins``."""
        sizes, binning, training_data = _prepare_datasets(examples, candidates)
        if not sizes:
            return cls(
                candidates,
                sizes,
                binning,
                examples.sparkSession.createDataFrame(_NODES.empty_table()),
            )
        node_dfs = [
            df
            for fits in _batch_fits(_plan_fits(candidates, sizes, binning))
            for df in _train_batch(training_data, fits)
        ]
        return cls(candidates, sizes, binning, reduce(DataFrame.union, node_dfs))

    @property
    def fits(self) -> list[Fit]:
        """The planned fits, without their crowns loaded."""
        return _plan_fits(self.candidates, self.sizes, self.binning)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return a ``prediction`` for each example from every ``candidate`` fitted on its dataset."""
        spark, partial_sums = examples.sparkSession, []
        ship_package(spark)
        blocks = build_blocks(examples.select(DATASET, TAXI, "features"), self.binning)
        for fits in _batch_fits(self.fits):
            nodes = self.nodes.where(F.col("fit").between(min(fits), max(fits)))
            crowns = nodes.where(F.col("shard") == CROWN).toArrow()
            for fit_id, fit in fits.items():
                fit.crown = _to_node_array(
                    crowns.filter(pc.equal(crowns["fit"], fit_id))
                )
            partial_sums += _predict_from_nodes(blocks, fits, nodes)
        return _predictions(spark, partial_sums)


def predict_held_out(
    examples: DataFrame, held_out: DataFrame, candidates: Sequence[Candidate]
) -> DataFrame:
    """Compute ``Ensembles.grow(examples, candidates).predict(held_out)`` without persisting the trees.

    Each shard scores the held-out rows in the task that trains it, so its nodes are never written or shuffled.
    """
    (sizes, binning, training_data), partial_sums = (
        _prepare_datasets(examples, candidates),
        [],
    )
    blocks = build_blocks(held_out.select(DATASET, TAXI, "features"), binning)

    def train_shards(fit: Fit, taxis: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        return _grow_bundle_shards(fit, taxis.to_batches())

    for fits in _batch_fits(_plan_fits(candidates, sizes, binning)):
        if node_dfs := list(_run_training_passes(training_data, fits)):
            partial_sums += _predict_from_nodes(
                blocks, fits, reduce(DataFrame.union, node_dfs)
            )
            continue
        train_counts, score_counts = _count_bundle_rows(
            training_data.blocks, fits, growing=True
        ), _count_bundle_rows(blocks, fits, growing=False)
        for bundle_batch in _batch_bundles(
            {
                bundle: row_count + train_counts.get(bundle, 0)
                for bundle, row_count in score_counts.items()
            }
        ):
            partial_sums.append(
                _sum_bundle_predictions(
                    blocks,
                    fits,
                    bundle_batch,
                    score_counts,
                    _route_to_bundles(training_data.blocks, fits, bundle_batch, True),
                    train_shards,
                )
            )
    return _predictions(examples.sparkSession, partial_sums)


def _prepare_datasets(
    examples: DataFrame, candidates: Sequence[Candidate]
) -> tuple[dict[int, int], Binning, BlockedTrainingData | None]:
    """Return the row counts, bin edges and training blocks of the datasets. Only the blocks remain on disk."""
    ship_package(examples.sparkSession)
    (bins,) = {candidate.bins for candidate in candidates}
    with staged(
        examples.select(DATASET, TAXI, "features", F.col("label").cast("double"))
    ) as unbinned:
        sizes = dict(sorted(unbinned.groupBy(DATASET).count().collect()))
        if not sizes:
            return sizes, Binning({}), None
        binning = Binning.learn(unbinned, bins)
        return sizes, binning, BlockedTrainingData(unbinned, binning, sizes)


def _plan_fits(
    candidates: Sequence[Candidate], sizes: Mapping[int, int], binning: Binning
) -> list[Fit]:
    return (
        type(candidates[0]).plan(
            candidates, sizes, features=len(binning.edges[min(sizes)])
        )
        if sizes
        else []
    )


def _batch_fits(fits: list[Fit]) -> Iterator[dict[int, Fit]]:
    """Yield batches of fits, keyed by fit ID, whose crowns are guaranteed to be small enough to send to every task."""
    batch, node_count = {}, 0
    for fit_id in range(len(fits)):
        # Pop from the list so that crowns are garbage collected along with their batch.
        fit = fits.pop(0)
        if batch and node_count + fit.max_crown_nodes() > MAX_NODES_AT_ONCE:
            yield batch
            batch, node_count = {}, 0
        batch[fit_id], node_count = fit, node_count + fit.max_crown_nodes()
    if batch:
        yield batch


def _train_batch(
    training_data: BlockedTrainingData, fits: Mapping[int, Fit]
) -> Iterator[DataFrame]:
    """Train the fits to completion and yield DataFrames of their nodes."""
    yield from _run_training_passes(training_data, fits)
    if any(len(fit.crown) for fit in fits.values()):
        yield _materialize_nodes(
            training_data.blocks.sparkSession,
            {fit_id: fit.crown for fit_id, fit in fits.items()},
            CROWN,
        )
        yield from _finish_shards(training_data.blocks, fits)


def _run_training_passes(
    training_data: BlockedTrainingData, fits: Mapping[int, Fit]
) -> Iterator[DataFrame]:
    """Run the fits' passes in lockstep until all finish, and yield node DataFrames for fits without a crown."""
    spark = training_data.blocks.sparkSession
    update_logs = {fit_id: FitUpdateLog(fit.dataset) for fit_id, fit in fits.items()}
    finished_nodes = {fit_id: [] for fit_id in fits}
    step_generators = {
        fit_id: fit.steps(update_logs[fit_id], finished_nodes[fit_id])
        for fit_id, fit in fits.items()
    }
    results = dict.fromkeys(fits)
    while results:
        aggregators = {}
        for fit_id, result in results.items():
            with suppress(StopIteration):
                aggregators[fit_id] = step_generators[fit_id].send(result)
        buffered_count = sum(
            len(nodes) for stages in finished_nodes.values() for nodes in stages
        )
        if buffered_count > (MAX_NODES_AT_ONCE // 2 if aggregators else 0):
            yield _materialize_nodes(
                spark,
                {
                    fit_id: np.concatenate([EMPTY_NODES, *arrays])
                    for fit_id, arrays in finished_nodes.items()
                },
                0,
            )
            for stages in finished_nodes.values():
                stages.clear()
        results = aggregators and training_data.answer(aggregators, update_logs)


def _finish_shards(blocks: DataFrame, fits: Mapping[int, Fit]) -> Iterator[DataFrame]:
    def train_bundle(
        key: tuple[pa.Scalar, ...], taxis: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fit_id = key[0].as_py()
        for shard, nodes in _grow_bundle_shards(fits[fit_id], taxis):
            yield from _node_rows(fit_id, shard, nodes).to_batches()

    for bundle_batch in _batch_bundles(_count_bundle_rows(blocks, fits, growing=True)):
        bundles = _group_by_bundle(
            _route_to_bundles(blocks, fits, bundle_batch, growing=True),
            bundle_batch,
            dict.fromkeys(bundle_batch, 1),
        )
        yield materialize_and_free_shuffles(
            bundles.applyInArrow(train_bundle, from_arrow_schema(_NODES))
        )


def _grow_bundle_shards(
    fit: Fit, taxis: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray]]:
    """Train a bundle's shards on its routed rows, and yield each shard ID with its nodes."""
    for shard, _, block in _decompress_payloads(taxis).by_shard(fit.shard_of):
        yield shard, fit.finish(shard, block)


def _predict_from_nodes(
    blocks: DataFrame, fits: Mapping[int, Fit], nodes: DataFrame
) -> Iterator[DataFrame]:
    def load_shards(_: Fit, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        for shard in sorted(set(rows["shard"].to_pylist())):
            yield shard, _to_node_array(rows.filter(pc.equal(rows["shard"], shard)))

    widths = ((fit_id, fit.bundle_width()) for fit_id, fit in fits.items())
    bundled_nodes = (
        nodes.where(F.col("shard") != CROWN)
        .join(
            F.broadcast(
                literal_table(nodes.sparkSession, widths, "fit int, width int")
            ),
            "fit",
        )
        .withColumn("bundle", F.expr("int(shard div width)"))
    )
    for bundle_batch in _batch_bundles(_count_bundle_rows(blocks, fits, growing=False)):
        yield _sum_bundle_predictions(
            blocks, fits, bundle_batch, bundle_batch, bundled_nodes, load_shards
        )


def _sum_bundle_predictions(
    blocks: DataFrame,
    fits: Mapping[int, Fit],
    bundle_batch: PerBundle,
    scored: PerBundle,
    source_df: DataFrame,
    get_shard_nodes: Callable[[Fit, pa.Table], Iterator[tuple[int, np.ndarray]]],
) -> DataFrame:
    """Sum the predictions from a batch of bundles. ``scored`` gives the number of rows to score per bundle.

    ``get_shard_nodes`` converts a bundle's rows in ``source_df`` into its nodes, one shard at a time.
    """

    def score_group(taxis: pa.Table, source: pa.Table) -> pa.Table:
        if not len(taxis):
            return _OPINIONS.empty_table()
        fit = fits[taxis["fit"][0].as_py()]
        return _score_bundle(
            fit,
            _decompress_payloads(taxis.to_batches()),
            get_shard_nodes(fit, source) if len(source) else iter(()),
        )

    rows_per_slice = {
        fit_id: TAXIS_PER_SCORING_TASK
        * min(fits[fit_id].bundle_width(), MAX_SCORING_FACTOR)
        for fit_id in fits
    }
    slice_counts = {
        bundle: -(-scored[bundle] // rows_per_slice[bundle[0]])
        for bundle in bundle_batch
    }
    routed = _group_by_bundle(
        _route_to_bundles(blocks, fits, bundle_batch, growing=False),
        bundle_batch,
        slice_counts,
        salt=F.xxhash64("content"),
    )
    partial_sums = routed.cogroup(
        _group_by_bundle(source_df, bundle_batch, slice_counts)
    ).applyInArrow(score_group, from_arrow_schema(_OPINIONS))
    sum_exprs = (F.sum(name).alias(name) for name in ("total", "opinions"))
    return materialize_and_free_shuffles(
        partial_sums.groupBy(DATASET, TAXI, CANDIDATE).agg(*sum_exprs)
    )


def _score_bundle(
    fit: Fit, payload: Parcel, shards: Iterator[tuple[int, np.ndarray]]
) -> pa.Table:
    """Sum the predictions of a bundle's shards. ``shards`` is in ascending order and omits those without subtrees."""
    sums = defaultdict(lambda: np.zeros((2, len(payload))))
    loaded_shard = CROWN
    nodes = EMPTY_NODES
    for shard, row, block in payload.by_shard(fit.shard_of):
        while loaded_shard < shard:
            loaded_shard, nodes = next(shards, (shard, EMPTY_NODES))
        for candidate, *totals_and_counts in fit.predict(
            shard, nodes if loaded_shard == shard else EMPTY_NODES, block
        ):
            sums[candidate] += [
                np.bincount(row, values, len(payload)) for values in totals_and_counts
            ]
    keys = [np.full(len(payload), fit.dataset), payload.taxis.ids]
    tables = (
        pa.table(
            [*keys, np.full(len(payload), candidate_id), *candidate_sums],
            schema=_OPINIONS,
        )
        for candidate_id, candidate_sums in sums.items()
    )
    return pa.concat_tables(tables).combine_chunks()


def _predictions(spark: SparkSession, opinions: Iterable[DataFrame]) -> DataFrame:
    return (
        reduce(
            DataFrame.union, opinions, spark.createDataFrame(_OPINIONS.empty_table())
        )
        .groupBy(DATASET, TAXI, CANDIDATE)
        .agg(F.try_divide(F.sum("total"), F.sum("opinions")).alias(PREDICTION))
    )


def _materialize_nodes(
    spark: SparkSession, nodes: Mapping[int, np.ndarray], shard: int
) -> DataFrame:
    rows = pa.concat_tables(
        _node_rows(fit_id, shard, fit_nodes) for fit_id, fit_nodes in nodes.items()
    )
    return materialize(spark.createDataFrame(rows.combine_chunks()))


def _node_rows(fit: int, shard: int, nodes: np.ndarray) -> pa.Table:
    offsets = [*range(0, len(nodes), _NODES_PER_ROW), len(nodes)]
    fields = [
        pa.ListArray.from_arrays(offsets, nodes[name].copy())
        for name in NODE_DTYPE.names
    ]
    return pa.table(
        [*(np.full(len(offsets) - 1, key) for key in (fit, shard)), *fields],
        schema=_NODES,
    )


def _to_node_array(rows: pa.Table) -> np.ndarray:
    ids = pc.list_flatten(rows["id"]).to_numpy()
    nodes = np.empty(len(ids), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name][ids] = pc.list_flatten(rows[name]).to_numpy()
    return nodes


def _route_to_bundles(
    blocks: DataFrame,
    fits: Mapping[int, Fit],
    bundles: Container[tuple[int, int]],
    growing: bool,
) -> DataFrame:
    """Return one row per block and destination bundle. ``content`` is only populated for those in ``bundles``."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                fit_id,
                bundle,
                len(payload),
                _compress_payload(payload) if (fit_id, bundle) in bundles else b"",
            )
            for dataset, block, _ in deserialize_batches(batches)
            for fit_id, fit in fits.items()
            if fit.dataset == dataset
            for bundle, payload in fit.route(block, growing)
        )
        return to_record_batches(rows, _ROUTED)

    return blocks.mapInArrow(route_partition, from_arrow_schema(_ROUTED))


def _compress_payload(payload: Parcel) -> bytes:
    """Pickle and zstd-compress a payload. Bins use only a few bits per byte, which the shuffle codec cannot exploit."""
    serialized = pickle.dumps(payload)
    return len(serialized).to_bytes(8) + pa.compress(serialized, "zstd", asbytes=True)


def _decompress_payloads(batches: Iterable[pa.RecordBatch]) -> Parcel:
    payloads = (content.as_py() for batch in batches for content in batch["content"])
    return Parcel.joined(
        [
            pickle.loads(
                pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd")
            )
            for payload in payloads
        ]
    )


def _count_bundle_rows(
    blocks: DataFrame, fits: Mapping[int, Fit], growing: bool
) -> PerBundle:
    """Count the rows routed to each bundle. The collected result is bounded by the number of crown leaves."""
    counts_df = (
        _route_to_bundles(blocks, fits, (), growing)
        .groupBy(_BUNDLE)
        .agg(F.sum("taxis"))
    )
    return {
        (fit_id, bundle): row_count
        for fit_id, bundle, row_count in sorted(counts_df.collect())
    }


def _batch_bundles(row_counts: PerBundle) -> Iterator[PerBundle]:
    """Yield the bundles in batches that limit how many shuffled rows are on disk at a time."""
    batch, total = {}, 0
    for bundle, row_count in row_counts.items():
        if batch and total + row_count > TAXIS_PER_TURN:
            yield batch
            batch, total = {}, 0
        batch[bundle], total = row_count, total + row_count
    if batch:
        yield batch


def _group_by_bundle(
    df: DataFrame,
    bundle_batch: PerBundle,
    slice_counts: PerBundle,
    salt: Column | None = None,
) -> GroupedData:
    """Group a batch's rows by bundle and slice. ``salt`` picks a row's slice; without it, rows are replicated to all.

    Bundles are compute-heavy for their size, so Spark must not coalesce them into a few tasks.
    """
    spark = df.sparkSession
    num_groups = sum(slice_counts.values())
    target_tasks = max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        sum(bundle_batch.values()) // TAXIS_PER_TASK,
    )
    num_tasks = max(min(target_tasks, num_groups), 2)
    offsets = accumulate(slice_counts.values(), initial=0)
    lookup_rows = (
        (*bundle, count, offset)
        for (bundle, count), offset in zip(slice_counts.items(), offsets)
    )
    lookup = literal_table(
        spark, lookup_rows, "fit int, bundle int, slices long, first long"
    )
    slice_expr = (
        F.expr("explode(sequence(0, slices - 1))")
        if salt is None
        else F.pmod(salt, "slices")
    )
    return (
        df.join(F.broadcast(lookup), _BUNDLE)
        .withColumn("slice", slice_expr)
        .withColumn(
            "task", F.pmod(F.col("first") + F.col("slice"), num_tasks).cast("int")
        )
        .repartitionById(num_tasks, "task")
        .groupBy(*_BUNDLE, "slice", "task")
    )
