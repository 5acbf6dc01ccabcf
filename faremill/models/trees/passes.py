"""Aggregation passes over partitioned training sets. Each pass covers all datasets and candidates at once."""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faremill.functions.logic import map_lookup
from faremill.models.trees.binning import DATASET, Binning
from faremill.models.trees.taxis import Block, Question, positions_by_key
from faremill.schema import TAXI
from faremill.session import materialize

# Every training set is partitioned across at least this many tasks.
MIN_BLOCKS = 2
TAXIS_PER_BLOCK = 16_384
# Partial aggregates are collected to the driver up to this total number of cells. Otherwise reducers merge them.
MAX_COLLECTED_CELLS = 2**22
# Cap on cells collected from blocks beyond the first MIN_BLOCKS, so the total does not grow with the row count.
MAX_FURTHER_CELLS = 2**14
# Approximate number of cells that each reducer reads across all blocks.
CELLS_PER_REDUCER = 2**22
UPDATES_PER_CHECKPOINT = 16
# When a tree takes several passes, updates are replayed often enough to justify an earlier checkpoint.
REPLAYS_PER_CHECKPOINT = 30

_PARTS = pa.schema(
    dict.fromkeys(["reducer", "fit", "question", "part"], pa.int32())
    | {"content": pa.binary()}
)
_DEALT = pa.schema({"block": pa.int32(), "content": pa.binary()})
_BYTES_PER_BATCH = 2**22


@dataclass
class FitUpdateLog:
    """Log of one fit's state updates to its dataset since the last checkpoint.

    ``updates`` compute a block's next state and are replayed in each pass until a checkpoint stores the result.
    """

    dataset: int
    updates: list[Callable[[Block], np.ndarray]] = field(default_factory=list)
    # Number of updates replayed by each pass since the last checkpoint.
    replays: list[int] = field(default_factory=list)

    def needs_checkpoint(self) -> bool:
        """Return whether the pending updates, or their replays in passes with no new update, reached the limit."""
        repeated_replays = sum(self.replays) - sum(set(self.replays))
        return (
            len(self.updates) >= UPDATES_PER_CHECKPOINT
            or repeated_replays >= REPLAYS_PER_CHECKPOINT
        )


class BlockedTrainingData:
    """Training sets stored as blocks of bounded size, one per partition. Passes only transfer aggregates."""

    def __init__(self, examples: DataFrame, binning: Binning, sizes: Mapping[int, int]):
        self._counts = {
            dataset: max(MIN_BLOCKS, math.ceil(size / TAXIS_PER_BLOCK))
            for dataset, size in sizes.items()
        }
        offsets = dict(zip(sizes, accumulate(self._counts.values(), initial=0)))
        block_col = map_lookup(offsets, F.col(DATASET)) + F.pmod(
            F.hash(TAXI), map_lookup(self._counts, F.col(DATASET))
        )

        def bin_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                datasets = batch[DATASET].to_numpy()
                block_ids = batch["block"].to_numpy()
                for dataset, block in binning.blocks(batch):
                    for block_id, rows in positions_by_key(
                        block_ids[datasets == dataset]
                    ):
                        yield block_id, pickle.dumps((dataset, block.take(rows)))

        def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if parts := list(deserialize_batches(batches)):
                datasets, blocks = zip(*parts)
                yield _serialize_block(datasets[0], Block.joined(blocks), {})

        # Bin before the shuffle so that it transfers one byte per feature instead of eight.
        keyed = examples.withColumn("block", block_col)
        binned = keyed.mapInArrow(
            lambda batches: to_record_batches(bin_and_split(batches), _DEALT),
            from_arrow_schema(_DEALT),
        )
        partitioned = binned.repartitionById(sum(self._counts.values()), "block")
        self.blocks = self._current = materialize(
            partitioned.mapInArrow(merge_blocks, "content binary")
        )

    def answer(
        self,
        questions: Mapping[int, Sequence[Question]],
        ledgers: Mapping[int, FitUpdateLog],
    ) -> dict[int, list[np.ndarray]]:
        """Run the aggregators in ``questions`` for all fits in one pass. Inputs and results are keyed by fit id."""
        ledgers = {fit_id: ledgers[fit_id] for fit_id in questions}
        if any(update_log.needs_checkpoint() for update_log in ledgers.values()):
            self._checkpoint(ledgers)
        for update_log in ledgers.values():
            update_log.replays.append(len(update_log.updates))
        cells_by_fit = {
            fit_id: sum(agg.cells() for agg in aggregators)
            for fit_id, aggregators in questions.items()
        }
        total_cells = sum(
            size * self._counts[ledgers[fit_id].dataset]
            for fit_id, size in cells_by_fit.items()
        )
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        num_reducers = max(parallelism, math.ceil(total_cells / CELLS_PER_REDUCER))
        schema = from_arrow_schema(_PARTS)
        partials = self._current.mapInArrow(
            partial(_compute_partial_aggregates, questions=questions, ledgers=ledgers),
            schema,
        )
        if total_cells <= min(
            MAX_COLLECTED_CELLS,
            MIN_BLOCKS * sum(cells_by_fit.values()) + MAX_FURTHER_CELLS,
        ):
            merged = _merge_partial_aggregates(partials.collect())
        else:
            reduced = partials.repartitionById(num_reducers, "reducer").mapInArrow(
                _merge_batches, schema
            )
            merged = reduced.collect()
            # Shuffle files from hundreds of passes would fill the disks before garbage collection removes them.
            reduced.rdd.cleanShuffleDependencies()
        results = defaultdict(list)
        for fit_id, agg_idx, _, content in sorted(row[1:] for row in merged):
            results[fit_id, agg_idx].append(pickle.loads(content))
        return {
            fit_id: [
                np.concatenate(results[fit_id, agg_idx] or [[]])
                for agg_idx in range(len(aggregators))
            ]
            for fit_id, aggregators in questions.items()
        }

    def _checkpoint(self, ledgers: Mapping[int, FitUpdateLog]) -> None:
        def apply_updates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dataset, block, states in deserialize_batches(batches):
                updated = _iter_updated_blocks(dataset, block, states, ledgers)
                yield _serialize_block(
                    dataset,
                    block,
                    {fit_id: fit_block.state for fit_id, fit_block in updated},
                )

        self._current = materialize(
            self._current.mapInArrow(apply_updates, self.blocks.schema)
        )
        for update_log in ledgers.values():
            update_log.updates.clear()
            update_log.replays.clear()


def build_blocks(examples: DataFrame, binning: Binning) -> DataFrame:
    """Bin the examples without a shuffle and materialize one block per batch and dataset."""

    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_block(dataset, block, {})
            for batch in batches
            for dataset, block in binning.blocks(batch)
        )

    return materialize(examples.mapInArrow(bin_and_serialize, "content binary"))


def deserialize_batches(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator:
    """Yield the unpickled objects from the ``content`` column."""
    return (
        pickle.loads(content.as_buffer())
        for batch in batches
        for content in batch["content"]
    )


def _serialize_block(
    dataset: int, block: Block, states: Mapping[int, np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch({"content": [pickle.dumps((dataset, block, states))]})


def _iter_updated_blocks(
    dataset: int,
    block: Block,
    states: Mapping[int, np.ndarray],
    ledgers: Mapping[int, FitUpdateLog],
) -> Iterator[tuple[int, Block]]:
    """Yield the fit id and block for each fit on this dataset, with that fit's pending updates applied."""
    for fit_id, update_log in ledgers.items():
        if update_log.dataset == dataset:
            fit_block = replace(block, state=states.get(fit_id, 0.0))
            for update in update_log.updates:
                fit_block = replace(fit_block, state=update(fit_block))
            yield fit_id, fit_block


def _compute_partial_aggregates(
    batches: Iterator[pa.RecordBatch],
    questions: Mapping[int, Sequence[Question]],
    ledgers: Mapping[int, FitUpdateLog],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for dataset, block, states in deserialize_batches(batches):
            # All blocks of a dataset emit partial aggregates in the same order, so matching ones share a reducer.
            reducer_ids = count(dataset)
            for fit_id, fit_block in _iter_updated_blocks(
                dataset, block, states, ledgers
            ):
                for agg_idx, aggregator in enumerate(questions[fit_id]):
                    for part_idx, partial_agg in enumerate(aggregator.ask(fit_block)):
                        yield next(
                            reducer_ids
                        ), fit_id, agg_idx, part_idx, pickle.dumps(partial_agg)

    return to_record_batches(iter_rows(), _PARTS)


def _merge_partial_aggregates(rows: Iterable[Sequence]) -> Iterator[tuple]:
    totals, last_partials = {}, {}
    for *key, content in rows:
        partial_agg = last_partials[*key] = pickle.loads(content)
        totals[*key] = partial_agg.added_to(totals.get(tuple(key)))
    return (
        (*key, pickle.dumps(last_partials[key].conclude(total)))
        for key, total in totals.items()
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_record_batches(
        _merge_partial_aggregates(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ),
        _PARTS,
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows whose last field is ``content`` into Arrow record batches of a few megabytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1])
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
