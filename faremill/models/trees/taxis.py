"""Blocks of binned training rows (one row per taxi) and the aggregators that run over them.

An aggregator emits partial aggregates for each block. These can be merged across blocks in any order, and their
size does not depend on the number of rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from faremill.models.trees.nodes import (
    TreeGrower,
    Samples,
    find_best_splits,
    build_histograms,
    build_shared_histograms,
)

CELLS_PER_PART = 2**17


@dataclass(frozen=True)
class Block:
    """A batch of taxi ids, binned features and labels, stored as arrays.

    ``state`` holds either the boosting state, one row per chain, or each sample's starting node in a shard.
    """

    ids: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    state: np.ndarray | float = 0.0

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate the blocks and sort the rows by id."""
        combined = cls(
            *map(
                np.concatenate,
                zip(*((block.ids, block.bins, block.labels) for block in blocks)),
            )
        )
        return combined.take(np.argsort(combined.ids))

    def take(self, rows: np.ndarray) -> "Block":
        """Return the rows at the given indices, without state."""
        return Block(self.ids[rows], self.bins[rows], self.labels[rows])

    def __len__(self) -> int:
        return len(self.ids)


@dataclass(frozen=True)
class Parcel:
    """Deduplicated rows for a group of shards, with each sample's ``row`` index and starting node (``tip``)."""

    taxis: Block
    row: np.ndarray
    tip: np.ndarray

    @classmethod
    def of_walks(cls, block: Block, rows: np.ndarray, node_ids: np.ndarray) -> "Parcel":
        """Build a parcel from (row, node) pairs, keeping only the block rows that they reference."""
        is_referenced = np.bincount(rows, minlength=len(block)) > 0
        new_indices = (np.cumsum(is_referenced) - is_referenced).astype(
            np.min_scalar_type(len(block))
        )
        return cls(
            block.take(np.flatnonzero(is_referenced)),
            new_indices[rows],
            node_ids.astype(np.int32),
        )

    @classmethod
    def joined(cls, parcels: Sequence["Parcel"]) -> "Parcel":
        """Concatenate parcels from different blocks."""
        offsets = np.cumsum([0, *map(len, parcels)], dtype=np.int32)
        parts = (
            (
                parcel.taxis.ids,
                parcel.taxis.bins,
                parcel.taxis.labels,
                parcel.row + offset,
                parcel.tip,
            )
            for parcel, offset in zip(parcels, offsets)
        )
        *block_arrays, rows, node_ids = map(np.concatenate, zip(*parts))
        return cls(Block(*block_arrays), rows, node_ids)

    def by_shard(
        self, node_to_shard: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, Block]]:
        """Yield each shard's id, row indices and block of samples, sorted by starting node and taxi id."""
        for shard, indices in positions_by_key(node_to_shard[self.tip]):
            indices = indices[
                np.lexsort([self.taxis.ids[self.row[indices]], self.tip[indices]])
            ]
            yield shard, self.row[indices], replace(
                self.taxis.take(self.row[indices]), state=self.tip[indices]
            )

    def __len__(self) -> int:
        return len(self.taxis)


def positions_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices, in ascending key order. Keys must be small non-negative integers."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    counts = np.bincount(keys)
    unique_keys = np.flatnonzero(counts)
    return zip(unique_keys.tolist(), np.split(order, np.cumsum(counts[unique_keys])))


@dataclass(frozen=True)
class BlockHistograms:
    """One block's histograms for a chunk of nodes. ``counts`` is dense; ``sums`` covers only non-empty cells."""

    drawn: np.ndarray
    min_leaves: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def added_to(self, total: np.ndarray | None) -> np.ndarray:
        """Add this block's histograms to the running total and return it."""
        if total is None:
            total = np.zeros((1 + len(self.sums), self.counts.size))
        total[0] += self.counts
        nonempty = np.flatnonzero(self.counts > 0)
        for hist, values in zip(total[1:], self.sums):
            hist[nonempty] += values
        return total

    def conclude(self, total: np.ndarray) -> np.ndarray:
        """Return each node's best split from the merged histograms."""
        return find_best_splits(
            total.reshape(len(total), *self.drawn.shape, -1),
            self.drawn,
            self.min_leaves,
        )


@dataclass(frozen=True)
class BestSplitAggregator:
    """Finds the best split for each open node. ``sampler`` assigns a block's rows to the root nodes."""

    growth: TreeGrower
    sampler: Callable[[Block], Samples]

    def cells(self) -> int:
        """Return the number of histogram cells per block."""
        return (
            len(self.growth.open_ids)
            * self.growth.limits.drawn
            * self.growth.limits.bins
        )

    def ask(self, block: Block) -> Iterator[BlockHistograms]:
        """Yield the block's histograms, one chunk of nodes at a time."""
        nodes = self.growth.nodes
        open_ids = self.growth.open_ids
        limits = self.growth.limits
        samples = self.sampler(block).reaching(nodes, open_ids, block.bins)
        chunk_size = max(1, CELLS_PER_PART // (limits.drawn * limits.bins))
        all_feature_ids = limits.draw_features(nodes[open_ids])
        for start in range(0, len(open_ids), chunk_size):
            ids = open_ids[start : start + chunk_size]
            feature_ids = all_feature_ids[start : start + chunk_size]
            chunk_samples = samples.where(
                (ids[0] <= samples.node) & (samples.node <= ids[-1])
            )
            if (
                histograms := build_shared_histograms(
                    ids, nodes["chain"][ids], limits, chunk_samples, block.bins
                )
            ) is None:
                histograms = build_histograms(
                    ids, feature_ids, limits, chunk_samples, block.bins
                )
            histograms = histograms.reshape(-1, feature_ids.size * limits.bins)
            counts = histograms[0].astype(np.min_scalar_type(len(block)))
            yield BlockHistograms(
                feature_ids,
                limits.min_leaves(nodes[ids]),
                counts,
                histograms[1:].compress(counts > 0, axis=1),
            )


@dataclass(frozen=True)
class PartialTotals:
    """One block's partial aggregate for ``TotalsAggregator``."""

    values: np.ndarray
    merge: np.ufunc

    def added_to(self, total: np.ndarray | None) -> np.ndarray:
        """Return the running total merged with this block's values."""
        return self.values if total is None else self.merge(total, self.values)

    def conclude(self, total: np.ndarray) -> np.ndarray:
        """Return the merged values."""
        return total


@dataclass(frozen=True)
class TotalsAggregator:
    """Computes ``size`` numbers per block with ``values`` and combines them with ``merge`` (sum by default)."""

    values: Callable[[Block], np.ndarray]
    size: int
    merge: np.ufunc = np.add

    def cells(self) -> int:
        """Return the number of values per block."""
        return self.size

    def ask(self, block: Block) -> Iterator[PartialTotals]:
        """Yield the block's partial totals."""
        yield PartialTotals(self.values(block), self.merge)


type Question = BestSplitAggregator | TotalsAggregator
