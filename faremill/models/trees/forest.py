"""Random forest regression, and a decision tree implemented as a single-tree forest."""

import math
from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from faremill.models.trees import ensembles
from faremill.models.trees.ensembles import Fit, Steps
from faremill.models.trees.model import TreeRegressor
from faremill.models.trees.nodes import (
    MAX_DEPTH,
    NO_SPLIT,
    TreeGrower,
    TreeLimits,
    Samples,
    find_best_splits,
    descend,
    build_histograms,
    create_roots,
    assign_rows_to_roots,
    uniform,
)
from faremill.models.trees.passes import MIN_BLOCKS, FitUpdateLog
from faremill.models.trees.taxis import (
    BestSplitAggregator,
    Block,
    Parcel,
    TotalsAggregator,
    positions_by_key,
)

# Maximum rows per shard. A shard is also capped at one block's share of its training set.
SHARD_TAXIS = 65_536
# Maximum distinct rows per bundle of shards, subject to the same cap.
BUNDLE_TAXIS = 2**19
MAX_SHARDS_PER_BUNDLE = 64
# Shards are only bundled as long as at least this many bundles remain across all datasets.
MIN_BUNDLES = 16
# Target subtrees per crown on large training sets. Only narrow subtrees of different trees share most of their rows.
BRANCHES_PER_CROWN = 16
SMALL_BRANCH = 2_048
# Number of crowns a task traverses at a time for each block.
CROWNS_AT_ONCE = 16
# Trees up to this depth are grown from histograms alone, which avoids shuffling rows.
SHALLOW_DEPTH = 5
# Bootstrapping samples each row a Poisson(1) number of times, which needs no coordination between tasks.
_DRAW_THRESHOLDS = np.cumsum(
    [1 / (math.e * math.factorial(draws)) for draws in range(12)]
)


@dataclass(frozen=True)
class RandomForest(TreeRegressor):
    """A regressor that averages trees in which each split considers ``max_features`` randomly sampled features.

    A split requires at least ``min_split`` rows and must leave at least ``min_leaf`` in each child.

    By default, each tree has its own crown (top levels), and a row is shuffled at most once per crown of a deep tree.
    Setting ``crowns`` trades tree independence for fewer shuffles: trees deeper than ``SHALLOW_DEPTH`` are then
    assigned round-robin to that many shared crowns, whose depth increases with the training set size
    (Gieseke and Igel, "Training big random forests with little resources", 2018).
    """

    n_trees: int = 300
    max_depth: int = MAX_DEPTH
    max_features: int = 10
    min_split: int = 3
    min_leaf: int = 3
    bootstrap: bool = False
    seed: int = 0
    crowns: int | None = None

    @classmethod
    def plan(
        cls, candidates: Sequence[Self], sizes: Mapping[int, int], features: int
    ) -> list[Fit]:
        """Plan the fits, sharing trees between candidates where possible.

        Candidates with the same crowns that differ only in ``max_depth`` and ``min_split`` prune the same trees.
        """
        candidate_groups = {}
        for candidate_id, candidate in enumerate(candidates):
            shared_params = replace(
                candidate, max_depth=0, min_split=0, crowns=candidate.distinct_crowns()
            )
            candidate_groups.setdefault(shared_params, {})[candidate_id] = candidate
        min_bundles = math.ceil(MIN_BUNDLES / len(sizes))
        return [
            fit
            for shared_params, members in candidate_groups.items()
            for dataset, size in sizes.items()
            for fit in ForestFit(
                dataset,
                size,
                members,
                features,
                range(shared_params.crowns),
                min_bundles,
            ).in_bounded_parts()
        ]

    def distinct_crowns(self) -> int:
        """Return the number of distinct crowns. A tree's crown ID is its tree ID modulo this count."""
        return (
            self.n_trees
            if self.max_depth <= SHALLOW_DEPTH
            else min(self.crowns or self.n_trees, self.n_trees)
        )

    def trees_under(self, crown: Column) -> Column:
        return F.sequence(crown, F.lit(self.n_trees - 1), F.lit(self.distinct_crowns()))

    def limits(self, features: int) -> TreeLimits:
        """Return the growth limits for each tree."""
        features_per_split = min(self.max_features, features)
        return TreeLimits(
            features,
            self.bins,
            features_per_split,
            self.max_depth,
            (self.min_leaf,),
            self.min_split,
            self.seed,
        )


@dataclass(frozen=True)
class DecisionTree(TreeRegressor):
    """A single regression tree that considers every feature at every split."""

    max_depth: int = 7
    min_leaf: int = 5

    @classmethod
    def plan(
        cls, candidates: Sequence[Self], sizes: Mapping[int, int], features: int
    ) -> list[Fit]:
        """Plan each candidate as a single-tree forest."""
        forests = [
            RandomForest(1, tree.max_depth, features, 2, tree.min_leaf, bins=tree.bins)
            for tree in candidates
        ]
        return RandomForest.plan(forests, sizes, features)


class ForestFit(Fit):
    """A fit for a subset of a forest's crowns. Each crown leaf is a final leaf or the root of a subtree (*branch*).

    Crown leaves are sorted by mean label, and a shard is a contiguous range of them. The shards in a bundle therefore
    tend to need the same rows across many trees.
    """

    def __init__(
        self,
        dataset: int,
        size: int,
        members: Mapping[int, RandomForest],
        features: int,
        crowns: Sequence[int],
        min_bundles: int,
    ):
        super().__init__(dataset)
        self.size = size
        self.members = members
        self.crowns = np.array(crowns)
        self.min_bundles = min_bundles
        deepest = max(members.values(), key=lambda member: member.max_depth)
        self.forest = replace(
            deepest, min_split=min(member.min_split for member in members.values())
        )
        self.limits = self.forest.limits(features)
        # Crown row counts include only in-bag rows, but a shard also receives the out-of-bag rows.
        in_bag_fraction = 1 - _DRAW_THRESHOLDS[0] * self.forest.bootstrap
        is_deep = self.forest.max_depth > SHALLOW_DEPTH
        self.shard_taxis = (
            int(min(SHARD_TAXIS, size // MIN_BLOCKS) * in_bag_fraction) * is_deep
        )
        self.branch_taxis = min(
            self.shard_taxis,
            int(max(SMALL_BRANCH, size // BRANCHES_PER_CROWN) * in_bag_fraction),
        )
        self.max_width = MAX_SHARDS_PER_BUNDLE

    def in_bounded_parts(self) -> list["ForestFit"]:
        """Split the crowns into fits that are each small enough to send to every task."""
        crowns_per_fit = (
            ensembles.MAX_NODES_AT_ONCE * len(self.crowns) // self.max_crown_nodes()
        )
        if not crowns_per_fit:
            raise ValueError(
                f"the top of one tree on {self.size} taxis may be too large; lower max_depth"
            )
        shared_args = self.dataset, self.size, self.members, self.limits.features
        return [
            ForestFit(*shared_args, crown_batch, self.min_bundles)
            for crown_batch in batched(self.crowns, crowns_per_fit)
        ]

    def max_crown_nodes(self) -> int:
        max_splits = sum(
            min(2**depth, self.size // (self.branch_taxis + 1))
            for depth in range(self.forest.max_depth)
        )
        return len(self.crowns) * (2 * max_splits + 1)

    def steps(
        self, update_log: FitUpdateLog, finished_nodes: list[np.ndarray]
    ) -> Steps:
        grower = TreeGrower(create_roots(self.crowns), self.limits, self.branch_taxis)
        while len(grower.open_ids):
            grower.split(np.concatenate((yield list(self._questions(grower)))))
        self.crown = grower.nodes
        if (width := self.bundle_width()) > 1:
            (row_counts,) = yield [
                TotalsAggregator(
                    self._taxis_per_run, (int(self.bundle_of[-1]) + 1) * width
                )
            ]
            self.bundle_of = self._bounded_bundles(row_counts.reshape(-1, width))

    @cached_property
    def shard_of(self) -> np.ndarray:
        leaf_ids = np.flatnonzero(self.crown["feature"] == NO_SPLIT)
        leaf_ids = leaf_ids[np.argsort(self.crown["value"][leaf_ids], kind="stable")]
        shards = np.full(len(self.crown), -1, np.int32)
        shard = 0
        shard_size = 0
        for leaf_id, row_count in zip(
            leaf_ids, (self.crown["taxis"] * self._is_branch)[leaf_ids].tolist()
        ):
            if shard_size + row_count > self.shard_taxis:
                shard, shard_size = shard + 1, 0
            shards[leaf_id], shard_size = shard, shard_size + row_count
        return shards

    def bundle_width(self) -> int:
        max_shards = min(
            self.max_width, max(1, (int(self.shard_of.max()) + 1) // self.min_bundles)
        )
        return 2 ** (max_shards.bit_length() - 1)

    def route(self, block: Block, growing: bool) -> Iterator[tuple[int, Parcel]]:
        return (
            (bundle, Parcel.of_walks(block, row, leaf_ids))
            for bundle, row, leaf_ids in self._walks(block, growing)
        )

    def finish(self, shard: int, block: Block) -> np.ndarray:
        roots = self._roots(shard)
        row, root = self._under_tips(roots, block.state)
        samples = _bootstrap_samples(self.forest, block, row, root, roots["tree"][root])
        roots["id"] = np.arange(len(roots))
        grower = TreeGrower(roots, self.limits)
        while len(open_ids := grower.open_ids):
            samples = samples.reaching(grower.nodes, open_ids, block.bins)
            sampled_features = self.limits.draw_features(grower.nodes[open_ids])
            histograms = build_histograms(
                open_ids, sampled_features, self.limits, samples, block.bins
            )
            grower.split(
                find_best_splits(
                    histograms,
                    sampled_features,
                    self.limits.min_leaves(grower.nodes[open_ids]),
                )
            )
        return grower.nodes

    def predict(
        self, shard: int, nodes: np.ndarray, block: Block
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        row, root = self._under_tips(self._roots(shard), block.state)
        for candidate, member in self.members.items():
            limits = member.limits(self.limits.features)
            end_nodes = self.crown.take(self._ends[candidate][block.state])
            enters_subtree = self._is_branch[end_nodes["id"]] & limits.allow_split(
                end_nodes
            )
            # A tree with no in-bag rows at the node contributes no prediction.
            crown_counts = self._trees_per_crown(end_nodes["tree"]) * (
                ~enters_subtree & (end_nodes["taxis"] > 0)
            )
            subtree_mask = enters_subtree[row] & (nodes["taxis"][root] > 0)
            leaf = descend(
                nodes, block.bins, row[subtree_mask], root[subtree_mask], limits
            )
            total = crown_counts * end_nodes["value"] + np.bincount(
                row[subtree_mask], nodes["value"][leaf], len(block)
            )
            yield candidate, total, crown_counts + np.bincount(
                row[subtree_mask], minlength=len(block)
            )

    @cached_property
    def _is_branch(self) -> np.ndarray:
        """Mask of crown nodes that are subtree roots. Larger crown leaves could not be split, so they are final."""
        crown = self.crown
        return (
            (crown["feature"] == NO_SPLIT)
            & (crown["taxis"] <= self.branch_taxis)
            & self.limits.allow_split(crown)
        )

    @cached_property
    def _ends(self) -> dict[int, np.ndarray]:
        """For each candidate, a map from crown node to the node where that candidate's limits stop traversal to it."""
        internal_nodes = self.crown[self.crown["feature"] != NO_SPLIT]
        ends_by_candidate = {}
        for candidate, member in self.members.items():
            end_ids = ends_by_candidate[candidate] = np.arange(len(self.crown))
            pruned = internal_nodes[
                ~member.limits(self.limits.features).allow_split(internal_nodes)
            ]
            for _ in range(self.forest.max_depth):
                end_ids[pruned["left"]] = end_ids[pruned["left"] + 1] = end_ids[
                    pruned["id"]
                ]
        return ends_by_candidate

    def _trees_per_crown(self, crowns: np.ndarray) -> np.ndarray:
        return -((crowns - self.forest.n_trees) // self.forest.distinct_crowns())

    def _roots(self, shard: int) -> np.ndarray:
        """Return the shard's subtree roots, each repeated for every tree that shares its crown."""
        branches = self.crown[(self.shard_of == shard) & self._is_branch]
        tree_counts = self._trees_per_crown(branches["tree"])
        roots = np.repeat(branches, tree_counts)
        roots["tree"] += (
            _indices_within_groups(tree_counts) * self.forest.distinct_crowns()
        )
        return roots

    @staticmethod
    def _under_tips(
        roots: np.ndarray, tips: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join the crown leaf IDs in ``tips`` to their subtree ``roots``, and return the matching indices into each."""
        start, stop = (
            np.searchsorted(roots["id"], tips, side) for side in ("left", "right")
        )
        leaf_indices = np.repeat(np.arange(len(tips)), stop - start)
        return leaf_indices, start[leaf_indices] + _indices_within_groups(stop - start)

    def _questions(self, grower: TreeGrower) -> Iterator[BestSplitAggregator]:
        """Yield a split aggregator for the open nodes of each batch of crowns, which limits memory use per task."""
        crown_indices = np.searchsorted(
            self.crowns, grower.nodes["tree"][grower.open_ids]
        )
        for crown_batch in map(
            np.array, batched(np.unique(crown_indices), CROWNS_AT_ONCE)
        ):
            batch_grower = copy(grower)
            batch_grower.open_ids = grower.open_ids[np.isin(crown_indices, crown_batch)]
            yield BestSplitAggregator(
                batch_grower,
                partial(_init_root_samples, self.forest, self.crowns, crown_batch),
            )

    def _walks(
        self, block: Block, growing: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Route every row through every crown, and yield each bundle with its row indices and crown leaf IDs."""
        root_assignments = (
            assign_rows_to_roots(np.array(crown_batch), len(block))
            for crown_batch in batched(range(len(self.crowns)), CROWNS_AT_ONCE)
        )
        leaf_ids = np.concatenate(
            [
                descend(self.crown, block.bins, *assignment).astype(np.int32)
                for assignment in root_assignments
            ]
        )
        for bundle, positions in positions_by_key(
            self.bundle_of[self.shard_of][leaf_ids]
        ):
            positions = positions[self._is_branch[leaf_ids[positions]] | (not growing)]
            if len(positions):
                yield bundle, positions % len(block), leaf_ids[positions]

    def _taxis_per_run(self, block: Block) -> np.ndarray:
        """Count the distinct rows in each bundle's shard ranges.

        Counts use a binary heap layout: entry 1 covers the whole bundle, and 2p and 2p + 1 cover the halves of p.
        """
        width = self.bundle_width()
        row_counts = np.zeros((self.bundle_of[-1] + 1, width), int)
        for bundle, row, leaf_ids in self._walks(block, growing=True):
            row_mask = np.zeros((width, len(block)), bool)
            row_mask[self.shard_of[leaf_ids] % width, row] = True
            while len(row_mask) > 1:
                row_mask = row_mask[::2] | row_mask[1::2]
                row_counts[bundle, len(row_mask) : 2 * len(row_mask)] = (
                    np.count_nonzero(row_mask, axis=1)
                )
        return row_counts.ravel()

    def _bounded_bundles(self, taxis: np.ndarray) -> np.ndarray:
        """Halve each bundle until its rows fit in one task, and return the bundle ID of each shard."""
        width = self.bundle_width()
        bundle, offset = np.divmod(np.arange(len(self.bundle_of)), width)
        start_offset = offset
        fits_in_task = taxis <= min(BUNDLE_TAXIS, self.size // MIN_BLOCKS)
        for level in range(1, width.bit_length()):
            start_offset = np.where(
                fits_in_task[bundle, (width + offset) >> level],
                offset >> level << level,
                start_offset,
            )
        return (bundle * width + start_offset).astype(np.int32)


def _indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _init_root_samples(
    forest: RandomForest, trees: np.ndarray, tops: np.ndarray, block: Block
) -> Samples:
    row, root = assign_rows_to_roots(tops, len(block))
    return _bootstrap_samples(forest, block, row, root, trees[root])


def _bootstrap_samples(
    forest: RandomForest,
    block: Block,
    row: np.ndarray,
    node: np.ndarray,
    tree: np.ndarray,
) -> Samples:
    if not forest.bootstrap:
        return Samples(row, node, block.labels[row])
    draws = np.searchsorted(
        _DRAW_THRESHOLDS, uniform(forest.seed, block.ids[row], tree)
    )
    return Samples(row, node, block.labels[row], draws.astype(float)).where(draws > 0)
