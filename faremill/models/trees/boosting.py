"""Gradient boosting and AdaBoost.R2.

A *chain* is one sequence of boosted trees. Candidates that differ only in ``n_trees`` use prefixes of the same
chain, and all chains are trained together, sharing each pass over the data.
"""

from abc import abstractmethod
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column

from faremill.models.trees.ensembles import Fit, Steps
from faremill.models.trees.model import TreeRegressor
from faremill.models.trees.nodes import (
    NO_SPLIT,
    TreeGrower,
    TreeLimits,
    Samples,
    descend,
    create_roots,
    assign_rows_to_roots,
    predict_per_tree,
)
from faremill.models.trees.passes import FitUpdateLog
from faremill.models.trees.taxis import BestSplitAggregator, Block, TotalsAggregator

_TAXIS_PER_VOTE = 2_000

# AdaBoost loss functions, applied to the absolute error normalized by the maximum error.
LOSSES = {
    "linear": lambda error: error,
    "square": np.square,
    "exponential": lambda error: 1 - np.exp(-error),
}

# Callback that receives the nodes of a boosting stage. Each stage adds one tree to every chain.
type Keep = Callable[[np.ndarray], None]


class Boosting(TreeRegressor):
    """Base class for boosted tree estimators."""

    n_trees: int
    overlap = False

    @classmethod
    def plan(
        cls, candidates: Sequence[Self], sizes: Mapping[int, int], features: int
    ) -> list[Fit]:
        """Plan one fit per dataset and group of candidates with compatible tree settings."""
        groups = {}
        for candidate_id, candidate in enumerate(candidates):
            group_key = (
                replace(candidate.limits(features), min_leaf=(1,)),
                candidate.overlap,
            )
            groups.setdefault(group_key, {})[candidate_id] = candidate
        return [
            BoostedFit(dataset, members, features)
            for members in groups.values()
            for dataset in sizes
        ]

    @abstractmethod
    def limits(self, features: int) -> TreeLimits:
        """Return the growth limits for each tree."""

    @classmethod
    @abstractmethod
    def boost(
        cls,
        chains: Sequence[Self],
        limits: TreeLimits,
        update_log: FitUpdateLog,
        emit_stage: Keep,
    ) -> Steps:
        """Train chains that have the same number of trees."""

    @staticmethod
    @abstractmethod
    def combine(predictions: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Combine the trees' predictions, one row per tree, into the ensemble prediction."""


@dataclass(frozen=True)
class GradientBoosting(Boosting):
    """Gradient-boosted trees: the mean label plus ``n_trees`` trees fitted to residuals, scaled by ``learning_rate``.

    Training takes ``n_trees * max_depth`` passes over the data. With ``overlap``, each pass starts a new tree while
    earlier ones are still growing, which takes ``n_trees + max_depth`` passes. A tree's upper splits then use stale
    residuals that exclude the last few trees. Its deepest splits and all its leaf values use up-to-date residuals.
    """

    n_trees: int = 100
    learning_rate: float = 0.05
    max_depth: int = 4
    min_leaf: int = 9
    feature_fraction: float = 0.3
    seed: int = 0
    overlap: bool = False

    def limits(self, features: int) -> TreeLimits:
        max_features = min(features, max(1, int(self.feature_fraction * features)))
        return TreeLimits(
            features,
            self.bins,
            max_features,
            self.max_depth,
            (self.min_leaf,),
            seed=self.seed,
        )

    def tree_weight(self, vote: Column, gain: Column) -> Column:
        return gain

    @classmethod
    def boost(
        cls,
        chains: Sequence[Self],
        limits: TreeLimits,
        update_log: FitUpdateLog,
        emit_stage: Keep,
    ) -> Steps:
        """Train the chains, with each row's current prediction as state. Tree 0 has no splits and predicts the mean."""
        roots = np.arange(len(chains))
        depth = max(limits.max_depth, 1)
        build_samples = partial(_build_residual_samples, roots)

        def add_stage(nodes: np.ndarray, votes: Sequence[float]) -> None:
            nodes["vote"] = np.take(votes, nodes["chain"])
            update_log.updates.append(partial(_update_predictions, nodes, roots))
            emit_stage(nodes)

        baseline = TreeGrower(
            create_roots(0, roots), replace(limits, max_depth=0, drawn=1)
        )
        baseline.split(*(yield [BestSplitAggregator(baseline, build_samples)]))
        add_stage(baseline.nodes, np.ones(len(chains)))

        stride = 1 if chains[0].overlap else depth
        growers = deque()
        start_steps = range(0, chains[0].n_trees * stride, stride)
        for step in range(start_steps.stop - stride + depth):
            if step in start_steps:
                growers.append(
                    TreeGrower(create_roots(step // stride + 1, roots), limits)
                )
            aggregators = [
                BestSplitAggregator(grower, build_samples) for grower in growers
            ]
            if completes_stage := step - depth + 1 in start_steps:
                aggregators.append(
                    TotalsAggregator(
                        partial(_sum_leaf_residuals, growers[0].nodes, roots),
                        len(growers[0].nodes),
                    )
                )
            results = yield aggregators
            for grower, splits in zip(growers, results):
                grower.split(splits)
            if completes_stage:
                nodes, residual_sums = growers.popleft().nodes, results[-1]
                existing_leaves = np.flatnonzero(
                    nodes["feature"][: len(residual_sums)] == NO_SPLIT
                )
                nodes["value"][existing_leaves] = (
                    residual_sums[existing_leaves] / nodes["taxis"][existing_leaves]
                )
                add_stage(nodes, [chain.learning_rate for chain in chains])

    @staticmethod
    def combine(predictions: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return (votes[:, None] * predictions).sum(axis=0)


@dataclass(frozen=True)
class AdaBoost(Boosting):
    """Predicts the weighted median of trees, each trained with more weight on the rows with the largest prior errors.

    Implements AdaBoost.R2 (Drucker, "Improving Regressors using Boosting Techniques", 1997), using sample
    weights instead of resampling. Training stops early on a perfect fit or once the mean loss reaches 0.5.
    Each tree takes ``max_depth`` passes over the data, plus two to compute its maximum error and mean loss.
    """

    n_trees: int = 30
    learning_rate: float = 0.01
    loss: str = "exponential"
    max_depth: int = 3

    def __post_init__(self):
        if self.loss not in LOSSES:
            raise ValueError(f"loss must be one of {tuple(LOSSES)}, not {self.loss!r}")

    def limits(self, features: int) -> TreeLimits:
        return TreeLimits(features, self.bins, features, self.max_depth)

    @classmethod
    def boost(
        cls,
        chains: Sequence[Self],
        limits: TreeLimits,
        update_log: FitUpdateLog,
        emit_stage: Keep,
    ) -> Steps:
        """Train the chains, with each row's log weight as state. Trees added after a chain stops get a vote of 0."""
        roots = np.arange(len(chains))
        is_active = np.ones(len(chains), bool)
        learning_rates = np.array([chain.learning_rate for chain in chains])
        for tree in range(1, chains[0].n_trees + 1):
            grower = TreeGrower(create_roots(tree, roots), limits)
            while len(grower.open_ids):
                grower.split(
                    *(
                        yield [
                            BestSplitAggregator(
                                grower, partial(_build_weighted_samples, roots)
                            )
                        ]
                    )
                )
            nodes = grower.nodes
            (max_errors,) = yield [
                TotalsAggregator(
                    partial(_compute_max_errors, nodes, roots), len(roots), np.maximum
                )
            ]
            losses = partial(
                _compute_losses, nodes, [chain.loss for chain in chains], max_errors
            )
            (sums,) = yield [
                TotalsAggregator(
                    partial(_sum_weights_and_losses, losses), 2 * len(roots)
                )
            ]
            total_weight, total_loss = np.split(sums, 2)
            mean_loss = total_loss / total_weight
            should_continue = is_active & (mean_loss > 0) & (mean_loss < 0.5)
            votes = learning_rates * np.log(
                1 / np.where(should_continue, mean_loss, 0.5) - 1
            )
            # Discard the tree that triggers early stopping, unless it fits perfectly or is the chain's only tree.
            keep_last_tree = (
                is_active & ~should_continue & ((mean_loss == 0) | (tree == 1))
            )
            nodes["vote"] = np.where(keep_last_tree, 1.0, votes)[nodes["chain"]]
            update_log.updates.append(
                partial(_update_log_weights, losses, total_weight, votes)
            )
            emit_stage(nodes)
            is_active = should_continue
            if not is_active.any():
                break

    @staticmethod
    def combine(predictions: np.ndarray, votes: np.ndarray) -> np.ndarray:
        order = np.argsort(predictions, axis=0)
        median_idx = (np.cumsum(votes[order], axis=0) >= votes.sum() / 2).argmax(axis=0)
        sample_idx = np.arange(predictions.shape[1])
        return predictions[order[median_idx, sample_idx], sample_idx]


class BoostedFit(Fit):
    """A group of chains trained together. Their size depends only on the settings, so they form a single shard."""

    def __init__(self, dataset: int, members: Mapping[int, Boosting], features: int):
        super().__init__(dataset)
        self.members = members
        self.length = max(member.n_trees for member in members.values())
        self.chains = list(dict.fromkeys(map(self._chain_of, members.values())))
        chain_limits = [chain.limits(features) for chain in self.chains]
        self.limits = replace(
            chain_limits[0],
            min_leaf=tuple(limits.min_leaf[0] for limits in chain_limits),
        )

    def steps(self, update_log: FitUpdateLog, finished: list[np.ndarray]) -> Steps:
        node_offset = 0

        def emit_stage(stage: np.ndarray) -> None:
            nonlocal node_offset
            finished.append(nodes := stage.copy())
            nodes["id"] += node_offset
            nodes["left"] += node_offset
            node_offset += len(nodes)

        return type(self.chains[0]).boost(
            self.chains, self.limits, update_log, emit_stage
        )

    def predict(
        self, shard: int, nodes: np.ndarray, block: Block
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        roots = nodes[nodes["path"] == 1]
        batches = np.array_split(block.bins, -(-len(block) // _TAXIS_PER_VOTE))
        for candidate_id, member in self.members.items():
            chain = self.chains.index(self._chain_of(member))
            trees = roots[(roots["chain"] == chain) & (roots["tree"] <= member.n_trees)]
            predictions = [
                member.combine(
                    predict_per_tree(nodes, trees["id"], bins), trees["vote"]
                )
                for bins in batches
            ]
            yield candidate_id, np.concatenate(predictions), np.ones(len(block), int)

    def _chain_of(self, member: Boosting) -> Boosting:
        return replace(member, n_trees=self.length)


def _broadcast_to_samples(
    roots: np.ndarray, block: Block, values: np.ndarray
) -> np.ndarray:
    """Broadcast scalar, per-row or per-(chain, row) values to a flat array in ``assign_rows_to_roots`` order."""
    return np.broadcast_to(values, (len(roots), len(block))).ravel()


def _build_residual_samples(roots: np.ndarray, block: Block) -> Samples:
    return Samples(
        *assign_rows_to_roots(roots, len(block)),
        _broadcast_to_samples(roots, block, block.labels - block.state),
    )


def _sum_leaf_residuals(
    nodes: np.ndarray, roots: np.ndarray, block: Block
) -> np.ndarray:
    samples = _build_residual_samples(roots, block)
    return np.bincount(
        descend(nodes, block.bins, samples.row, samples.node),
        samples.target,
        len(nodes),
    )


def _update_predictions(
    nodes: np.ndarray, roots: np.ndarray, block: Block
) -> np.ndarray:
    return block.state + nodes["vote"][roots, None] * predict_per_tree(
        nodes, roots, block.bins
    )


def _build_weighted_samples(roots: np.ndarray, block: Block) -> Samples:
    labels, weights = (
        _broadcast_to_samples(roots, block, values)
        for values in (block.labels, np.exp(block.state))
    )
    return Samples(*assign_rows_to_roots(roots, len(block)), labels, weights)


def _compute_abs_errors(
    nodes: np.ndarray, roots: np.ndarray, block: Block
) -> np.ndarray:
    predictions = predict_per_tree(nodes, roots, block.bins)
    return np.abs(predictions - block.labels) * ~np.isclose(
        predictions, block.labels, 1e-12, 0
    )


def _compute_max_errors(
    nodes: np.ndarray, roots: np.ndarray, block: Block
) -> np.ndarray:
    return _compute_abs_errors(nodes, roots, block).max(axis=1)


def _compute_losses(
    nodes: np.ndarray, kinds: Sequence[str], worst: np.ndarray, block: Block
) -> np.ndarray:
    scaled_errors = (
        _compute_abs_errors(nodes, np.arange(len(kinds)), block)
        / np.where(worst > 0, worst, 1.0)[:, None]
    )
    return np.stack(
        [LOSSES[kind](chain_errors) for kind, chain_errors in zip(kinds, scaled_errors)]
    )


def _sum_weights_and_losses(
    losses: Callable[[Block], np.ndarray], block: Block
) -> np.ndarray:
    sample_losses = losses(block)
    weights = np.broadcast_to(np.exp(block.state), sample_losses.shape)
    return np.concatenate([weights, weights * sample_losses]).sum(axis=1)


def _update_log_weights(
    losses: Callable[[Block], np.ndarray],
    weight: np.ndarray,
    votes: np.ndarray,
    block: Block,
) -> np.ndarray:
    return block.state - (np.log(weight) + votes * (1 - losses(block).T)).T
