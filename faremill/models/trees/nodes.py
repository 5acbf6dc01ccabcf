"""NumPy kernels for squared-error regression trees: histograms, split finding and tree traversal.

Multiple trees are stored in one array of ``NODE_DTYPE`` records. Histograms are additive across any partitioning
of the rows, which lets Spark distribute the aggregation over a cluster.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

MAX_BINS = 256
MAX_DEPTH = 30
NO_SPLIT = -1

NODE_DTYPE = np.dtype(
    [
        ("id", np.int32),  # Index in the node array.
        (
            "chain",
            np.int32,
        ),  # Identifies the boosted model when several are trained together.
        ("tree", np.int32),
        ("path", np.int64),  # 1 for a root; the children of p are 2p and 2p + 1.
        ("feature", np.int16),
        (
            "bin",
            np.int16,
        ),  # Split threshold; bins up to and including this one go left.
        ("left", np.int32),  # The left child's id; the right child's id is left + 1.
        ("taxis", np.int64),
        ("value", np.float64),
        ("gain", np.float64),  # Reduction in squared error from the split.
        ("vote", np.float64),  # The tree's weight in its ensemble.
    ]
)
EMPTY_NODES = np.zeros(0, NODE_DTYPE)
# The best split of a node. ``taxis`` (sample count) and ``value`` are ordered as left child, right child, parent.
SPLIT_DTYPE = np.dtype(
    [
        ("feature", np.int16),
        ("bin", np.int16),
        ("gain", np.float64),
        ("taxis", np.int64, 3),
        ("value", np.float64, 3),
    ]
)

_CACHE_CHUNK_CELLS = 2**15
_ROUNDING_TOLERANCE = 1e-12
# Minimum number of chains, and of rows per group and bin, required to share histograms across chains.
_MIN_SHARING_FACTOR = 4


@dataclass(frozen=True)
class TreeLimits:
    """Tree growth constraints. ``drawn`` is the number of ``features`` sampled for each split.

    ``min_leaf`` has one entry per chain.
    """

    features: int
    bins: int
    drawn: int
    max_depth: int
    min_leaf: tuple[int, ...] = (1,)
    min_split: int = 2
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must lie between 0 and {MAX_DEPTH}, not {self.max_depth}"
            )
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(f"bins must lie between 2 and {MAX_BINS}, not {self.bins}")
        if min(self.min_leaf) < 1 or self.drawn < 1:
            raise ValueError(
                "a split needs at least one feature, and at least one taxi on each side"
            )

    def min_leaves(self, nodes: np.ndarray) -> np.ndarray:
        """Return the minimum number of samples per leaf for each node."""
        return np.take(self.min_leaf, nodes["chain"])

    def allow_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that meet the depth and sample count constraints for splitting."""
        has_enough_samples = nodes["taxis"] >= np.maximum(
            self.min_split, 2 * self.min_leaves(nodes)
        )
        return has_enough_samples & (nodes["path"] < 2**self.max_depth)

    def draw_features(self, nodes: np.ndarray) -> np.ndarray:
        """Sample each node's features deterministically from the seed, tree and path, so that all tasks agree."""
        order = np.tile(np.arange(self.features, dtype=np.int16), (len(nodes), 1))
        node_idx = np.arange(len(nodes))
        if self.drawn < self.features:
            slots = np.arange(self.drawn)[:, None]
            random_values = uniform(self.seed, nodes["tree"], nodes["path"], slots)
            for slot, swap_idx in enumerate(
                slots + (random_values * (self.features - slots)).astype(int)
            ):
                order[node_idx, slot], order[node_idx, swap_idx] = (
                    order[node_idx, swap_idx],
                    order[node_idx, slot],
                )
        return order[:, : self.drawn].copy()


@dataclass(frozen=True)
class Samples:
    """Pairs of a ``row`` index and its current ``node`` in one tree. Weights are uniform if ``weight`` is None."""

    row: np.ndarray
    node: np.ndarray
    target: np.ndarray
    weight: np.ndarray | None = None

    def reaching(
        self, nodes: np.ndarray, leaf_ids: np.ndarray, bins: np.ndarray
    ) -> "Samples":
        """Route the samples to their leaves and keep those whose leaf is in ``leaf_ids``."""
        leaf = descend(nodes, bins, self.row, self.node)
        return Samples(self.row, leaf, self.target, self.weight).where(
            np.isin(leaf, leaf_ids, kind="table")
        )

    def where(self, condition: np.ndarray) -> "Samples":
        """Filter the samples by a boolean mask."""
        indices = np.flatnonzero(condition)
        weight = None if self.weight is None else self.weight[indices]
        return Samples(
            self.row[indices], self.node[indices], self.target[indices], weight
        )


class TreeGrower:
    """Grows trees level by level. A new node is open if it is splittable and has over ``larger_than`` samples."""

    def __init__(self, roots: np.ndarray, limits: TreeLimits, larger_than: int = 0):
        self.nodes = roots.copy()
        self.open_ids = roots["id"].copy()
        self.limits = limits
        self.larger_than = larger_than

    def split(self, splits: np.ndarray) -> None:
        """Apply the best splits to the open nodes."""
        nodes, open_ids = self.nodes, self.open_ids
        if not len(open_ids):
            return
        nodes["taxis"][open_ids], nodes["value"][open_ids] = (
            splits["taxis"][:, 2],
            splits["value"][:, 2],
        )
        should_split = (splits["gain"] > 0) & self.limits.allow_split(nodes[open_ids])
        parent_ids = open_ids[should_split]
        splits = splits[should_split]

        children = np.repeat(nodes[parent_ids], 2)
        children["id"] = len(nodes) + np.arange(len(children))
        children["path"] = 2 * children["path"] + np.arange(len(children)) % 2
        children["taxis"], children["value"] = (
            splits["taxis"][:, :2].ravel(),
            splits["value"][:, :2].ravel(),
        )
        nodes["left"][parent_ids] = children["id"][::2]
        for name in ("feature", "bin", "gain"):
            nodes[name][parent_ids] = splits[name]
        self.nodes = np.concatenate([nodes, children], dtype=NODE_DTYPE)
        self.open_ids = children["id"][
            self.limits.allow_split(children) & (children["taxis"] > self.larger_than)
        ]


def uniform(seed: int, *keys: np.ndarray) -> np.ndarray:
    """Hash integer keys to floats in [0, 1) using multiply-xorshift mixing with the SplitMix64 constants."""
    state = np.uint64(0)
    for key in (np.array([seed]), *keys):
        state = (state ^ key.astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return (state >> 11) / 2.0**53


def create_roots(tree: np.ndarray | int, chain: np.ndarray | int = 0) -> np.ndarray:
    """Create an unsplit root node for each tree."""
    roots = np.zeros(np.broadcast(tree, chain).size, NODE_DTYPE)
    roots["id"], roots["tree"], roots["chain"] = np.arange(len(roots)), tree, chain
    roots["path"], roots["feature"], roots["vote"] = 1, NO_SPLIT, 1.0
    return roots


def assign_rows_to_roots(
    root_ids: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and node ids of every (row, root) pair, grouped by root."""
    return np.tile(np.arange(num_rows), len(root_ids)), np.repeat(root_ids, num_rows)


def descend(
    nodes: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray,
    limits: TreeLimits | None = None,
) -> np.ndarray:
    """Traverse from each starting node and return the leaf ids. Nodes whose split violates ``limits`` are leaves."""
    is_internal = nodes["feature"] != NO_SPLIT
    if limits is not None:
        is_internal &= limits.allow_split(nodes)
    left = nodes["left"].astype(np.intp)
    feature = nodes["feature"].copy()
    threshold = nodes["bin"].copy()
    node_ids = node_ids.astype(np.intp)
    flat_bins = bins.ravel()
    active = np.flatnonzero(is_internal.take(node_ids))
    current = node_ids.take(active)
    offsets = rows.take(active) * bins.shape[1]
    while len(active):
        current = left.take(current) + (
            flat_bins.take(offsets + feature.take(current)) > threshold.take(current)
        )
        if not (still_active := is_internal.take(current)).all():
            node_ids[active], remaining = current, np.flatnonzero(still_active)
            active = active.take(remaining)
            current = current.take(remaining)
            offsets = offsets.take(remaining)
    return node_ids


def predict_per_tree(
    nodes: np.ndarray, roots: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return the predictions of the trees with the given roots, one row per tree."""
    return nodes["value"][
        descend(nodes, bins, *assign_rows_to_roots(roots, len(bins)))
    ].reshape(len(roots), len(bins))


def build_histograms(
    open_ids: np.ndarray,
    feature_ids: np.ndarray,
    limits: TreeLimits,
    samples: Samples,
    bins: np.ndarray,
) -> np.ndarray:
    """Aggregate the samples in the open nodes by node, sampled feature and bin.

    The first axis holds the counts, the weighted target sums and, for weighted samples, the weight sums.
    """
    stats = [np.ones(len(samples.row)), samples.target]
    if samples.weight is not None:
        stats = [stats[0], samples.target * samples.weight, samples.weight]
    node_indices = np.searchsorted(open_ids, samples.node)
    histograms = np.zeros((len(stats), feature_ids.size * limits.bins))
    chunk_size = max(1, _CACHE_CHUNK_CELLS // limits.drawn)
    for start in range(0, len(node_indices), chunk_size):
        rows = samples.row[start : start + chunk_size]
        node_idx = node_indices[start : start + chunk_size]
        row_bins = (
            bins[rows]
            if limits.drawn == limits.features
            else bins.take(feature_ids[node_idx] + rows[:, None] * limits.features)
        )
        cells = row_bins + np.arange(limits.drawn) * limits.bins
        cells += node_idx[:, None] * (limits.drawn * limits.bins)
        for hist, values in zip(histograms, stats):
            # Unpickled arrays have a separate dtype instance, which makes add.at 20x slower without the view.
            np.add.at(
                hist,
                cells.ravel(),
                values[start : start + chunk_size]
                .repeat(limits.drawn)
                .view(hist.dtype),
            )
    return histograms.reshape(len(stats), *feature_ids.shape, limits.bins)


def build_shared_histograms(
    open_ids: np.ndarray,
    chains: np.ndarray,
    limits: TreeLimits,
    samples: Samples,
    bins: np.ndarray,
) -> np.ndarray | None:
    """Compute the ``build_histograms`` result by sharing work across ``chains``, or return None if it saves nothing.

    When chains have similar trees, the rows form a few groups with the same node assignment in every chain. Each
    group is pre-aggregated by bin for all chains at once, and only those partial sums are added to the nodes.
    """
    unique_chains, chain_idx = np.unique(chains, return_inverse=True)
    max_groups = len(bins) // (_MIN_SHARING_FACTOR * limits.bins)
    if (
        limits.drawn < limits.features
        or len(unique_chains) < _MIN_SHARING_FACTOR
        or not max_groups
    ):
        return None
    node_indices = np.searchsorted(open_ids, samples.node)
    assignments = np.full((len(bins), len(unique_chains)), len(open_ids))
    group = np.zeros(len(bins), int)
    assignments[samples.row, chain_idx[node_indices]] = node_indices
    for node_idx in assignments.T:
        _, first_rows, group = np.unique(
            group * (len(open_ids) + 1) + node_idx,
            return_index=True,
            return_inverse=True,
        )
        if len(first_rows) > max_groups:
            return None

    stats = (
        [samples.target]
        if samples.weight is None
        else [samples.target * samples.weight, samples.weight]
    )
    row_stats = np.zeros((*assignments.shape, len(stats)))
    row_stats[samples.row, chain_idx[node_indices]] = np.column_stack(stats)
    row_stats = row_stats.reshape(len(bins), -1)
    node_offsets = assignments[first_rows] * limits.bins
    group_offsets = (group * limits.bins).astype(
        np.min_scalar_type(len(first_rows) * limits.bins)
    )
    # The extra node slot collects rows that are not in any of a chain's open nodes.
    histograms = np.zeros(
        (1 + len(stats), len(open_ids) + 1, limits.features, limits.bins)
    )
    for feature, column in enumerate(bins.T):
        counts = np.bincount(keys := group_offsets + column)
        nonempty = np.flatnonzero(counts)
        sums = np.add.reduceat(
            row_stats.take(np.argsort(keys, kind="stable"), 0),
            (counts.cumsum() - counts)[nonempty],
        )
        cells = (
            node_offsets[nonempty // limits.bins] + nonempty[:, None] % limits.bins
        ).ravel()
        for hist, values in zip(
            histograms,
            [
                counts[nonempty].repeat(len(unique_chains)),
                *sums.reshape(-1, len(stats)).T,
            ],
        ):
            hist[:, feature] = np.bincount(
                cells, values, len(hist) * limits.bins
            ).reshape(len(hist), -1)
    return histograms[:, :-1]


def find_best_splits(
    histograms: np.ndarray, feature_ids: np.ndarray, min_leaf: np.ndarray
) -> np.ndarray:
    """Return the split that most reduces each open node's squared error; the gain is 0 if no split reduces it."""
    chunk_size = max(1, _CACHE_CHUNK_CELLS // histograms[:, 0].size)
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, len(feature_ids), chunk_size)
    )
    gains = np.concatenate(
        [
            _compute_split_gains(histograms[:, chunk], min_leaf[chunk])
            for chunk in chunks
        ]
    ).reshape(len(feature_ids), -1)
    # Break ties by taking the first split. The tolerance makes this independent of summation order.
    best_idx = (
        gains >= gains.max(axis=1, keepdims=True) * (1 - _ROUNDING_TOLERANCE)
    ).argmax(axis=1)

    splits = np.zeros(len(feature_ids), SPLIT_DTYPE)
    node_idx = np.arange(len(feature_ids))
    slot, splits["bin"] = np.divmod(best_idx, histograms.shape[-1])
    splits["feature"] = feature_ids[node_idx, slot]
    best_hist = histograms[:, node_idx, slot]
    left_mask = _build_split_masks(histograms.shape[-1])[0].T[splits["bin"]]
    stats = np.stack(
        [
            np.vecdot(best_hist, left_mask),
            np.vecdot(best_hist, 1 - left_mask),
            best_hist.sum(axis=-1),
        ],
        -1,
    )
    splits["taxis"], splits["value"] = stats[0], stats[1] / np.where(
        _get_weights(stats) > 0, _get_weights(stats), 1.0
    )
    children_differ = ~np.isclose(
        splits["value"][:, 0], splits["value"][:, 1], _ROUNDING_TOLERANCE, 0
    )
    splits["gain"] = gains[node_idx, best_idx] * children_differ
    return splits


def _compute_split_gains(histograms: np.ndarray, min_leaf: np.ndarray) -> np.ndarray:
    """Return the squared error reduction from splitting after each bin; 0 where a child would be too small."""
    bins = histograms.shape[-1]
    left, right = (
        (histograms.reshape(-1, bins) @ mask).reshape(histograms.shape)
        for mask in _build_split_masks(bins)
    )
    left_weight = _get_weights(left)
    right_weight = _get_weights(right)
    denominator = left_weight * right_weight * (left_weight + right_weight)
    is_valid = (np.minimum(left[0], right[0]) >= min_leaf[:, None, None]) & (
        denominator > 0
    )
    numerator = np.square(left[1] * right_weight - right[1] * left_weight)
    return np.divide(
        numerator, denominator, out=np.zeros_like(denominator), where=is_valid
    )


def _get_weights(stats: np.ndarray) -> np.ndarray:
    return stats[2] if len(stats) > 2 else stats[0]


@cache
def _build_split_masks(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right masks, where entry [bin, split] is 1 if the bin is on that side of the split."""
    left = np.triu(np.ones((bins, bins)))
    return left, 1 - left
