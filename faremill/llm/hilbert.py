"""Randomly rotated and shifted Hilbert curves that tend to map vectors with similar directions to nearby keys."""

import numpy as np

CURVE_DIMENSIONS = 12
CURVE_BITS = 5
# Maximum random shift of a curve's grid, as a fraction of each axis.
SHIFT = 0.25


def compute_curve_keys(vectors: np.ndarray, curve_id: int, seed: int) -> np.ndarray:
    """Return the Hilbert index of each vector's direction on curve ``curve_id``. Vectors must be non-zero."""
    rng = np.random.default_rng([seed, curve_id])
    dimensions = vectors.shape[1]
    basis, _ = np.linalg.qr(
        rng.standard_normal((dimensions, min(dimensions, CURVE_DIMENSIONS)))
    )
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    projected = (
        scaled
        @ basis
        * np.sqrt(dimensions)
        / np.linalg.norm(scaled, axis=1, keepdims=True)
    )
    # The projections are roughly standard normal, so an approximate normal CDF spreads them evenly across cells.
    quantiles = (1 + np.tanh(0.85 * projected)) / 2
    shifted = quantiles * (1 - SHIFT) + rng.uniform(0, SHIFT, basis.shape[1])
    return hilbert_index((shifted * 2**CURVE_BITS).astype(np.int64), CURVE_BITS)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates.

    Uses the algorithm from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coordinates.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
