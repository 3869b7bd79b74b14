"""Shifted Hilbert curves over random projections of a set of vectors.

See Liao, Lopez and Leutenegger, "High Dimensional Similarity Search With Space Filling Curves"
(2001), and Skilling, "Programming the Hilbert curve" (2004).
"""

from collections.abc import Iterator

import numpy as np

AXES = 16
BITS_PER_AXIS = 8

_GRID_SHIFT = 0.1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of grid coordinates, all below ``2 ** bits``.

    Each key is a row of bytes in big-endian order.
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (invert_mask ^ low_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


class HilbertCurves:
    """Hilbert orderings in which vectors with a large inner product tend to be close together.

    An extra coordinate lifts each vector onto the sphere of ``radius``, the maximum norm, and
    queries are scaled onto that sphere. This reduces maximum inner product search to nearest
    neighbour search. ``sample`` is only used to fit the grid's bin edges.
    """

    def __init__(self, sample: np.ndarray, radius: float, count: int, seed: int):
        rng = np.random.default_rng(seed)
        self._radius = radius
        lifted = self._lifted(sample)
        self._centre = lifted.mean(axis=0)
        self._projections = rng.standard_normal((count, AXES, lifted.shape[1]))
        if lifted.shape[1] >= AXES:
            self._projections = np.linalg.qr(self._projections.mT).Q.mT
        # Bin edges are quantiles, with an independent random shift for each curve and axis.
        quantiles = np.arange(1, 1 << BITS_PER_AXIS) / (1 << BITS_PER_AXIS)
        self._grids = [
            [
                np.quantile(
                    coords, (quantiles + rng.uniform(-1, 1) * _GRID_SHIFT).clip(0, 1)
                )
                for coords in projection @ (lifted - self._centre).T
            ]
            for projection in self._projections
        ]

    def keys(self, vectors: np.ndarray, as_queries: bool) -> Iterator[np.ndarray]:
        """Yield the Hilbert keys of all vectors, one array per curve."""
        if as_queries:
            vectors = (
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * self._radius
            )
        centred = (self._lifted(vectors) - self._centre).T
        for projection, grid in zip(self._projections, self._grids):
            cells = [
                edges.searchsorted(coords)
                for edges, coords in zip(grid, projection @ centred)
            ]
            yield hilbert_keys(np.array(cells, np.uint8), BITS_PER_AXIS)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._radius
        extra_coord = np.sqrt((1 - (scaled * scaled).sum(axis=1)).clip(min=0))
        return np.column_stack([scaled, extra_coord])
