"""Overlapping vector clusters, built from k-means codebooks that stay small at any scale.

Each level quantizes the residuals of the previous levels (residual quantization), so three
codebooks of 256 centroids define sixteen million cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CENTROIDS_PER_LEVEL = 256

_LLOYD_STEPS = 8
_LENGTH_BITS = 24


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension and any magnitude into float64 rows."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalized matrix for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, normalize_vectors(vectors.take(indices))


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=-1, keepdims=True) + (centroids**2).sum(axis=1)
    return squared_norms - 2 * points @ centroids.T


class CellQuantizer:
    """A residual quantizer with about `count` cells, fitted to a randomly ordered sample."""

    def __init__(self, sample: pa.ChunkedArray, count: int) -> None:
        matrices = [matrix for _, matrix in group_by_dimension(sample)] or [
            np.ones((1, 1))
        ]
        self._width = max(matrices, key=len).shape[1]
        residuals = np.vstack([self._to_width(matrix) for matrix in matrices])
        num_levels = max(math.ceil(math.log(count, CENTROIDS_PER_LEVEL)), 1)
        self._codebooks = []
        for level in range(num_levels):
            codebook_size = math.ceil(count ** (1 / num_levels))
            centroids = np.roll(residuals, -level * codebook_size, axis=0)[
                :codebook_size
            ].copy()
            for _ in range(_LLOYD_STEPS):
                assignments = _squared_distances(residuals, centroids).argmin(axis=1)
                for centroid_id in np.unique(assignments):
                    centroids[centroid_id] = residuals[assignments == centroid_id].mean(
                        axis=0
                    )
            residuals = residuals - centroids[assignments]
            self._codebooks.append(centroids)

    def _to_width(self, points: np.ndarray) -> np.ndarray:
        padding = max(self._width - points.shape[1], 0)
        return np.pad(points[:, : self._width], ((0, 0), (0, padding))).astype(
            np.float32
        )

    def nearest(self, points: np.ndarray, max_cells: int) -> np.ndarray:
        """Return up to `max_cells` nearby cells per point, with separate ids per dimension."""
        rows = np.arange(len(points))[:, None]
        residuals = self._to_width(points)[:, None]
        cells = np.zeros((len(points), 1), np.int64)
        for centroids in self._codebooks:
            distances = _squared_distances(residuals, centroids).reshape(
                len(points), -1
            )
            beam_ids, centroid_ids = np.divmod(
                np.argsort(distances)[:, :max_cells], len(centroids)
            )
            residuals = residuals[rows, beam_ids] - centroids[centroid_ids]
            cells = cells[rows, beam_ids] * len(centroids) + centroid_ids
        return cells << _LENGTH_BITS | points.shape[1]


class DenseCores:
    """Dense regions of a sample, small enough that any two members meet the similarity threshold.

    Members lie within half the threshold angle of the center, so this follows from the triangle
    inequality. A region is dense if one of its vectors has at least `min_members` sample neighbors.
    """

    def __init__(
        self, sample: pa.ChunkedArray, threshold: float, min_members: float
    ) -> None:
        self._reach = math.cos(math.acos(threshold) / 2) + 1e-9
        self._centers: dict[int, list[np.ndarray]] = {}
        for _, points in group_by_dimension(sample):
            adjacency = points @ points.T >= threshold
            while (members := adjacency[adjacency.sum(axis=1).argmax()]).sum() >= max(
                min_members, 8
            ):
                center = points[members].sum(axis=0)
                self._centers.setdefault(len(center), []).append(
                    center / np.linalg.norm(center)
                )
                adjacency = adjacency & ~members

    def containing(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the core containing each point, or 0 if there is none."""
        dim = points.shape[1]
        if dim not in self._centers:
            return np.zeros(len(points), np.int64)
        in_core = points @ np.array(self._centers[dim]).T >= self._reach
        return np.where(
            in_core.any(axis=1), in_core.argmax(axis=1) << _LENGTH_BITS | dim, 0
        )
