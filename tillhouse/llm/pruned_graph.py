"""Build and search a proximity graph over one shard of unit vectors within a single task.

Based on Subramanya et al., "DiskANN" (2019). Points are identified by row index, and adjacency
lists are rows of neighbor indices padded with -1. Searches are batched and vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

# Prune an edge when an already selected neighbor is this many times closer to its target.
ALPHA = 1.2
NUM_MEDOIDS = 8

_UNVISITED = np.float32(-2)
_SEARCH_BATCH_SIZE = 256
_ELEMENTS_PER_BATCH = 2**15


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return medoids of well-separated clusters, so searches cannot all get stuck in one."""
    seed_cosines = [points @ points[0]]
    for _ in range(NUM_MEDOIDS - 1):
        seed_cosines.append(points @ points[np.max(seed_cosines, axis=0).argmin()])
    labels = np.argmax(seed_cosines, axis=0)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.unique((centroids @ points.T).argmax(axis=1))


def paired_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair of rows in `left_rows` and `right_rows`."""
    cosines = np.empty(len(left_rows), left.dtype)
    step = _ELEMENTS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(cosines), step):
        batch = slice(start, start + step)
        lhs = left.take(left_rows[batch], axis=0)
        rhs = right.take(right_rows[batch], axis=0)
        cosines[batch] = np.einsum("ij,ij->i", lhs, rhs)
    return cosines


def _padded_lists(
    sources: np.ndarray, targets: np.ndarray, num_points: int
) -> np.ndarray:
    """Convert edges sorted by source into one padded adjacency list per point."""
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    adjacency = np.full((num_points, slots.max(initial=0) + 1), -1, np.int32)
    adjacency[sources, slots] = targets
    return adjacency


def _adjacency_bitsets(
    sources: np.ndarray, targets: np.ndarray, num_points: int
) -> np.ndarray:
    """Encode each point's neighbors as a bitset, so one OR reduction expands a whole frontier."""
    adjacency = np.zeros((num_points, num_points + -num_points % 64), bool)
    adjacency[sources, targets] = True
    return np.packbits(adjacency, axis=1).view(np.uint64)


def _greedy_search(
    points: np.ndarray,
    bitsets: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    threshold: float = np.inf,
) -> np.ndarray:
    """Return each query's cosine similarity to the points it visits, and _UNVISITED elsewhere.

    For range searches, the beam holds every point at or above `threshold` plus `beam_width` more.
    """
    cosines = np.full((len(queries), len(points)), _UNVISITED)
    cosines[:, entry_points] = queries @ points[entry_points].T
    pending = cosines > _UNVISITED
    active = np.arange(len(queries))
    cutoff_index = -min(beam_width, len(points))
    while len(active):
        scores = cosines[active]
        cutoff = np.sort(np.where(scores < threshold, scores, _UNVISITED))[
            :, cutoff_index, None
        ]
        rows, frontier = _nonzero_indices(pending[active] & (scores >= cutoff))
        pending[active[rows], frontier] = False
        row_offsets = np.flatnonzero(np.diff(rows, prepend=-1))
        active = active[rows[row_offsets]]
        neighbors = np.bitwise_or.reduceat(bitsets[frontier], row_offsets).view(
            np.uint8
        )
        neighbors = np.unpackbits(neighbors, axis=1, count=len(points)).view(bool)
        rows, unvisited = _nonzero_indices(neighbors & (cosines[active] == _UNVISITED))
        cosines[active[rows], unvisited] = paired_cosines(
            queries, active[rows], points, unvisited
        )
        pending[active[rows], unvisited] = True
    return cosines


def _nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(matrix), matrix.shape[1])


def robust_prune(
    points: np.ndarray, sources: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Repeatedly select each source's nearest candidate and prune those it makes redundant."""
    vectors = points[candidates]
    rows = np.arange(len(sources))
    distance = 1 - np.einsum("ijk,ik->ij", vectors, points[sources])
    distance[candidates < 0] = np.inf
    scaled_pairwise_distance = ALPHA * (1 - vectors @ vectors.transpose(0, 2, 1))
    neighbors = np.full((len(sources), max_degree), -1, np.int32)
    for i in range(max_degree):
        nearest = distance.argmin(axis=1)
        neighbors[:, i] = np.where(
            distance[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        distance[scaled_pairwise_distance[rows, nearest] <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return neighbors


def build(points: np.ndarray, max_degree: int, beam_width: int) -> np.ndarray:
    """Build the graph's adjacency lists by inserting points in batches of increasing size.

    A point's candidate neighbors are the closest points visited while searching for it. Reverse
    edges are then added, subject to pruning.
    """
    entry_points = find_medoids(points)
    adjacency = np.full((len(points), max_degree), -1, np.int32)
    pending = np.setdiff1d(np.arange(len(points)), entry_points)
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(points) - len(pending), _SEARCH_BATCH_SIZE)]
        )
        bitsets = _adjacency_bitsets(
            _nonzero_indices(adjacency >= 0)[0], adjacency[adjacency >= 0], len(points)
        )
        cosines = _greedy_search(
            points, bitsets, entry_points, points[batch], beam_width
        )
        num_candidates = min(2 * max_degree, len(points))
        candidates = np.argpartition(cosines, -num_candidates)[:, -num_candidates:]
        candidates[np.take_along_axis(cosines, candidates, axis=1) == _UNVISITED] = -1
        adjacency[batch] = robust_prune(points, batch, candidates, max_degree)

        rows, slots = np.nonzero(adjacency[batch] >= 0)
        targets = adjacency[batch[rows], slots]
        order = np.lexsort((-cosines[rows, targets], targets))
        incoming = _padded_lists(targets[order], batch[rows[order]], len(points))[
            :, :max_degree
        ]
        targets = np.unique(targets)
        for target_batch in np.array_split(
            targets, len(targets) // _SEARCH_BATCH_SIZE + 1
        ):
            merged_neighbors = np.hstack(
                [adjacency[target_batch], incoming[target_batch]]
            )
            adjacency[target_batch] = robust_prune(
                points, target_batch, merged_neighbors, max_degree
            )
    return adjacency


def range_search(
    points: np.ndarray,
    edges: tuple[np.ndarray, np.ndarray],
    queries: np.ndarray,
    beam_width: int,
    threshold: float,
) -> np.ndarray:
    """Return a boolean matrix of the points found per query with cosine similarity >= `threshold`.

    Edges are treated as undirected because pruning leaves many points in dense clusters with no
    incoming edges.
    """
    sources, targets = edges
    bitsets = _adjacency_bitsets(
        np.r_[sources, targets], np.r_[targets, sources], len(points)
    )
    entry_points = find_medoids(points)
    return np.vstack(
        [
            _greedy_search(points, bitsets, entry_points, batch, beam_width, threshold)
            >= threshold
            for batch in np.array_split(queries, len(queries) // _SEARCH_BATCH_SIZE + 1)
        ]
    )
