"""Exact nearest-neighbor search with pivots, based on LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a point's and an entry's distances to any pivot
is a lower bound on the distance between them. Entries are evaluated in ascending order of this
bound until it exceeds the best distance found.
"""

from typing import NamedTuple

import numpy as np

# Tolerance subtracted from each bound, relative to its distances; far exceeds any rounding error.
EPSILON = 1e-12


class NearestNeighbors(NamedTuple):
    """Each point's nearest entry and squared distance, and the number of distance evaluations."""

    entry: np.ndarray
    distance: np.ndarray
    evaluations: int


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared distances between integer vectors; `others` may be a single point."""
    difference = points - others
    return np.einsum("ij,ij->i", difference, difference)


def choose_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select `count` pivots from the candidates by farthest-first traversal."""
    pivots = []
    min_distances = squared_distances(candidates, candidates[0])
    for _ in range(count):
        pivots.append(candidates[min_distances.argmax()])
        new_distances = squared_distances(candidates, pivots[-1])
        min_distances = (
            np.minimum(min_distances, new_distances)
            if len(pivots) > 1
            else new_distances
        )
    return np.array(pivots)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per point and one column per pivot."""
    return np.sqrt(
        np.stack([squared_distances(points, pivot) for pivot in pivots], axis=1)
    )


def find_nearest_entries(
    points: np.ndarray,
    point_pivot_dists: np.ndarray,
    entries: np.ndarray,
    pivots: np.ndarray,
) -> NearestNeighbors:
    """Find the nearest entry to each point, given the points' precomputed `pivot_distances`.

    Ties are broken by the lowest entry index.
    """
    bounds = np.zeros((len(points), len(entries)))
    for point_dist, entry_dist in zip(
        point_pivot_dists.T[:, :, None], pivot_distances(entries, pivots).T
    ):
        np.maximum(
            bounds,
            np.abs(point_dist - entry_dist) - EPSILON * (point_dist + entry_dist.max()),
            out=bounds,
        )
    best_entry = np.zeros(len(points), np.int64)
    best_dist = np.full(len(points), np.iinfo(np.int64).max)
    active, evaluations = np.arange(len(points)), 0
    for candidates in np.argsort(bounds, axis=1).T:
        can_improve = bounds[active, candidates[active]] <= np.sqrt(best_dist[active])
        active = active[can_improve]
        entry_idx = candidates[active]
        prev_dist = best_dist[active]
        dist = squared_distances(points[active], entries[entry_idx])
        is_better = (dist < prev_dist) | (
            (dist == prev_dist) & (entry_idx < best_entry[active])
        )
        best_entry[active[is_better]], best_dist[active[is_better]] = (
            entry_idx[is_better],
            dist[is_better],
        )
        evaluations += len(active)
    return NearestNeighbors(best_entry, best_dist, evaluations)
