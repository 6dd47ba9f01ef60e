"""Exact nearest-centroid search for integer points, pruned with Ptolemaic lower bounds.

For a point x, a centroid c and two pivots p and q, Ptolemy's inequality gives

    |xc| >= abs(|xp| |cq| - |xq| |cp|) / |pq|

from precomputed distances (Hetland, Skopal, Lokoč and Beecks, "Ptolemaic Access
Methods", 2013). A centroid whose bound exceeds the best distance so far can be skipped without
computing its exact distance.
"""

from __future__ import annotations

from functools import cached_property
from itertools import permutations
from typing import NamedTuple

import numpy as np

# Pivot distances are rounded to 24 bits, so a product of two has a relative error of about
# 2 ** -23. Each bound is relaxed by eight times that, so it never overestimates the distance.
_TOLERANCE = 2.0**-20
MAX_DISTANCE = np.iinfo(np.int64).max


class NearestCentroids(NamedTuple):
    """Each point's nearest centroid, squared distance and number of exact distance computations."""

    cluster: np.ndarray
    distance: np.ndarray
    n_checked: np.ndarray


class Pivots:
    """Distinct reference points, each pair of which gives a Ptolemaic lower bound."""

    def __init__(self, points: np.ndarray):
        self.points = np.unique(points, axis=0)
        self._spans = self.distances(self.points).astype(float)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point to each pivot, in single precision."""
        columns = [
            np.linalg.norm((points - pivot).astype(float), axis=1)
            for pivot in self.points
        ]
        return np.column_stack(columns).astype(np.float32)

    def lower_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise distance lower bounds for two point sets, given their pivot distances."""
        left = left.T.astype(float, order="C")
        right = right.astype(float)
        bounds = np.zeros((len(right), left.shape[1]))
        # The two orderings of a pivot pair cover both signs inside abs, one matrix product each.
        for p, q in permutations(range(len(self.points)), 2):
            weights = (
                right[:, [q, p]] * (1 - _TOLERANCE, -1 - _TOLERANCE) / self._spans[p, q]
            )
            np.maximum(bounds, weights @ left[[p, q]], out=bounds)
        return bounds.T


class CentroidIndex:
    """A search index of centroids and their precomputed pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: Pivots):
        self.centroids, self._pivots = centroids, pivots
        self._to_pivots = pivots.distances(centroids)
        self._largest = int(np.abs(centroids).max())

    @cached_property
    def _narrowed(self) -> np.ndarray:
        return self.centroids.astype(_smallest_int_dtype(self._largest), copy=False)

    def nearest(
        self, points: np.ndarray, pivot_distances: np.ndarray
    ) -> NearestCentroids:
        """Find the nearest centroid for each point.

        Centroids are checked in ascending lower-bound order until the bound exceeds the best
        distance. Ties go to the lowest centroid index. Distances that overflow int64 are compared
        exactly, then reported as ``MAX_DISTANCE``.
        """
        max_diff = int(np.abs(points).max()) + self._largest
        exact_dtype = _smallest_int_dtype(max_diff**2 * points.shape[1])
        points = points.astype(exact_dtype)
        centroids = self._narrowed
        bounds = self._pivots.lower_bounds(pivot_distances, self._to_pivots)
        best, *remaining = np.argsort(bounds, axis=1).T
        best_dist = _squared_norms(points - centroids[best])
        rows = np.arange(len(points))
        n_checked = np.ones(len(points), np.int64)
        for candidates in remaining:
            rows = rows[bounds[rows, candidates[rows]] ** 2 <= best_dist[rows]]
            if not len(rows):
                break
            centroid_ids = candidates[rows]
            dist = _squared_norms(points[rows] - centroids[centroid_ids])
            is_better = (dist < best_dist[rows]) | (dist == best_dist[rows]) & (
                centroid_ids < best[rows]
            )
            best[rows[is_better]], best_dist[rows[is_better]] = (
                centroid_ids[is_better],
                dist[is_better],
            )
            n_checked[rows] += 1
        if exact_dtype is object:
            best_dist = np.minimum(best_dist, MAX_DISTANCE)
        return NearestCentroids(best, best_dist.astype(np.int64), n_checked)


def _smallest_int_dtype(max_value: int) -> type:
    return next(
        (dtype for dtype in (np.int32, np.int64) if max_value <= np.iinfo(dtype).max),
        object,
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
