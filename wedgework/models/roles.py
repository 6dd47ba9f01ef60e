"""Cluster vertices into structural roles using k-means on their motif counts.

Motif counts are highly skewed: most vertices share a few feature vectors. Initialization that
ignores those frequencies converges to poor local optima, so the initial centroids come from the
best of several weighted k-means runs on a fixed-size grid summarizing all points. Lloyd's algorithm
then runs one aggregation over the full data per iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.operators.cycles import vertex_cycles
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import triangle_vertex_counts
from wedgework.plans.scratch import store
from wedgework.plans.tally import sum_by_key

COUNT_COLUMNS = ("degree", "n_triangles", "n_cycles")
_FEATURE_EXPRS = tuple(f"log1p({name})" for name in COUNT_COLUMNS)
_CELLS_PER_AXIS = 48
_SEEDING_TRIES = 16
_SEEDING_STEPS = 100
# Iteration stops once no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 2e-3


def vertex_roles(graph: Graph, n_roles: int = 6, seed: int = 0) -> DataFrame:
    """Return one row (vertex, degree, n_triangles, n_cycles, role) per vertex.

    The features are ln(1 + count) of the three counts. Roles are numbered from sparsest to densest.
    """
    vertices = store(
        sum_by_key(
            ["vertex"],
            graph.degrees.df,
            triangle_vertex_counts(graph),
            vertex_cycles(graph),
        ),
        **{
            name: f"max({feature}) + 1"
            for name, feature in zip(COUNT_COLUMNS, _FEATURE_EXPRS)
        },
    )
    if not vertices.n_rows:
        return vertices.df.withColumn("role", F.lit(0))
    grid_keys = [
        F.floor(F.log1p(name) / vertices.metrics[name] * _CELLS_PER_AXIS)
        for name in COUNT_COLUMNS
    ]
    centroids = _select_initial_centroids(
        *_group_means(vertices.df, grid_keys), n_roles, np.random.default_rng(seed)
    )
    while True:
        updated, _ = _group_means(vertices.df, [_nearest_centroid(centroids)])
        if (
            len(updated) == len(centroids)
            and _squared_distances(updated, centroids).min(1).max()
            < _CONVERGENCE_TOLERANCE**2
        ):
            return vertices.df.withColumn("role", _nearest_centroid(updated))
        centroids = updated


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = (
        " + ".join(
            f"pow({feature} - {value:.17e}, 2)"
            for feature, value in zip(_FEATURE_EXPRS, centroid)
        )
        for centroid in sorted(centroids.tolist(), key=sum)
    )
    candidates = ", ".join(
        f"struct({d} AS distance, {i} AS role)" for i, d in enumerate(distances)
    )
    return F.expr(f"array_min(array({candidates})).role")


def _group_means(
    vertices: DataFrame, group_keys: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and size of each group (a grid cell or a role)."""
    means = [
        F.expr(f"avg({feature}) AS mean{i}") for i, feature in enumerate(_FEATURE_EXPRS)
    ]
    summary = vertices.groupBy(*group_keys).agg(F.count("*").alias("n"), *means)
    columns = summary.columns[len(group_keys) :]
    stats = np.array(sorted(summary.select(*columns).collect()), dtype=float)
    return stats[:, 1:], stats[:, 0]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum((points[:, [i]] - centroids[:, i]) ** 2 for i in range(points.shape[1]))


def _select_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    if len(points) <= k:
        return points
    candidates = (
        _weighted_k_means(points, weights, k, rng) for _ in range(_SEEDING_TRIES)
    )
    return min(
        candidates,
        key=lambda centroids: weights @ _squared_distances(points, centroids).min(1),
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(1)
    for _ in range(_SEEDING_STEPS):
        assignments = (
            weights[:, None]
            * np.eye(k)[_squared_distances(points, centroids).argmin(1)]
        )
        totals = assignments.sum(0)[:, None]
        previous = centroids
        centroids = np.where(
            totals > 0, assignments.T @ points / totals.clip(1), centroids
        )
        if np.allclose(previous, centroids):
            break
    return centroids
