"""Tests for Ptolemaic bounds and k-means against brute-force distance computation."""

from __future__ import annotations

from collections import Counter
from math import inf, nan
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm import plain
from tests.llm.corpus import create_documents_df, with_conflicting_columns
from wedgework.llm import clustering, queries
from wedgework.llm.clustering import KMeans, cluster_vectors
from wedgework.llm.pivots import MAX_DISTANCE, CentroidIndex, Pivots

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
MALFORMED_VECTORS = [
    None,
    [],
    [1.0],
    [0.0] * 5000,
    [None, 0.0],
    [nan, 0.0],
    [0.0, -inf],
    [1e300, 0.0],
]
# For each pair, (6 * step) ** 2 just fits in int32 or int64 with the first value and overflows
# with the second.
GRID_STEPS = [1, 12345, 2**50 + 1, *(7723, 7724), *(506_166_749, 506_166_750)]


def search(points, centroids, n_pivots: int):
    pivots = Pivots(centroids[:n_pivots])
    return CentroidIndex(centroids, pivots).nearest(points, pivots.distances(points))


@settings(max_examples=700, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 999), st.integers(1, 3), st.sampled_from(GRID_STEPS))
def test_rounding_never_prunes_nearest_centroid(seed, n_dimensions, step):
    # On a small grid many points are concyclic or collinear, which makes the bound tight.
    rng = np.random.default_rng(seed)
    points, centroids = (step * rng.integers(-3, 4, (n, n_dimensions)) for n in (40, 9))
    result = search(points, centroids, n_pivots=4)
    for point, cluster, distance in zip(
        points.tolist(), result.cluster, result.distance
    ):
        distances = [plain.squared_distance(point, c) for c in centroids.tolist()]
        assert cluster == distances.index(min(distances))
        assert distance == min(*distances, MAX_DISTANCE)


def test_bounds_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (100, 16))
    points = centroids.repeat(10, axis=0) + rng.integers(-100, 100, (1000, 16))
    result = search(points, centroids, n_pivots=8)
    assert (
        result.cluster == np.arange(1000) // 10
    ).all() and result.n_checked.mean() < 5


def assert_matches_reference_kmeans(spark, rows, n_clusters):
    members, centroids = plain.k_means(rows, 2, n_clusters)
    vectors_df = with_conflicting_columns(
        create_documents_df(spark, rows, VECTORS_SCHEMA)
    )
    result = cluster_vectors(vectors_df, KMeans(2, n_clusters))
    assert_rows_equal(
        result.members.drop("n_checked"),
        [(i, c, min(d, MAX_DISTANCE)) for i, c, d in members],
    )
    cluster_dists = [
        [d for _, cluster, d in members if cluster == c] for c in range(len(centroids))
    ]
    assert_rows_equal(
        result.centroids,
        [
            (c, centroids[c], len(d), min(sum(d), MAX_DISTANCE))
            for c, d in enumerate(cluster_dists)
        ],
    )
    assert result.inertia == min(sum(map(sum, cluster_dists)), MAX_DISTANCE)
    return cluster_dists


def test_handles_ties_duplicates_and_malformed_vectors(spark):
    rng = Random(1)
    rows = [
        (i % 50, [rng.randint(-2, 1) / 64, rng.uniform(-0.03, 0)]) for i in range(90)
    ]
    rows += [
        *[(7, [0.5, 0.5])] * 40,
        (None, [-1.0, 0.0]),
        *enumerate(MALFORMED_VECTORS, 100),
    ]
    assert [] in assert_matches_reference_kmeans(spark, rows, n_clusters=12)


def test_large_components_are_summed_and_compared_exactly(spark):
    rows = [(i, [(i % 5 - 2) * 2.0**45 + i, -(2.0**46)]) for i in range(9000)]
    assert_matches_reference_kmeans(spark, rows, n_clusters=2)


def test_point_packing_is_lossless_for_all_integer_widths():
    boundaries = [
        sign * 2**n + delta
        for n in (7, 15, 31)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    batches = [
        pa.record_batch({"id": [x], "vector": [[x + 0.5, -0.5]]}) for x in boundaries
    ]
    packed = pa.concat_arrays(
        batch["point"] for batch in clustering._pack_points(1, batches)
    )
    assert clustering._unpack_points(packed, 2).tolist() == [
        [x, -1] for x in boundaries
    ]
    assert [len(point) // 2 for point in packed.to_pylist()] == [
        1,
        2,
        2,
        1,
        2,
        4,
        4,
        2,
        4,
        8,
        8,
        4,
    ]


@pytest.mark.parametrize(
    "good", [[], [(None, [1.0, 2.0]), (3, [0.0, 0.0])]], ids=["none", "two"]
)
def test_handles_fewer_vectors_than_clusters(spark, good):
    assert_matches_reference_kmeans(
        spark, [*good, *enumerate(MALFORMED_VECTORS[: len(good)])], n_clusters=5
    )


def test_rejects_centroids_too_large_for_a_task():
    with pytest.raises(ValueError, match="too large"):
        KMeans(n_dimensions=4096, n_clusters=100_000)


def test_vector_clusters_query_matches_reference(spark, medium_dir):
    rows = [row[:2] for row in read_table_rows(medium_dir, "embeddings")]
    members, centroids = plain.k_means(rows, 64, 16)
    inertias = Counter()
    for _, cluster, distance in members:
        inertias[cluster] += distance
    digests = [plain.digest(",".join(map(str, centroid))) for centroid in centroids]
    assert_rows_equal(
        queries.vector_clusters(spark, medium_dir),
        [(i, c, d, inertias[c], inertias.total(), digests[c]) for i, c, d in members],
    )
