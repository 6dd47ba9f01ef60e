"""Test estimators, sampling and random graphs against exact counts."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from math import comb, sqrt

import pytest

from tests.brute_force import ReferenceGraph
from tests.helpers import (
    SALTED_JOIN_CONF,
    assert_rows_equal,
    create_edges_df,
    collect_rows,
    read_table_rows,
)
from tests.samples import SAMPLE_EDGES, clique
from wedgework import Graph
from wedgework.operators import sampling
from wedgework.session import overridden

# Adversarial cases for naive edge sampling: one edge shared by many triangles, one diagonal shared
# by most cycles, and vertices whose wedges are all closed.
SKEWED_EDGES = [
    (0, 1),
    *product([0, 1], range(2, 400)),
    *clique(range(500, 525)),
    *[(0, 2)] * 300,
]
SEEDS = range(3)


@pytest.fixture(scope="module", params=["accounts", "lopsided"])
def rows(request, medium_dir):
    return (
        SKEWED_EDGES
        if request.param == "lopsided"
        else read_table_rows(medium_dir, "graph_edges")
    )


@pytest.fixture(scope="module")
def graph(spark, rows):
    return Graph.from_edges(create_edges_df(spark, rows))


@pytest.fixture(scope="module")
def plain(rows):
    return ReferenceGraph(rows)


@pytest.mark.parametrize("seed", SEEDS)
def test_triangle_estimate(spark, rows, plain, seed):
    [(estimate,)] = collect_rows(
        sampling.estimate_triangles(create_edges_df(spark, rows), seed=seed)
    )
    exact = len(plain.triangles)
    assert abs(estimate - exact) <= 0.03 * exact + 20 * sqrt(exact)


@pytest.mark.parametrize("seed", SEEDS)
def test_quadrilateral_estimate(graph, plain, seed):
    [(estimate,)] = collect_rows(sampling.estimate_quadrilaterals(graph, seed=seed))
    exact = len(plain.quadrilaterals)
    assert abs(estimate - exact) <= 0.03 * exact + 40 * sqrt(exact)


@pytest.mark.parametrize("seed", SEEDS)
def test_vertex_triangle_estimates(graph, plain, seed):
    actual = collect_rows(sampling.estimate_vertex_triangles(graph, seed=seed))
    assert sorted(row[:2] for row in actual) == sorted(
        (v, plain.degree(v)) for v in plain.neighbors
    )
    assert all(0 <= estimate <= comb(degree, 2) for _, degree, estimate in actual)
    total = 3 * len(plain.triangles)
    assert sum(abs(n - plain.triangles_at[v]) for v, _, n in actual) <= total / 3 + 20
    assert abs(sum(n for _, _, n in actual) - total) <= 0.05 * total + 20 * sqrt(total)


def test_clustering_by_degree(graph, plain):
    degree_buckets = defaultdict(list)
    for vertex in plain.neighbors:
        degree_buckets[1 << plain.degree(vertex).bit_length() - 1].append(vertex)
    degree_buckets.pop(1, None)
    expected = []
    for min_degree, vertices in sorted(degree_buckets.items()):
        n_wedges = sum(comb(plain.degree(v), 2) for v in vertices)
        coefficient = sum(plain.triangles_at[v] for v in vertices) / n_wedges
        expected.append(
            (min_degree, len(vertices), n_wedges, pytest.approx(coefficient, abs=0.02))
        )
    assert (
        sorted(collect_rows(sampling.estimate_clustering_by_degree(graph))) == expected
    )


def test_two_hop_reach(graph, plain):
    actual = collect_rows(sampling.estimate_two_hop_reach(graph))
    assert sorted(row[:2] for row in actual) == sorted(
        (v, plain.degree(v)) for v in plain.neighbors
    )
    n_within_tolerance = 0
    for vertex, degree, reach in actual:
        exact = (
            len(plain.around(vertex).union(*map(plain.around, plain.around(vertex))))
            - 1
        )
        assert reach >= degree
        n_within_tolerance += abs(reach - exact) <= max(2, 0.1 * exact)
    assert n_within_tolerance >= 0.99 * len(actual)


def test_quadrilateral_sample_is_uniform(graph, plain):
    sample = collect_rows(sampling.sample_quadrilaterals(graph))
    assert len(sample) == len(set(sample) & plain.quadrilaterals) == 1000
    hub = max(plain.neighbors, key=plain.degree)
    for predicate in (
        lambda ids: hub in ids,
        lambda ids: plain.edges.issuperset(clique(ids)),
    ):
        expected_fraction = sum(map(predicate, plain.quadrilaterals)) / len(
            plain.quadrilaterals
        )
        assert sum(map(predicate, sample)) / 1000 == pytest.approx(
            expected_fraction, abs=0.06
        )


def test_oversized_sample_returns_all_quadrilaterals(spark, plain_zoo):
    graph = Graph.from_edges(create_edges_df(spark, SAMPLE_EDGES))
    assert_rows_equal(
        sampling.sample_quadrilaterals(graph, size=10_000), plain_zoo.quadrilaterals
    )


def test_estimate_depends_on_seed_but_not_row_order_or_plan(spark):
    def estimate(rows, seed):
        return collect_rows(
            sampling.estimate_triangles(create_edges_df(spark, rows), seed=seed)
        )

    baseline = estimate(SKEWED_EDGES, seed=1)
    assert baseline != estimate(SKEWED_EDGES, seed=2)
    with overridden(spark, SALTED_JOIN_CONF):
        assert baseline == estimate([(b, a) for a, b in reversed(SKEWED_EDGES)], seed=1)


def test_reach_does_not_depend_on_row_order(spark):
    rows = [(0, leaf) for leaf in range(1, 3000)] + [
        (leaf, -leaf) for leaf in range(1, 3000)
    ]
    baseline_df, reordered_df = (
        sampling.estimate_two_hop_reach(Graph.from_edges(create_edges_df(spark, edges)))
        for edges in (rows, [(b, a) for a, b in reversed(rows)])
    )
    assert_rows_equal(baseline_df, collect_rows(reordered_df))
