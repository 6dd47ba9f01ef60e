"""Test that PageRank iterations shuffle only scores, not edges or vertex IDs."""

from __future__ import annotations

from random import Random

from tests.brute_force import ReferenceGraph
from tests.helpers import NO_BROADCAST_CONF, assert_rows_equal, create_edges_df
from tests.volume.shuffles import measure_shuffles
from wedgework import Graph
from wedgework.operators import ranking
from wedgework.session import overridden


def reference_scores(graph: ReferenceGraph, iterations: int) -> dict:
    weights = {
        v: {x: 1 + len(graph.common(v, x)) for x in neighbors}
        for v, neighbors in graph.neighbors.items()
    }
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        contribs = {v: scores[v] / sum(weights[v].values()) for v in weights}
        scores = {
            v: 0.15 / len(weights)
            + 0.85 * sum(contribs[x] * w for x, w in weights[v].items())
            for v in weights
        }
    return scores


def test_twenty_iterations_shuffle_few_rows_per_edge(spark):
    rng = Random(1)
    ids = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**44), 2**44) for _ in range(4000))]
    edges = [
        (rng.choice(ids[:n]), rng.choice(ids)) for n in (3, 4000) for _ in range(8000)
    ]
    reference = ReferenceGraph(edges)
    with overridden(spark, NO_BROADCAST_CONF):
        graph = Graph.from_edges(create_edges_df(spark, edges))
        result_df, shuffled_rows = measure_shuffles(
            lambda: ranking.triangle_weighted_rank(graph)
        )
    assert_rows_equal(result_df, reference_scores(reference, 20).items())
    max_messages = 20 * (spark.sparkContext.defaultParallelism + 1) ** 2
    assert shuffled_rows < 6 * len(reference.edges) + max_messages


def test_varying_iteration_counts_with_fewer_vertices_than_stripes(spark, monkeypatch):
    monkeypatch.setattr(ranking, "STEPS_PER_TABLE", 2)
    edges = [(1, 2), (2, 3), (1, 3), (3, 4)]
    graph = Graph.from_edges(create_edges_df(spark, edges))
    for iterations in (0, 1, 5):
        expected = reference_scores(ReferenceGraph(edges), iterations)
        assert_rows_equal(
            ranking.triangle_weighted_rank(graph, iterations), expected.items()
        )
    assert_rows_equal(
        ranking.triangle_weighted_rank(
            Graph.from_edges(create_edges_df(spark, [(1, 1)]))
        ),
        [],
    )
