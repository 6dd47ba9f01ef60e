"""Test that pair scoring shuffles rows for the first hop but not the second."""

from __future__ import annotations

from math import log
from random import Random

from tests.brute_force import ReferenceGraph
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    create_edges_df,
    create_df,
)
from tests.volume.shuffles import measure_shuffles
from wedgework import Graph, settings
from wedgework.operators.similarity import score_pairs
from wedgework.session import overridden


def reference_scores(graph: ReferenceGraph, u: int, v: int) -> tuple:
    common = graph.common(u, v)
    degrees = (graph.degree(u), graph.degree(v))
    n_paths = sum(len(graph.common(x, v) - {u}) for x in graph.around(u) - {v})
    adamic_adar = sum((1 / log(graph.degree(x)) for x in common), 0.0)
    return (
        u,
        v,
        *degrees,
        len(common),
        adamic_adar,
        n_paths,
        len(common) / (sum(degrees) - len(common)),
    )


def test_shuffle_volume_scales_with_one_hop_neighbors(spark):
    rng = Random(3)
    reference = ReferenceGraph(
        (rng.randrange(400), rng.randrange(400)) for _ in range(8000)
    )
    pairs = sorted({tuple(sorted(rng.sample(range(400), 2))) for _ in range(1000)})
    with overridden(spark, NO_BROADCAST_CONF):
        graph = Graph.from_edges(create_edges_df(spark, reference.edges))
        pairs_df = create_df(spark, pairs, "u bigint, v bigint")
        result_df, shuffled_rows = measure_shuffles(
            lambda: score_pairs(graph, pairs_df)
        )
    assert_rows_equal(result_df, [reference_scores(reference, *pair) for pair in pairs])
    assert shuffled_rows < 4 * sum(min(map(reference.degree, pair)) for pair in pairs)


def test_scores_paths_with_hubs_at_any_position(spark):
    rng = Random(6)
    edges = [(rng.randrange(n), rng.randrange(60)) for n in (4, 60) for _ in range(150)]
    reference = ReferenceGraph(edges)
    pairs = [(u, v) for v in range(61) for u in range(v)]
    with overridden(spark, {**NO_BROADCAST_CONF, settings.HOT_KEY_ROWS: "9"}):
        graph = Graph.from_edges(create_edges_df(spark, edges))
        result_df = score_pairs(graph, create_df(spark, pairs, "u int, v int"))
        assert_rows_equal(
            result_df, [reference_scores(reference, *pair) for pair in pairs]
        )
