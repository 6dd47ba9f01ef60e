"""Test that k-core peeling does not reshuffle edges when the graph is too large to broadcast."""

from __future__ import annotations

from random import Random

from tests.brute_force import ReferenceGraph
from tests.helpers import NO_BROADCAST_CONF, assert_rows_equal, create_edges_df
from tests.volume.shuffles import measure_shuffles
from wedgework import Graph, settings
from wedgework.operators.peeling import core_numbers
from wedgework.session import overridden


def test_edges_are_shuffled_once_regardless_of_iteration_count(spark):
    rng = Random(4)
    ids = [-(2**63), 2**63 - 1, *range(-1000, 1000)]
    edges = [
        (rng.choice(ids[:n]), rng.choice(ids)) for n in (9, 2000) for _ in range(12_000)
    ]
    reference = ReferenceGraph(edges)
    cores = {v: k for k in range(1, 20) for v in reference.k_core(k).neighbors}
    with overridden(spark, NO_BROADCAST_CONF):
        graph = Graph.from_edges(create_edges_df(spark, edges))
        result_df, shuffled_rows = measure_shuffles(lambda: core_numbers(graph))
    assert_rows_equal(
        result_df, [(v, reference.degree(v), k) for v, k in cores.items()]
    )
    max_messages = 60 * (spark.sparkContext.defaultParallelism + 1) ** 2
    assert shuffled_rows < 3 * len(reference.edges) + max_messages


def test_long_tail_of_large_graph_is_not_peeled_vertex_by_vertex(spark, stored):
    lollipop_df = spark.range(2001).selectExpr(
        "id AS src", "if(id < 2000, id + 1, 1900) AS dst"
    )
    with overridden(spark, {settings.BROADCAST_BYTES: "100000"}):
        cores_df = core_numbers(Graph.from_edges(lollipop_df))
        assert_rows_equal(cores_df.groupBy("core").count(), [(1, 1900), (2, 101)])
    assert len(stored) < 100


def test_empty_graph_has_no_cores(any_plan):
    assert_rows_equal(
        core_numbers(Graph.from_edges(create_edges_df(any_plan, [(1, 1)]))), []
    )
