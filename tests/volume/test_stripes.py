"""Test that a hub's edges are balanced across stripes (graph partitions)."""

from __future__ import annotations

import pyarrow as pa

from tests.helpers import collect_rows
from wedgework import Graph
from wedgework.operators import stripes


def test_hub_edges_are_partitioned_by_neighbor(spark, monkeypatch):
    monkeypatch.setattr(stripes, "STRIPE_EDGES", 1000)
    star = Graph.from_edges(spark.range(12_000).selectExpr("6000L AS src", "id AS dst"))
    striped_graph = stripes.StripedGraph(
        star, star.edges.df.selectExpr("*", "1 AS weight")
    )

    def count_edges(stripe):
        return pa.table(
            {"n": [sum(len(tile.near) + len(tile.lent) for tile in stripe.tiles())]}
        )

    edge_counts = [
        n for (n,) in collect_rows(striped_graph.first_pass(count_edges, "n bigint"))
    ]
    assert sum(edge_counts) >= star.edges.n_rows and max(edge_counts) < 1200
