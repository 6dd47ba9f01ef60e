"""Test that bridge detection on a mesh uses a reduced graph instead of the full edge set."""

from __future__ import annotations

from itertools import pairwise

from tests.brute_force import ReferenceGraph
from tests.helpers import assert_rows_equal, create_edges_df
from tests.test_distances import expected_cycle_lengths
from wedgework import Graph, settings
from wedgework.operators import blocks
from wedgework.operators.detours import shortest_cycles
from wedgework.session import overridden


def test_spanning_forest_excludes_short_cycle_subgraphs(spark, monkeypatch):
    grid = [(v, v + 1) for v in range(196) if v % 14 < 13] + [
        (v, v + 14) for v in range(182)
    ]
    ladder = [(v, v + 2) for v in range(300, 308)] + [
        (v, v + 1) for v in range(300, 310, 2)
    ]
    # Add two paths between grid vertices, a tail on the grid, an edge between the ladder's only
    # attachment vertices, a cycle with an attached triangle, and a cycle through both triangles
    # of a bowtie graph.
    walks = (
        [0, 200, 201, 3],
        [40, 202, 82],
        [195, 203, 204, 205, 203],
        [300, 309],
        [400, 401, 402, 403, 404, 400, 405, 406, 400],
        [500, 501, 502, 503, 504, 502, 500, 505, 506, 504],
    )
    edges = ReferenceGraph(
        grid + ladder + [edge for walk in walks for edge in pairwise(walk)]
    ).edges
    edge_counts = []
    build_forest = blocks.spanning_forest
    monkeypatch.setattr(
        blocks,
        "spanning_forest",
        lambda g: edge_counts.append(g.edges.n_rows) or build_forest(g),
    )
    with overridden(
        spark, {settings.BROADCAST_BYTES: "10000", settings.HOT_KEY_ROWS: "2"}
    ):
        result_df = shortest_cycles(Graph.from_edges(create_edges_df(spark, edges)))
    assert_rows_equal(result_df, expected_cycle_lengths(edges))
    assert sum(edge_counts) < len(edges) / 10
