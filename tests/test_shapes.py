"""Test rings, triangle history, circles and biconnected components against brute-force results."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.brute_force import (
    ReferenceGraph,
    sorted_tuple,
    drop_null_rows,
    replay_changes,
    line,
)
from tests.helpers import (
    FIXED_PARTITIONS_CONF,
    assert_rows_equal,
    create_edges_df,
    create_df,
    max_partition_fraction,
)
from tests.samples import FEED_START, MAX_ID, MIN_ID, generate_change_feed, random_graph
from wedgework import Graph
from wedgework.operators import rings as ring_search
from wedgework.operators.blocks import cycle_blocks
from wedgework.operators.communities import neighborhood_circles
from wedgework.operators.history import triangle_history, triangles_as_of
from wedgework.operators.rings import time_ordered_rings
from wedgework.session import overridden
from wedgework.sources.tables import CHANGE_SCHEMA

VERTICES = [MIN_ID, *range(-1, 13), MAX_ID]
DENSE_EDGES = random_graph(Random(3), VERTICES, 0.5)


def test_time_ordered_rings(any_plan):
    feed = generate_change_feed(5, VERTICES[-9:], n_rows=400, minutes=72 * 60, step=120)
    adds = {
        (ts, i, a, b)
        for i, a, b, op, ts, _ in drop_null_rows(feed)
        if op == "add" and a != b
    }
    paths, expected = [[add] for add in adds], []
    for n in range(2, 7):
        paths = [
            [*path, add]
            for path in paths
            for add in adds
            if add[2] == path[-1][3]
            and path[-1][0] < add[0] <= path[0][0] + timedelta(days=1)
            if all(add[2] != previous[2] for previous in path)
        ]
        rings = (path for path in paths if n > 2 and path[-1][3] == path[0][2])
        expected += [
            (line(add[1] for add in ring), n, ring[0][2], ring[-1][0]) for ring in rings
        ]
    assert {ring[1] for ring in expected} == {3, 4, 5, 6}
    assert_rows_equal(
        time_ordered_rings(create_df(any_plan, feed, CHANGE_SCHEMA)), expected
    )


def test_bucketing_at_high_degree_vertices_preserves_rings(any_plan, monkeypatch):
    monkeypatch.setattr(ring_search, "FEW_AT_A_STOP", 1)
    test_time_ordered_rings(any_plan)


def test_triangle_history(any_plan):
    feed = generate_change_feed(6, VERTICES[:9], n_rows=400, minutes=600)
    timestamps = sorted({row[4] for row in feed if row[4]})
    snapshots = [
        replay_changes(DENSE_EDGES, [row for row in feed if row[4] and row[4] <= t])
        for t in timestamps
    ]
    triangle_sets = [
        set(),
        *(ReferenceGraph(edges).triangles for edges in (DENSE_EDGES, *snapshots)),
    ]
    periods = defaultdict(list)
    for ts, (before, after) in zip([None, *timestamps], pairwise(triangle_sets)):
        for ids in after - before:
            periods[ids].append([ts, None])
        for ids in before - after:
            periods[ids][-1][1] = ts
    history_df = triangle_history(
        create_edges_df(any_plan, DENSE_EDGES), create_df(any_plan, feed, CHANGE_SCHEMA)
    )
    assert_rows_equal(
        history_df,
        [(*ids, n, *p) for ids in periods for n, p in enumerate(periods[ids], 1)],
    )
    assert_rows_equal(triangles_as_of(history_df, timestamps[4]), triangle_sets[6])


def test_triangle_history_avoids_skew_from_frequently_changed_edge(spark):
    timestamps = [FEED_START + timedelta(seconds=i) for i in range(4000)]
    feed = [
        (i, 1, 2, ("add", "remove")[i % 2], ts, ts) for i, ts in enumerate(timestamps)
    ]
    expected = [
        (1, 2, 3, i // 2 + 1, *timestamps[i : i + 2])
        for i in range(0, len(timestamps), 2)
    ]
    with overridden(spark, FIXED_PARTITIONS_CONF):
        history_df = triangle_history(
            create_edges_df(spark, [(1, 3), (2, 3)]),
            create_df(spark, feed, CHANGE_SCHEMA),
        )
        assert_rows_equal(history_df, expected)
        assert max_partition_fraction(history_df) < 0.3


def test_neighborhood_circles(zoo, plain_zoo):
    expected = []
    for vertex, neighbors in plain_zoo.neighbors.items():
        subgraph = ReferenceGraph(
            plain_zoo.edges.intersection(combinations(sorted(neighbors), 2))
        )
        for circle in [
            *subgraph.components,
            *({x} for x in neighbors - subgraph.neighbors.keys()),
        ]:
            expected += [(vertex, x, min(circle), len(circle)) for x in circle]
    assert_rows_equal(neighborhood_circles(zoo), expected)


def test_cycle_blocks(zoo, plain_zoo):
    # Two edges sharing a vertex are in the same block (biconnected component) if their other
    # endpoints remain connected after that vertex is removed.
    same_block_pairs = [
        (sorted_tuple(vertex, x), sorted_tuple(vertex, y))
        for vertex, neighbors in plain_zoo.neighbors.items()
        for component in ReferenceGraph(
            edge for edge in plain_zoo.edges if vertex not in edge
        ).components
        for x, y in pairwise(component & neighbors)
    ]
    cycle_block_ids = {
        edge: min(block)
        for block in ReferenceGraph(same_block_pairs).components
        for edge in block
    }
    block_ids = {edge: cycle_block_ids.get(edge, edge) for edge in plain_zoo.edges}

    def is_cut_vertex(vertex: int) -> bool:
        return (
            len({block_ids[sorted_tuple(vertex, x)] for x in plain_zoo.around(vertex)})
            > 1
        )

    expected = [
        (*e, *block_ids[e], e not in cycle_block_ids, *map(is_cut_vertex, e))
        for e in plain_zoo.edges
    ]
    assert_rows_equal(cycle_blocks(zoo), expected)
