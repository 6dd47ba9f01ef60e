"""Test change feeds and the tables derived from them against an in-order replay of the feed."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product
from random import Random

import pytest

from tests.brute_force import ReferenceGraph, get_edge_additions
from tests.helpers import assert_rows_equal, create_edges_df, create_df
from tests.samples import MAX_ID, MIN_ID, generate_change_feed, random_graph
from wedgework import Graph
from wedgework.operators import temporal
from wedgework.plans.scratch import store
from wedgework.session import overridden
from wedgework.sources.tables import CHANGE_SCHEMA

VERTICES = [MIN_ID, *range(-1, 11), MAX_ID]
INITIAL_EDGES = random_graph(Random(8), VERTICES, 0.6) + [(3, 3), (None, 2), (20, 21)]
CHANGE_FEED = generate_change_feed(
    9, VERTICES, n_rows=90, minutes=5 * 24 * 60, step=6 * 60
)


def test_triangle_growth_groups_by_utc_date(any_plan):
    initial_graph = ReferenceGraph(INITIAL_EDGES)
    added_dates = {
        edge: ts.date()
        for edge, ts in reversed(get_edge_additions(CHANGE_FEED))
        if edge not in initial_graph.edges
    }
    closure_dates = [
        max(added_dates[edge] for edge in combinations(ids, 2) if edge in added_dates)
        for ids in ReferenceGraph([*INITIAL_EDGES, *added_dates]).triangles
        - initial_graph.triangles
    ]
    expected = [
        (
            day,
            n,
            closure_dates.count(day),
            len(initial_graph.triangles) + sum(date <= day for date in closure_dates),
        )
        for day, n in Counter(added_dates.values()).items()
    ]
    with overridden(any_plan, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        changes_df = create_df(any_plan, CHANGE_FEED, CHANGE_SCHEMA)
        assert_rows_equal(
            temporal.triangle_growth_daily(
                create_edges_df(any_plan, INITIAL_EDGES), changes_df
            ),
            expected,
        )


def test_burst_triangles(any_plan):
    feed = generate_change_feed(10, VERTICES, n_rows=500, minutes=600, step=10)
    times_by_edge = defaultdict(list)
    for edge, ts in get_edge_additions(feed):
        times_by_edge[edge].append(ts)
    expected = []
    for ids in ReferenceGraph(times_by_edge).triangles:
        time_combinations = product(
            *(times_by_edge[pair] for pair in combinations(ids, 2))
        )
        if burst_end_times := [
            max(c) for c in time_combinations if max(c) - min(c) <= timedelta(hours=1)
        ]:
            expected.append((*ids, min(burst_end_times)))
    assert_rows_equal(
        temporal.burst_triangles(create_df(any_plan, feed, CHANGE_SCHEMA)), expected
    )
