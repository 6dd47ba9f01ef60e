"""Test bipartite member-group operators against brute force over all pairs and group subsets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from tests.brute_force import ReferenceGraph, drop_null_rows, line
from tests.helpers import assert_rows_equal, create_df
from tests.samples import MAX_ID, MIN_ID
from wedgework import TwoSidedGraph
from wedgework.operators.lockstep import lockstep_blocks

pytestmark = pytest.mark.usefixtures("any_plan")


@pytest.fixture(scope="module")
def rows(plan_settings):
    """Return memberships with overlapping member and group IDs; salted plans add min/max IDs."""
    rng = Random(6)
    boundary_ids = [MIN_ID, MAX_ID] if plan_settings else [-99, 99]
    members = [*range(-4, 22), *boundary_ids]
    groups = [*range(-2, 8), *boundary_ids]
    probabilities = {member: rng.choice([0.15, 0.4, 0.6, 0.9]) for member in members}
    memberships = [
        (m, g) for m, g in product(members, groups) if rng.random() < probabilities[m]
    ]
    lockstep_rows = list(product(range(30, 36), groups[3:9]))
    return (
        memberships + memberships[:9] + lockstep_rows + [(50, 50), (None, 1), (1, None)]
    )


@pytest.fixture(scope="module")
def sides(spark, rows):
    return TwoSidedGraph(create_df(spark, rows, "member_id bigint, group_id bigint"))


@pytest.fixture(scope="module")
def plain(rows):
    return ReferenceGraph(
        (("member", m), ("group", g)) for m, g in drop_null_rows(rows)
    )


def _members_by_group(reference) -> dict:
    return {
        group[1]: {m for _, m in reference.around(group)}
        for group, _ in reference.edges
    }


def test_summary(sides, plain):
    n_cycles = len(plain.four_cycles)
    n_paths = len(plain.paths(4)) // 2
    assert_rows_equal(
        sides.summary(), [(len(plain.edges), n_cycles, n_paths, 4 * n_cycles / n_paths)]
    )


def test_vertex_quadrilaterals(sides, plain):
    cycle_counts = Counter(vertex for cycle in plain.four_cycles for vertex in cycle)
    expected = [
        (*vertex, plain.degree(vertex), cycle_counts[vertex])
        for vertex in plain.neighbors
    ]
    assert_rows_equal(sides.vertex_quadrilaterals(), expected)


def test_group_overlaps(sides, plain):
    expected = [
        (g, h, len(a & b), len(a & b) / len(a | b))
        for (g, a), (h, b) in combinations(sorted(_members_by_group(plain).items()), 2)
        if a & b
    ]
    assert_rows_equal(sides.group_overlaps(), expected)


def test_quadrilateral_core(sides, plain):
    core = plain.peeled(lambda graph, a, b: graph.n_paths3(a, b) >= 35)
    assert 0 < len(core.edges) < len(plain.edges)
    expected = [(m[1], g[1], core.n_paths3(g, m)) for g, m in core.edges]
    assert_rows_equal(sides.quadrilateral_core(min_support=35), expected)


def test_lockstep_blocks(sides, plain):
    members_by_group = _members_by_group(plain)
    expected = []
    for size in range(4, len(members_by_group) + 1):
        for groups in combinations(sorted(members_by_group), size):
            members = set.intersection(*(members_by_group[g] for g in groups))
            if len(members) >= 5 and size == sum(
                members <= m for m in members_by_group.values()
            ):
                expected.append((line(groups), size, len(members), min(members)))
    assert_rows_equal(lockstep_blocks(sides, min_groups=4, min_members=5), expected)
