"""Test wedges and motifs on edge lists with duplicate edges and self-loops.

Expected results come from a brute-force search over adjacency list positions.
"""

from __future__ import annotations

import pytest

import wedgework
from tests.brute_force import ReferenceMultigraph, sorted_tuple, line
from tests.helpers import assert_rows_equal, create_edges_df
from tests.samples import SAMPLE_EDGES
from wedgework.plans import numbering

pytestmark = pytest.mark.usefixtures("any_plan")

REFERENCE_GRAPH = ReferenceMultigraph(SAMPLE_EDGES)
EXPECTED_COMMON_NEIGHBORS = [
    (*endpoints, tuple(centers), len(centers))
    for endpoints, centers in REFERENCE_GRAPH.centers.items()
]


@pytest.fixture(scope="module")
def multigraph(spark, plan_settings):
    return wedgework.Multigraph(create_edges_df(spark, SAMPLE_EDGES))


@pytest.fixture(scope="module")
def arcs(spark):
    return wedgework.symmetrize(create_edges_df(spark, SAMPLE_EDGES))


def test_arcs_and_adjacency(arcs):
    assert_rows_equal(
        arcs,
        [(a, b) for a, neighbors in REFERENCE_GRAPH.lists.items() for b in neighbors],
    )
    expected = [
        (a, sorted_tuple(*neighbors), len(neighbors))
        for a, neighbors in REFERENCE_GRAPH.lists.items()
    ]
    assert_rows_equal(wedgework.adjacency(arcs), expected)


def test_wedges_common_neighbors_and_pair_closure(arcs):
    wedges_df = wedgework.wedges(arcs)
    assert_rows_equal(wedges_df, REFERENCE_GRAPH.wedges)
    common_neighbors_df = wedgework.common_neighbors(wedges_df)
    assert_rows_equal(common_neighbors_df, EXPECTED_COMMON_NEIGHBORS)
    adjacent_pairs = {
        (a, b) for a, neighbors in REFERENCE_GRAPH.lists.items() for b in neighbors
    }
    assert_rows_equal(
        wedgework.pair_closure(common_neighbors_df, arcs),
        [
            (*p, tuple(REFERENCE_GRAPH.centers.get(p, ())), p in adjacent_pairs)
            for p in adjacent_pairs | set(REFERENCE_GRAPH.centers)
        ],
    )


def test_triangles(multigraph, plain_zoo):
    assert_rows_equal(multigraph.triangles(), REFERENCE_GRAPH.triangles)
    assert_rows_equal(
        multigraph.count_triangles(),
        [(len(plain_zoo.triangles), len(REFERENCE_GRAPH.triangles))],
    )


def test_quadrilaterals(multigraph):
    assert_rows_equal(multigraph.quadrilaterals(), REFERENCE_GRAPH.quadrilaterals)
    assert_rows_equal(
        multigraph.count_quadrilaterals(), [(len(REFERENCE_GRAPH.quadrilaterals),)]
    )


def test_closed_wedges_in_chunks(multigraph, monkeypatch):
    monkeypatch.setattr(numbering, "REPEAT_CHUNK", 4)
    assert_rows_equal(multigraph.closed_wedges(), REFERENCE_GRAPH.closed_wedges)


def test_wedge_pairs(multigraph):
    assert_rows_equal(multigraph.wedge_pairs(), REFERENCE_GRAPH.wedge_pairs)


def test_motif_discovery_counts(multigraph):
    counts_by_kind = {
        "triangle": REFERENCE_GRAPH.triangles,
        "quadrilateral": REFERENCE_GRAPH.quadrilaterals,
    }
    expected = [
        (kind, line(ids), n)
        for kind, counts in counts_by_kind.items()
        for ids, n in counts.items()
    ]
    assert_rows_equal(multigraph.discoveries(), expected)
