"""Test motif enumeration and counting on simple graphs against a brute-force reference."""

from __future__ import annotations
from random import Random

from tests.brute_force import ReferenceGraph, sorted_tuple, line
from tests.helpers import assert_rows_equal, create_df
from tests.samples import random_graph
from wedgework import Graph
from wedgework.operators import cliques, cycles, triangles
from wedgework.operators.pentagons import count_pentagons
from wedgework.operators.wedges import adjacency_blocks


def test_triangles(zoo, plain_zoo):
    assert_rows_equal(triangles.list_triangles(zoo), plain_zoo.triangles)
    assert_rows_equal(triangles.count_triangles(zoo), [(len(plain_zoo.triangles),)])


def test_closed_wedges(zoo, plain_zoo):
    expected = [
        (*edge, center)
        for edge in plain_zoo.edges
        for center in plain_zoo.common(*edge)
    ]
    assert_rows_equal(triangles.closed_wedges(zoo), expected)


def test_quadrilaterals(zoo, plain_zoo):
    four_cycle_shapes = ("square", "diamond", "clique")
    expected = [
        sorted_tuple(*ids)
        for shape, ids in plain_zoo.shapes(4)
        if shape in four_cycle_shapes
    ]
    assert_rows_equal(cycles.list_quadrilaterals(zoo), expected)
    assert_rows_equal(cycles.count_quadrilaterals(zoo), [(len(expected),)])


def test_four_cycles(zoo, plain_zoo):
    expected = [
        (a, b, c, d, len({(a, c), (b, d)} & plain_zoo.edges))
        for a, b, c, d in plain_zoo.four_cycles
    ]
    assert_rows_equal(cycles.four_cycles(zoo), expected)


def test_four_cliques(zoo, plain_zoo):
    expected = [
        sorted_tuple(*ids) for shape, ids in plain_zoo.shapes(4) if shape == "clique"
    ]
    assert_rows_equal(cliques.four_cliques(zoo), expected)


def test_maximal_cliques(zoo, plain_zoo):
    expected = [(line(ids), len(ids)) for ids in plain_zoo.maximal_cliques()]
    assert_rows_equal(cliques.maximal_cliques(zoo), expected)


def test_pentagons(zoo, plain_zoo):
    closed_paths = [
        path for path in plain_zoo.paths(5) if path[0] in plain_zoo.around(path[-1])
    ]
    assert_rows_equal(
        count_pentagons(zoo),
        [(len(closed_paths) // 10, len(set(map(frozenset, closed_paths))))],
    )


def test_adjacency_blocks(zoo, plain_zoo):
    expected = [
        (
            vertex,
            start // 4,
            sorted_tuple(*neighbors)[start : start + 4],
            len(neighbors),
        )
        for vertex, neighbors in plain_zoo.neighbors.items()
        for start in range(0, len(neighbors), 4)
    ]
    assert_rows_equal(adjacency_blocks(zoo, block_size=4), expected)


def test_grouped_graphs_with_shared_vertices_are_counted_separately(any_plan):
    rng, names = Random(1), ["a", "A", "a ", ""]
    graphs = {name: ReferenceGraph(random_graph(rng, range(12), 0.6)) for name in names}
    rows = [(name, *edge) for name, graph in graphs.items() for edge in graph.edges]
    edges_df = create_df(any_plan, rows, "name string, src bigint, dst bigint")
    assert_rows_equal(
        cycles.count_motifs(Graph.from_edges(edges_df, by=["name"])),
        [
            (n, len(g.edges), len(g.triangles), len(g.quadrilaterals))
            for n, g in graphs.items()
        ],
    )
