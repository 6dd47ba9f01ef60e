"""Tests on small graphs with hand-computed expected motifs."""

from __future__ import annotations

import pytest

import wedgework
from tests.helpers import assert_rows_equal, create_edges_df, create_df
from tests.samples import MAX_ID, MIN_ID
from wedgework.operators import cycles

# name: (edges, triangles, quadrilaterals), with one digit per id, for mode="raw".
KNOWN_GRAPHS = {
    "single_edge": ("12", "", ""),
    "path": ("12 23", "", ""),
    "triangle": ("01 12 20", "012", ""),
    "square": ("12 23 34 41", "", "1234"),
    "square_crossed": ("13 32 24 41", "", "1234"),
    "diamond": ("12 23 34 41 13", "123 134", "1234"),
    "clique": ("12 13 14 23 24 34", "123 124 134 234", "1234"),
    "two_by_three": ("13 14 15 23 24 25", "", "1234 1235 1245"),
    "star": ("01 02 03 04", "", ""),
    "bowtie": ("12 23 31 34 45 53", "123 345", ""),
    "pentagon": ("12 23 34 45 51", "", ""),
    "loop_only": ("11", "111", ""),
    "double_loop": ("11 11", "111", "1111"),
    "loop_and_edge": ("11 12", "111 112", "1112"),
    "double_edge": ("12 21", "", ""),
    "triple_edge": ("12 12 12", "", "1122"),
    "path_both_ways": ("12 21 23 32", "", "1223"),
    "triangle_with_repeat": ("12 12 23 31", "123", "1123 1223"),
}


def _get_known_graph_rows(field_index: int, mode: str = "raw") -> list[tuple]:
    """Return one field of every known graph as rows, giving each graph its own range of ten ids."""
    rows = [
        tuple(10 * graph_index + int(digit) for digit in token)
        for graph_index, graph in enumerate(KNOWN_GRAPHS.values())
        for token in graph[field_index].split()
    ]
    return [row for row in rows if mode == "raw" or len(set(row)) == len(row)]


@pytest.mark.parametrize("mode", ["simple", "raw"])
def test_known_triangles(spark, mode):
    edges_df = create_edges_df(spark, _get_known_graph_rows(0))
    expected = _get_known_graph_rows(1, mode)
    assert_rows_equal(wedgework.triangles(edges_df, mode), expected)
    assert_rows_equal(wedgework.triangle_count(edges_df, mode), [(len(expected),)])


@pytest.mark.parametrize("mode", ["simple", "raw"])
def test_known_quadrilaterals(spark, mode):
    edges_df = create_edges_df(spark, _get_known_graph_rows(0))
    expected = _get_known_graph_rows(2, mode)
    assert_rows_equal(wedgework.quadrilaterals(edges_df, mode), expected)
    assert_rows_equal(wedgework.quadrilateral_count(edges_df, mode), [(len(expected),)])


def test_negative_and_boundary_ids_are_valid_and_sort_numerically(spark):
    square = [(-1, 11), (11, 12), (12, 13), (13, -1)]
    triangles = [(10, 2), (2, -5), (-5, 10), (MIN_ID, 0), (0, MAX_ID), (MAX_ID, MIN_ID)]
    edges_df = create_edges_df(spark, square + triangles)
    assert_rows_equal(
        wedgework.triangles(edges_df, "raw"), [(-5, 2, 10), (MIN_ID, 0, MAX_ID)]
    )
    assert_rows_equal(wedgework.quadrilaterals(edges_df), [(-1, 11, 12, 13)])


@pytest.mark.parametrize("rows", [[], [(1, 1), (None, 2)]])
def test_empty_graph_has_no_motifs(spark, rows):
    graph = wedgework.Graph.from_edges(create_edges_df(spark, rows))
    assert_rows_equal(cycles.count_motifs(graph), [(0, 0, 0)])
    assert_rows_equal(cycles.list_quadrilaterals(graph), [])


def test_accepts_narrower_integer_types_and_custom_id_columns(spark):
    edges_df = create_df(
        spark, [(1, 2, "x"), (2, 3, "y"), (3, 1, "z")], "a int, b smallint, src string"
    )
    triangles_df = wedgework.triangles(edges_df, src="a", dst="b")
    assert triangles_df.dtypes == [("v1", "bigint"), ("v2", "bigint"), ("v3", "bigint")]
    assert_rows_equal(triangles_df, [(1, 2, 3)])


def test_rejects_invalid_arguments(spark):
    with pytest.raises(TypeError, match="integers"):
        wedgework.triangles(create_df(spark, [("1", 2.0)], "src string, dst double"))
    with pytest.raises(ValueError, match="mode"):
        wedgework.quadrilaterals(create_edges_df(spark, [(1, 2)]), mode="clean")


def test_canonicalizes_deduplicates_and_formats_motifs(spark):
    motifs_df = create_df(
        spark, [(10, -5, 2), (2, 10, -5), (3, 3, 1)], "x bigint, y bigint, z bigint"
    )
    assert_rows_equal(
        wedgework.canonicalize(motifs_df, "xyz"), [(-5, 2, 10), (-5, 2, 10), (1, 3, 3)]
    )
    lines_df = wedgework.format_motifs(
        wedgework.distinct_motifs(motifs_df, "xyz"), keep=["n_found"]
    )
    assert_rows_equal(lines_df, [("-5,2,10", 2), ("1,3,3", 1)])


def test_intermediate_steps_in_simple_and_raw_modes(spark):
    edges_df = create_edges_df(spark, [(1, 2), (2, 3), (3, 4), (4, 1), (1, 3), (3, 1)])
    closed_wedges = [(1, 2, 3), (1, 3, 2), (2, 3, 1), (1, 4, 3), (1, 3, 4), (3, 4, 1)]
    duplicate_edge_wedges = [(1, 2, 3), (2, 3, 1), (1, 4, 3), (3, 4, 1)]
    assert_rows_equal(wedgework.closed_wedges(edges_df), closed_wedges)
    assert_rows_equal(
        wedgework.closed_wedges(edges_df, "raw"), closed_wedges + duplicate_edge_wedges
    )
    diagonals = [(1, 3, (2, 4), 2), (2, 4, (1, 3), 2)]
    duplicate_center_pairs = [
        (u, v, (center, center), 2) for u, v, center in duplicate_edge_wedges
    ]
    assert_rows_equal(wedgework.shared_pairs(edges_df), diagonals)
    assert_rows_equal(
        wedgework.shared_pairs(edges_df, "raw"), diagonals + duplicate_center_pairs
    )
    assert_rows_equal(wedgework.wedge_pairs(edges_df), [(1, 3, 2, 4), (2, 4, 1, 3)])
