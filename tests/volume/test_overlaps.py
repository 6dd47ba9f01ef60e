"""Test that a diagonal (wedge endpoint pair) with few wedges is stored as a single row."""

from __future__ import annotations

from itertools import product

from tests.helpers import assert_rows_equal, create_edges_df
from tests.samples import clique
from wedgework import Graph
from wedgework.operators import overlap


def test_diagonal_with_few_wedges_is_stored_as_one_row(spark, stored):
    graph = Graph.from_edges(create_edges_df(spark, product([-2, -1], range(10))))
    opposite_diagonals = [(*pair, (-2, -1), 2) for pair in clique(range(10))]
    expected = [(-2, -1, tuple(range(10)), 10), *opposite_diagonals]
    assert_rows_equal(overlap.shared_pairs(graph), expected)
    assert_rows_equal(
        overlap.find_overlaps(graph).pairs, [(u, v, n) for u, v, _, n in expected]
    )
    assert [table.n_rows for table in stored if "far" in table.df.columns] == [1, 1]
