"""Test that pointer jumping materializes only the pointer columns."""

from __future__ import annotations

from itertools import pairwise

from tests.helpers import create_edges_df, collect_rows
from wedgework import Graph
from wedgework.operators import forest


def test_euler_tour_is_ranked_without_vertex_columns(spark, stored):
    result = forest.spanning_forest(
        Graph.from_edges(create_edges_df(spark, pairwise(range(6))))
    )
    tour_positions = collect_rows(result.df.selectExpr("explode(array(first, last))"))
    assert sorted(tour_positions) == [*zip(range(1, 11))]
    assert {len(table.df.columns) for table in stored if "n_open" in table.metrics} == {
        3
    }
