"""Truss decomposition enumerates triangles only once."""

from __future__ import annotations

from tests.helpers import assert_rows_equal, create_edges_df
from tests.samples import clique
from wedgework import Graph
from wedgework.operators import peeling
from wedgework.plans import scratch


def test_truss_numbers_enumerates_triangles_once(spark, monkeypatch):
    plans, original_write = [], scratch._write

    def write_spy(df, metrics):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_write(df, metrics)

    monkeypatch.setattr(scratch, "_write", write_spy)
    result_df = peeling.truss_numbers(
        Graph.from_edges(create_edges_df(spark, clique(range(5))))
    )
    assert_rows_equal(result_df, [(*edge, 5) for edge in clique(range(5))])
    assert sum("array_intersect" in plan for plan in plans) == 1
