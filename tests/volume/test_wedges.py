"""Wedges that share a far endpoint stay in the same partition."""

from __future__ import annotations

from tests.helpers import FIXED_PARTITIONS_CONF, create_edges_df, collect_rows
from tests.samples import clique
from wedgework import Graph
from wedgework.operators import cycles
from wedgework.session import overridden


def test_wedges_are_colocated_by_far_endpoint(spark):
    with overridden(spark, FIXED_PARTITIONS_CONF):
        graph = Graph.from_edges(create_edges_df(spark, clique(range(12))))
        wedges = cycles.cycle_wedges(graph, cycles.hot_diagonals(graph))
        far_partitions = set(
            collect_rows(wedges.selectExpr("far", "spark_partition_id() AS part"))
        )
    assert sorted(far for far, _ in far_partitions) == [*range(11)]
