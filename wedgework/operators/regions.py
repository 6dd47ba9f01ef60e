"""Given some known cycles, find a graph's bridges and the regions containing its other cycles.

The edges of the known cycles form connected components. Other cycles enter and leave a component
only at its *ports*, the boundary vertices that also have an unclassified edge. Each component can
therefore be replaced by a few virtual edges connecting its ports. The blocks (biconnected
components) of this reduced graph, the *regions*, are unions of the original graph's blocks. For a
mesh, the reduced graph is much smaller than the original.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import canonical_pair
from wedgework.operators.blocks import cycle_blocks
from wedgework.operators.components import components_from_edges
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import union_all

_BLOCK_COLUMNS = ("block_src", "block_dst")


class Regions(NamedTuple):
    """The ``bridges``, and the ``edges`` of each ``region`` with a cycle through an unclassified edge.

    ``anchors`` holds one representative ``vertex`` for each of these regions.
    """

    bridges: DataFrame
    edges: DataFrame
    anchors: SizedFrame


def cycle_regions(
    graph: Graph, cycle_edges: SizedFrame, unclassified: SizedFrame
) -> Regions:
    """Split a graph of known ``cycle_edges`` and ``unclassified`` edges into bridges and regions.

    Extra columns of ``cycle_edges`` are preserved, and are null for the unclassified edges.
    """
    components = components_from_edges(cycle_edges)
    unclassified = unclassified.df.select(*EDGE_COLUMNS)
    reduced_edges = store(
        union_all(
            unclassified.withColumn("is_loose", F.lit(True)),
            _build_port_edges(components, unclassified),
        )
        .groupBy(*EDGE_COLUMNS)
        .agg(F.expr("count(is_loose) > 0 AS is_loose"), F.max("root").alias("root"))
    )
    blocks = cycle_blocks(Graph(reduced_edges.select(*EDGE_COLUMNS)))
    # An unclassified edge that is also a component's only virtual edge is alone in its block,
    # but is not a bridge.
    block_edges = store(
        lookup_join(blocks, reduced_edges, EDGE_COLUMNS).selectExpr(
            *EDGE_COLUMNS,
            *_BLOCK_COLUMNS,
            "is_loose",
            "root",
            "is_bridge AND root IS NULL AS is_bridge",
        )
    ).df
    block_stats = store(
        block_edges.groupBy(*_BLOCK_COLUMNS)
        .agg(
            F.count("*").alias("size"),
            F.expr("any(is_loose AND NOT is_bridge) AS is_open"),
        )
        .withColumn("region", F.monotonically_increasing_id()),
        n_open="count_if(is_open)",
    )
    hot_keys = HotKeys.counted(block_stats.df, _BLOCK_COLUMNS, "size")
    region_ids = block_stats.where("is_open", block_stats.metrics["n_open"]).select(
        *_BLOCK_COLUMNS, "region"
    )
    region_edges = store(
        lookup_join(block_edges, region_ids, _BLOCK_COLUMNS, hot=hot_keys).drop(
            *_BLOCK_COLUMNS
        )
    )
    root_regions = store(
        region_edges.df.where("root IS NOT NULL").select("root", "region").distinct()
    )
    vertex_regions = lookup_join(
        components.df,
        root_regions,
        ["root"],
        hot=HotKeys.among(["root"], components.df),
    )
    edges = union_all(
        graph.attach(
            cycle_edges.df, store(vertex_regions.drop("root")), "src", region="region"
        ),
        region_edges.df.where("is_loose").select(*EDGE_COLUMNS, "region"),
    )
    bridges = block_edges.where("is_bridge").select(*EDGE_COLUMNS)
    return Regions(
        bridges, store(edges).df, region_ids.select("region", vertex="block_src")
    )


def _build_port_edges(components: SizedFrame, unclassified: DataFrame) -> DataFrame:
    """Build edges (src, dst, root) from two ports per component to all others, forming one block."""
    endpoints = unclassified.selectExpr("explode(array(src, dst)) AS vertex").distinct()
    ports = store(lookup_join(endpoints, components, ["vertex"])).df
    pivots = "min(vertex) AS first", "max(vertex) AS last", "count(*) AS n_ports"
    pivots = store(ports.groupBy("root").agg(*map(F.expr, pivots)))
    return (
        lookup_join(
            ports, pivots, ["root"], hot=HotKeys.counted(pivots.df, ["root"], "n_ports")
        )
        .selectExpr("root", "vertex", "explode(array(first, last)) AS pivot")
        .where("vertex != pivot")
        .select(*canonical_pair("vertex", "pivot"), "root")
    )
