"""Decompose a graph into its biconnected components (blocks).

Each vertex of a spanning forest represents the edge to its parent. An auxiliary graph links tree
edges found to lie on a common cycle, and its connected components are the blocks (Tarjan and
Vishkin, "An Efficient Parallel Biconnectivity Algorithm", 1985).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import explode_rows
from wedgework.operators.components import components_from_edges, label_components
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.forest import spanning_forest
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import union_all

_TIER_LEVELS = 4


def cycle_blocks(graph: Graph) -> DataFrame:
    """Label each edge with its block, identified by its smallest edge (block_src, block_dst).

    ``is_bridge`` flags edges that lie on no cycle. ``src_is_cut`` and ``dst_is_cut`` flag cut
    vertices, which belong to several blocks. Removing a bridge or cut vertex disconnects the graph.
    """
    forest = spanning_forest(graph)
    edges = graph.edges.df.select(*EDGE_COLUMNS)
    for endpoint in EDGE_COLUMNS:
        interval_cols = {f"{endpoint}_{name}": name for name in ("first", "last")}
        edges = graph.attach(edges, forest, endpoint, "left", **interval_cols).fillna(
            0, f"{endpoint}_first"
        )
    edges = store(edges).df
    cross_edges = edges.where("src_last < dst_first OR dst_last < src_first").select(
        *EDGE_COLUMNS
    )
    aux_components = components_from_edges(
        store(cross_edges.union(_find_parent_links(graph, forest, edges)))
    )

    keyed_edges = edges.selectExpr(
        *EDGE_COLUMNS, "if(src_first > dst_first, src, dst) AS vertex"
    )
    members = graph.attach(keyed_edges, aux_components, "vertex", "left", root="root")
    members = members.selectExpr(*EDGE_COLUMNS, "coalesce(root, vertex) AS root")
    blocks = store(label_components(members, F.struct(*EDGE_COLUMNS))).df
    cut_flags = store(
        blocks.selectExpr("component", "explode(array(src, dst)) AS vertex")
        .groupBy("vertex", "component")
        .count()
        .groupBy("vertex")
        .agg(F.expr("count(*) > 1 AS is_cut"))
    )
    block_sizes = store(blocks.groupBy("component").count())
    hot_blocks = HotKeys.counted(block_sizes.df, ["component"], "count")
    blocks = lookup_join(blocks, block_sizes, ["component"], hot=hot_blocks)
    for endpoint in EDGE_COLUMNS:
        blocks = graph.attach(
            blocks, cut_flags, endpoint, **{f"{endpoint}_is_cut": "is_cut"}
        )
    return blocks.selectExpr(
        *EDGE_COLUMNS,
        "component.src AS block_src",
        "component.dst AS block_dst",
        "count = 1 AS is_bridge",
        "src_is_cut",
        "dst_is_cut",
    )


def _find_parent_links(
    graph: Graph, forest: MaterializedTable, edges: DataFrame
) -> DataFrame:
    """Return (vertex, parent) pairs where an edge from the vertex's subtree leaves the parent's.

    A subtree is an interval of traversal positions, covered by a few aligned spans of power-of-two
    length. The minimum and maximum neighbor positions are aggregated for all such spans at once.
    """
    span_key = ["tree", "level", "number"]
    neighbor_bounds = (
        edges.select(
            explode_rows(("vertex", "step"), ("src", "dst_first"), ("dst", "src_first"))
        )
        .groupBy("vertex")
        .agg(F.min("step").alias("low"), F.max("step").alias("high"))
    )
    spans = _spans(
        lookup_join(neighbor_bounds, forest, ["vertex"]), forest.metrics["n_steps"]
    )
    subtree_spans = (
        graph.attach(
            forest.df, forest, "parent", parent_first="first", parent_last="last"
        )
        .selectExpr("*", "explode(sequence(0, length(bin(last - first)) - 1)) AS level")
        .selectExpr(
            "*",
            "-shiftright(-first, level) AS start",
            "shiftright(last, level) AS stop",
        )
        .where("start < stop")
        .selectExpr("*", "explode(array(start, stop - 1)) AS number")
    )
    return (
        lookup_join(
            subtree_spans,
            SizedFrame(spans),
            span_key,
            hot=HotKeys.sampled(span_key, subtree_spans),
        )
        .where("low < parent_first OR high > parent_last")
        .select("vertex", "parent")
        .distinct()
    )


def _spans(neighbor_bounds: DataFrame, n_steps: int) -> DataFrame:
    """Aggregate ``low`` and ``high`` per span. Each tier of levels rolls up the tier below."""
    bound_aggs = (F.min("low").alias("low"), F.max("high").alias("high"))
    tiers = []
    bounds = neighbor_bounds.select("tree", "first", "low", "high")
    for start_level in range(0, n_steps.bit_length() + 1, _TIER_LEVELS):
        end_level = start_level + _TIER_LEVELS
        tiers.append(
            bounds.selectExpr(
                "*", f"explode(sequence({start_level}, {end_level - 1})) AS level"
            )
        )
        bounds = bounds.groupBy(
            "tree", F.expr(f"first & {-1 << end_level}L AS first")
        ).agg(*bound_aggs)
    span_index = F.expr("shiftright(first, level) AS number")
    return union_all(*tiers).groupBy("tree", "level", span_index).agg(*bound_aggs)
