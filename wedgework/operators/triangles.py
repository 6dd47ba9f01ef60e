"""List and count the triangles of a simple graph.

A triangle a < b < c, in rank order, is found exactly once: on its edge a-b, by intersecting the
higher-ranked neighbors of both endpoints. No deduplication is needed, and wedges are never
materialized as rows. When the adjacency lists are too large to broadcast, each edge is shuffled
with the remaining suffix of its list, which costs one id per wedge centered at a.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.canonical import canonicalize
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.tally import sum_by_key

EDGE_LABEL_COLUMNS = ("ab", "ac", "bc")
_APEXES_EXPR = "array_intersect(a_above, b_above)"


def _base_edges(graph: Graph) -> DataFrame:
    return graph.with_upper_list(graph.rising_edges.where("size(a_above) > 0"), "b")


def triangle_fans(graph: Graph) -> DataFrame:
    """Return edges (a, b) with ``apexes``, the third vertices of their triangles in rank order."""
    return _base_edges(graph).selectExpr(
        *graph.by, "a", "b", f"{_APEXES_EXPR} AS apexes"
    )


def ranked_triangles(graph: Graph) -> DataFrame:
    """Return each triangle as (a, b, c) in rank order, with any edge labels as ``ab``, ``ac``, ``bc``."""
    return (
        _base_edges(graph)
        .selectExpr("*", f"explode({_APEXES_EXPR}) AS c")
        .selectExpr(
            *graph.by,
            *"abc",
            *graph.if_labeled(
                "ab",
                "a_labels[array_position(a_above, c) - 1] AS ac",
                "b_labels[array_position(b_above, c) - 1] AS bc",
            ),
        )
    )


def triangles_with_equal_labels(graph: Graph) -> DataFrame:
    """Return each triangle (a, b, c), with ``has_equal_labels`` set if two edges share a non-null label.

    To avoid shuffling one label per wedge, a labeled edge a-b carries only ``mates``: the
    neighbors of a whose edges have the same label as a-b.
    """
    edges = graph.rising_edges.where("size(a_above) > 0").selectExpr(
        *graph.by,
        *("a", "b", "ab", "a_above"),
        "filter(a_above, (c, i) -> a_labels[i] = ab) AS mates",
        "if(ab IS NULL, a_labels, NULL) AS a_labels",
    )
    ac_label, bc_label = (
        f"{endpoint}_labels[array_position({endpoint}_above, c) - 1]"
        for endpoint in "ab"
    )
    has_equal_labels = (
        f"(array_contains(mates, c) OR coalesce(ab, {ac_label}) = {bc_label}) IS TRUE"
    )
    return (
        graph.with_upper_list(edges, "b")
        .selectExpr("*", f"explode({_APEXES_EXPR}) AS c")
        .selectExpr(*graph.by, *"abc", f"{has_equal_labels} AS has_equal_labels")
    )


def triangles_with_attribute(
    graph: Graph, attributes: SizedFrame, column: str
) -> DataFrame:
    """Return each triangle (a, b, c) with a vertex attribute joined as ``a_<column>`` and so on.

    The lookups for a and b run once per edge, before exploding to one row per triangle.
    """
    triangles = triangle_fans(graph).where("size(apexes) > 0")
    for vertex_col in "abc":
        if vertex_col == "c":
            triangles = triangles.withColumn("c", F.explode("apexes")).drop("apexes")
        triangles = graph.attach(
            triangles,
            attributes,
            vertex_col,
            "left",
            **{f"{vertex_col}_{column}": column},
        )
    return triangles


def list_triangles(graph: Graph) -> DataFrame:
    """Return each triangle as ``v1 < v2 < v3``."""
    return canonicalize(ranked_triangles(graph), "abc", keep=graph.by)


def partial_triangle_counts(graph: Graph) -> DataFrame:
    """Return partial counts (vertex, n_triangles), counting each triangle at its lowest-ranked vertex."""
    return triangle_fans(graph).selectExpr(
        *graph.by, "a AS vertex", "size(apexes) AS n_triangles"
    )


def count_triangles(graph: Graph) -> DataFrame:
    """Return the number of triangles as ``n_triangles``."""
    return sum_by_key(graph.by, partial_triangle_counts(graph).drop("vertex"))


def closed_wedges(graph: Graph) -> DataFrame:
    """Return each triangle's three closed wedges, as an edge ``u < v`` and the opposite ``center``."""
    wedge_columns = ("v1", "v2", "v3"), ("v1", "v3", "v2"), ("v2", "v3", "v1")
    return list_triangles(graph).select(
        explode_rows(("u", "v", "center"), *wedge_columns)
    )


def triangle_vertex_counts(graph: Graph) -> DataFrame:
    """Return partial counts (vertex, n_triangles), counting each triangle at all three vertices."""
    return ranked_triangles(graph).selectExpr(
        "explode(array(a, b, c)) AS vertex", "1 AS n_triangles"
    )


def vertex_triangles(graph: Graph) -> DataFrame:
    """Return one row (vertex, degree, n_triangles) per vertex."""
    return sum_by_key(["vertex"], graph.degrees.df, triangle_vertex_counts(graph))


def triangle_edge_counts(graph: Graph) -> DataFrame:
    """Return partial counts (src, dst, support), counting each triangle on all three edges."""
    triangle_edges = explode_rows(
        EDGE_COLUMNS, ("v1", "v2"), ("v1", "v3"), ("v2", "v3")
    )
    return list_triangles(graph).select(triangle_edges, F.lit(1).alias("support"))


def edge_triangles(graph: Graph) -> DataFrame:
    """Return one row (src, dst, src_degree, dst_degree, support) per edge.

    ``support`` is the number of triangles that contain the edge.
    """
    edges = graph.rising_edges.select(
        *canonical_pair("a", "b"),
        F.expr("if(a < b, a_degree, b_degree) AS src_degree"),
        F.expr("if(a < b, b_degree, a_degree) AS dst_degree"),
    )
    return sum_by_key(EDGE_COLUMNS, edges, triangle_edge_counts(graph))


def triangle_subgraph(graph: Graph) -> Graph:
    """Filter a graph from ``labeled_with_support`` to the edges that belong to a triangle.

    This preserves all triangles and cliques while shortening the adjacency lists. Vertices keep
    their original degrees and ranks.
    """
    return graph.relabeled(graph.edges.where("label > 0"))


def labeled_with_support(graph: Graph) -> Graph:
    """Return the graph with each edge labeled by the number of triangles that contain it."""
    return graph.relabeled(
        store(edge_triangles(graph).withColumnRenamed("support", "label"))
    )
