"""Triangle analysis based on edge and vertex attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.counting import safe_divide
from wedgework.functions.rows import canonical_pair
from wedgework.operators.canonical import canonicalize
from wedgework.operators.edges import select_valid_edges
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import ranked_triangles, triangles_with_attribute
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.skew import lookup_join
from wedgework.plans.tally import sum_by_key

UNKNOWN_SEGMENT = "unknown"
TRIANGLE_TYPES = (
    "cycle",
    "transitive",
    "third_sends",
    "third_receives",
    "third_relays",
    "two_mutual",
    "all_mutual",
)


def top_weighted_triangles(graph: Graph, n: int = 100) -> DataFrame:
    """Return the top ``n`` triangles by product of edge labels, as (place, v1, v2, v3, weight)."""
    weighted = ranked_triangles(graph).withColumn("weight", F.expr("ab * ac * bc"))
    order = [F.desc("weight"), "v1", "v2", "v3"]
    top_n = canonicalize(weighted, "abc", keep=["weight"]).orderBy(*order).limit(n)
    return top_n.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")


def directed_triangle_types(
    arcs: DataFrame, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Count triangles by arc direction, returning one row per type in ``TRIANGLE_TYPES``."""
    # Encode each edge's direction as 1 if it runs only from the smaller id to the larger, -1 if it
    # runs only the other way, and 0 if it is mutual.
    edge_directions = (
        select_valid_edges(arcs, src, dst)
        .where("src != dst")
        .groupBy(*canonical_pair("src", "dst"))
        .agg(F.expr("int(bool_or(src < dst)) - int(bool_or(src > dst)) AS label"))
    )
    # x, y and z are the edge directions around the triangle. The edge after a mutual edge leads to
    # the third vertex, and its direction is `inflow`.
    classified = (
        ranked_triangles(Graph(store(edge_directions)))
        .selectExpr(
            "if(a < b, ab, -ab) AS x",
            "if(b < c, bc, -bc) AS y",
            "if(c < a, ac, -ac) AS z",
        )
        .selectExpr(
            "3 - abs(x) - abs(y) - abs(z) AS n_mutual",
            "abs(x + y + z) AS spin",
            "CASE WHEN x = 0 THEN y WHEN y = 0 THEN z ELSE x END AS inflow",
        )
        .selectExpr(
            """CASE WHEN n_mutual = 3 THEN 'all_mutual'
                    WHEN n_mutual = 2 THEN 'two_mutual'
                    WHEN n_mutual = 0 THEN if(spin = 3, 'cycle', 'transitive')
                    WHEN spin = 2 THEN 'third_relays'
                    ELSE if(inflow = 1, 'third_receives', 'third_sends')
               END AS triangle_type""",
            "1 AS n_triangles",
        )
    )
    all_types = arcs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(TRIANGLE_TYPES))).alias("triangle_type")
    )
    return sum_by_key(["triangle_type"], classified, all_types)


def count_triangles_by_segment(graph: Graph, profiles: DataFrame) -> DataFrame:
    """Count triangles by vertex segments, as (segment1, segment2, segment3, n_triangles).

    ``profiles`` must have at most one row (vertex, segment) per vertex. Segments are lowercased and
    trimmed, and vertices without a segment are assigned to ``UNKNOWN_SEGMENT``.
    """
    return _count_by_segment(graph, _normalize_segments(profiles))


def segment_conductance(graph: Graph, profiles: DataFrame) -> DataFrame:
    """Count the triangles fully inside each segment and those cut by its boundary.

    ``conductance`` is the cut count divided by the volume (triangle-vertex incidences) of the
    smaller side (Benson, Gleich and Leskovec, "Higher-Order Organization of Complex Networks",
    2016).
    """
    segments = _normalize_segments(profiles)
    counts = store(
        _count_by_segment(graph, segments),
        n_corners="coalesce(3 * sum(n_triangles), 0)",
    )
    contributions = (
        counts.df.selectExpr(
            "n_triangles", "array(segment1, segment2, segment3) AS corners"
        )
        .selectExpr("*", "explode(array_distinct(corners)) AS segment")
        .selectExpr(
            "segment", "n_triangles", "3 - size(array_remove(corners, segment)) AS n"
        )
        .selectExpr(
            "segment",
            "if(n = 3, n_triangles, 0) AS n_inside",
            "if(n < 3, n_triangles, 0) AS n_cut",
            "n * n_triangles AS volume",
        )
    )
    vertices = lookup_join(graph.degrees.df, segments, ["vertex"], "left").fillna(
        UNKNOWN_SEGMENT
    )
    sizes = vertices.selectExpr("segment", "1 AS n_vertices")
    min_volume = F.least("volume", counts.metrics["n_corners"] - F.col("volume"))
    return sum_by_key(["segment"], sizes, contributions).withColumn(
        "conductance", safe_divide("n_cut", min_volume)
    )


def _normalize_segments(profiles: DataFrame) -> MaterializedTable:
    return store(
        profiles.selectExpr("vertex", "lower(trim(segment)) AS segment").where(
            "segment != ''"
        )
    )


def _count_by_segment(graph: Graph, segments: MaterializedTable) -> DataFrame:
    triangles = triangles_with_attribute(graph, segments, "segment").fillna(
        UNKNOWN_SEGMENT
    )
    return (
        canonicalize(triangles, ["a_segment", "b_segment", "c_segment"])
        .groupBy("v1", "v2", "v3")
        .count()
        .toDF("segment1", "segment2", "segment3", "n_triangles")
    )
