"""Triangle-based community detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.counting import to_wide_integer
from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.components import (
    components_from_edges,
    connected_components,
    label_components,
)
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import ARC_COLUMNS, Graph
from wedgework.operators.triangles import edge_triangles, ranked_triangles
from wedgework.plans.scratch import store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import union_all

# Maximum degree at which a vertex's circles are computed within a single row.
_SMALL_NEIGHBORHOOD_SIZE = 32


def triangle_communities(graph: Graph) -> DataFrame:
    """Find overlapping communities of triangles connected through shared edges.

    Returns (community_src, community_dst, vertex, n_triangles), where a community is identified by
    its smallest edge. Each triangle links its three edges, which avoids a pairwise join of the
    triangles that share an edge.
    """
    graph = graph.with_edge_ids()
    triangle_edges = store(ranked_triangles(graph).select("ab", "ac", "bc"))
    edge_links = triangle_edges.df.selectExpr(
        "bc", "explode(array(ab, ac)) AS side"
    ).select(*canonical_pair("bc", "side"))
    roots = connected_components(
        Graph(SizedFrame(edge_links, 2 * triangle_edges.n_rows))
    )
    support = (
        triangle_edges.df.selectExpr("explode(array(ab, ac, bc)) AS label")
        .groupBy("label")
        .count()
    )
    edges = graph.edges.df.join(support, "label").join(
        roots.df.toDF("label", "root"), "label"
    )
    return (
        label_components(edges.drop("label"), F.struct(*EDGE_COLUMNS))
        .selectExpr(
            "component.src AS community_src",
            "component.dst AS community_dst",
            "explode(array(src, dst)) AS vertex",
            "count",
        )
        .groupBy("community_src", "community_dst", "vertex")
        .agg(F.expr("sum(count) DIV 2 AS n_triangles"))
    )


def structural_clusters(
    graph: Graph, min_similarity: Fraction = Fraction(1, 2), min_strong_edges: int = 3
) -> DataFrame:
    """Cluster vertices by common neighbors, returning (vertex, role, cluster_id) for each.

    An edge is *strong* if the cosine similarity of its endpoints' closed neighborhoods is at least
    ``min_similarity``. A ``core`` has at least ``min_strong_edges`` strong edges. Cores connected
    by strong edges form a cluster, identified by its smallest core. A ``border`` has a strong edge
    to a core and joins the lowest-id such cluster. Any other vertex is a ``bridge`` if it has
    neighbors in several clusters, and an ``outlier`` otherwise (Xu et al., "SCAN: A Structural
    Clustering Algorithm for Networks", 2007).
    """
    numerator, denominator = min_similarity.as_integer_ratio()
    n_shared = to_wide_integer("support + 2")
    size_product = to_wide_integer("src_degree + 1") * to_wide_integer("dst_degree + 1")
    is_strong = denominator**2 * n_shared * n_shared >= numerator**2 * size_product
    strong_graph = Graph(
        store(edge_triangles(graph).where(is_strong).select(*EDGE_COLUMNS))
    )
    cores = strong_graph.degrees.where(F.col("degree") >= min_strong_edges).select(
        "vertex"
    )

    core_edges = strong_graph.edges.df
    for endpoint in EDGE_COLUMNS:
        core_edges = strong_graph.attach(core_edges, cores, endpoint, "left_semi")
    roots = connected_components(Graph(store(core_edges)))
    core_roots = lookup_join(cores.df, roots, ["vertex"], "left").selectExpr(
        "vertex", "coalesce(root, vertex) AS root"
    )
    clusters = store(label_components(core_roots, "vertex"))

    # Strong edges between cores stay within a cluster, so one rule assigns both cores and borders.
    candidates = strong_graph.attach(
        strong_graph.arcs, clusters, "neighbor", component="component"
    )
    assignments = store(
        union_all(clusters.df.withColumn("role", F.lit("core")), candidates)
        .groupBy("vertex")
        .agg(
            F.min("component").alias("cluster_id"), F.expr("count(role) > 0 AS is_core")
        )
    )
    neighbor_clusters = graph.attach(
        graph.arcs, assignments, "neighbor", "left", near="cluster_id"
    )
    return (
        union_all(assignments.df, neighbor_clusters.select("vertex", "near"))
        .groupBy("vertex")
        .agg(
            F.expr("""CASE WHEN max(is_core) THEN 'core'
                        WHEN count(cluster_id) > 0 THEN 'border'
                        WHEN min(near) < max(near) THEN 'bridge'
                        ELSE 'outlier'
                   END AS role"""),
            F.min("cluster_id").alias("cluster_id"),
        )
    )


def neighborhood_circles(graph: Graph) -> DataFrame:
    """Return one row (vertex, neighbor, circle, circle_size) per arc.

    A circle is a connected component of a vertex's neighborhood, identified by its smallest member.
    Each triangle links the two arcs at each of its vertices. Small neighborhoods are aggregated
    with their links into one row and resolved in a single step. The rest share one connected
    components run, so a hub's neighborhood is never collected into a single row.
    """
    link_expr = explode_rows(("vertex", "x", "y"), "abc", "bac", "cab")
    arcs = graph.arcs.select(*ARC_COLUMNS)
    neighbor_links = store(ranked_triangles(graph)).df.select(link_expr)
    is_high_degree = F.col("degree") > min(_SMALL_NEIGHBORHOOD_SIZE, graph.hub_degree)
    high_degree = store(graph.degrees.df.where(is_high_degree).select("vertex"))
    if not high_degree.n_rows:
        return _small_circles(arcs, neighbor_links)
    small = _small_circles(
        *(
            graph.attach(df, high_degree, "vertex", "left_anti")
            for df in (arcs, neighbor_links)
        )
    )
    large = _large_circles(
        *(
            graph.attach(df, high_degree, "vertex", "left_semi")
            for df in (arcs, neighbor_links)
        )
    )
    return small.unionByName(large)


def _small_circles(arcs: DataFrame, neighbor_links: DataFrame) -> DataFrame:
    """Start each neighbor in its own circle, then merge linked circles under the smaller label."""
    x_label, y_label = (
        f"names[array_position(neighbors, tie.{endpoint}) - 1]" for endpoint in "xy"
    )
    relabel_expr = "if(two[0] = two[1], old, transform(old, name -> if(name = two[1], two[0], name)))"
    merge_expr = f"aggregate(array(sort_array(array({x_label}, {y_label}))), names, (old, two) -> {relabel_expr})"
    return (
        union_all(arcs.toDF("vertex", "x"), neighbor_links)
        .repartition("vertex")
        .groupBy("vertex")
        .agg(
            F.expr("collect_list(if(y IS NULL, x, NULL)) AS neighbors"),
            F.expr("collect_list(if(y IS NULL, NULL, (x, y))) AS ties"),
        )
        .selectExpr(
            "*", f"aggregate(ties, neighbors, (names, tie) -> {merge_expr}) AS circles"
        )
        .selectExpr("vertex", "circles", "posexplode(neighbors) AS (i, neighbor)")
        .selectExpr(
            *ARC_COLUMNS,
            "circles[i] AS circle",
            "bigint(size(circles) - size(array_remove(circles, circles[i]))) AS circle_size",
        )
    )


def _large_circles(arcs: DataFrame, neighbor_links: DataFrame) -> DataFrame:
    arcs = store(arcs.withColumn("arc", F.monotonically_increasing_id()))
    arc_links = neighbor_links
    for endpoint, id_col in zip("xy", EDGE_COLUMNS):
        join_key = ["vertex", endpoint]
        arc_ids = arcs.select("vertex", **{endpoint: "neighbor", id_col: "arc"})
        arc_links = lookup_join(
            arc_links, arc_ids, join_key, hot=HotKeys.sampled(join_key, neighbor_links)
        )
    roots = components_from_edges(store(arc_links.select(*EDGE_COLUMNS)))
    members = store(
        lookup_join(
            arcs.df, roots.select("root", arc="vertex"), ["arc"], "left"
        ).selectExpr(*ARC_COLUMNS, "coalesce(root, arc) AS root")
    ).df
    circles = store(
        members.groupBy("root").agg(
            F.expr("min(neighbor) circle"), F.expr("count(*) circle_size")
        )
    )
    hot_roots = HotKeys.counted(circles.df, ["root"], "circle_size")
    return lookup_join(members, circles, ["root"], hot=hot_roots).drop("root")
