"""Approximate the subgraph with the highest triangle density (triangles per vertex)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.graph import Graph
from wedgework.operators.triangles import ranked_triangles
from wedgework.plans.scratch import scratch_scope, store


def triangle_dense_subgraph(graph: Graph, guarantee: float = 0.3) -> DataFrame:
    """Return a vertex set whose triangle density is at least ``guarantee`` times the optimum.

    Rows are (vertex, n_triangles), counted within the set. Each iteration removes all vertices with
    too few triangles to belong to a set much denser than the best so far. This peeling takes
    O(log n) iterations (Tsourakakis, "The K-clique Densest Subgraph Problem", 2015).
    """
    if not 0 < guarantee < 1 / 3:
        raise ValueError("guarantee must lie between 0 and 1/3.")
    with scratch_scope() as keep:
        return keep(_densest_pass(graph, guarantee)).df


def _densest_pass(graph: Graph, guarantee: float) -> DataFrame:
    triangles = store(ranked_triangles(graph).select(*"abc"))
    remaining_triangles = triangles.df
    best_counts = None
    best_density = -1.0
    while True:
        counts = store(
            remaining_triangles.selectExpr("explode(array(a, b, c)) AS vertex")
            .groupBy("vertex")
            .agg(F.count("*").alias("n_triangles")),
            density="coalesce(avg(n_triangles) / 3, 0D)",
            most="coalesce(max(n_triangles), 0)",
        )
        if counts.metrics["density"] > best_density:
            best_counts = counts.df
            best_density = counts.metrics["density"]
        threshold = best_density / guarantee
        if counts.metrics["most"] <= threshold:
            return best_counts
        remaining_vertices = counts.where(F.col("n_triangles") > threshold)
        remaining_triangles = triangles.df
        for vertex_column in "abc":
            remaining_triangles = graph.attach(
                remaining_triangles, remaining_vertices, vertex_column, "left_semi"
            )
        if not remaining_vertices.is_small:
            previous = triangles
            triangles = store(remaining_triangles)
            previous.discard()
            remaining_triangles = triangles.df
