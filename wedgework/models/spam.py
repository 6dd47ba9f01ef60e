"""Detect spam accounts, whose edges form few triangles and often many four-cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.functions.rows import explode_rows
from wedgework.models.logistic import LogisticModel
from wedgework.operators.cycles import vertex_cycles
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import edge_triangles
from wedgework.plans.scratch import store
from wedgework.plans.tally import sum_by_key

FEATURES = (
    "ln(degree)",
    "int(degree = 1)",
    "log1p(n_open)",
    "n_open / degree",
    "int(n_open = degree)",
    "log1p(n_triangle_sides / 2)",
    "log1p(n_cycles)",
    "neighbor_log_degrees / degree",
)


def score_spam(graph: Graph, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (vertex, is_spam) and predict the spam probability of every vertex.

    Returns (vertex, degree, n_open, score), where ``n_open`` counts incident edges in no triangle.
    """
    directed_edges = edge_triangles(graph).select(
        "support",
        explode_rows(("vertex", "other"), ("src", "dst_degree"), ("dst", "src_degree")),
    )
    edge_features = directed_edges.selectExpr(
        "vertex",
        "1 AS degree",
        "int(support = 0) AS n_open",
        "support AS n_triangle_sides",
        "ln(other) AS neighbor_log_degrees",
    )
    vertices = store(sum_by_key(["vertex"], edge_features, vertex_cycles(graph))).df
    examples = vertices.join(labels.select("vertex", "is_spam"), "vertex")
    model = LogisticModel.fit(examples, FEATURES, "is_spam")
    return vertices.select(
        "vertex", "degree", "n_open", model.probability.alias("score")
    )
