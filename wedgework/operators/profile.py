"""Profile an input's data quality and degree skew before a motif run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.counting import choose2, safe_divide
from wedgework.functions.rows import canonical_pair
from wedgework.operators.graph import Graph


def profile_edges(edges: DataFrame) -> DataFrame:
    """Return one row counting a raw edge table's null rows, self-loops, duplicates, edges and wedges.

    ``n_wedges`` is computed on the simple graph, and ``n_raw_wedges`` on the uncleaned rows. The
    table is scanned once.
    """
    has_endpoints = "src IS NOT NULL AND dst IS NOT NULL"
    edge_counts = edges.groupBy(
        F.expr(f"if({has_endpoints}, least(src, dst), NULL) AS low"),
        F.expr(f"if({has_endpoints}, greatest(src, dst), NULL) AS high"),
    ).count()
    # Rows are counted at both endpoints, so totals are halved. Null rows group under a null vertex.
    vertex_stats = (
        edge_counts.selectExpr("*", "explode(array(low, high)) AS vertex")
        .groupBy("vertex")
        .agg(
            F.expr("count_if(low < high) AS degree"),
            F.expr("sum(if(low < high, count - 1, 0)) AS repeat_ends"),
            F.expr("sum(if(low = high, count, 0)) AS loop_ends"),
            F.expr("sum(if(low IS NULL, count, 0)) AS null_ends"),
        )
    )
    return vertex_stats.agg(
        F.expr("sum(degree + repeat_ends + loop_ends + null_ends) DIV 2 AS n_rows"),
        F.expr("sum(null_ends) DIV 2 AS n_null_rows"),
        F.expr("sum(loop_ends) DIV 2 AS n_loop_rows"),
        F.expr("sum(repeat_ends) DIV 2 AS n_repeat_rows"),
        F.expr("sum(degree) DIV 2 AS n_edges"),
        F.expr("count_if(degree > 0) AS n_vertices"),
        F.max("degree").alias("max_degree"),
        F.sum(choose2("degree")).alias("n_wedges"),
        F.sum(choose2("degree + repeat_ends + loop_ends")).alias("n_raw_wedges"),
    ).fillna(0)


def check_files(parsed_df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Count, per file, the lines that would fail a job and those that would distort its report.

    ``parsed_df`` comes from ``parse_lines`` and must contain ``line_no`` and ``file_columns``.
    """
    endpoints = parsed_df.selectExpr(
        *file_columns,
        "if(reason IS NULL, src, NULL) AS a",
        "if(reason IS NULL, dst, NULL) AS b",
        "if(reason IS NULL, NULL, line_no) AS malformed_at",
    )
    edge_counts = endpoints.groupBy(*file_columns, *canonical_pair("a", "b")).agg(
        F.count("*").alias("n"),
        F.expr("count_if(a < b) AS n_ascending"),
        F.min("malformed_at").alias("malformed_at"),
    )
    return edge_counts.groupBy(*file_columns).agg(
        F.sum("n").alias("n_lines"),
        F.expr("sum(if(src IS NULL, n, 0)) AS n_malformed"),
        F.min("malformed_at").alias("first_malformed"),
        F.expr("sum(if(src = dst, n, 0)) AS n_loops"),
        F.expr("count_if(src < dst) AS n_edges"),
        F.expr("sum(if(src < dst, n - 1, 0)) AS n_repeats"),
        F.expr("count_if(n_ascending BETWEEN 1 AND n - 1) AS n_both_ways"),
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Return vertex and wedge counts per degree, with cumulative stats for that degree and above."""
    histogram = (
        graph.degrees.df.groupBy("degree")
        .agg(F.count("*").alias("n_vertices"))
        .withColumn("n_wedges", F.col("n_vertices") * choose2("degree"))
    )
    # A graph of m edges has under 2 * sqrt(m) distinct degrees, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy(F.desc("degree"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    wedge_sum = F.sum("n_wedges")
    return histogram.select(
        "degree",
        "n_vertices",
        F.sum("n_vertices").over(cumulative_window).alias("n_at_least"),
        "n_wedges",
        safe_divide(
            wedge_sum.over(cumulative_window), wedge_sum.over(full_window)
        ).alias("wedge_share_at_least"),
    )
