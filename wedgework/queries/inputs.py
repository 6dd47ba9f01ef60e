"""Queries that validate and profile input data before a motif job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.operators import profile
from wedgework.plans.tally import union_all
from wedgework.queries.common import (
    ACCOUNT_GRAPH_CTES,
    account_graph,
    parsed_lines_cte,
    raw_graph_ctes,
)
from wedgework.sources.edge_list import (
    filter_malformed_lines,
    parse_lines,
    filter_valid_lines,
)
from wedgework.sources.tables import read_table


def parsed_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into edges, keeping the file name and line number for traceability."""
    return filter_valid_lines(read_table(spark, data_dir, "edge_lines")).drop("line")


PARSED_EDGE_LINES_SQL = f"""
WITH {parsed_lines_cte("edge_lines")}
SELECT file_name, line_no, src, dst FROM parsed WHERE reason IS NULL"""


def edge_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines that would fail a motif job, with file, line number and reason."""
    return filter_malformed_lines(read_table(spark, data_dir, "edge_lines"))


EDGE_LINE_REJECTS_SQL = f"""
WITH {parsed_lines_cte("edge_lines")}
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""


def edge_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, self-loops and duplicate edges per file in both line tables."""
    tables = (
        read_table(spark, data_dir, name).withColumn("source_table", F.lit(name))
        for name in ("edge_lines", "mesh_lines")
    )
    return profile.check_files(
        parse_lines(union_all(*tables)), ["source_table", "file_name"]
    )


EDGE_FILE_CHECK_SQL = f"""
WITH all_lines AS (
    SELECT 'edge_lines' AS source_table, * FROM edge_lines
    UNION ALL SELECT 'mesh_lines', * FROM mesh_lines),
{parsed_lines_cte("all_lines")}
SELECT source_table, file_name, count(*) AS n_lines, count(reason) AS n_malformed,
    min(line_no) FILTER (reason IS NOT NULL) AS first_malformed,
    count(*) FILTER (src = dst) AS n_loops,
    count(DISTINCT list_sort([src, dst])) FILTER (src <> dst) AS n_edges,
    count(*) FILTER (src <> dst) - n_edges AS n_repeats,
    count(DISTINCT [src, dst]) FILTER (src <> dst) - n_edges AS n_both_ways
FROM parsed GROUP BY source_table, file_name"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics, graph size and wedge counts for the account edge table."""
    return profile.profile_edges(read_table(spark, data_dir, "graph_edges"))


GRAPH_PROFILE_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES}, {raw_graph_ctes("graph_edges")}
SELECT
    (SELECT count(*) FROM graph_edges) AS n_rows,
    (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS n_null_rows,
    (SELECT count(*) FROM graph_edges WHERE src = dst) AS n_loop_rows,
    (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM edges) AS n_repeat_rows,
    (SELECT count(*) FROM edges) AS n_edges,
    (SELECT count(*) FROM degrees) AS n_vertices,
    (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree,
    (SELECT coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT FROM degrees) AS n_wedges,
    (SELECT coalesce(sum(place - 1), 0)::BIGINT FROM entries) AS n_raw_wedges"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account graph's degree distribution and wedge share at or above each degree."""
    return profile.degree_distribution(account_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {ACCOUNT_GRAPH_CTES}
SELECT degree, n_vertices, (sum(n_vertices) OVER above)::BIGINT AS n_at_least, n_wedges,
    sum(n_wedges) OVER above / nullif(sum(n_wedges) OVER (), 0) AS wedge_share_at_least
FROM (SELECT degree, count(*) AS n_vertices, count(*) * degree * (degree - 1) // 2 AS n_wedges
      FROM degrees GROUP BY degree)
WINDOW above AS (ORDER BY degree DESC)"""
