"""Build adjacency list and wedge tables, preserving duplicate edges and self-loops.

A *wedge* (u, v, center) is any two entries ``u <= v`` of the center's adjacency list. A list of d
entries has d(d-1)/2 wedges, so these tables are intended for graphs without large hubs. The motif
searches do not depend on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.counting import choose2
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.plans.numbering import with_row_number, replicate_rows
from wedgework.plans.scratch import store
from wedgework.plans.skew import HotKeys, self_join_pairs
from wedgework.plans.tally import union_all

ENDPOINT_COLUMNS = ("u", "v")


def adjacency(arcs: DataFrame) -> DataFrame:
    """Return (vertex, neighbors, degree) for each ``src``, with neighbors in ascending order.

    Row size grows with the degree. Use ``adjacency_blocks`` for graphs with hubs.
    """
    return arcs.groupBy(F.col("src").alias("vertex")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors"),
        F.count("*").alias("degree"),
    )


def adjacency_blocks(graph: Graph, block_size: int = 1000) -> DataFrame:
    """Split sorted adjacency lists into bounded-size rows (vertex, block_no, neighbors, degree).

    Only lists longer than ``block_size`` need row numbers, and no task holds such a list in full.
    """
    arcs = graph.attach(graph.arcs, graph.degrees, "vertex", degree="degree")
    high_degree_arcs = with_row_number(
        arcs.where(F.col("degree") > block_size), ["vertex"], ["neighbor"]
    )
    arcs_with_block = union_all(
        arcs.where(F.col("degree") <= block_size).withColumn(
            "block_no", F.lit(0).cast("bigint")
        ),
        high_degree_arcs.withColumn("block_no", F.expr(f"position DIV {block_size}")),
    )
    return (
        arcs_with_block.groupBy("vertex", "block_no", "degree")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
        .select("vertex", "block_no", "neighbors", "degree")
    )


def wedges(arcs: DataFrame) -> DataFrame:
    """Return (u, v, center) for each wedge of the (src, dst) arcs, preserving duplicates.

    Arcs are deduplicated before the self-join, then wedges are replicated by their multiplicity.
    """
    arc_counts = store(
        arcs.groupBy(*EDGE_COLUMNS).agg(F.count("*").alias("copies")),
        most="coalesce(max(copies), 0)",
    )
    hot_keys = HotKeys.among(["src"], arc_counts.df)
    weighted_wedges = union_all(
        self_join_pairs(arc_counts.df, ["src"], "dst", hot_keys).selectExpr(
            "dst1 AS u", "dst2 AS v", "src AS center", "copies1 * copies2 AS times"
        ),
        arc_counts.df.where("copies > 1")
        .select("dst", "dst", "src", choose2("copies"))
        .toDF(*ENDPOINT_COLUMNS, "center", "times"),
    )
    return replicate_rows(
        weighted_wedges, "times", most=arc_counts.metrics["most"] ** 2
    )


def common_neighbors(wedges_df: DataFrame) -> DataFrame:
    """Return (u, v, centers, n_common) for each endpoint pair, with centers in ascending order."""
    return wedges_df.groupBy(*ENDPOINT_COLUMNS).agg(
        F.sort_array(F.collect_list("center")).alias("centers"),
        F.count("*").alias("n_common"),
    )


def pair_closure(common_df: DataFrame, arcs: DataFrame) -> DataFrame:
    """Full outer join ``common_df`` with the distinct arcs, returning (u, v, centers, is_edge).

    Arcs are bidirectional but wedges have ``u <= v``, so rows with ``u > v`` have no centers.
    """
    distinct_arcs = (
        arcs.select(*EDGE_COLUMNS)
        .distinct()
        .toDF(*ENDPOINT_COLUMNS)
        .withColumn("is_edge", F.lit(True))
    )
    return common_df.join(distinct_arcs, list(ENDPOINT_COLUMNS), "full").selectExpr(
        *ENDPOINT_COLUMNS,
        "coalesce(centers, array()) AS centers",
        "is_edge IS NOT NULL AS is_edge",
    )
