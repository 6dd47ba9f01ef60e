"""Temporal analysis of triangle formation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.counting import choose2, safe_divide
from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.functions.time import to_microseconds, period_number, utc_date
from wedgework.operators.canonical import canonicalize
from wedgework.operators.changes import added_edges
from wedgework.operators.edges import EDGE_COLUMNS, select_valid_edges
from wedgework.operators.graph import Graph
from wedgework.operators.overlap import find_overlaps
from wedgework.operators.paths import PAIR, two_step_paths
from wedgework.operators.triangles import edge_triangles, ranked_triangles
from wedgework.plans.scratch import store
from wedgework.plans.skew import lookup_join
from wedgework.plans.tally import sum_by_key, union_all


def triangle_growth_daily(starting_edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Count new edges, new triangles and cumulative triangles for each UTC date with new edges.

    An edge outside the starting graph is dated by its first add event; removals are ignored. A
    triangle closes on its newest edge's date, so one search of the final graph covers all dates.
    """
    dated_edges = union_all(
        select_valid_edges(starting_edges)
        .where("src != dst")
        .select(*canonical_pair(*EDGE_COLUMNS)),
        added_edges(changes).select(
            *EDGE_COLUMNS, utc_date("changed_at").alias("date")
        ),
    )
    first_add_date = F.expr("if(count(date) = count(*), min(date), NULL) AS label")
    final_graph = Graph(store(dated_edges.groupBy(*EDGE_COLUMNS).agg(first_add_date)))
    daily_counts = sum_by_key(
        ["change_date"],
        final_graph.edges.df.selectExpr("label AS change_date", "1 AS n_new_edges"),
        ranked_triangles(final_graph).selectExpr(
            "greatest(ab, ac, bc) AS change_date", "1 AS n_new_triangles"
        ),
    )
    # This unpartitioned window has only one row per date. The starting graph's null date sorts first.
    running_total = F.sum("n_new_triangles").over(Window.orderBy("change_date"))
    return daily_counts.withColumn("n_triangles", running_total).where(
        "change_date IS NOT NULL"
    )


def triadic_closure_rate(graph: Graph, changes: DataFrame) -> DataFrame:
    """Count non-adjacent pairs, and those with an add event, by number of common neighbors.

    Pairs with exactly one common neighbor are too numerous to enumerate. Every wedge belongs to one
    pair, so their count is the total wedge count minus the wedges of pairs with two or more.
    """
    overlaps = find_overlaps(graph)
    pair_counts = overlaps.pairs.selectExpr("n_common AS n", "1 AS n_pairs")
    if cohorts := overlaps.cohorts:
        enumerated_pairs = cohorts.with_shared_hubs(graph, overlaps.pairs)
        adjustments = enumerated_pairs.select(
            explode_rows(("n", "n_pairs"), ("n_common", 1), ("n_shared", -1))
        )
        pair_counts = adjustments.union(cohorts.pair_counts())
    multi_neighbor_counts = sum_by_key(["n"], pair_counts.where("n > 1")).select(
        explode_rows(("n_common", "n_pairs"), ("n", "n_pairs"), (1, "-n * n_pairs"))
    )
    all_wedges = graph.degrees.df.select(
        F.lit(1).alias("n_common"), choose2("degree").alias("n_pairs")
    )
    existing_edge_adjustments = edge_triangles(graph).selectExpr(
        "support AS n_common", "-1 AS n_pairs"
    )

    added_pairs = added_edges(changes).select(*EDGE_COLUMNS).distinct()
    new_links = store(
        lookup_join(added_pairs, graph.edges, EDGE_COLUMNS, "left_anti").toDF(*PAIR)
    )
    linked_pairs = two_step_paths(graph, new_links).groupBy(*PAIR).count()
    return (
        sum_by_key(
            ["n_common"],
            multi_neighbor_counts,
            all_wedges,
            existing_edge_adjustments,
            linked_pairs.selectExpr("count AS n_common", "1 AS n_linked"),
        )
        .where("n_common > 0 AND n_pairs > 0")
        .withColumn("closure_rate", safe_divide("n_linked", "n_pairs"))
    )


def burst_triangles(
    changes: DataFrame, within: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return triangles (v1, v2, v3, closed_at) whose edges were all added ``within`` a time span.

    An edge is active for ``within`` after each add event, and ``closed_at`` is the earliest time at
    which all three are active. Time is split into tumbling windows of that length, each treated as
    a separate graph. An edge's first add in a window and its last add in the previous one determine
    when it is active, so any number of events reduces to two timestamps.
    """
    adds_per_window = (
        added_edges(changes)
        .groupBy(*EDGE_COLUMNS, period_number("changed_at", within).alias("number"))
        .agg(
            F.min(F.unix_micros("changed_at")).alias("first"),
            F.max(F.unix_micros("changed_at")).alias("last"),
        )
    )
    active_intervals = explode_rows(
        ("period", "since", "until"),
        ("number", "first", "NULL"),
        ("number + 1", "NULL", f"last + {to_microseconds(within)}"),
    )
    edges = (
        adds_per_window.select(*EDGE_COLUMNS, active_intervals)
        .groupBy("period", *EDGE_COLUMNS)
        .agg(F.expr("struct(max(since) AS since, max(until) AS until) AS label"))
    )
    all_edges_active = " AND ".join(
        f"(at >= {edge}.since OR at <= {edge}.until)" for edge in ("ab", "ac", "bc")
    )
    closure_events = (
        ranked_triangles(Graph(store(edges), by=["period"]))
        .selectExpr("*", "explode(array(ab.since, ac.since, bc.since)) AS at")
        .where(all_edges_active)
    )
    return (
        canonicalize(closure_events, "abc", keep=["at"])
        .groupBy("v1", "v2", "v3")
        .agg(F.timestamp_micros(F.min("at")).alias("closed_at"))
    )
