"""Infer missing vertex segments by label propagation from the vertices that declare one.

Only a *junction*, a vertex with three or more neighbors and no declared segment, can change the
segment it propagates. Junctions are resolved first, with each chain between them contracted to one
step. A vote over a long chain may arrive before a nearer one, which then overrides it. All other
vertices take their votes from the endpoints of their chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.chains import follow_chains, passing_vertices
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import labeled_with_support
from wedgework.plans.scratch import (
    MaterializedTable,
    union_materialized,
    scratch_scope,
    store,
)
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import lookup_join


def infer_segments(graph: Graph, profiles: DataFrame) -> DataFrame:
    """Return (vertex, segment, hops) for each vertex, given ``profiles`` with a row per ``vertex``.

    Declared segments are lowercased and trimmed of spaces, and empty ones count as missing. ``hops``
    is the distance to the nearest declared segment. Neighbors one hop closer vote for their own
    segment, weighted by 1 plus the connecting edge's triangle count. Ties go to the first segment in
    code point order. ``segment`` and ``hops`` are null if no declared segment is reachable.
    """
    declared = profiles.selectExpr(
        "vertex", "lower(trim(segment)) AS segment", "0L AS hops"
    )
    with scratch_scope() as keep:
        declared = store(declared.where("segment != ''"))
        arcs = labeled_with_support(graph).arcs.selectExpr(
            *("vertex", "neighbor", "label + 1 AS votes"),
            "IF(vertex < neighbor, src_degree, dst_degree) > 2 AS is_junction",
        )
        arcs = store(graph.attach(arcs, declared, "vertex", "left_anti")).df
        walks = store(
            follow_chains(arcs, passing_vertices(arcs)).drop("neighbor", "before")
        ).df
        resolved = _propagate_to_junctions(graph, declared, walks.where("is_junction"))
        non_junctions = _select_best_segments(
            _join_endpoint_segments(
                graph, walks.where("NOT is_junction"), resolved, "inner"
            )
        )
        vertices = graph.degrees.df.select("vertex")
        segments = lookup_join(
            vertices, SizedFrame(resolved.df.union(non_junctions)), ["vertex"], "left"
        )
        return keep(segments.withColumn("hops", F.col("hops").cast("int"))).df


def _propagate_to_junctions(
    graph: Graph, declared: MaterializedTable, walks: DataFrame
) -> SizedFrame:
    """Iteratively propagate each reached junction's best segment to its adjacent junctions.

    Later updates have more hops than the current iteration's nearest update. Junctions within that
    distance are therefore final, and their walks are dropped.
    """
    estimates, pending = [], SizedFrame(walks)
    candidates = _join_endpoint_segments(graph, walks, declared, "left").withColumn(
        "is_new", F.lit(True)
    )
    while True:
        previous = pending
        pending = store(candidates, nearest="min(IF(is_new, hops, NULL))")
        previous.discard()
        min_hops = pending.metrics["nearest"]
        is_final = F.lit(True) if min_hops is None else F.col("hops") <= min_hops
        best_segments = _select_best_segments(pending.df.where("hops IS NOT NULL"))
        estimates.append(store(best_segments.withColumn("is_final", is_final)))
        if min_hops is None:
            break
        unresolved = graph.attach(
            pending.df, estimates[-1].where("is_final"), "vertex", "left_anti"
        )
        unresolved = unresolved.withColumnsRenamed(
            {"segment": "old_segment", "hops": "old_hops"}
        )
        candidates = _join_endpoint_segments(
            graph, unresolved, estimates[-1], "left"
        ).selectExpr(
            *walks.columns,
            *(
                f"coalesce({name}, old_{name}) AS {name}"
                for name in ("segment", "hops")
            ),
            "hops IS NOT NULL AND NOT (hops <=> old_hops AND segment <=> old_segment) AS is_new",
        )
    resolved = union_materialized(estimates).where("is_final").drop("is_final")
    tables = [declared, *estimates]
    n_bytes = sum(table.column_bytes["segment"] for table in tables)
    return SizedFrame(
        declared.df.union(resolved), sum(t.n_rows for t in tables), {"segment": n_bytes}
    )


def _join_endpoint_segments(
    graph: Graph, walks: DataFrame, segments: SizedFrame, how: str
) -> DataFrame:
    """Add the ``segment`` of each walk's endpoint and the ``hops`` to a declared segment via it."""
    joined = graph.attach(walks, segments, "end", how, segment="segment", hops="hops")
    return joined.withColumn("hops", F.expr("hops + length"))


def _select_best_segments(walks: DataFrame) -> DataFrame:
    return (
        walks.groupBy("vertex", "hops", "segment")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("vertex")
        .agg(F.expr("min((hops, -votes, segment)) AS best"))
        .select("vertex", "best.segment", "best.hops")
    )
