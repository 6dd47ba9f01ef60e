"""Partition vertices into balanced shards while limiting the number of cut triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.randomness import random_unit
from wedgework.operators.components import build_leader_hierarchy, coarsen
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph, edges_to_arcs
from wedgework.operators.triangles import triangle_edge_counts, triangles_with_attribute
from wedgework.plans.numbering import with_row_number
from wedgework.plans.scratch import materialize_unless_broadcastable, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import sum_by_key


def triangle_preserving_partition(
    graph: Graph, n_shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return rows (vertex, shard, n_triangles, n_cut); ``n_cut`` counts cross-shard triangles.

    Vertices are clustered hierarchically along the edges with the most triangles, sorted by
    cluster, and split into shards whose sizes differ by at most one (Aydin, Bateni and
    Mirrokni, "Distributed Balanced Partitioning via Linear Embedding", 2016).
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    hierarchy = _cluster_lineage(graph, n_shards, seed)
    vertices = store(lookup_join(graph.degrees.df, hierarchy, ["vertex"], "left"))
    ordered_vertices = with_row_number(
        vertices.df, [], list(reversed(hierarchy.df.columns))
    )
    shard_expr = f"int(position * {n_shards} DIV {max(vertices.n_rows, 1)}) AS shard"
    shards = store(ordered_vertices.selectExpr("vertex", shard_expr))

    triangle_vertices = triangles_with_attribute(graph, shards, "shard").selectExpr(
        "stack(3, a, a_shard, b, b_shard, c, c_shard) AS (vertex, shard)",
        "1 AS n_triangles",
        "int(a_shard != b_shard OR a_shard != c_shard) AS n_cut",
    )
    return sum_by_key(["vertex", "shard"], shards.df, triangle_vertices)


def _cluster_lineage(graph: Graph, n_shards: int, seed: int) -> SizedFrame:
    """Return each vertex's clusters, finest to coarsest, as (vertex, leader1, leader2, ...)."""
    edges = store(sum_by_key(EDGE_COLUMNS, triangle_edge_counts(graph)))
    n_clusters = graph.degrees.n_rows
    levels: list[SizedFrame] = []
    while not levels or (edges.n_rows and n_clusters > n_shards):
        arcs = edges_to_arcs(edges.df)
        totals = arcs.groupBy("neighbor").agg(
            F.sum("support").alias("volume"), F.count("*").alias("n_arcs")
        )
        volumes = materialize_unless_broadcastable(SizedFrame(totals, n_clusters))
        hot_keys = HotKeys.counted(volumes.df, ["neighbor"], "n_arcs")
        arcs = lookup_join(arcs, volumes, ["neighbor"], hot=hot_keys)
        # Normalize by volume so that hubs and large clusters do not dominate the merges.
        affinity = F.col("support") / (F.col("volume") + random_unit(seed, "neighbor"))
        leaders, coarsened_edges = coarsen(edges.df, arcs, affinity, seed + len(levels))
        levels.append(leaders)
        previous_edges = edges
        edges = store(sum_by_key(EDGE_COLUMNS, coarsened_edges))
        n_clusters = leaders.n_rows
        previous_edges.discard()
        volumes.discard()
    return build_leader_hierarchy(levels)
