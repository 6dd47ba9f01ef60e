"""Compute connected components by contracting the graph until no edges remain.

Each iteration merges every vertex into a nearby one and shrinks the graph by a constant factor on
average, so the iteration count is logarithmic in graph size instead of growing with path length
(based on Bögeholz, Brand and Todor, "In-database Connected Component Analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.randomness import random_bits
from wedgework.functions.rows import canonical_pair
from wedgework.operators.cycles import partial_motif_counts
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph, edges_to_arcs
from wedgework.plans.scratch import (
    materialize_unless_broadcastable,
    scratch_scope,
    store,
)
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import sum_by_key


def connected_components(graph: Graph) -> SizedFrame:
    """Return (vertex, root) per vertex, where ``root`` is an arbitrary component representative."""
    return components_from_edges(graph.edges)


def components_from_edges(edges: SizedFrame) -> SizedFrame:
    """Like ``connected_components``, but for (src, dst) rows without nulls or self-loops."""
    edges, levels = edges.select(*EDGE_COLUMNS), []
    with scratch_scope() as keep:
        while not levels or edges.n_rows:
            seed = len(levels)
            priority = random_bits(seed, "neighbor")
            leaders, contracted_edges = coarsen(
                edges.df, edges_to_arcs(edges.df), priority, seed
            )
            levels.append(leaders)
            previous_edges, edges = edges, store(contracted_edges.distinct())
            previous_edges.discard()
        return keep(
            build_leader_hierarchy(levels)
            .select("vertex", root=f"leader{len(levels)}")
            .df
        )


def coarsen(
    edges: DataFrame, arcs: DataFrame, appeal: Column, seed: int
) -> tuple[SizedFrame, DataFrame]:
    """Contract each vertex towards the neighbor in ``arcs`` with the highest ``appeal`` score.

    A vertex's leader is that neighbor or that neighbor's own choice, whichever has the higher
    random priority, which collapses a whole star in one step. Returns the (vertex, leader) mapping
    and the edges between distinct leaders, with their other columns preserved.
    """
    choices = store(
        arcs.groupBy("vertex").agg(
            F.max_by("neighbor", appeal).alias("choice"), F.count("*").alias("degree")
        )
    )
    hubs = HotKeys.counted(choices.df, ["vertex"], "degree")
    second_hops = choices.select(choice="vertex", onward="choice")
    preferred_choice = F.when(
        random_bits(seed, "choice") > random_bits(seed, "onward"), F.col("choice")
    )
    assignments = lookup_join(choices.df, second_hops, ["choice"], hot=hubs).select(
        "vertex", preferred_choice.otherwise(F.col("onward")).alias("leader")
    )
    leaders = materialize_unless_broadcastable(SizedFrame(assignments, choices.n_rows))
    passthrough_cols = [name for name in edges.columns if name not in EDGE_COLUMNS]
    for endpoint in EDGE_COLUMNS:
        endpoint_leaders = leaders.select(
            **{endpoint: "vertex", f"{endpoint}_leader": "leader"}
        )
        edges = lookup_join(edges, endpoint_leaders, [endpoint], hot=hubs)
    cross_edges = edges.where("src_leader != dst_leader")
    return leaders, cross_edges.select(
        *canonical_pair("src_leader", "dst_leader"), *passthrough_cols
    )


def build_leader_hierarchy(levels: Sequence[SizedFrame]) -> SizedFrame:
    """Join the leaders of successive ``coarsen`` steps into rows (vertex, leader1, leader2, ...).

    The joins start from the coarsest level, so only the last one has as many rows as the graph.
    """
    depth = len(levels)
    hierarchy = levels[-1].select("vertex", **{f"leader{depth}": "leader"})
    for level_number in range(depth - 1, 0, -1):
        level = levels[level_number - 1]
        ancestor_cols = hierarchy.df.columns[1:]
        hot_leaders = HotKeys.among(["leader"], level.df)
        hierarchy = hierarchy.select(*ancestor_cols, leader="vertex")
        joined = lookup_join(
            level.df, hierarchy, ["leader"], "left", hot_leaders
        ).selectExpr(
            "vertex",
            f"leader AS leader{level_number}",
            *(f"coalesce({name}, leader) AS {name}" for name in ancestor_cols),
        )
        hierarchy = SizedFrame(joined, level.n_rows)
    return hierarchy


def label_components(members: DataFrame, name: Column | str) -> DataFrame:
    """Replace each row's ``root`` with ``component``, the minimum ``name`` for that root."""
    stored_members = store(members).df
    labels = store(
        stored_members.groupBy("root").agg(
            F.min(name).alias("component"), F.count("*").alias("size")
        )
    )
    hot_roots = HotKeys.counted(labels.df, ["root"], "size")
    return lookup_join(
        stored_members, labels.select("root", "component"), ["root"], hot=hot_roots
    ).drop("root")


def component_motifs(graph: Graph) -> DataFrame:
    """Return the size and motif counts of each component, identified by its smallest vertex."""
    vertices = sum_by_key(
        ["vertex"], graph.degrees.df.select("vertex"), partial_motif_counts(graph)
    )
    count_cols = ("n_edges", "n_triangles", "n_quadrilaterals")
    return (
        lookup_join(vertices, connected_components(graph), ["vertex"])
        .groupBy("root")
        .agg(
            F.min("vertex").alias("component"),
            F.count("*").alias("n_vertices"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .drop("root")
    )
