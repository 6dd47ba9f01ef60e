"""Build a rooted spanning forest in O(log n) iterations, regardless of tree depth."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.randomness import random_bits
from wedgework.functions.rows import canonical_pair
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph, edges_to_arcs
from wedgework.plans.numbering import with_row_number
from wedgework.plans.scratch import (
    MaterializedTable,
    union_materialized,
    scratch_scope,
    store,
)
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join


def spanning_forest(graph: Graph) -> MaterializedTable:
    """Return one row (vertex, parent, tree, first, last) per non-root vertex of each component.

    ``first`` and ``last`` are the 1-based positions at which the Euler tour of ``tree`` enters and
    leaves the vertex. Its descendants are the vertices of that tree entered in between. The
    metric ``n_steps`` is the length of the longest tour.
    """
    with scratch_scope() as keep:
        edges = graph.with_edge_ids().edges
        hooks = _contract_graph(edges)
        forest = Graph(
            store(lookup_join(edges.df, hooks.select("label"), ["label"], "left_semi"))
        )
        visits = (
            _rank_tour_arcs(_euler_tours(forest, hooks))
            .groupBy(F.expr("arc DIV 2 AS label"))
            .agg(
                F.max("tree").alias("tree"),
                F.min("step").alias("first"),
                F.max("step").alias("last"),
                F.expr("min_by(arc, step) % 2 = 0 AS enters_src"),
            )
        )
        endpoint_exprs = (
            "if(enters_src, src, dst) AS vertex",
            "if(enters_src, dst, src) AS parent",
        )
        return keep(
            lookup_join(visits, forest.edges, ["label"]).selectExpr(
                *endpoint_exprs, "tree", "first", "last"
            ),
            n_steps="coalesce(max(last), 0)",
        )


def _contract_graph(edges: SizedFrame) -> SizedFrame:
    """Contract the graph and return each merged ``vertex`` with the ``label`` of the edge used.

    Uses random-mate contraction: each iteration randomly splits the vertices into two groups, and
    each vertex in the first merges into a neighbor in the second, if it has one.
    """
    edges = edges.select(*EDGE_COLUMNS, "label")
    hook_tables = []
    for seed in count():
        can_hook = (random_bits(seed, "vertex") < 0) & (
            random_bits(seed, "neighbor") >= 0
        )
        hook_expr = F.min(F.when(can_hook, F.struct("neighbor", "label"))).alias("hook")
        hooks = store(
            edges_to_arcs(edges.df)
            .groupBy("vertex")
            .agg(hook_expr, F.count("*").alias("degree"))
            .select("vertex", "degree", "hook.*")
        )
        hook_tables.append(hooks)
        remapped = edges.df
        hubs = HotKeys.counted(hooks.df, ["vertex"], "degree")
        for endpoint in EDGE_COLUMNS:
            vertex_mapping = hooks.select(
                **{endpoint: "vertex", f"new_{endpoint}": "coalesce(neighbor, vertex)"}
            )
            remapped = lookup_join(remapped, vertex_mapping, [endpoint], hot=hubs)
        grouped_edges = remapped.where("new_src != new_dst").groupBy(
            *canonical_pair("new_src", "new_dst")
        )
        previous = edges
        edges = store(grouped_edges.agg(F.min("label").alias("label")))
        previous.discard()
        if not edges.n_rows:
            return SizedFrame(
                union_materialized(hook_tables).where("label IS NOT NULL"),
                hook_tables[0].n_rows,
            )


def _euler_tours(forest: Graph, hooks: SizedFrame) -> DataFrame:
    """Return each ``arc`` with the ``next`` one in its tree's Euler tour, or null for the last."""
    arcs = forest.arcs.selectExpr(
        "vertex", "neighbor", "2 * label + int(vertex > neighbor) AS arc"
    )
    outgoing = store(
        forest.with_degrees(with_row_number(arcs, ["vertex"], ["neighbor"]), "vertex")
    )
    incoming = forest.attach(
        outgoing.df, hooks, "vertex", "left", hooked_by="label"
    ).selectExpr(
        "arc ^ 1 AS arc",
        "vertex AS neighbor",
        "if(hooked_by IS NULL, position + 1, (position + 1) % vertex_degree) AS position",
    )
    successors = outgoing.select("position", neighbor="vertex", next="arc")
    return lookup_join(incoming, successors, ["neighbor", "position"], "left").select(
        "arc", "next"
    )


def _rank_tour_arcs(tours: DataFrame) -> DataFrame:
    """Rank arcs from the end of each tour by pointer jumping. The last arc is the ``tree`` id.

    Once an arc's pointer reaches the end, its ``next`` is negative: the bitwise NOT of the last arc.
    """
    unresolved_count_expr = "count_if(next >= 0)"
    initial_exprs = "arc", "coalesce(next, ~arc) AS next", "1L AS gap"
    pointers = store(tours.selectExpr(*initial_exprs), n_open=unresolved_count_expr)
    while pointers.metrics["n_open"]:
        successors = pointers.select(next="arc", beyond="next", further="gap")
        jumped = lookup_join(
            pointers.df.where("next >= 0"), successors, ["next"]
        ).selectExpr("arc", "beyond AS next", "gap + further AS gap")
        previous = pointers
        pointers = store(
            jumped.union(pointers.df.where("next < 0")), n_open=unresolved_count_expr
        )
        previous.discard()
    return pointers.df.selectExpr("arc", "~next AS tree", "gap AS step")
