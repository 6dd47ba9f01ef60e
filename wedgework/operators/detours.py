"""Find the shortest cycle through each edge: the edge plus its shortest replacement path (detour).

Triangles and four-cycles resolve most edges without a search, and bridges lie on no cycle. The
edges of a chain lie on the same cycles, so each chain is searched once and contracted to a single
weighted edge (a *step*) in other searches. A bidirectional search expands from both endpoints of
its chain, within its region, until no shorter path is possible. It avoids expanding a hub that can
be reached from the opposite direction instead.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.chains import follow_chains, passing_vertices
from wedgework.operators.cycles import cycle_edge_counts, cycle_wedges, hot_diagonals
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import (
    ARC_COLUMNS,
    Graph,
    ApproxRankedGraph,
    edges_to_arcs,
)
from wedgework.operators.regions import Regions, cycle_regions
from wedgework.operators.triangles import triangle_edge_counts
from wedgework.plans.narrowing import bloom_prefilter
from wedgework.plans.scratch import (
    MaterializedTable,
    union_materialized,
    scratch_scope,
    store,
)
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, grid_join, lookup_join
from wedgework.plans.tally import sum_by_key, union_all

_REGION = ("region",)
_SEARCH = (*_REGION, "chain")
_PLACE = (*_REGION, "vertex")
_WAYS = ("out", "back")
# A vertex with more outgoing steps than this in a region is a hub of that region.
FEW_STEPS = 64


def shortest_cycles(graph: Graph) -> DataFrame:
    """Return one row (src, dst, cycle_length) per edge, with a null length if it is on no cycle."""
    with scratch_scope() as keep:
        ranked_graph = ApproxRankedGraph(graph)
        four_cycle_edges = cycle_edge_counts(
            cycle_wedges(ranked_graph, hot_diagonals(ranked_graph))
        )
        candidate_lengths = union_all(
            graph.edges.df.select(*EDGE_COLUMNS),
            triangle_edge_counts(ranked_graph).selectExpr(
                *EDGE_COLUMNS, "3 AS cycle_length"
            ),
            four_cycle_edges.selectExpr(*EDGE_COLUMNS, "4 AS cycle_length"),
        )
        edges = store(
            candidate_lengths.groupBy(*EDGE_COLUMNS).agg(
                F.min("cycle_length").alias("cycle_length")
            ),
            n_short="count(cycle_length)",
        )
        n_resolved = edges.metrics["n_short"]
        if n_resolved == edges.n_rows:
            return keep(edges.df).df
        resolved = edges.where("cycle_length IS NOT NULL", n_resolved)
        regions = cycle_regions(graph, resolved, edges.where("cycle_length IS NULL"))
        return keep(
            union_all(
                resolved.df, regions.bridges, _fill_missing_cycle_lengths(regions)
            )
        ).df


def _fill_missing_cycle_lengths(regions: Regions) -> DataFrame:
    """Fill in each missing ``cycle_length``. A chain's id is the smaller of its terminal arcs."""
    arcs = edges_to_arcs(regions.edges)
    interior_vertices = lookup_join(
        passing_vertices(arcs, _REGION), regions.anchors, _PLACE, "left_anti"
    )
    walks = store(follow_chains(arcs, interior_vertices, _REGION))
    edges = store(
        walks.df.where("cycle_length IS NULL")
        .groupBy(*_REGION, *canonical_pair(*ARC_COLUMNS))
        .agg(
            *map(
                F.expr,
                (
                    "min((end, before)) chain",
                    "max(end) goal",
                    "sum(length) - 1 n_edges",
                ),
            )
        )
    ).df
    chain_id_expr = "least((end, before), (vertex AS end, neighbor AS before))"
    via_expr = f"if(cycle_length IS NULL, {chain_id_expr}, NULL)"
    steps = _keep_two_shortest_chains(
        walks.select(*_PLACE, "end", "length", via=via_expr)
    )
    searches = edges.select(*_SEARCH, "goal", "n_edges").distinct()
    hot_chains = HotKeys.counted(searches, ["chain"], "n_edges")
    return lookup_join(
        edges, _find_shortest_detours(searches, steps), ["chain"], hot=hot_chains
    ).selectExpr(*EDGE_COLUMNS, "int(n_edges + detour) AS cycle_length")


def _keep_two_shortest_chains(steps: SizedFrame) -> SizedFrame:
    """Prune parallel multi-edge chains to the two shortest, as a search excludes at most one."""
    rank = F.row_number().over(
        Window.partitionBy(*_PLACE, "end").orderBy("length", "via")
    )
    ranked = steps.df.where("length > 1 AND vertex != end").withColumn("rank", rank)
    chains = store(ranked.where("rank <= 2").drop("rank"))
    return SizedFrame(steps.df.where("length = 1").union(chains.df), steps.n_rows)


def _find_shortest_detours(searches: DataFrame, steps: SizedFrame) -> SizedFrame:
    """Return one row per ``chain`` with the shortest ``detour`` between its endpoints.

    Each vertex tracks its distance from either endpoint in ``out`` and ``back``, and the last
    propagated values in ``was_out`` and ``was_back``. Hubs also have their out-degree in ``fan``.
    """
    out_degrees = steps.df.groupBy(*_PLACE).agg(F.count("*").alias("fan"))
    hubs = store(out_degrees.where(F.col("fan") > FEW_STEPS))
    hot_keys = HotKeys.counted(hubs.df, _PLACE, "fan")
    hub_lookup = hubs.select(*_REGION, "fan", end="vertex")
    joined_steps = lookup_join(
        steps.df, hub_lookup, [*_REGION, "end"], "left", hot_keys
    )
    steps = (
        SizedFrame(joined_steps, steps.n_rows)
        if hub_lookup.is_small
        else store(joined_steps)
    )
    endpoints = explode_rows(
        ("vertex", *_WAYS), ("chain.end", "0L", "NULL"), ("goal", "NULL", "0L")
    )
    sources = searches.select(
        *_SEARCH,
        endpoints,
        *(F.expr(f"bigint(NULL) was_{direction}") for direction in _WAYS),
    )
    candidates = lookup_join(
        sources, hubs, _PLACE, "left", HotKeys.among(_PLACE, sources)
    )
    visited, state_tables = SizedFrame(candidates), []
    while True:
        min_exprs = (
            F.min(name).alias(name) for name in ("fan", *_WAYS, "was_out", "was_back")
        )
        previous = visited
        visited = store(candidates.groupBy(*_SEARCH, "vertex").agg(*min_exprs))
        previous.discard()
        state_tables.append(_compute_search_states(visited.df))
        if not state_tables[-1].metrics["n_open"]:
            completed = (
                union_materialized(state_tables)
                .where("NOT is_open")
                .select("chain", "detour")
            )
            return SizedFrame(completed, state_tables[0].n_rows)
        candidates = _expand_frontier(visited.df, state_tables[-1], steps, hubs)


def _pending_distance_expr(direction: str) -> str:
    """Return SQL for a vertex's distance, which is null if already propagated."""
    return f"nullif({direction}, was_{direction})"


def _can_shorten_expr(distance: str, other: str) -> str:
    """Return SQL testing if a step linking vertices at these distances would shorten the detour."""
    return (
        f"coalesce({distance} + {other} + 1 < detour, {distance} + {other} IS NOT NULL)"
    )


def _compute_search_states(visited: DataFrame) -> MaterializedTable:
    """Compute each search's best ``detour`` and minimum pending distance per direction (``rim_*``).

    Any undiscovered path connects two pending vertices, so only one of them needs expanding. A hub
    must expand only if both are hubs, and then only in the direction with fewer steps (``forced``).
    """
    agg_exprs = ["min(out + back) AS detour", "count(*) AS n"]
    for direction in _WAYS:
        agg_exprs += (
            f"min({_pending_distance_expr(direction)}) AS rim_{direction}",
            f"min({_pending_distance_expr(direction)}) FILTER (WHERE fan IS NOT NULL) AS hub_{direction}",
            f"sum(fan) FILTER (WHERE {_pending_distance_expr(direction)} IS NOT NULL) AS cost_{direction}",
        )
    cheaper_direction = "IF(cost_out <= cost_back, 'out', 'back')"
    return store(
        visited.groupBy("chain")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *("chain", "detour", "n", "rim_out", "rim_back"),
            f"IF({_can_shorten_expr('hub_out', 'hub_back')}, {cheaper_direction}, NULL) AS forced",
            f"{_can_shorten_expr('rim_out', 'rim_back')} AS is_open",
        ),
        n_open="count_if(is_open)",
    )


def _expand_frontier(
    visited: DataFrame,
    states: MaterializedTable,
    steps: SizedFrame,
    hubs: MaterializedTable,
) -> DataFrame:
    """Return the visited vertices of active searches and candidate distances for their neighbors.

    Unless forced, a hub is deferred until its search has visited as many vertices as it has steps.
    """
    new_distance_exprs = (
        f"IF({_can_shorten_expr(_pending_distance_expr(direction), f'rim_{other}')}"
        f" AND (coalesce(fan, 0) <= n OR forced = '{direction}'), {direction}, NULL) AS new_{direction}"
        for direction, other in permutations(_WAYS)
    )
    hot_chains = HotKeys.counted(states.df, ["chain"], "n")
    active_searches = states.where("is_open", states.metrics["n_open"])
    active_vertices = lookup_join(
        visited, active_searches, ["chain"], hot=hot_chains
    ).selectExpr("*", *new_distance_exprs)
    frontier = active_vertices.selectExpr(
        *_SEARCH, "vertex", *(f"new_{direction} AS {direction}" for direction in _WAYS)
    )
    propagated_exprs = (
        f"coalesce(new_{direction}, was_{direction}) AS was_{direction}"
        for direction in _WAYS
    )
    return union_all(
        active_vertices.selectExpr(
            *_SEARCH, "vertex", "fan", *_WAYS, *propagated_exprs
        ),
        _join_outgoing_steps(frontier.dropna("all", subset=_WAYS), steps, hubs)
        .where("via IS DISTINCT FROM chain")
        .selectExpr(
            *_SEARCH,
            "end AS vertex",
            "fan",
            *(f"{direction} + length AS {direction}" for direction in _WAYS),
        ),
    )


def _join_outgoing_steps(
    frontier: DataFrame, steps: SizedFrame, hubs: MaterializedTable
) -> DataFrame:
    """Join frontier vertices to their outgoing steps, prefiltering to avoid shuffling the rest."""
    if steps.is_small:
        return lookup_join(frontier, steps, _PLACE)
    key_counts = store(frontier.groupBy(*_PLACE).count())
    frontier_keys = key_counts.select(*_PLACE)
    filtered_steps = bloom_prefilter(steps, frontier_keys, _PLACE).df
    if frontier_keys.is_small:
        filtered_steps = lookup_join(filtered_steps, frontier_keys, _PLACE, "left_semi")
    hot_keys = HotKeys.counted(
        sum_by_key(_PLACE, key_counts.df, hubs.df), _PLACE, "count", "fan"
    )
    return grid_join(frontier, filtered_steps, _PLACE, hot_keys)
