"""Count the five-cycles of a simple graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.operators.canonical import distinct_motifs
from wedgework.operators.cycles import DIAGONAL_COLUMNS, WEDGE_COLUMNS, ranked_wedges
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import store
from wedgework.plans.skew import HotKeys, grid_join
from wedgework.plans.tally import sum_by_key


def ranked_five_cycles(graph: Graph) -> DataFrame:
    """Enumerate each cycle top - first - second - far - center exactly once.

    ``top`` has the highest rank, and on the opposite edge ``second`` ranks below ``far``. Cycles are
    found by extending a ranked wedge to a higher-ranked neighbor and joining another ranked wedge.
    """
    wedges = store(ranked_wedges(graph).select(*WEDGE_COLUMNS)).df
    paths = (
        graph.with_upper_list(wedges.toDF("second", "top", "first"), "second")
        .selectExpr("top", "first", "second", "explode(second_above) AS far")
        .where("far NOT IN (first, top)")
    )
    hot_keys = None
    if graph.degrees.metrics["n_hubs"] > 1:
        hub_dfs = (graph.hubs.join(df, ["far"], "left_semi") for df in (paths, wedges))
        hot_keys = HotKeys.among(DIAGONAL_COLUMNS, *hub_dfs)
    return grid_join(paths, wedges, DIAGONAL_COLUMNS, hot_keys).where(
        "center NOT IN (first, second)"
    )


def count_pentagons(graph: Graph) -> DataFrame:
    """Count five-cycles (``n_cycles``) and their distinct vertex sets (``n_pentagons``) in one row."""
    cycles = ranked_five_cycles(graph)
    vertex_sets = distinct_motifs(cycles, cycles.columns)
    return sum_by_key(
        [], vertex_sets.selectExpr("n_found AS n_cycles", "1 AS n_pentagons")
    )
