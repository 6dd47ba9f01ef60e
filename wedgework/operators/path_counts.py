"""Count paths of length two and three between given vertex pairs without enumerating them.

Each search expands to one row per edge from the pair's lower-degree endpoint, ``start``, to a
neighbor ``via``. It then intersects the adjacency lists of ``via`` and the other endpoint,
``goal``, whose Bloom filter prunes most of a list before the shuffle. Hubs have no adjacency list:
their edges are only probed, once per distinct vertex they are compared with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.marks import (
    BLOOM_COLUMNS,
    bloom_from_array,
    bloom_might_contain,
)
from wedgework.functions.rows import canonical_pair
from wedgework.operators.graph import ARC_COLUMNS, Graph
from wedgework.operators.paths import PAIR
from wedgework.plans.narrowing import bloom_prefilter
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, grid_join, lookup_join
from wedgework.plans.tally import sum_by_key, union_all

_SEARCH_KEYS = ("start", "goal")
_COMMON_NEIGHBOR_METRICS = ("n_common", "adamic_adar")


def count_paths(graph: Graph, pairs: SizedFrame) -> MaterializedTable:
    """Return one row of metrics per distinct pair ``u < v``, with missing values set to 0.

    The metrics are ``u_degree``, ``v_degree``, ``n_common``, ``adamic_adar`` and ``n_paths3``.
    """
    with scratch_scope() as keep_result:
        endpoints = pairs.df.selectExpr("explode(array(u, v)) AS vertex")
        hot_endpoints, df = HotKeys.among(["vertex"], endpoints), pairs.df.select(*PAIR)
        for endpoint in PAIR:
            degrees = graph.degrees.select(
                **{endpoint: "vertex", f"{endpoint}_degree": "degree"}
            )
            df = lookup_join(df, degrees, [endpoint], "left", hot_endpoints)
        pair_degrees = store(df.fillna(0)).df
        searches = pair_degrees.selectExpr(
            "if(u_degree <= v_degree, u, v) AS start",
            "if(u_degree <= v_degree, v, u) AS goal",
            "least(u_degree, v_degree) AS degree",
            "greatest(u_degree, v_degree) AS goal_degree",
        )
        partial_metrics = _PathCounter(graph, hot_endpoints).amounts(
            searches.where("degree > 0")
        )
        totals = sum_by_key(
            PAIR,
            pair_degrees,
            partial_metrics.select("*", *canonical_pair(*_SEARCH_KEYS, PAIR)).drop(
                *_SEARCH_KEYS
            ),
        )
        # For adjacent endpoints, subtract the walks that backtrack and then take the direct edge.
        n_paths3 = F.expr(
            "n_walks - is_edge * (least(u_degree, v_degree) - 1) AS n_paths3"
        )
        return keep_result(
            totals.select(
                *PAIR, "u_degree", "v_degree", *_COMMON_NEIGHBOR_METRICS, n_paths3
            )
        )


class _PathCounter:
    """Counts paths using adjacency lists and hub arcs. ``hot_endpoints`` occur in many pairs."""

    def __init__(self, graph: Graph, hot_endpoints: HotKeys):
        self._graph, self._popular = graph, hot_endpoints
        arcs = graph.arcs.select(*ARC_COLUMNS)
        if graph.hubs:
            self._hub_arcs = store(graph.hubs.join(arcs, ["vertex"], "left_semi"))
            arcs = graph.hubs.join(arcs, ["vertex"], "left_anti")
        neighbors = F.collect_list("neighbor").alias("around")
        self._lists = store(arcs.repartition("vertex").groupBy("vertex").agg(neighbors))

    def amounts(self, searches: DataFrame) -> DataFrame:
        """Return partial sums per search of ``is_edge``, ``n_walks`` and common neighbor metrics."""
        searches_with_bloom = self._with_list(
            searches, "goal", self._popular, "left"
        ).select(*_SEARCH_KEYS, "goal_degree", *bloom_from_array("around"))
        # Lists are never empty. A plain explode would check for that and require its own shuffle.
        steps = self._with_list(searches_with_bloom, "start", self._popular).selectExpr(
            *searches_with_bloom.columns, "explode_outer(around) AS via"
        )
        steps = store(union_all(steps, *self._out_of_hubs(searches, "start", "via"))).df
        direct_edges = steps.where("via = goal").selectExpr(
            *_SEARCH_KEYS, "1 AS is_edge"
        )
        steps = steps.where("via != goal")
        hubs = self._graph.hubs
        if not hubs:
            return union_all(direct_edges, self._between_lists(steps))
        goal_is_hub = F.col("goal_degree") > self._graph.hub_degree
        non_hub_steps = hubs.join(steps.where(~goal_is_hub), ["via"], "left_anti")
        via_hub_steps = hubs.join(steps.where(~goal_is_hub), ["via"], "left_semi")
        hub_metrics = self._at_hubs(via_hub_steps.unionByName(steps.where(goal_is_hub)))
        return union_all(direct_edges, self._between_lists(non_hub_steps), hub_metrics)

    def _between_lists(self, steps: DataFrame) -> DataFrame:
        """Compute partial metrics for steps where neither ``via`` nor ``goal`` is a hub."""
        steps = steps.select(*_SEARCH_KEYS, "via", *BLOOM_COLUMNS)
        # Using the same hot keys lets both joins reuse one shuffle of the adjacency lists.
        hot_keys = HotKeys.sampled(
            ["vertex"], steps.selectExpr("explode(array(via, goal)) AS vertex")
        )
        candidates = (
            self._with_list(steps, "via", hot_keys)
            .selectExpr(
                *_SEARCH_KEYS,
                "if(array_contains(around, goal), size(around), NULL) AS common_degree",
                f"filter(around, y -> y != goal AND {bloom_might_contain('y')}) AS leads",
            )
            .where("common_degree IS NOT NULL OR size(leads) > 0")
        )
        return self._with_list(candidates, "goal", hot_keys).selectExpr(
            *_SEARCH_KEYS,
            *_common_neighbor_exprs("common_degree"),
            "size(array_intersect(around, leads)) AS n_walks",
        )

    def _at_hubs(self, steps: DataFrame) -> DataFrame:
        """Compute metrics for hub steps; ``hub`` is the higher-degree of ``via`` and ``goal``."""
        steps = steps.select(*_SEARCH_KEYS, "via", "goal_degree")
        pair_keys = ["hub", "other"]
        degrees = self._graph.degrees.select(via="vertex", via_degree="degree")
        steps = store(
            lookup_join(
                steps, degrees, ["via"], hot=HotKeys.sampled(["via"], steps)
            ).selectExpr(
                *_SEARCH_KEYS,
                "via_degree",
                "if(via_degree > goal_degree, via, goal) AS hub",
                "if(via_degree > goal_degree, goal, via) AS other",
                "least(via_degree, goal_degree) AS degree",
            )
        ).df
        hub_pairs = store(steps.groupBy(*pair_keys, "degree").count())
        adjacency = bloom_prefilter(
            self._lists, hub_pairs.select(vertex="other"), ["vertex"]
        )
        adjacency = adjacency.select("around", other="vertex")
        hot_keys = HotKeys.sampled(["other"], hub_pairs.df)
        probes = union_all(
            hub_pairs.df.selectExpr(*pair_keys, "other AS y"),
            lookup_join(hub_pairs.df, adjacency, ["other"], hot=hot_keys).selectExpr(
                *pair_keys, "explode(around) AS y"
            ),
            *self._out_of_hubs(hub_pairs.df.drop("count"), "other", "y"),
        )
        probes = store(probes).df
        arcs = self._hub_arcs.select(hub="vertex", y="neighbor")
        arc_keys = ["hub", "y"]
        pair_metrics = (
            lookup_join(probes, arcs, arc_keys, hot=HotKeys.sampled(arc_keys, probes))
            .groupBy(*pair_keys)
            .agg(
                F.expr("any(y = other) AS is_common"),
                F.expr("count_if(y != other) AS n_walks"),
            )
        )
        hot_keys = HotKeys.counted(hub_pairs.df, pair_keys, "count")
        return lookup_join(
            steps, SizedFrame(pair_metrics), pair_keys, hot=hot_keys
        ).selectExpr(
            *_SEARCH_KEYS,
            *_common_neighbor_exprs("if(is_common, via_degree, NULL)"),
            "n_walks",
        )

    def _out_of_hubs(
        self, df: DataFrame, vertex_col: str, neighbor_col: str
    ) -> list[DataFrame]:
        """Expand rows whose ``vertex_col`` is a hub to one row per neighbor; return [] if none."""
        df = df.where(F.col("degree") > self._graph.hub_degree).drop("degree")
        if not self._graph.hubs or df.isEmpty():
            return []
        arcs = self._hub_arcs.df.toDF(vertex_col, neighbor_col)
        return [
            grid_join(df, arcs, [vertex_col], HotKeys.among([vertex_col], df, arcs))
        ]

    def _with_list(
        self, df: DataFrame, on: str, hot_keys: HotKeys, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(
            df, self._lists.select("around", **{on: "vertex"}), [on], how, hot_keys
        )


def _common_neighbor_exprs(degree: str) -> tuple[str, str]:
    """Build ``_COMMON_NEIGHBOR_METRICS`` SQL; ``degree`` is null unless ``via`` is a common neighbor."""
    return f"int({degree} IS NOT NULL) AS n_common", f"1 / ln({degree}) AS adamic_adar"
