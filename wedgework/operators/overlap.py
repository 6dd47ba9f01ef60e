"""Find vertex pairs with two or more common neighbors.

A pair with n common neighbors is a diagonal of exactly n(n-1)/2 four-cycles. These pairs can
therefore be derived from the ranked wedges, without generating the far more numerous pairs that
share only a hub.

Two hubs can still share a large set of neighbors (a ``crowd``), any two of which form such a pair.
Unless the output consists of those pairs, ``cohorts`` accounts for them without enumerating them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.counting import choose2
from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.cohorts import Cohorts
from wedgework.operators.cycles import DIAGONAL_COLUMNS, cycle_wedges, hot_diagonals
from wedgework.operators.graph import Graph
from wedgework.operators.paths import PAIR
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.skew import HotKeys, has_hot_keys, lookup_join, self_join_pairs
from wedgework.plans.tally import sum_by_key, union_all

# Diagonals with at most this many centers produce few pairs, so pooling their centers saves little.
_MAX_NARROW_CENTERS = 32


def common_neighbors_from_cycles(n_cycles: str) -> Column:
    """Recover a pair's common neighbor count n from its cycle count, ``n_cycles`` = n(n-1)/2."""
    return F.ceil(F.sqrt(2.0 * F.col(n_cycles)))


def shared_pairs(graph: Graph) -> DataFrame:
    """Return one row (u < v, centers, n_common) per pair with two or more common neighbors."""
    return (
        common_neighbor_witnesses(graph)
        .repartition(*PAIR)
        .groupBy(*PAIR)
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(centers)))) AS centers"
            )
        )
        .withColumn("n_common", F.size("centers").cast("bigint"))
        .where("n_common > 1")
    )


def common_neighbor_witnesses(graph: Graph) -> DataFrame:
    """Return wedges (u < v, centers), including all those on a four-cycle, with few duplicates.

    Each endpoint of a diagonal is a common neighbor of any two of its centers.
    """
    diagonal_centers = _group_centers_by_diagonal(graph, hot_diagonals(graph))
    parts = [
        diagonal_centers.df.select(*canonical_pair(*DIAGONAL_COLUMNS, PAIR), "centers"),
        _center_pairs(diagonal_centers.df).selectExpr(
            *PAIR, "array(far, top) AS centers"
        ),
    ]
    if diagonal_centers.metrics["n_wide"]:
        pooled = _pooled_witnesses(graph, _wide_wedges(diagonal_centers.df))
        parts.append(pooled.selectExpr(*PAIR, "array(center) AS centers"))
    return union_all(*parts)


def _group_centers_by_diagonal(
    graph: Graph, hot_keys: HotKeys | None
) -> MaterializedTable:
    """Group cycle wedges by diagonal, collecting their ``centers`` in ascending order.

    A diagonal with many centers is flagged ``is_wide`` and keeps one row per center.
    """
    max_centers = min(_MAX_NARROW_CENTERS, graph.hub_degree)
    return store(
        cycle_wedges(graph, hot_keys)
        .groupBy(
            *DIAGONAL_COLUMNS,
            "n_centers",
            F.expr(f"if(n_centers > {max_centers}, center, NULL) AS own"),
        )
        .agg(F.sort_array(F.collect_list("center")).alias("centers"))
        .selectExpr(
            *DIAGONAL_COLUMNS, "n_centers", "centers", "own IS NOT NULL AS is_wide"
        ),
        n_wide="count_if(is_wide)",
    )


def _center_pairs(diagonal_centers: DataFrame) -> DataFrame:
    """Explode each ``centers`` array into all pairs ``u < v``, keeping the diagonal columns."""
    return diagonal_centers.selectExpr("*", "posexplode(centers) AS (i, v)").selectExpr(
        *DIAGONAL_COLUMNS, "explode(slice(centers, 1, i)) AS u", "v"
    )


def _wide_wedges(diagonal_centers: DataFrame) -> DataFrame:
    return diagonal_centers.where("is_wide").selectExpr(
        *DIAGONAL_COLUMNS, "n_centers", "centers[0] AS center"
    )


def _pooled_witnesses(graph: Graph, wedges: DataFrame) -> DataFrame:
    """Generate the center pairs for each endpoint of a diagonal.

    In a dense subgraph, the same centers recur across many diagonals of an endpoint. The endpoint's
    centers are therefore pooled and deduplicated whenever that produces fewer pairs.
    """
    endpoint_centers = wedges.select(
        "center",
        "n_centers",
        explode_rows(("vertex", "opposite"), ("far", "top"), ("top", "far")),
    )
    pooled_endpoints = store(
        endpoint_centers.groupBy("vertex")
        .agg(
            F.count_distinct("center").alias("n"),
            F.expr("sum(n_centers - 1D) AS n_meetings"),
        )
        .where("n * (n - 1D) < n_meetings")
    )
    group_keys = ["vertex", "opposite"]
    group_centers = (
        graph.attach(endpoint_centers, pooled_endpoints, "vertex", "left", n_pooled="n")
        .selectExpr(
            "vertex",
            "if(n_pooled IS NULL, opposite, vertex) AS opposite",
            "coalesce(n_pooled, n_centers) AS n",
            "center",
        )
        .distinct()
    )
    large_groups = (
        group_centers.where(F.col("n") > graph.hub_degree)
        .select(*group_keys, "n")
        .distinct()
    )
    hot_keys = HotKeys.counted(large_groups, group_keys, "n") if graph.hubs else None
    return self_join_pairs(
        group_centers.drop("n"), group_keys, "center", hot_keys
    ).selectExpr("center1 AS u", "center2 AS v", "vertex AS center")


@dataclass(frozen=True)
class Overlaps:
    """All pairs with two or more common neighbors.

    ``pairs`` contains (u < v, n_common). For any pair not listed there, the common neighbors are
    the hubs shared by its cohorts. ``cohorts`` is None if there are no hot diagonals.
    """

    pairs: DataFrame
    cohorts: Cohorts | None


def find_overlaps(graph: Graph) -> Overlaps:
    """Compute common neighbor counts from the number of four-cycles on each diagonal."""
    hot_keys = hot_diagonals(graph)
    diagonal_centers = _group_centers_by_diagonal(graph, hot_keys).df
    wedges = _wide_wedges(diagonal_centers).drop("n_centers")
    n_common = common_neighbors_from_cycles("n_cycles").alias("n_common")
    if not has_hot_keys(hot_keys):
        return Overlaps(
            _cycles_per_pair(diagonal_centers, wedges).select(*PAIR, n_common), None
        )

    hot_diagonal_ids = store(
        hot_keys.df.select(
            *DIAGONAL_COLUMNS, F.monotonically_increasing_id().alias("crowd")
        )
    )
    tagged_wedges = lookup_join(
        wedges, hot_diagonal_ids, DIAGONAL_COLUMNS, "left", hot_keys
    )
    cohorts = Cohorts(tagged_wedges.dropna())
    pairs = _cycles_per_pair(
        diagonal_centers, tagged_wedges.where("crowd IS NULL").drop("crowd")
    )
    for endpoint in PAIR:
        pairs = graph.attach(
            pairs, cohorts.members, endpoint, "left", **{f"{endpoint}_crowds": "crowds"}
        )
    n_shared_hot_diagonals = (
        "coalesce(array_size(array_intersect(u_crowds, v_crowds)), 0)"
    )
    pairs = pairs.withColumn("n_cycles", F.expr(f"n_cycles + {n_shared_hot_diagonals}"))
    return Overlaps(pairs.select(*PAIR, n_common), cohorts)


def _cycles_per_pair(
    diagonal_centers: DataFrame, non_hot_wedges: DataFrame
) -> DataFrame:
    """Count the cycles in which each pair is either the ranked or the crossing diagonal.

    Of the wedges on wide diagonals, only ``non_hot_wedges`` are self-joined.
    """
    counts = sum_by_key(
        PAIR,
        diagonal_centers.select(
            *canonical_pair(*DIAGONAL_COLUMNS, PAIR),
            F.size("centers").alias("n_centers"),
        ),
        _center_pairs(diagonal_centers).selectExpr(*PAIR, "1 AS n_crossing"),
        self_join_pairs(non_hot_wedges, DIAGONAL_COLUMNS, "center", None).selectExpr(
            "center1 AS u", "center2 AS v", "1 AS n_crossing"
        ),
    )
    return counts.select(
        *PAIR, (choose2("n_centers") + F.col("n_crossing")).alias("n_cycles")
    )
