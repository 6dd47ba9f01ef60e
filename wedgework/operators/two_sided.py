"""Quadrilateral (4-cycle) analysis of a bipartite member-group graph.

A quadrilateral consists of two members who both belong to the same two groups. Degree ordering
selects the cheaper starting side for each pair, which avoids enumerating the neighbor pairs of
high-degree groups or members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.counting import safe_divide
from wedgework.functions.rows import canonical_pair
from wedgework.operators.cycles import (
    DIAGONAL_COLUMNS,
    WEDGE_COLUMNS,
    partial_cycle_counts,
    cycle_edge_counts,
    cycle_wedges,
    hot_diagonals,
    vertex_cycles,
)
from wedgework.operators.edges import EDGE_COLUMNS, select_valid_edges
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import (
    HotKeys,
    has_hot_keys,
    lookup_join,
    self_join_pairs,
    with_group_size,
)
from wedgework.plans.tally import sum_by_key


def own_id(vertex: Column | str) -> Column:
    """Decode a ``TwoSidedGraph.graph`` vertex into its original member or group id."""
    vertex = F.col(vertex) if isinstance(vertex, str) else vertex
    return F.call_function("div", vertex - F.pmod(vertex, 2), F.lit(2))


def _to_member_group_pairs(edges: DataFrame, *extra_columns: str) -> DataFrame:
    return edges.selectExpr(
        "if(src % 2 = 0, src, dst) AS member",
        "if(src % 2 = 0, dst, src) AS group",
        *extra_columns,
    )


class TwoSidedGraph:
    """A bipartite ``graph`` built from the deduplicated, non-null rows of a membership table.

    Members and groups have separate id spaces, so member i is encoded as vertex 2i and group i as
    vertex 2i + 1. Vertex ids use a decimal type if the encoding would overflow 64 bits.
    """

    def __init__(
        self, memberships: DataFrame, member: str = "member_id", group: str = "group_id"
    ):
        edges = store(
            select_valid_edges(memberships, member, group).distinct(),
            is_wide=f"bool_or(least(src, dst) < {-(2**62)} OR greatest(src, dst) >= {2**62})",
        )
        vertex_type = "decimal(19,0)" if edges.metrics["is_wide"] else "bigint"
        endpoints = canonical_pair(
            f"2 * CAST(src AS {vertex_type})", f"2 * CAST(dst AS {vertex_type}) + 1"
        )
        self.graph = Graph(SizedFrame(edges.df.select(*endpoints), edges.n_rows))

    @property
    def links(self) -> DataFrame:
        """The memberships as (member, group) pairs of encoded vertex ids."""
        return _to_member_group_pairs(self.graph.edges.df)

    def summary(self) -> DataFrame:
        """Return one row with membership, quadrilateral and 3-edge path counts, plus clustering."""
        path_counts = self.graph.rising_edges.selectExpr(
            "1 AS n_memberships", "(a_degree - 1) * (b_degree - 1) AS n_paths"
        )
        cycle_counts = partial_cycle_counts(self.graph).selectExpr(
            "n_cycles AS n_quadrilaterals"
        )
        clustering = safe_divide("4 * n_quadrilaterals", "n_paths").alias("clustering")
        return sum_by_key([], path_counts, cycle_counts).select(
            "n_memberships", "n_quadrilaterals", "n_paths", clustering
        )

    def vertex_quadrilaterals(self) -> DataFrame:
        """Return (side, vertex, degree, n_quadrilaterals) for each member and each group."""
        return sum_by_key(
            ["vertex"], self.graph.degrees.df, vertex_cycles(self.graph)
        ).select(
            F.expr("if(vertex % 2 = 0, 'member', 'group') AS side"),
            own_id("vertex").alias("vertex"),
            "degree",
            F.col("n_cycles").alias("n_quadrilaterals"),
        )

    def group_overlaps(self) -> DataFrame:
        """Return (group1 < group2, n_shared, jaccard) for each pair of groups sharing a member."""
        shared_counts = (
            self_join_pairs(self.links, ["member"], "group", self.graph.hubs)
            .groupBy("group1", "group2")
            .agg(F.count("*").alias("n_shared"))
        )
        return self.graph.with_degrees(shared_counts, "group1", "group2").select(
            own_id("group1").alias("group1"),
            own_id("group2").alias("group2"),
            "n_shared",
            safe_divide("n_shared", "group1_degree + group2_degree - n_shared").alias(
                "jaccard"
            ),
        )

    def quadrilateral_core(self, min_support: int = 6) -> DataFrame:
        """Return the maximal subgraph with at least ``min_support`` quadrilaterals per membership.

        The output columns are (member_id, group_id, support). Each iteration prunes wedges that
        contain a low-support membership and recomputes support without enumerating quadrilaterals.
        """
        if min_support < 1:
            raise ValueError("min_support must be at least 1.")
        hot_keys = hot_diagonals(self.graph)
        wedges = store(cycle_wedges(self.graph, hot_keys))
        has_low_support = f"n_cycles < {min_support}"
        while True:
            support = store(
                sum_by_key(EDGE_COLUMNS, cycle_edge_counts(wedges.df)),
                n_weak=f"count_if({has_low_support})",
            )
            if not support.metrics["n_weak"]:
                break
            low_support_edges = support.where(
                has_low_support, support.metrics["n_weak"]
            ).select(*EDGE_COLUMNS)
            remaining = wedges.df
            for endpoint in DIAGONAL_COLUMNS:
                keyed_wedges = remaining.select(
                    *WEDGE_COLUMNS, *canonical_pair("center", endpoint)
                )
                hot_edges = HotKeys.sampled(
                    EDGE_COLUMNS, wedges.df.select(*canonical_pair("center", endpoint))
                )
                remaining = lookup_join(
                    keyed_wedges,
                    low_support_edges,
                    EDGE_COLUMNS,
                    "left_anti",
                    hot_edges,
                )
            remaining = remaining.select(*WEDGE_COLUMNS)
            if has_hot_keys(hot_keys):
                hot_keys = HotKeys.among(
                    DIAGONAL_COLUMNS,
                    hot_keys.join(remaining, DIAGONAL_COLUMNS, "left_semi"),
                )
            previous_tables = wedges, support
            wedges = store(
                with_group_size(
                    remaining, DIAGONAL_COLUMNS, "n_centers", hot_keys
                ).where("n_centers > 1")
            )
            for table in previous_tables:
                table.discard()
        return _to_member_group_pairs(support.df, "n_cycles AS support").select(
            own_id("member").alias("member_id"),
            own_id("group").alias("group_id"),
            "support",
        )
