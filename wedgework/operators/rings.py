"""Detect rings of accounts: directed temporal cycles whose edges were added in time order.

Traversing edges forward in time would join every incoming edge of a hub with every outgoing edge.
Instead, each ring is rooted at its highest-degree vertex, ``top``, and found in three phases:

1. Search forward and backward from each root through lower-ranked vertices, up to half the maximum
   ring length. All paths reaching a vertex are merged into a few path summaries, or *legs*, which
   keep only the least restrictive time bounds.
2. Working back from the midpoint, keep the edges from which some leg returns to the root within the
   time constraints.
3. Enumerate paths along those edges, pruning any without a compatible return leg. At vertices with
   many paths and many edges, sort both by time into blocks and join only compatible blocks.

A leg is a struct. ``n_breaks`` counts how often the timestamp does not increase along it, which
happens exactly once around a ring. ``departs`` and ``arrives`` are the timestamps of its first and
last edge, and ``earliest`` and ``latest`` are the minimum and maximum. ``passed`` holds each edge's
source, or null where the merged paths differ.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import comma_separated
from wedgework.functions.time import to_microseconds, period_number
from wedgework.operators.changes import IS_ADD
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.plans.numbering import with_row_number
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, many_to_many_join, lookup_join
from wedgework.plans.tally import sum_by_key, union_all

_MIN_EDGES = 3
_SEARCH = ("period", "top")
_STOP = (*_SEARCH, "src")
# With at most this many paths or edges at a vertex, joining all pairs is cheaper than sorting.
FEW_AT_A_STOP = 32
_STEP = (
    "(0 AS n_breaks, add.at AS departs, add.at AS arrives, add.at AS earliest, add.at AS latest,"
    " array(src.id) AS passed)"
)


def time_ordered_rings(
    changes: DataFrame, max_edges: int = 6, within: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find rings of 3 to ``max_edges`` edges added in strict time order, spanning at most ``within``.

    Returns (change_ids, n_edges, origin, closed_at): the edge additions in time order, their count,
    the first one's source and the last one's timestamp. Rows with the same ``change_id`` count once.
    """
    if max_edges < _MIN_EDGES:
        raise ValueError("A ring has at least three edges.")
    with scratch_scope() as store_result:
        rings = _RingSearch(
            _steps(changes, within), max_edges, to_microseconds(within)
        ).rings()
        in_start_period = rings.where("array_min(adds.period) = period")
        rings = store_result(in_start_period.selectExpr("sort_array(adds) AS adds")).df
    return rings.select(
        comma_separated("adds.change_id").alias("change_ids"),
        F.size("adds").alias("n_edges"),
        F.expr("adds[0].origin AS origin"),
        F.timestamp_micros(F.array_max("adds.at")).alias("closed_at"),
    )


def _steps(changes: DataFrame, within: timedelta) -> MaterializedTable:
    """Return edge additions as (period, src, dst, add), with vertices as structs ordered by rank.

    A ring is searched for in the period of its first edge, using edges from that period and the next.
    """
    graph = Graph(
        store(
            changes.where(f"{IS_ADD} AND changed_at IS NOT NULL AND src != dst")
            .select(*EDGE_COLUMNS, "change_id", "changed_at")
            .distinct()
        )
    )
    return store(
        graph.with_degrees(graph.edges.df, *EDGE_COLUMNS)
        .where("least(src_degree, dst_degree) > 1")
        .withColumn("own", period_number("changed_at", within))
        .selectExpr(
            "explode(array(own - 1, own)) AS period",
            *(
                f"({end}_degree AS degree, {end} AS id) AS {end}"
                for end in EDGE_COLUMNS
            ),
            "(unix_micros(changed_at) AS at, own AS period, change_id, src AS origin) AS add",
        )
    )


class _RingSearch:
    def __init__(self, steps: MaterializedTable, max_edges: int, max_span_micros: int):
        self._steps = steps
        self._max_edges = max_edges
        self._span = max_span_micros

    def rings(self) -> DataFrame:
        """Return each ring's ``period`` and ``adds``, in traversal order from its root."""
        candidates = self._moves()
        edge_leg = F.expr(_STEP)
        cycles = []
        paths = candidates.df.where("place = 1").selectExpr(
            *_SEARCH, "dst AS src", "array(add) AS adds", f"{_STEP} AS leg"
        )
        for hop in range(2, self._max_edges + 1):
            extended_paths = store(
                self._meetings(paths, candidates.where(f"place = {hop}"))
                .where(self._any_fit("array(leg)", "rests"))
                .withColumn("leg", _concat_legs(F.col("leg"), edge_leg))
                .selectExpr(
                    *_SEARCH, "dst AS src", "array_append(adds, add) AS adds", "leg"
                ),
                n_open="count_if(src != top)",
            )
            cycles.append(extended_paths.df.where("src = top"))
            paths = extended_paths.df.where("src != top")
            if not extended_paths.metrics["n_open"]:
                break
        return union_all(*cycles)

    def _meetings(self, paths: DataFrame, candidates: SizedFrame) -> DataFrame:
        """Join each path to all compatible next edges, allowing a few false positives."""
        unit_counts = paths.selectExpr(*_STOP, "1 n_paths"), candidates.df.selectExpr(
            *_STOP, "1 n_moves"
        )
        dense_keys = store(
            sum_by_key(_STOP, *unit_counts).where(
                F.least("n_paths", "n_moves") > FEW_AT_A_STOP
            )
        )
        if not dense_keys.n_rows:
            return many_to_many_join(paths, candidates, _STOP)
        hot_keys = HotKeys.counted(dense_keys.df, _STOP, "greatest(n_paths, n_moves)")
        dense_dfs = (
            lookup_join(df, dense_keys, _STOP, "left_semi", hot_keys)
            for df in (paths, candidates.df)
        )
        sparse_paths = lookup_join(paths, dense_keys, _STOP, "left_anti", hot_keys)
        return union_all(
            many_to_many_join(sparse_paths, candidates, _STOP),
            self._meetings_by_block(*dense_dfs),
        )

    def _meetings_by_block(self, paths: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join by block, replicating each row only to opposite blocks with a compatible merged leg."""
        paths = _assign_blocks(paths, "x", "leg.arrives", "leg.departs")
        candidates = _assign_blocks(candidates, "y", "add.at", "dst")
        return_legs = candidates.withColumn("leg", F.explode("rests"))
        x_legs = self._legs_by(paths, "x")
        y_legs = self._legs_by(return_legs, "y")
        block_pairs = store(
            many_to_many_join(x_legs.df, y_legs, _STOP).where(
                self._any_fit("x_legs", "y_legs")
            )
        )
        left = many_to_many_join(paths, block_pairs, [*_STOP, "x"]).where(
            self._any_fit("array(leg)", "y_legs")
        )
        right = many_to_many_join(candidates, block_pairs, [*_STOP, "y"]).where(
            self._any_fit("x_legs", "rests")
        )
        left, right = (store(df.drop("x_legs", "y_legs")) for df in (left, right))
        return many_to_many_join(left.df, right, [*_STOP, "x", "y"])

    def _legs_by(self, df: DataFrame, block: str) -> MaterializedTable:
        merged = self._merged(df, "src", block)
        return store(
            merged.groupBy(*_STOP, block).agg(F.expr(f"collect_list(leg) {block}_legs"))
        )

    def _moves(self) -> MaterializedTable:
        """Return candidate edges for each hop (``place``), with their return legs (``rests``)."""
        forward = self._outward()
        backward = self._homeward()
        edge_leg = F.expr(_STEP)
        edges_by_hop = [union_all(*backward[:n]) for n in range(len(backward), 0, -1)]
        for edges in reversed(forward):
            return_legs = store(
                self._merged(edges_by_hop[0], "src").toDF(*_SEARCH, "dst", "rest")
            )
            continuing_edges = (
                many_to_many_join(edges, return_legs, [*_SEARCH, "dst"])
                .where(self._fit(F.col("leg"), F.col("rest")))
                .withColumn("leg", _concat_legs(edge_leg, F.col("rest")))
            )
            closing_edges = edges.where("dst = top").withColumn("leg", edge_leg)
            edges_by_hop.insert(
                0, union_all(continuing_edges.drop("rest"), closing_edges)
            )
        return store(
            union_all(
                *(
                    edges.withColumn("place", F.lit(i))
                    for i, edges in enumerate(edges_by_hop, 1)
                )
            )
            .groupBy(*_SEARCH, "place", *EDGE_COLUMNS, "add")
            .agg(F.collect_set("leg").alias("rests"))
        )

    def _outward(self) -> list[DataFrame]:
        """Search forward from each root, returning each hop's edges and the legs ending with them."""
        first_edges = self._steps.df.where("dst < src").selectExpr(
            "*", "src AS top", f"{_STEP} AS leg"
        )
        frontiers = [first_edges]
        for hop in range(2, (self._max_edges + 1) // 2 + 1):
            merged_legs = self._merged(frontiers[-1].where("dst != top"), "dst")
            next_edges = self._touching(merged_legs, "src").where(
                f"dst {'<' if hop < 3 else '<='} top"
            )
            frontiers.append(self._extended(next_edges, F.col("leg"), F.expr(_STEP)))
        return frontiers

    def _homeward(self) -> list[DataFrame]:
        """Search backward from each root, returning each hop's edges and the legs starting with them."""
        last_edges = self._steps.df.where("src < dst").selectExpr(
            "*", "dst AS top", f"{_STEP} AS leg"
        )
        frontiers = [last_edges]
        while len(frontiers) < self._max_edges // 2:
            previous_edges = self._touching(
                self._merged(frontiers[-1], "src"), "dst"
            ).where("src < top")
            frontiers.append(
                self._extended(previous_edges, F.expr(_STEP), F.col("leg"))
            )
        return frontiers

    def _touching(self, legs: DataFrame, end: str) -> DataFrame:
        return many_to_many_join(
            legs.toDF(*_SEARCH, end, "leg"), self._steps, ["period", end]
        )

    def _extended(self, df: DataFrame, first: Column, second: Column) -> DataFrame:
        compatible = df.where(self._fit(first, second))
        return store(compatible.withColumn("leg", _concat_legs(first, second))).df

    def _any_fit(self, firsts: str, seconds: str) -> Column:
        return F.exists(
            F.expr(firsts), lambda a: F.exists(seconds, lambda b: self._fit(a, b))
        )

    def _fit(self, first: Column, second: Column) -> Column:
        """Check whether leg ``first`` followed by leg ``second`` can be part of a ring."""
        combined = _concat_legs(first, second)
        return (
            (
                combined.n_breaks + (combined.arrives >= combined.departs).cast("int")
                <= 1
            )
            & (combined.latest - combined.earliest <= self._span)
            & ~F.arrays_overlap(first.passed, second.passed).eqNullSafe(True)
        )

    def _merged(self, df: DataFrame, *keys: str) -> DataFrame:
        """Merge legs by period, root, ``keys``, length and break count.

        The merged leg is compatible wherever at least one of its inputs was.
        """
        ids = (f"get(leg.passed, {i})" for i in range(self._max_edges - 1))
        common_ids = (
            f"IF(count({v}) = count(*) AND min({v}) = max({v}), min({v}), NULL)"
            for v in ids
        )
        leg_agg = F.expr(
            "(n_breaks, max(leg.departs) AS departs, min(leg.arrives) AS arrives,"
            " max(leg.earliest) AS earliest, min(leg.latest) AS latest,"
            f" slice(array({', '.join(common_ids)}), 1, n_adds) AS passed) AS leg"
        )
        keyed_legs = df.selectExpr("*", "leg.n_breaks", "size(leg.passed) AS n_adds")
        merged = keyed_legs.groupBy(*_SEARCH, *keys, "n_breaks", "n_adds").agg(leg_agg)
        return merged.drop("n_breaks", "n_adds")


def _assign_blocks(df: DataFrame, block: str, *order: str) -> DataFrame:
    """Split each join key's n rows into sqrt(n) blocks, keeping the block pair count linear in n."""
    return with_row_number(df, _STOP, order).selectExpr(
        *df.columns, f"int(sqrt(position)) {block}"
    )


def _concat_legs(first: Column, second: Column) -> Column:
    n_breaks = (
        first.n_breaks + second.n_breaks + (first.arrives >= second.departs).cast("int")
    )
    return F.struct(
        n_breaks.alias("n_breaks"),
        first.departs.alias("departs"),
        second.arrives.alias("arrives"),
        F.least(first.earliest, second.earliest).alias("earliest"),
        F.greatest(first.latest, second.latest).alias("latest"),
        F.concat(first.passed, second.passed).alias("passed"),
    )
