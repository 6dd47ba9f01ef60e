"""K-core and k-truss decomposition by iterative peeling.

Both are instances of one problem, defined over *members* (vertices or edges) and the *cells* that
contain them (edges or triangles). A member's number is the largest k for which it belongs to a set
whose members are each in at least k cells of that set. All k are computed together: each cell has a
*level*, which is lowered to the minimum h-index of its members until convergence (Sariyüce,
Seshadhri and Pinar, "Local Algorithms for Hierarchical Dense Subgraph Discovery", 2018).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.components import connected_components
from wedgework.operators.cores import core_bounds
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import EDGE_LABEL_COLUMNS, ranked_triangles
from wedgework.plans.scratch import (
    MaterializedTable,
    union_materialized,
    current_scope,
    scratch_scope,
    store,
)
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, lookup_join

_NO_CEILING = 2**31 - 1
# Peeling has stalled if the number of updated cells has not halved in this many passes.
STALLED_PASSES = 10
# Rewrite the cells once this fraction of the members has been updated since the last rewrite.
_REWRITE_SHARE = 1 / 8
_MAX_DROP_TABLES = 16


def core_numbers(graph: Graph) -> DataFrame:
    """Return (vertex, degree, core) per vertex, with the largest k whose k-core contains it.

    If there are too many vertices to broadcast, joining their caps to the cells would shuffle all
    edges in each pass. In that case, the passes run on the striped graph unless they stall.
    """
    sizes = graph.degrees.select(member="vertex", count="degree")
    caps = None
    if not sizes.is_small:
        bounds, are_exact = core_bounds(graph)
        if are_exact:
            return bounds.df
        caps = bounds.select(member="vertex", cap="core")
    peeling = _Peeling(graph.edges.df.select(*EDGE_COLUMNS), sizes=sizes)
    return peeling.run(caps).toDF("vertex", "degree", "core")


def truss_numbers(graph: Graph) -> DataFrame:
    """Return (src, dst, truss) per edge, with the largest k whose k-truss contains it."""
    graph = graph.with_edge_ids()
    levels = _Peeling(_triangle_cells(graph)).run()
    return graph.edges.df.join(levels, F.expr("label = member"), "left").selectExpr(
        *EDGE_COLUMNS, "coalesce(level, 0) + 2 AS truss"
    )


def k_truss(graph: Graph, k: int = 4) -> DataFrame:
    """Return (src, dst, support) for the maximal subgraph with at least k - 2 triangles per edge."""
    if k < 3:
        raise ValueError("k must be at least 3; every edge is in the 2-truss.")
    graph = graph.with_edge_ids()
    truss_edges = _Peeling(_triangle_cells(graph), floor=k - 2, ceiling=k - 2).run()
    return graph.edges.df.join(truss_edges, F.expr("label = member")).selectExpr(
        *EDGE_COLUMNS, "n_cells AS support"
    )


def _triangle_cells(graph: Graph) -> DataFrame:
    """Return each triangle's edge labels, materialized because peeling reads them twice."""
    return store(ranked_triangles(graph).select(*EDGE_LABEL_COLUMNS)).df


class _Peeling:
    """Iteratively computes the levels of ``cells``, each a row of member ids.

    Levels start at ``ceiling``, and cells below ``floor`` are removed. Each pass writes only a
    delta: the members whose upper bound decreased, with their new ``cap``. Later passes merge these
    deltas into the materialized cells on read.

    If no cap is lowered below a given level in one pass, none will be in a later pass, so the cells
    up to that level have converged. Cells are stored sorted by level so later scans can skip them.
    """

    def __init__(
        self,
        cells: DataFrame,
        floor: int = 1,
        ceiling: int = _NO_CEILING,
        sizes: SizedFrame | None = None,
    ):
        self._members = cells.columns
        self._floor = floor
        self._settled = floor - 1
        self._cells = self._fallen = cells.withColumn("level", F.lit(ceiling))
        self._scope = current_scope()
        self._base = SizedFrame(self._cells)
        self._drops: list[MaterializedTable] = []
        self._sizes = sizes or store(
            self._incidences(self._cells).groupBy("member").count()
        )
        self._busy = HotKeys.counted(self._sizes.df, ["member"], "count")

    def run(self, caps: SizedFrame | None = None) -> DataFrame:
        """Return (member, n_cells, level) for each member with remaining cells.

        ``caps`` optionally gives each ``member`` a tighter initial ``cap`` than its cell count.
        """
        caps = caps or self._sizes.select("member", cap="count")
        update_counts = [self._rewrite(caps.select("member", "cap", was="int(NULL)"))]
        while update_counts[-1]:
            with scratch_scope():
                updates = self._h_indexes(update_counts[-1])
                if (
                    len(update_counts) > STALLED_PASSES
                    and 2 * update_counts[-1] > update_counts[-STALLED_PASSES]
                ):
                    updates, update_counts = (
                        updates.unionByName(self._domino_caps()),
                        [],
                    )
                update_counts.append(self._apply(updates))
        return (
            self._incidences(self._cells.where(f"level >= {self._floor}"))
            .groupBy("member")
            .agg(F.count("*").alias("n_cells"), F.max("level").alias("level"))
        )

    @property
    def _open_cells(self) -> DataFrame:
        return self._cells.where(f"stored_level > {self._settled}")

    def _incidences(self, cells: DataFrame) -> DataFrame:
        return cells.selectExpr(
            f"explode(array({', '.join(self._members)})) AS member", "level"
        )

    def _apply(self, updates: DataFrame) -> int:
        """Apply (member, cap, n_falling) updates and return an upper bound on the cells lowered."""
        delta = self._scope.store(
            updates, n_falling="sum(n_falling)", lowest="min(cap)"
        )
        if not delta.n_rows:
            return 0
        self._settled, caps = delta.metrics["lowest"], self._caps_after(delta)
        # A caps table too large to broadcast would shuffle the cells on every scan.
        if caps.n_rows >= _REWRITE_SHARE * self._sizes.n_rows or not caps.is_small:
            return self._rewrite(caps)
        self._cells = self._lowered(caps)
        self._fallen = self._open_cells.where("fell")
        return delta.metrics["n_falling"]

    def _caps_after(self, delta: MaterializedTable) -> SizedFrame:
        """Return the new ``cap`` and old cap (``was``) of members updated since the last rewrite."""
        if len(self._drops) >= _MAX_DROP_TABLES:
            compacted = (
                union_materialized(self._drops)
                .groupBy("member")
                .agg(F.min("cap").alias("cap"))
            )
            self._replace_drops([self._scope.store(compacted)])
        updates = delta.df.selectExpr("member", "bigint(NULL) AS was", "cap")
        if self._drops:
            updates = updates.union(
                union_materialized(self._drops).select("member", "cap", "cap")
            )
        self._drops.append(delta)
        min_caps = updates.groupBy("member").agg(
            F.expr("min(was) AS was"), F.expr("min(cap) AS cap")
        )
        return SizedFrame(min_caps, sum(table.n_rows for table in self._drops))

    def _replace_drops(self, tables: list[MaterializedTable]) -> None:
        for table in self._drops:
            table.discard()
        self._drops = tables

    def _rewrite(self, caps: SizedFrame) -> int:
        cells = (
            self._lowered(caps)
            .where(f"stored_level >= {self._floor}")
            .drop("stored_level")
        )
        previous_base = self._base
        self._base = self._scope.store(
            cells.sortWithinPartitions("level"), n="count_if(fell)"
        )
        previous_base.discard()
        self._replace_drops([])
        self._cells = self._base.df.selectExpr("*", "level AS stored_level")
        self._fallen = self._cells.where("fell")
        return self._base.metrics["n"]

    def _lowered(self, caps: SizedFrame) -> DataFrame:
        """Apply member caps to the stored cells, flagging those lowered in this pass as ``fell``."""
        cells = self._base.df
        for member in self._members:
            aliases = {member: "member", f"{member}_was": "was", f"{member}_cap": "cap"}
            cells = lookup_join(
                cells, caps.select(**aliases), [member], "left", self._busy
            )
        old_level, new_level = (
            f"int(least(level, {', '.join(f'{member}_{suffix}' for member in self._members)}))"
            for suffix in ("was", "cap")
        )
        level_exprs = (
            "level AS stored_level",
            f"{new_level} AS level",
            f"{new_level} < {old_level} AS fell",
        )
        return cells.selectExpr(*self._members, *level_exprs)

    def _h_indexes(self, n_fallen: int) -> DataFrame:
        """Return updates capping each member at the largest h with h cells of level h or more.

        When few cells changed in the last pass, only their members are recomputed, so the
        unconverged cells are scanned without a full shuffle.
        """
        incidences = self._incidences(self._open_cells)
        affected = SizedFrame(
            self._incidences(self._fallen).drop("level"), len(self._members) * n_fallen
        )
        if affected.n_rows < self._sizes.n_rows and affected.is_small:
            incidences = lookup_join(incidences, affected, ["member"], "left_semi")
        # Pre-aggregate to one row per member and level so hubs do not skew the window.
        return (
            incidences.groupBy("member", "level")
            .count()
            .selectExpr(
                "*", "sum(count) OVER (PARTITION BY member ORDER BY level DESC) n_cells"
            )
            .groupBy("member")
            .agg(
                F.expr(f"greatest(max(least(level, n_cells)), {self._settled}) AS cap"),
                F.expr("sum(IF(n_cells < level, count, 0)) AS n_falling"),
            )
            .where("n_falling > 0")
        )

    def _domino_caps(self) -> DataFrame:
        """Return cascading cap updates that would otherwise propagate one member per pass.

        A member is critical if it has no surplus cells at its level, so lowering a neighbor lowers
        it too. If any member of a connected component of critical members is lowered, all are.
        """
        cells = self._open_cells.where(f"level > {self._settled}")
        critical = store(
            self._incidences(cells)
            .groupBy("member", "level")
            .count()
            .groupBy("member")
            .agg(
                F.max("level").alias("level"),
                F.max_by("count", "level").alias("n_cells"),
            )
            .where("n_cells <= level")
        )
        pairs = cells.select(
            "level", explode_rows("xy", *combinations(self._members, 2))
        )
        for end in "xy":
            pairs = lookup_join(
                pairs,
                critical.select(**{end: "member"}, own="level"),
                [end],
                hot=self._busy,
            )
            pairs = pairs.where("own = level").drop("own")
        components = connected_components(
            Graph(store(pairs.select(*canonical_pair("x", "y"))))
        )
        labeled = store(
            lookup_join(
                critical.df, components.select("root", member="vertex"), ["member"]
            )
        ).df
        affected_roots = store(
            labeled.where("n_cells < level").select("root").distinct()
        )
        affected = lookup_join(
            labeled,
            affected_roots,
            ["root"],
            "left_semi",
            HotKeys.among(["root"], labeled),
        )
        return affected.selectExpr("member", "level - 1 AS cap", "n_cells AS n_falling")
