"""Find motifs in a raw edge list, including its parallel edges and self-loops.

Adjacency lists are multisets here: each row adds each endpoint to the other's list, and a self-loop
adds two entries. Any two entries form a wedge. A wedge with adjacent endpoints is a triangle, and
two wedges with the same endpoints form a quadrilateral, even if a vertex is repeated.

Motifs without a repeated vertex are those of the simple graph. The remaining *degenerate* motifs
require a self-loop or a parallel edge and are built from those alone. Hubs therefore cost no more
than in a simple graph, and parallel edges are only ever represented by their multiplicity.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.counting import choose2
from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.canonical import canonicalize, distinct_motifs, format_motifs
from wedgework.operators.cycles import (
    list_quadrilaterals,
    partial_quadrilateral_counts,
    ranked_cycles,
)
from wedgework.operators.edges import count_edge_multiplicities
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    list_triangles,
    ranked_triangles,
    partial_triangle_counts,
)
from wedgework.plans.numbering import replicate_rows
from wedgework.plans.scratch import store
from wedgework.plans.skew import HotKeys, grid_join
from wedgework.plans.tally import sum_by_key, union_all

# A wedge u - center - v, with each endpoint's multiplicity in the center's adjacency list.
_WEDGE_COLUMNS = ("u", "v", "center", "u1", "v1")
# Two wedges u - c1 - v and u - c2 - v, with each endpoint's multiplicity in each center's list.
_WEDGE_PAIR_COLUMNS = ("u", "v", "c1", "c2", "u1", "v1", "u2", "v2")


def _n_wedges(u_count_col: str, v_count_col: str) -> Column:
    return F.when(F.expr("u = v"), choose2(u_count_col)).otherwise(
        F.col(u_count_col) * F.col(v_count_col)
    )


class Multigraph:
    """An edge table stored as a simple graph labeled with edge multiplicities, plus self-loops."""

    def __init__(self, edges: DataFrame, src: str = "src", dst: str = "dst"):
        edge_counts = store(
            count_edge_multiplicities(edges, src, dst),
            n_loops="count_if(src = dst)",
            most_entries="coalesce(max(if(src = dst, 2 * copies, copies)), 0)",
        )
        self._most_entries = edge_counts.metrics["most_entries"]
        self.simple = Graph(
            edge_counts.where("src < dst").select("src", "dst", label="copies")
        )
        loops = edge_counts.where("src = dst", edge_counts.metrics["n_loops"])
        self._loops = loops.select(vertex="src", copies="2 * copies")

    def triangles(self) -> DataFrame:
        """Return each distinct triangle as ``v1 <= v2 <= v3``."""
        entries_with_loops = self.simple.attach(self._entries, self._loops, "vertex")
        degenerate = canonicalize(entries_with_loops, ["vertex", "vertex", "neighbor"])
        return union_all(list_triangles(self.simple), degenerate)

    def count_triangles(self) -> DataFrame:
        """Return one row: ``n_triangles`` (simple graph) and ``n_triangles_raw`` (multigraph)."""
        loop_vertex_degrees = self.simple.attach(
            self.simple.degrees.df, self._loops, "vertex"
        )
        return sum_by_key(
            [],
            partial_triangle_counts(self.simple).select("n_triangles"),
            loop_vertex_degrees.selectExpr("degree AS n_degenerate"),
        ).selectExpr(
            "n_triangles",
            f"n_triangles + n_degenerate + {self._loops.n_rows} AS n_triangles_raw",
        )

    def quadrilaterals(self) -> DataFrame:
        """Return each distinct quadrilateral as ``v1 <= v2 <= v3 <= v4``."""
        degenerate = canonicalize(
            self._degenerate_wedge_pairs(), _WEDGE_PAIR_COLUMNS[:4]
        ).distinct()
        return union_all(list_quadrilaterals(self.simple), degenerate)

    def count_quadrilaterals(self) -> DataFrame:
        """Return one row with ``n_quadrilaterals``, the row count of ``quadrilaterals``."""
        # {a, a, x, y}: x and y are distinct neighbors of a, at least one with multiplicity > 1.
        repeated_neighbor_counts = self._list_sizes.select(
            choose2("n_entries") - choose2("n_entries - n_repeated")
        )
        # {a, a, b, c} with no parallel edge from a to b or c: a triangle with a self-loop at a.
        loop_triangle_counts = self._looped_triangles().selectExpr(
            "int(a_loop > 0 AND ab + ac = 2) + int(b_loop > 0 AND ab + bc = 2)"
            " + int(c_loop > 0 AND ac + bc = 2)"
        )
        # {a, a, b, b}, where b may equal a: multiplicity >= 3, or self-loops at both endpoints.
        single_edge_counts = (
            self._with_loops(
                self._entries.where("vertex <= neighbor"), "vertex", "neighbor"
            )
            .where(
                "copies > 2 OR (vertex < neighbor AND vertex_loop > 0 AND neighbor_loop > 0)"
            )
            .selectExpr("1")
        )
        simple_counts = partial_quadrilateral_counts(self.simple).select(
            "n_quadrilaterals"
        )
        parts = (
            simple_counts,
            repeated_neighbor_counts,
            loop_triangle_counts,
            single_edge_counts,
        )
        return sum_by_key([], *(part.toDF("n_quadrilaterals") for part in parts))

    def closed_wedges(self) -> DataFrame:
        """Return (u <= v, center) for each wedge with adjacent endpoints, keeping duplicates."""
        return replicate_rows(
            self._counted_closed_wedges(), "times", self._most_entries**2
        )

    def wedge_pairs(self) -> DataFrame:
        """Return (u <= v, c1 <= c2) per wedge pair with the same endpoints, keeping duplicates."""
        return replicate_rows(
            self._counted_wedge_pairs(), "times", self._most_entries**4
        )

    def discoveries(self) -> DataFrame:
        """Count the closed wedges or wedge pairs that yield each motif: (kind, line, n_found)."""
        counts_by_kind = {
            "triangle": self._counted_closed_wedges(),
            "quadrilateral": self._counted_wedge_pairs(),
        }
        formatted = (
            format_motifs(
                distinct_motifs(df, df.columns[:-1], "times"), ["n_found"]
            ).select(F.lit(kind).alias("kind"), "line", "n_found")
            for kind, df in counts_by_kind.items()
        )
        return union_all(*formatted)

    @cached_property
    def _entries(self) -> DataFrame:
        """Adjacency list entries as (vertex, neighbor, copies)."""
        return union_all(
            self.simple.arcs.selectExpr("vertex", "neighbor", "label AS copies"),
            self._loops.df.withColumn("neighbor", F.col("vertex")),
        )

    @cached_property
    def _list_sizes(self) -> DataFrame:
        """Per-vertex counts of distinct neighbors and of neighbors with multiplicity > 1."""
        return self._entries.groupBy("vertex").agg(
            F.count("*").alias("n_entries"),
            F.expr("count_if(copies > 1) AS n_repeated"),
        )

    def _with_loops(self, df: DataFrame, *vertex_cols: str) -> DataFrame:
        """Add ``<name>_loop``, the vertex's multiplicity in its own adjacency list."""
        for name in vertex_cols:
            df = self.simple.attach(
                df, self._loops, name, "left", **{f"{name}_loop": "copies"}
            )
        return df.fillna(0, [f"{name}_loop" for name in vertex_cols])

    def _looped_triangles(self) -> DataFrame:
        triangles = self._with_loops(ranked_triangles(self.simple), *"abc")
        return triangles.where("a_loop + b_loop + c_loop > 0")

    def _counted_closed_wedges(self) -> DataFrame:
        simple_wedges = ranked_triangles(self.simple).select(
            explode_rows(
                _WEDGE_COLUMNS,
                ("b", "c", "a", "ab", "ac"),
                ("a", "c", "b", "ab", "bc"),
                ("a", "b", "c", "ac", "bc"),
            )
        )
        entries_with_loops = self.simple.attach(
            self._entries, self._loops, "vertex", loop="copies"
        )
        loop_wedges = entries_with_loops.where("vertex != neighbor").select(
            "vertex", "neighbor", "vertex", "loop", "copies"
        )
        closed_by_loop = entries_with_loops.where("copies > 1").select(
            "vertex", "vertex", "neighbor", "copies", "copies"
        )
        return union_all(
            simple_wedges,
            loop_wedges.toDF(*_WEDGE_COLUMNS),
            closed_by_loop.toDF(*_WEDGE_COLUMNS),
        ).select(
            *canonical_pair("u", "v", ("u", "v")),
            "center",
            _n_wedges("u1", "v1").alias("times"),
        )

    def _counted_wedge_pairs(self) -> DataFrame:
        cycles = ranked_cycles(self.simple, "far_label", "top_label").select(
            *("far", "top", "center1", "center2"),
            *("far_label1", "top_label1", "far_label2", "top_label2"),
        )
        both_diagonals = cycles.toDF(*_WEDGE_PAIR_COLUMNS).select(
            explode_rows(
                _WEDGE_PAIR_COLUMNS,
                _WEDGE_PAIR_COLUMNS,
                ("c1", "c2", "u", "v", "u1", "u2", "v1", "v2"),
            )
        )
        n_wedges1 = _n_wedges("u1", "v1")
        n_wedges2 = _n_wedges("u2", "v2")
        return union_all(both_diagonals, self._degenerate_wedge_pairs()).select(
            *canonical_pair("u", "v", ("u", "v")),
            *canonical_pair("c1", "c2", ("c1", "c2")),
            F.when(F.expr("c1 = c2"), choose2(n_wedges1))
            .otherwise(n_wedges1 * n_wedges2)
            .alias("times"),
        )

    def _degenerate_wedge_pairs(self) -> DataFrame:
        """Return one row per wedge pair with fewer than four distinct vertices."""
        neighbor_pairs = self._forks()
        edges_with_loop_counts = self._with_loops(self.simple.edges.df, "src", "dst")
        cases = (
            # One center, two endpoints.
            neighbor_pairs.select(
                "x", "y", "vertex", "vertex", "n_x", "n_y", "n_x", "n_y"
            ),
            # Two centers, one endpoint.
            neighbor_pairs.where("n_y > 1").select(
                "vertex", "vertex", "x", "y", "n_x", "n_x", "n_y", "n_y"
            ),
            # One center, one endpoint.
            self._entries.where("copies > 2").select(
                "neighbor", "neighbor", "vertex", "vertex", *["copies"] * 4
            ),
            # Each endpoint is also a center.
            edges_with_loop_counts.where("src_loop > 0 AND dst_loop > 0").select(
                "src", "dst", "src", "dst", "src_loop", "label", "label", "dst_loop"
            ),
            # One endpoint is also a center.
            self._looped_triangles()
            .select(
                explode_rows(
                    _WEDGE_PAIR_COLUMNS,
                    ("a", "b", "a", "c", "a_loop", "ab", "ac", "bc"),
                    ("a", "c", "a", "b", "a_loop", "ac", "ab", "bc"),
                    ("b", "a", "b", "c", "b_loop", "ab", "bc", "ac"),
                    ("b", "c", "b", "a", "b_loop", "bc", "ab", "ac"),
                    ("c", "a", "c", "b", "c_loop", "ac", "bc", "ab"),
                    ("c", "b", "c", "a", "c_loop", "bc", "ac", "ab"),
                )
            )
            .where("u1 > 0"),
        )
        return union_all(*(df.toDF(*_WEDGE_PAIR_COLUMNS) for df in cases))

    def _forks(self) -> DataFrame:
        """Pair each repeated neighbor x of a vertex with another neighbor y, with their counts."""
        hot_keys = None
        if self.simple.hubs is not None:
            hot_keys = HotKeys.counted(
                self._list_sizes, ["vertex"], "n_repeated", "n_entries"
            )
        repeated_neighbors = self._entries.where("copies > 1").toDF(
            "vertex", "x", "n_x"
        )
        return grid_join(
            repeated_neighbors,
            self._entries.toDF("vertex", "y", "n_y"),
            ["vertex"],
            hot_keys,
        ).where("n_y = 1 OR x < y")
