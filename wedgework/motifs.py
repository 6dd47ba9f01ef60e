"""High-level motif API: each function takes an edge DataFrame and returns a result DataFrame.

``mode="simple"`` ignores self-loops and duplicate edges. ``mode="raw"`` uses the rows as given,
which adds motifs with repeated vertices; see ``wedgework.operators.multigraph``. The modes agree
when there are no duplicate edges or self-loops. Rows with a null endpoint are always ignored.

Each call rebuilds the graph. To run several operators on one graph, build a ``Graph`` or a
``Multigraph`` once and use ``wedgework.operators``.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from wedgework.operators import cycles, overlap
from wedgework.operators import triangles as triangle_operators
from wedgework.operators.edges import simplify, symmetrize
from wedgework.operators.graph import Graph
from wedgework.operators.multigraph import Multigraph
from wedgework.operators.wedges import common_neighbors, wedges

Mode = Literal["simple", "raw"]
MODES = ("simple", "raw")


def triangles(
    edges: DataFrame, mode: Mode = "simple", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return each triangle once, as (v1, v2, v3) in ascending order."""
    if _is_raw(mode):
        return Multigraph(edges, src, dst).triangles()
    return triangle_operators.list_triangles(Graph.from_edges(edges, src, dst))


def triangle_count(
    edges: DataFrame, mode: Mode = "simple", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return a single row with ``n_triangles``, the row count of ``triangles``."""
    if _is_raw(mode):
        counts = Multigraph(edges, src, dst).count_triangles()
        return counts.selectExpr("n_triangles_raw AS n_triangles")
    return triangle_operators.count_triangles(Graph.from_edges(edges, src, dst))


def quadrilaterals(
    edges: DataFrame, mode: Mode = "simple", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return the distinct vertex sets of four-cycles, as (v1, v2, v3, v4) in ascending order."""
    if _is_raw(mode):
        return Multigraph(edges, src, dst).quadrilaterals()
    return cycles.list_quadrilaterals(Graph.from_edges(edges, src, dst))


def quadrilateral_count(
    edges: DataFrame, mode: Mode = "simple", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return a single row with ``n_quadrilaterals``, the row count of ``quadrilaterals``."""
    if _is_raw(mode):
        return Multigraph(edges, src, dst).count_quadrilaterals()
    return cycles.count_quadrilaterals(Graph.from_edges(edges, src, dst))


def closed_wedges(
    edges: DataFrame, mode: Mode = "simple", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return wedges (u, v, center) with adjacent endpoints, without enumerating open wedges."""
    if _is_raw(mode):
        return Multigraph(edges, src, dst).closed_wedges()
    return triangle_operators.closed_wedges(Graph.from_edges(edges, src, dst))


def shared_pairs(
    edges: DataFrame, mode: Mode = "simple", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return the pairs (u, v, centers, n_common) that are the endpoints of two or more wedges.

    Raw mode enumerates all wedges, so it is only suitable for graphs without large hubs.
    """
    if _is_raw(mode):
        return common_neighbors(wedges(symmetrize(edges, src, dst))).where(
            "n_common > 1"
        )
    return overlap.shared_pairs(Graph.from_edges(edges, src, dst))


def wedge_pairs(
    edges: DataFrame, mode: Mode = "simple", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return wedge pairs (u, v, c1, c2) with the same endpoints, one per four-cycle diagonal."""
    if _is_raw(mode):
        return Multigraph(edges, src, dst).wedge_pairs()
    return Multigraph(simplify(edges, src, dst)).wedge_pairs()


def _is_raw(mode: str) -> bool:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}.")
    return mode == "raw"
