"""List and count the four-cycles and quadrilaterals of a simple graph.

A *quadrilateral* is the vertex set of a four-cycle. A 4-clique contains three four-cycles and any
other set of four vertices at most one, so quadrilaterals = cycles - 2 * cliques.

A *ranked wedge* is a path far - center - top in which ``top`` ranks highest. Every cycle is exactly
one pair of ranked wedges on the same *diagonal* (far, top). There are O(m^1.5) ranked wedges
regardless of hub degree, and counting cycles requires only the wedge count per diagonal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.counting import choose2
from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.canonical import canonicalize
from wedgework.operators.cliques import partial_clique_counts
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import partial_triangle_counts
from wedgework.plans.skew import (
    HotKeys,
    has_hot_keys,
    lookup_join,
    self_join_pairs,
    with_group_size,
)
from wedgework.plans.tally import sum_by_key, union_all

DIAGONAL_COLUMNS = ("far", "top")
WEDGE_COLUMNS = ("far", "top", "center")


def ranked_wedges(graph: Graph, min_far_degree: int = 2) -> DataFrame:
    """Return the ranked wedges (far, top, center) where ``far`` has at least the given degree.

    These additional columns are computed only if used:

    - ``far_degree``;
    - ``is_closed``, true if far and top are adjacent;
    - ``clique_mates``, the vertices that complete a clique and rank second in it;
    - for labeled graphs, ``far_label`` and ``top_label``, the labels of the two edges.
    """
    edges = graph.rising_edges.where(f"a_degree > 1 AND b_degree >= {min_far_degree}")
    return (
        graph.with_upper_list(edges, "b", "left")
        .withColumn("b_above", F.expr("coalesce(b_above, array())"))
        .withColumn("apexes", F.array_intersect("a_above", "b_above"))
        .selectExpr("*", "posexplode(concat(a_above, b_above)) AS (i, top)")
        .selectExpr(
            "*", "i < size(a_above) AS at_a", "array_position(apexes, top) AS apex_no"
        )
        .selectExpr(
            *graph.by,
            "if(at_a, b, a) AS far",
            "top",
            "if(at_a, a, b) AS center",
            "if(at_a, b_degree, a_degree) AS far_degree",
            "apex_no > 0 AS is_closed",
            "if(apex_no > 1, slice(apexes, 1, int(apex_no - 1)), NULL) AS clique_mates",
            *graph.if_labeled(
                "ab AS far_label",
                "if(at_a, a_labels[i], b_labels[i - size(a_above)]) AS top_label",
            ),
        )
        .where(f"far_degree >= {min_far_degree}")
    )


def hot_diagonals(graph: Graph) -> HotKeys | None:
    """Return the diagonals with too many centers for one task, or None if none can exist.

    Both endpoints of a hot diagonal must be hubs, and each center is a hub or ranks below both.
    """
    n_hubs = graph.degrees.metrics["n_hubs"]
    if n_hubs + graph.upper_lists.metrics["n_below_two_hubs"] <= graph.hub_degree:
        return None
    hub_wedges = ranked_wedges(graph, graph.hub_degree + 1)
    return HotKeys.among([*graph.by, *DIAGONAL_COLUMNS], hub_wedges)


def cycle_wedges(graph: Graph, hot_keys: HotKeys | None) -> DataFrame:
    """Return the ranked wedges that lie on a cycle, with the ``n_centers`` of their diagonal."""
    wedges = ranked_wedges(graph).select(*graph.by, *WEDGE_COLUMNS)
    if not has_hot_keys(hot_keys):
        # Consecutive wedges share far and center, so they compress well in the same partition.
        wedges = wedges.repartition(*graph.by, "far")
    return with_group_size(
        wedges, [*graph.by, *DIAGONAL_COLUMNS], "n_centers", hot_keys
    ).where("n_centers > 1")


def ranked_cycles(graph: Graph, *columns: str) -> DataFrame:
    """Return each cycle far - center1 - top - center2, with ``columns`` from both wedges."""
    wedges = ranked_wedges(graph).select(*graph.by, *WEDGE_COLUMNS, *columns)
    return self_join_pairs(
        wedges, [*graph.by, *DIAGONAL_COLUMNS], "center", hot_diagonals(graph)
    )


def as_quadrilaterals(graph: Graph, cycles: DataFrame) -> DataFrame:
    """Return the distinct vertex sets of ranked cycles, which must include ``clique_mates``.

    Two of a clique's three cycles have its second-ranked vertex as a center. Filtering those out
    deduplicates the result, which may be far larger than the graph, without a shuffle.
    """
    is_duplicate = "array_contains(clique_mates1, center2) OR array_contains(clique_mates2, center1)"
    deduplicated = cycles.where(f"({is_duplicate}) IS NOT TRUE")
    return canonicalize(
        deduplicated, [*DIAGONAL_COLUMNS, "center1", "center2"], keep=graph.by
    )


def list_quadrilaterals(graph: Graph) -> DataFrame:
    """Return each quadrilateral as ``v1 < v2 < v3 < v4``, which may differ from cycle order."""
    return as_quadrilaterals(graph, ranked_cycles(graph, "clique_mates"))


def four_cycles(graph: Graph) -> DataFrame:
    """Return each cycle a-b-c-d, with ``a`` smallest and ``b < d``, and its chord count."""
    chords = graph.edges.select(*graph.by, center1="src", center2="dst", chord="1")
    center_columns = [*graph.by, "center1", "center2"]
    hot_center_keys = None
    diagonal_columns = [*graph.by, *DIAGONAL_COLUMNS]
    hot_diagonal_keys = hot_diagonals(graph)
    wedges = ranked_wedges(graph).select(*graph.by, *WEDGE_COLUMNS, "is_closed")
    if not chords.is_small and graph.degrees.metrics["n_hubs"] > 2:
        hub_wedges = graph.hubs.join(wedges, [*graph.by, "center"], "left_semi")
        hot_center_keys = HotKeys.among(
            center_columns,
            self_join_pairs(hub_wedges, diagonal_columns, "center", hot_diagonal_keys),
        )
    return (
        lookup_join(
            self_join_pairs(wedges, diagonal_columns, "center", hot_diagonal_keys),
            chords,
            center_columns,
            "left",
            hot_center_keys,
        )
        .select("*", *canonical_pair(*DIAGONAL_COLUMNS, names=("u", "v")))
        .selectExpr(
            "least(u, center1) AS a",
            "greatest(u, center1) AS b",
            "if(u < center1, v, center2) AS c",
            "if(u < center1, center2, v) AS d",
            "int(is_closed1 AND is_closed2) + coalesce(chord, 0) AS n_chords",
            *graph.by,
        )
    )


def partial_cycle_counts(graph: Graph) -> DataFrame:
    """Return partial counts (vertex, n_cycles), assigning each four-cycle to one of its vertices."""
    return (
        ranked_wedges(graph)
        .groupBy(*graph.by, *DIAGONAL_COLUMNS)
        .count()
        .where("count > 1")
        .select(
            *graph.by, F.col("far").alias("vertex"), choose2("count").alias("n_cycles")
        )
    )


def partial_quadrilateral_counts(graph: Graph) -> DataFrame:
    """Return rows (vertex, n_quadrilaterals) that sum to each connected component's total."""
    return union_all(
        partial_cycle_counts(graph).withColumnRenamed("n_cycles", "n_quadrilaterals"),
        partial_clique_counts(graph).selectExpr(
            *graph.by, "vertex", "-2 * n_cliques AS n_quadrilaterals"
        ),
    )


def count_quadrilaterals(graph: Graph) -> DataFrame:
    """Compute ``n_quadrilaterals`` without enumerating the quadrilaterals."""
    return sum_by_key(graph.by, partial_quadrilateral_counts(graph).drop("vertex"))


def partial_motif_counts(graph: Graph) -> DataFrame:
    """Return rows (vertex, n_edges, n_triangles, n_quadrilaterals) to sum over whole components."""
    return union_all(
        graph.upper_lists.df.selectExpr(*graph.by, "vertex", "size(above) AS n_edges"),
        partial_triangle_counts(graph),
        partial_quadrilateral_counts(graph),
    )


def count_motifs(graph: Graph) -> DataFrame:
    """Return ``n_edges``, ``n_triangles`` and ``n_quadrilaterals`` per ``graph.by`` group."""
    return sum_by_key(graph.by, partial_motif_counts(graph).drop("vertex"))


def cycle_edge_counts(wedges: DataFrame) -> DataFrame:
    """Convert ``cycle_wedges`` to rows (src, dst, n_cycles) counting each cycle on its four edges."""
    return wedges.selectExpr(
        "center", "n_centers", "explode(array(far, top)) AS end"
    ).select(
        *canonical_pair("center", "end", EDGE_COLUMNS),
        F.expr("n_centers - 1 AS n_cycles"),
    )


def vertex_cycles(graph: Graph) -> DataFrame:
    """Return one row (vertex, n_cycles) per vertex that lies on a four-cycle."""
    incident_edge_rows = explode_rows(
        ("vertex", "n_sides"),
        ("center", "2 * (n_centers - 1)"),
        ("far", "n_centers - 1"),
        ("top", "n_centers - 1"),
    )
    edge_counts = sum_by_key(
        ["vertex"], cycle_wedges(graph, hot_diagonals(graph)).select(incident_edge_rows)
    )
    return edge_counts.selectExpr("vertex", "n_sides DIV 2 AS n_cycles")
