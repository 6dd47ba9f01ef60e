"""Enumerate and count cliques: sets of pairwise adjacent vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.rows import comma_separated, explode_rows
from wedgework.operators.canonical import canonicalize
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import triangle_fans
from wedgework.plans.scratch import store
from wedgework.plans.tally import union_all


def clique_seeds(graph: Graph) -> DataFrame:
    """Return triangles (a, b, c) with ``rest``, the higher-ranked common neighbors of a and b."""
    return (
        triangle_fans(graph)
        .selectExpr(
            "*", "posexplode(slice(apexes, 1, greatest(size(apexes) - 1, 0))) AS (i, c)"
        )
        .selectExpr(*graph.by, *"abc", "slice(apexes, i + 2, size(apexes)) AS rest")
    )


def clique_fans(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Replace each seed's ``rest`` with ``apexes``, the vertices that complete a 4-clique."""
    passthrough_cols = [name for name in seeds.columns if name != "rest"]
    return graph.with_upper_list(seeds, "c").selectExpr(
        *passthrough_cols, "array_intersect(rest, c_above) AS apexes"
    )


def ranked_cliques(graph: Graph) -> DataFrame:
    """Return each 4-clique as (a, b, c, d) in rank order."""
    return clique_fans(graph, clique_seeds(graph)).selectExpr(
        *graph.by, *"abc", "explode(apexes) AS d"
    )


def partial_clique_counts(graph: Graph) -> DataFrame:
    """Return partial counts (vertex, n_cliques), counting each 4-clique at one of its vertices."""
    return clique_fans(graph, clique_seeds(graph)).selectExpr(
        *graph.by, "a AS vertex", "size(apexes) AS n_cliques"
    )


def clique_vertex_counts(graph: Graph) -> DataFrame:
    """Return partial counts (vertex, n_cliques), counting each 4-clique at all of its vertices."""
    return ranked_cliques(graph).selectExpr(
        "explode(array(a, b, c, d)) AS vertex", "1 AS n_cliques"
    )


def four_cliques(graph: Graph) -> DataFrame:
    """Return each set of four pairwise adjacent vertices as ``v1 < v2 < v3 < v4``."""
    return canonicalize(ranked_cliques(graph), "abcd", keep=graph.by)


def maximal_cliques(graph: Graph) -> DataFrame:
    """Return the maximal cliques of three or more vertices, as (members, n_members).

    For each vertex, first find the cliques that are maximal among its higher-ranked neighbors. A
    lower-ranked vertex may still extend such a clique, but then the search from the highest-ranked
    such vertex finds the extended clique. It is therefore enough to drop every clique that equals
    another clique minus its first vertex.
    """
    searches = graph.upper_lists.df.where("size(above) > 1").selectExpr(
        "vertex AS search",
        "array(vertex) AS clique",
        "above AS untried",
        "slice(above, 1, 0) AS tried",
    )
    candidate_cliques = []
    while True:
        branches = store(
            _expand_search_branches(graph, searches).withColumn(
                "search", F.monotonically_increasing_id()
            ),
            n_open="count_if(size(untried) > 0)",
        )
        candidate_cliques.append(
            branches.df.where("size(untried) = 0").select("clique")
        )
        searches = branches.df.where("size(untried) > 0")
        if not branches.metrics["n_open"]:
            break
    tail_expr = "sort_array(slice(clique, 2, size(clique)))"
    return (
        union_all(*candidate_cliques)
        .selectExpr(
            f"stack(2, sort_array(clique), true, {tail_expr}, false) AS (ids, found)"
        )
        .where("size(ids) >= 3")
        .groupBy("ids")
        .agg(F.bool_and("found").alias("is_maximal"))
        .where("is_maximal")
        .select(
            comma_separated("ids").alias("members"), F.size("ids").alias("n_members")
        )
    )


def _expand_search_branches(graph: Graph, searches: DataFrame) -> DataFrame:
    """Expand all searches by one level of the Bron-Kerbosch algorithm with pivoting.

    A search extends ``clique`` with candidate (``untried``) vertices, and is discarded if an
    excluded (``tried``) vertex can still extend the result. Each branch is a separate row, so any
    task can process it at the next level, and row size is bounded by an upper adjacency list.
    Candidates adjacent to all other candidates are added together, so a large clique takes only
    one level.
    """
    search_window = Window.partitionBy("search")

    def collect_vertices_where(condition: str):
        return F.sort_array(
            F.collect_list(F.when(F.expr(condition), F.col("x"))).over(search_window)
        )

    search_vertices = searches.selectExpr("search", "concat(untried, tried) AS pool")
    adjacency = (
        graph.with_upper_list(
            search_vertices.selectExpr("*", "explode(pool) AS x"), "x", "left"
        )
        .selectExpr("search", "x", "explode_outer(array_intersect(x_above, pool)) AS y")
        .select("search", explode_rows("xy", "xy", "yx"))
        .where("x IS NOT NULL")
        .repartition("search")
        .groupBy("search", "x")
        .agg(F.collect_list("y").alias("near"))
    )
    return (
        adjacency.join(searches, "search")
        .withColumn("is_untried", F.expr("array_contains(untried, x)"))
        .withColumn("reach", F.size(F.array_intersect("near", "untried")))
        .withColumn(
            "sure", collect_vertices_where("is_untried AND reach = size(untried) - 1")
        )
        # Leave at least one candidate to branch on.
        .withColumn("sure", F.expr("slice(sure, 1, size(untried) - 1)"))
        .where("size(array_except(sure, near)) = 0")
        .withColumns(
            {
                "untried": collect_vertices_where("is_untried"),
                "tried": collect_vertices_where("NOT is_untried"),
                "covered": F.max_by("near", F.struct("reach", "x")).over(search_window),
            }
        )
        .where("is_untried AND NOT array_contains(covered, x)")
        .withColumn(
            "earlier", F.expr("filter(array_except(untried, covered), y -> y < x)")
        )
        .select(
            explode_rows(
                ("clique", "untried", "tried"),
                (
                    "concat(clique, sure, array(x))",
                    "array_intersect(array_except(untried, earlier), near)",
                    "array_intersect(concat(tried, earlier), near)",
                ),
            )
        )
        .where("size(untried) > 0 OR size(tried) = 0 AND size(clique) > 2")
    )
