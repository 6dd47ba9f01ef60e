"""Compare vertices that share hubs without enumerating vertex pairs.

A *crowd* is a set of common neighbors of two hubs, so any two of its vertices share those hubs.
Vertices in the same crowds form a *cohort*. A dozen hubs produce thousands of cohorts and millions
of cohort pairs, but a cohort with h hubs has only 2^h hub subsets, so cohorts are counted and
ranked per subset. Only *wide* cohorts, which have more subsets than candidate matches, are joined
pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.counting import WIDE_INTEGER, choose2
from wedgework.operators.graph import Graph
from wedgework.operators.paths import PAIR
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.skew import HotKeys, grid_join, lookup_join
from wedgework.plans.tally import sum_by_key, union_all

# A cohort's subsets are exploded from a single row, so one with more hubs than this is always wide.
_MAX_HUBS = 16
# Top-k rankings with k up to this value are pruned before the shuffle.
_USUAL_DEPTH = 50


class Cohorts:
    """Vertex cohorts built from the wedges (far, top, center) of each ``crowd``.

    ``members`` has one row (vertex, cohort) per center. A cohort's id is its smallest member.
    """

    def __init__(self, wedges: DataFrame):
        vertex_crowds = store(
            wedges.groupBy(F.col("center").alias("vertex")).agg(
                F.expr("sort_array(collect_list(crowd)) AS crowds"),
                F.expr(
                    "sort_array(array_union(collect_set(far), collect_set(top))) AS hubs"
                ),
            )
        ).df
        cohort_id = F.min("vertex").alias("cohort")
        cohorts = store(
            vertex_crowds.groupBy("crowds", "hubs").agg(cohort_id, _count("n"))
        )
        memberships = cohorts.df.selectExpr("cohort", "explode(crowds) AS crowd")
        crowd_sizes = store(memberships.groupBy("crowd").agg(_count("n_partners")))
        hot_crowds = HotKeys.counted(crowd_sizes.df, ["crowd"], "n_partners")
        match_counts = sum_by_key(
            ["cohort"],
            lookup_join(memberships, crowd_sizes, ["crowd"], hot=hot_crowds).drop(
                "crowd"
            ),
        )
        is_wide = F.expr(
            f"size(hubs) > least(log2(n_partners), {_MAX_HUBS}) AS is_wide"
        )
        self._cohorts = store(
            lookup_join(match_counts, cohorts, ["cohort"]).select(
                *cohorts.df.columns, is_wide
            ),
            n_wide="count_if(is_wide)",
        )
        hot_cohorts = HotKeys.counted(cohorts.df, ["crowds"], "n")
        self.members = store(
            lookup_join(
                vertex_crowds.drop("hubs"), self._cohorts, ["crowds"], hot=hot_cohorts
            )
        )

    def with_shared_hubs(self, graph: Graph, pairs: DataFrame) -> DataFrame:
        """Add ``n_shared``, the pair's shared hub count per ``pair_counts``, if two or more."""
        enriched = pairs
        for endpoint in PAIR:
            cohort_cols = {
                f"{endpoint}_{name}": name for name in ("crowds", "hubs", "is_wide")
            }
            enriched = graph.attach(
                enriched, self.members, endpoint, "left", **cohort_cols
            )
        is_counted = (
            "NOT (u_is_wide OR v_is_wide) OR arrays_overlap(u_crowds, v_crowds)"
        )
        n_shared = (
            f"IF({is_counted}, size(array_intersect(u_hubs, v_hubs)), 0) AS n_shared"
        )
        return enriched.selectExpr(*pairs.columns, n_shared)

    def pair_counts(self) -> DataFrame:
        """Count the member pairs (``n_pairs``) that share exactly ``n_shared`` >= 2 hubs.

        A pair sharing j hubs appears in C(j, k) subsets of size k. Inclusion-exclusion corrects
        for this overcounting.
        """
        sizes = range(_MAX_HUBS + 1)
        coefficients = F.lit(
            [[(-1) ** (j + k) * comb(j, k) for k in sizes] for j in sizes]
        )
        subset_counts = self._subset_sizes.df.select(
            F.size("subset").alias("j"), choose2("n", WIDE_INTEGER).alias("n_pairs")
        )
        terms = sum_by_key(["j"], subset_counts).selectExpr(
            "*", "explode(sequence(2, j)) AS n_shared"
        )
        signed_count = F.col("n_pairs") * coefficients[F.col("j")][F.col("n_shared")]
        terms = terms.select("n_shared", signed_count.alias("n_pairs"))
        n_pairs = F.when(F.expr("cohort = other"), choose2("n")).otherwise(
            F.expr("n * n_others")
        )
        wide_counts = (
            links.where("cohort <= other").select("n_shared", n_pairs.alias("n_pairs"))
            for links in self._wide_links(self._cohorts.df)
        )
        counts = sum_by_key(["n_shared"], terms, *wide_counts)
        return counts.selectExpr("n_shared", "bigint(n_pairs) AS n_pairs")

    def closest(self, members: DataFrame) -> DataFrame:
        """Join each member (vertex, cohort) to its top ``depth`` cohorts by shared hub count.

        Adds ``other``, its size ``n_others`` and ``n_shared``. Ties are broken by the smaller
        cohort id, so these cohorts contain the member's ``depth`` closest vertices.
        """
        cohort_depths = store(
            members.groupBy("cohort").agg(F.expr("max(depth) depth")), most="max(depth)"
        )
        queries = lookup_join(self._cohorts.df, cohort_depths, ["cohort"])
        max_depth = cohort_depths.metrics["most"]
        candidates = union_all(
            self._subset_links(queries, max_depth), *self._wide_links(queries)
        )
        candidates = candidates.select(
            "cohort", "depth", "other", "n_others", "n_shared"
        )
        return _top_k_matches(
            members, candidates, "cohort", [F.desc("n_shared"), "other"], max_depth
        )

    def _subset_links(self, queries: DataFrame, most: int) -> DataFrame:
        """Return the pairs of narrow cohorts that can rank in a query cohort's top ``depth``.

        Once one of its subsets has ``depth`` cohorts, no smaller subset can yield a better match.
        """
        sizes = self._subset_sizes.select("subset", "n_cohorts")
        hot_subsets = HotKeys.counted(sizes.df, ["subset"], "n_cohorts")
        min_subset_size = (
            "max(IF(n_cohorts >= depth, size(subset), 0)) OVER (PARTITION BY cohort)"
        )
        subset_queries = store(
            lookup_join(_hub_subsets(queries), sizes, ["subset"], hot=hot_subsets)
            .where("n_cohorts > 1 OR subset = hubs")
            .selectExpr(
                "cohort", "depth", "subset", "n_cohorts", f"{min_subset_size} AS bound"
            )
            .where("size(subset) >= bound")
            .selectExpr(
                "cohort",
                "subset",
                "depth AS own_depth",
                "least(depth, n_cohorts) depth",
            )
        ).df
        subset_depths = store(
            subset_queries.groupBy("subset").agg(F.max("depth").alias("depth"))
        )
        candidates = _hub_subsets(self._cohorts.df).selectExpr(
            "subset", "cohort other", "n AS n_others"
        )
        candidates = lookup_join(candidates, subset_depths, ["subset"], hot=hot_subsets)
        return (
            _top_k_matches(subset_queries, candidates, "subset", ["other"], most)
            .groupBy("cohort", F.col("own_depth").alias("depth"), "other", "n_others")
            .agg(F.max(F.size("subset")).alias("n_shared"))
        )

    def _wide_links(self, cohorts: DataFrame) -> list[DataFrame]:
        """Pair each given cohort with every ``other`` that shares a crowd, if either is wide."""
        if not self._cohorts.metrics["n_wide"]:
            return []
        return [
            _join_overlapping_cohorts(cohorts.where("is_wide"), self._cohorts.df),
            _join_overlapping_cohorts(
                cohorts.where("NOT is_wide"), self._cohorts.df.where("is_wide")
            ),
        ]

    @cached_property
    def _subset_sizes(self) -> MaterializedTable:
        subsets = _hub_subsets(self._cohorts.df).groupBy("subset")
        return store(subsets.agg(_count("n_cohorts"), F.sum("n").alias("n")))


def _count(name: str) -> Column:
    return F.count("*").alias(name)


def _hub_subsets(cohorts: DataFrame) -> DataFrame:
    """Explode each narrow cohort into one row per ``subset`` of two or more of its hubs."""
    return (
        cohorts.where("NOT is_wide")
        .repartition(settings.shuffle_partitions(cohorts.sparkSession), "cohort")
        .selectExpr("*", "explode(sequence(3, shiftleft(1, size(hubs)) - 1)) AS mask")
        .where("bit_count(mask) > 1")
        .selectExpr(
            *cohorts.columns, "filter(hubs, (hub, i) -> bit_get(mask, i) = 1) AS subset"
        )
    )


def _join_overlapping_cohorts(
    cohorts: DataFrame, other_cohorts: DataFrame
) -> DataFrame:
    n_partitions = settings.shuffle_partitions(cohorts.sparkSession)
    left = cohorts.selectExpr("*", "explode(crowds) AS crowd")
    right = other_cohorts.selectExpr(
        *(
            "cohort AS other",
            "n AS n_others",
            "crowds AS their_crowds",
            "hubs AS their_hubs",
        ),
        "explode(crowds) AS crowd",
    )
    hot_crowds = HotKeys.among(["crowd"], left, right)
    n_shared = "size(array_intersect(hubs, their_hubs)) AS n_shared"
    return (
        grid_join(left.repartition(n_partitions, "crowd"), right, ["crowd"], hot_crowds)
        .where("array_intersect(crowds, their_crowds)[0] = crowd")
        .selectExpr(*cohorts.columns, "other", "n_others", n_shared)
    )


def _top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    order: Sequence[Column | str],
    most: int,
) -> DataFrame:
    """Join each query row to the top ``depth`` candidates for its key.

    Each candidate carries the maximum depth requested for its key, which must not exceed ``most``.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    tiers = (
        candidates.where(F.col("depth").between(low + 1, high))
        .withColumn("place", rank)
        .where(f"place <= {high} AND place <= depth")
        for low, high in pairwise(sorted({0, min(_USUAL_DEPTH, most), most}))
    )
    ranked = store(union_all(*tiers).drop("depth"), last="coalesce(max(place), 1)")
    ranks_expr = (
        f"explode(sequence(1, int(least(depth, {ranked.metrics['last']})))) AS place"
    )
    query_ranks = queries.selectExpr("*", ranks_expr).drop("depth")
    join_key = [key, "place"]
    return lookup_join(
        query_ranks, ranked, join_key, hot=HotKeys.among(join_key, query_ranks)
    )
