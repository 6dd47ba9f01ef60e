"""Neighborhood similarity for link prediction and for finding similar vertices."""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.counting import safe_divide
from wedgework.functions.marks import BLOOM_COLUMNS
from wedgework.functions.randomness import random_bits
from wedgework.functions.rows import explode_rows, canonical_pair
from wedgework.operators.cohorts import Cohorts
from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import ARC_COLUMNS, Graph
from wedgework.operators.overlap import find_overlaps
from wedgework.operators.path_counts import count_paths
from wedgework.operators.paths import PAIR, two_step_paths
from wedgework.plans.numbering import with_row_number
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import HotKeys, grid_join, lookup_join, self_join_pairs
from wedgework.plans.tally import sum_by_key, union_all

# Up to this degree, a vertex's neighbors are paired with a plain self-join.
_FEW_NEIGHBORS = 64


def score_pairs(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Add link prediction features to each candidate pair (u, v).

    Rows with null or equal endpoints are dropped, and the endpoints are put in canonical order.
    Adds ``u_degree``, ``v_degree``, ``n_common``, ``jaccard``, ``adamic_adar`` and ``n_paths3``,
    all 0 for ids outside the graph. A pair that occurs in multiple rows is scored only once.
    """
    passthrough_columns = [name for name in candidates.columns if name not in PAIR]
    df = candidates.where("u != v").select(
        *passthrough_columns, *canonical_pair(*PAIR, PAIR)
    )
    pairs = store(df.groupBy(*PAIR).count())
    hot_pairs = HotKeys.counted(pairs.df, PAIR, "count")
    df = lookup_join(df, count_paths(graph, pairs), PAIR, hot=hot_pairs)
    return df.withColumn(
        "jaccard", safe_divide("n_common", "u_degree + v_degree - n_common", 0.0)
    )


def suggest_links(graph: Graph, per_vertex: int = 5) -> DataFrame:
    """Return each vertex's top non-neighbors by common neighbor count, requiring at least two.

    Rows are (vertex, place, candidate, n_common); ties go to the smaller id.
    """
    overlaps = find_overlaps(graph)
    candidates = _exclude_existing_edges(graph, overlaps.pairs, *PAIR).select(
        "n_common", explode_rows(("vertex", "candidate"), "uv", "vu")
    )
    if overlaps.cohorts is not None:
        candidates = (
            union_all(
                candidates, _top_cohort_candidates(graph, overlaps.cohorts, per_vertex)
            )
            .groupBy("vertex", "candidate")
            .agg(F.max("n_common").alias("n_common"))
        )
    # Spark applies the per-vertex top-k limit before this window's shuffle.
    rank_window = Window.partitionBy("vertex").orderBy(F.desc("n_common"), "candidate")
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= per_vertex)
        .select("vertex", "place", "candidate", "n_common")
    )


def _exclude_existing_edges(
    graph: Graph, pairs: DataFrame, u_col: str, v_col: str
) -> DataFrame:
    return lookup_join(
        pairs.select("*", *canonical_pair(u_col, v_col)),
        graph.edges,
        EDGE_COLUMNS,
        "left_anti",
    ).drop(*EDGE_COLUMNS)


def _top_cohort_candidates(
    graph: Graph, cohorts: Cohorts, per_vertex: int
) -> DataFrame:
    """Return the candidates from each cohort that could rank in a vertex's top ``per_vertex``.

    Members of a cohort tie, so take its smallest ids, with extras to allow for excluding the
    vertex itself and its neighbors in that cohort.
    """
    members = cohorts.members.select("vertex", "cohort")
    ranked_members = store(
        with_row_number(members.df.toDF("candidate", "other"), ["other"], ["candidate"])
    )
    arcs = graph.attach(graph.arcs, members, "vertex", cohort="cohort")
    arcs = graph.attach(arcs, members, "neighbor", other="cohort")
    neighbor_counts = store(arcs.groupBy("vertex", "cohort", "other").count())
    search_depths = sum_by_key(
        ["vertex", "cohort"],
        members.df.withColumn("depth", F.lit(per_vertex + 1)),
        neighbor_counts.df.selectExpr("vertex", "cohort", "count AS depth"),
    )
    closest_cohorts = cohorts.closest(store(search_depths).df)
    max_position = f"least({per_vertex} + coalesce(count, 0), n_others - 1)"
    candidate_positions = store(
        lookup_join(
            closest_cohorts, neighbor_counts, ["vertex", "cohort", "other"], "left"
        ).selectExpr(
            "vertex",
            "other",
            "n_shared",
            f"explode(sequence(0, {max_position})) AS position",
        )
    ).df
    join_keys = ["other", "position"]
    candidates = (
        lookup_join(
            candidate_positions,
            ranked_members,
            join_keys,
            hot=HotKeys.among(join_keys, candidate_positions),
        )
        .where("vertex != candidate")
        .selectExpr("vertex", "candidate", "n_shared AS n_common")
    )
    return _exclude_existing_edges(graph, candidates, "vertex", "candidate")


def similar_neighborhoods(
    graph: Graph, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all pairs with two or more common neighbors and a similarity of at least ``min_jaccard``.

    Rows are (u, v, n_common, n_union, jaccard) with ``u < v``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1.")
    numerator, denominator = min_jaccard.as_integer_ratio()
    paths = two_step_paths(
        graph, store(_generate_candidate_pairs(graph, numerator, denominator))
    )
    return (
        graph.with_degrees(
            paths.groupBy(*PAIR).agg(F.count("*").alias("n_common")), *PAIR
        )
        .selectExpr(*PAIR, "n_common", "u_degree + v_degree - n_common AS n_union")
        .where(f"n_common > 1 AND {denominator} * n_common >= {numerator} * n_union")
        .withColumn("jaccard", safe_divide("n_common", "n_union"))
    )


def _generate_candidate_pairs(graph: Graph, part: int, whole: int) -> DataFrame:
    """Return a superset of the pairs ``u < v`` with Jaccard similarity of at least ``part / whole``.

    Prefix and positional filters: with neighbors sorted by ascending degree, a pair's overlap is
    bounded by the shorter of the two list suffixes that start at its first common neighbor.
    Bitmap filter: each bit that differs between the two Bloom filters implies a neighbor that only
    one of the vertices has.
    """
    is_high_degree = F.col("neighbor_degree") > min(_FEW_NEIGHBORS, graph.hub_degree)
    prefixes = store(
        _ordered_arcs(graph)
        .where(
            f"neighbor_degree > 1 AND rest > 1 AND rest * {whole} >= degree * {part}"
        )
        .select(
            "neighbor",
            "degree",
            "rest",
            "vertex",
            "mark",
            is_high_degree.alias("is_busy"),
        ),
        n_busy="count_if(is_busy)",
    )
    low_degree_df, high_degree_df = (
        prefixes.df.where(condition).drop("is_busy")
        for condition in ("NOT is_busy", "is_busy")
    )
    pair_columns = (
        name
        for side in PAIR
        for name in (f"{side}_degree", f"{side}_rest", side, f"{side}_mark")
    )
    positional_filter = (
        f"least(u_rest, v_rest) * {part + whole} >= (u_degree + v_degree) * {part}"
    )
    pairs = (
        self_join_pairs(low_degree_df, ["neighbor"], "vertex", None)
        .toDF("neighbor", *pair_columns)
        .where(positional_filter)
    )
    if prefixes.metrics["n_busy"]:
        pairs = pairs.unionByName(
            _pairs_by_kind(graph, high_degree_df, positional_filter)
        )
    hamming_distance = "bigint(bit_count(u_mark ^ v_mark))"
    candidates = pairs.where(
        f"{hamming_distance} * {part + whole} <= (u_degree + v_degree) * {whole - part}"
    )
    return candidates.select(*canonical_pair(*PAIR, PAIR)).distinct()


def _ordered_arcs(graph: Graph) -> DataFrame:
    """Return arcs with their vertex's ``degree``, Bloom filter (``mark``) and suffix length (``rest``).

    The suffix runs from the arc's neighbor to the end of the vertex's sorted adjacency list.
    """
    degrees_with_bloom = graph.marked_degrees
    sort_columns = ["neighbor_degree", "neighbor"]

    def enrich_arcs(
        arcs: DataFrame, vertices: SizedFrame, hot_keys: HotKeys | None
    ) -> DataFrame:
        vertices = vertices.select("vertex", "degree", mark=BLOOM_COLUMNS[0])
        return lookup_join(
            graph.with_degrees(arcs, "neighbor"), vertices, ["vertex"], hot=hot_keys
        )

    arcs = graph.arcs.select(*ARC_COLUMNS)
    hubs = graph.hubs
    enriched_arcs = enrich_arcs(
        hubs.join(arcs, ["vertex"], "left_anti") if hubs else arcs,
        degrees_with_bloom,
        None,
    )
    row_number = F.row_number().over(
        Window.partitionBy("vertex").orderBy(*sort_columns)
    )
    enriched_arcs = enriched_arcs.withColumn("position", row_number - 1)
    if hubs:
        hub_vertices = degrees_with_bloom.where(
            F.col("degree") > graph.hub_degree, degrees_with_bloom.metrics["n_hubs"]
        )
        hub_arcs = enrich_arcs(
            hubs.join(arcs, ["vertex"], "left_semi"), hub_vertices, hubs
        )
        enriched_arcs = enriched_arcs.unionByName(
            with_row_number(hub_arcs, ["vertex"], sort_columns)
        )
    return enriched_arcs.selectExpr("*", "degree - position AS rest")


def _pairs_by_kind(
    graph: Graph, prefixes: DataFrame, positional_filter: str
) -> DataFrame:
    """Return, for each shared neighbor, the vertex pairs that satisfy ``positional_filter``.

    The filter depends only on each side's ``degree`` and ``rest``. Groups with the same values are
    therefore matched first, so vertex pairs that fail the filter are never generated.
    """
    u_keys, v_keys = (["neighbor", f"{side}_degree", f"{side}_rest"] for side in PAIR)

    def skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        hot_keys = HotKeys.among(keys, left, right) if graph.hubs else None
        return grid_join(left, right, keys, hot_keys)

    groups = prefixes.drop("vertex", "mark").distinct()
    group_pairs = store(
        skew_join(groups.toDF(*u_keys), groups.toDF(*v_keys), ["neighbor"])
        .where("(u_degree, u_rest) <= (v_degree, v_rest)")
        .where(positional_filter)
    ).df
    u_matches = skew_join(prefixes.toDF(*u_keys, "u", "u_mark"), group_pairs, u_keys)
    pairs = skew_join(u_matches, prefixes.toDF(*v_keys, "v", "v_mark"), v_keys)
    return pairs.where("(u_degree, u_rest, u) < (v_degree, v_rest, v)")


def twin_vertices(graph: Graph) -> DataFrame:
    """Return rows (vertex, twin_class, class_size, degree) for vertices with identical neighbors.

    Vertices are grouped by a fingerprint aggregated edge by edge, so adjacency lists are never
    collected. The groups are then verified, and recomputed with a new seed on a hash collision.
    """
    for seed in count(step=2):
        twins = _group_by_fingerprint(graph, seed)
        arcs = graph.attach(
            graph.arcs, twins, "vertex", twin_class="twin_class", n="class_size"
        )
        if (
            arcs.groupBy("twin_class", "n", "neighbor")
            .count()
            .where("count != n")
            .isEmpty()
        ):
            return twins.df


def _group_by_fingerprint(graph: Graph, seed: int) -> MaterializedTable:
    fingerprint_columns = ["degree", "hash1", "hash2"]
    fingerprints = store(
        graph.arcs.groupBy("vertex").agg(
            F.count("*").alias("degree"),
            F.bit_xor(random_bits(seed, "neighbor")).alias("hash1"),
            F.bit_xor(random_bits(seed + 1, "neighbor")).alias("hash2"),
        )
    ).df
    twin_classes = store(
        fingerprints.groupBy(*fingerprint_columns)
        .agg(F.min("vertex").alias("twin_class"), F.count("*").alias("class_size"))
        .where("class_size > 1")
    )
    hot_keys = HotKeys.counted(twin_classes.df, fingerprint_columns, "class_size")
    twins = lookup_join(fingerprints, twin_classes, fingerprint_columns, hot=hot_keys)
    return store(twins.select("vertex", "twin_class", "class_size", "degree"))
