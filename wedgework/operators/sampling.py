"""Sampling-based estimates of motif counts, and random samples of motifs.

Sampling rates decrease as the graph grows. When a rate depends on an initial guess of the result,
the sample is validated against that guess and redrawn at a higher rate if it was too small. Random
values are hashes of the seed and the ids, so results are deterministic for a given input and seed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.counting import choose2, safe_divide
from wedgework.functions.randomness import random_below, random_bits, random_unit
from wedgework.functions.rows import canonical_pair
from wedgework.operators.cliques import clique_fans, clique_seeds
from wedgework.operators.cycles import (
    DIAGONAL_COLUMNS,
    WEDGE_COLUMNS,
    as_quadrilaterals,
    ranked_wedges,
)
from wedgework.operators.edges import EDGE_COLUMNS, select_valid_edges
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import SMALL_LIST_BYTES, HotKeys, lookup_join, self_join_pairs
from wedgework.plans.tally import sum_by_key, union_all

# An estimate is accepted once its tolerance spans this many standard deviations.
STANDARD_DEVIATIONS = 3.2
# Sampled degrees up to this value are too noisy to indicate a vertex's true degree.
_MIN_SAMPLED_DEGREE = 8


@dataclass(frozen=True)
class Tolerance:
    """An error tolerance of ``relative * n + noise * sqrt(n)`` for a count n."""

    relative: float
    noise: float

    def max_variance(self, n: float) -> float:
        """Return the maximum variance that keeps an estimate of ``n`` in tolerance with high probability."""
        return (
            (self.relative * n + self.noise * math.sqrt(n)) / STANDARD_DEVIATIONS
        ) ** 2


def estimate_triangles(
    edges: DataFrame, tolerance: Tolerance = Tolerance(0.03, 20), seed: int = 0
) -> DataFrame:
    """Return one row with an ``estimate`` of the triangle count of a raw edge table.

    Edges are sampled directly from the scan, before deduplication. Their wedges are then joined to
    the full table, so an edge between two hubs, which can close many triangles, is never missed.
    """
    valid_edges = (
        select_valid_edges(edges)
        .where("src != dst")
        .select(*canonical_pair(*EDGE_COLUMNS))
    )
    # At or above this rate, even a sample with no triangles is within the tolerance.
    safe_rate = min(1.0, 5 / tolerance.noise)
    target_hits = (STANDARD_DEVIATIONS / tolerance.relative) ** 2
    rate = min(safe_rate, math.sqrt(10 * target_hits / max(edges.count(), 1)))
    while True:
        with scratch_scope():
            trial = _triangle_trial(valid_edges, rate, seed)
        estimate = trial.metrics["estimate"]
        variance = trial.metrics["variance"]
        is_informative = rate >= safe_rate or estimate * rate**2 >= target_hits / 10
        if is_informative and variance <= tolerance.max_variance(estimate):
            return edges.sparkSession.range(1).select(
                F.rint(F.lit(estimate)).alias("estimate")
            )
        rate = min(1.0, 2 * rate)


def _triangle_trial(edges: DataFrame, rate: float, seed: int) -> MaterializedTable:
    """Compute one row (estimate, variance) from the closed wedges of an edge sample."""
    wedges = _sampled_wedges(edges, rate, seed)
    closing_edges = SizedFrame(edges.distinct())
    if wedges.is_small:
        closing_edges = SizedFrame(
            lookup_join(edges, wedges, EDGE_COLUMNS, "left_semi").distinct(),
            wedges.n_rows,
        )
    hits_per_edge = (
        lookup_join(
            wedges.df,
            closing_edges,
            EDGE_COLUMNS,
            "left_semi",
            HotKeys.among(EDGE_COLUMNS, wedges.df),
        )
        .selectExpr("center", "chance AS p", "explode(array(src, dst)) AS end")
        .groupBy("center", "end", "p")
        .agg(F.count("*").alias("n"))
    )
    # Each closed wedge appears twice, once per sampled edge. Wedges sharing an edge are correlated.
    terms = hits_per_edge.selectExpr(
        "n / 2 / pow(p, 2) AS estimate",
        "(n / 2 * (1 - p * p) + n * (n - 1) * (1 - p)) / pow(p, 4) AS variance",
    )
    return store(
        sum_by_key([], terms), estimate="max(estimate)", variance="max(variance)"
    )


def _sampled_wedges(edges: DataFrame, rate: float, seed: int) -> MaterializedTable:
    """Build wedges (center, src, dst) from edges sampled with probability ``chance``.

    The center is the lowest-ranked vertex of its wedge. Vertices are ranked by their degree in an
    independent sample; those with a low sampled degree are ranked by id.
    """
    high_degree_vertices = store(
        edges.where(random_unit(seed + 1, *EDGE_COLUMNS) < rate)
        .selectExpr("explode(array(src, dst)) AS vertex")
        .groupBy("vertex")
        .count()
        .where(F.col("count") > _MIN_SAMPLED_DEGREE)
    )
    if not high_degree_vertices.is_small:
        edges = edges.distinct()
    hubs = HotKeys.counted(
        high_degree_vertices.df, ["vertex"], f"ceil(count / {rate:e})"
    )
    for endpoint in EDGE_COLUMNS:
        sampled_degrees = high_degree_vertices.select(
            **{endpoint: "vertex", f"{endpoint}_n": "count"}
        )
        edges = lookup_join(edges, sampled_degrees, [endpoint], "left", hubs)
    # The degree of an edge's lower-ranked endpoint bounds its wedge count, so sample in proportion.
    sample = (
        edges.fillna(_MIN_SAMPLED_DEGREE, ["src_n", "dst_n"])
        .withColumn(
            "chance",
            F.least(F.lit(1.0), rate / _MIN_SAMPLED_DEGREE * F.least("src_n", "dst_n")),
        )
        .where(random_unit(seed, *EDGE_COLUMNS) < F.col("chance"))
        .groupBy(F.expr("if(src_n <= dst_n, src, dst) AS center"), "chance")
        .agg(F.expr("sort_array(collect_set(if(src_n <= dst_n, dst, src))) AS above"))
    )
    return store(
        sample.selectExpr("*", "posexplode(above) AS (i, src)").selectExpr(
            "center",
            "chance",
            "src",
            "explode(slice(above, i + 2, size(above))) AS dst",
        )
    )


def estimate_quadrilaterals(
    graph: Graph, tolerance: Tolerance = Tolerance(0.03, 40), seed: int = 0
) -> DataFrame:
    """Return one row with an ``estimate`` of the quadrilateral count.

    Whole diagonals are sampled before the shuffle, each with probability proportional to its
    maximum possible cycle count. No sampled diagonal is therefore scaled up to more than
    ``downsample_factor`` cycles, which bounds the variance on any graph. The cliques to subtract
    are sampled the same way.
    """
    # The first trial assumes one quadrilateral per vertex. The safe factor works for any count.
    initial_estimate = max(graph.degrees.n_rows, 1)
    safe_factor = tolerance.noise**2 / 100
    downsample_factor = max(
        safe_factor, tolerance.max_variance(initial_estimate) / initial_estimate / 1.5
    )
    while True:
        trial = _quadrilateral_trial(graph, downsample_factor, seed)
        variance = downsample_factor * (
            trial.metrics["n_cycles_and_cliques"] + downsample_factor
        )
        if downsample_factor <= safe_factor or variance <= tolerance.max_variance(
            trial.metrics["n"]
        ):
            return trial.df.select("estimate")
        downsample_factor = max(safe_factor, downsample_factor / 4)


def _quadrilateral_trial(
    graph: Graph, downsample_factor: float, seed: int
) -> MaterializedTable:
    cycles = (
        ranked_wedges(graph)
        .withColumn(
            "chance",
            F.least(F.lit(1.0), choose2("far_degree", "double") / downsample_factor),
        )
        .where(random_unit(seed, *DIAGONAL_COLUMNS) < F.col("chance"))
        .groupBy(*DIAGONAL_COLUMNS, "chance")
        .count()
        .select((choose2("count", "double") / F.col("chance")).alias("n_cycles"))
    )
    sampled_clique_seeds = (
        clique_seeds(graph)
        .withColumn(
            "chance", F.least(F.lit(1.0), 4 * F.size("rest") / downsample_factor)
        )
        .where(random_unit(seed, *"abc") < F.col("chance"))
    )
    cliques = clique_fans(graph, sampled_clique_seeds).selectExpr(
        "size(apexes) / chance AS n_cliques"
    )
    return store(
        sum_by_key([], cycles, cliques).selectExpr(
            "*", "greatest(rint(n_cycles - 2 * n_cliques), 0D) AS estimate"
        ),
        n="max(estimate)",
        n_cycles_and_cliques="max(n_cycles + n_cliques)",
    )


def sample_quadrilaterals(graph: Graph, size: int = 1000, seed: int = 0) -> DataFrame:
    """Return a uniform sample of ``size`` distinct quadrilaterals, or all if there are fewer.

    Each ranked wedge gets one of k random colors, and only wedges of the same color are joined.
    Each quadrilateral is found with probability 1/k, pairwise independently, and the unsampled
    ones are never generated.
    """
    pool_size = 8 * size
    n_colors = int(
        estimate_quadrilaterals(graph, seed=seed).first().estimate // pool_size
    )
    while True:
        color = random_below(max(n_colors, 1), seed + 1, *WEDGE_COLUMNS).alias("color")
        wedges = ranked_wedges(graph).select(*WEDGE_COLUMNS, "clique_mates", color)
        cycles = self_join_pairs(wedges, [*DIAGONAL_COLUMNS, "color"], "center", None)
        pool = store(as_quadrilaterals(graph, cycles))
        if pool.n_rows >= size or n_colors <= 1:
            id_columns = pool.df.columns
            return pool.df.orderBy(
                random_bits(seed + 2, *id_columns), *id_columns
            ).limit(size)
        n_colors //= 4


def estimate_vertex_triangles(
    graph: Graph,
    mean_error: float = 0.25,
    total_tolerance: Tolerance = Tolerance(0.05, 20),
    seed: int = 0,
) -> DataFrame:
    """Estimate the triangle count of each vertex, returning rows (vertex, degree, estimate).

    The expected absolute errors add up to at most ``mean_error`` times the true total, and the sum
    of the estimates stays within ``total_tolerance``. The sampling rate decreases as the number of
    triangles per vertex grows.
    """
    pilot_rate = 1 / 16
    pilot_total = (
        3 * _sampled_triangles(graph, pilot_rate, seed + 1).count() / pilot_rate
    )
    # With odds = (1 - rate) / rate, a count t has variance t * odds. Half of the relative
    # tolerance is reserved for clipping estimates to the maximum that a vertex's degree allows.
    sampling_tolerance = Tolerance(total_tolerance.relative / 2, total_tolerance.noise)
    odds = min(
        mean_error**2 * pilot_total / max(graph.degrees.n_rows, 1),
        sampling_tolerance.max_variance(pilot_total) / max(3 * pilot_total, 1),
    )
    while True:
        vertex_hits = _sampled_triangles(graph, 1 / (1 + odds), seed).selectExpr(
            "explode(array(a, b, c)) AS vertex", "1 AS hits"
        )
        estimates = store(
            sum_by_key(["vertex"], graph.degrees.df, vertex_hits)
            .withColumn("unbiased", F.col("hits") * (1.0 + odds))
            .withColumn("estimate", F.least("unbiased", choose2("degree", "double"))),
            share_cut=safe_divide("sum(unbiased - estimate)", "sum(unbiased)", 0.0),
        )
        if estimates.metrics["share_cut"] <= sampling_tolerance.relative:
            return estimates.df.select("vertex", "degree", "estimate")
        estimates.discard()
        odds /= 3


def _sampled_triangles(graph: Graph, rate: float, seed: int) -> DataFrame:
    """Sample triangles (a, b, c) with probability ``rate``, filtering adjacency lists before the join."""
    sampled_neighbors = F.filter(
        "a_above", lambda c: random_unit(seed, "a", "b", c) < rate
    )
    base_edges = graph.rising_edges.where("size(a_above) > 0")
    sampled_edges = base_edges.select(
        "a", "b", F.explode(F.array(sampled_neighbors)).alias("kept")
    ).where("size(kept) > 0")
    return graph.with_upper_list(sampled_edges, "b").selectExpr(
        "a", "b", "explode(array_intersect(kept, b_above)) AS c"
    )


def estimate_clustering_by_degree(
    graph: Graph, error: float = 0.02, seed: int = 0
) -> DataFrame:
    """Return vertex count, wedge count and estimated ``closed_share`` per power-of-two degree bucket.

    Each bucket samples a fixed number of wedges, enough by Hoeffding's inequality for all buckets
    to be within ``error`` with 99% probability (Seshadhri, Pinar and Kolda, "Triadic Measures
    on Graphs: The Power of Wedge Sampling", 2013).
    """
    # There is one bucket per bit of the degree, so the bucket table is always safe to broadcast.
    max_buckets = 63
    n_samples = 1.25 * math.log(2 * max_buckets / 0.01) / (2 * error**2)
    vertices = graph.degrees.df.where("degree > 1").select(
        "*",
        F.expr("shiftleft(1L, length(bin(degree)) - 1) AS degree_floor"),
        choose2("degree").alias("own_wedges"),
    )
    buckets = store(
        vertices.groupBy("degree_floor").agg(
            F.count("*").alias("n_vertices"), F.sum("own_wedges").alias("n_wedges")
        )
    )
    quota = F.floor(
        n_samples * safe_divide("own_wedges", "n_wedges") + random_unit(seed, "vertex")
    )
    centers = store(
        vertices.join(F.broadcast(buckets.df), "degree_floor")
        .select("vertex", "degree", "degree_floor", quota.alias("quota"))
        .where("quota > 0")
    )
    # Sample wedges from a random subset of neighbors whose expected size is bounded by the quota.
    neighbor_pools = (
        lookup_join(graph.arcs, centers, ["vertex"], hot=graph.hubs)
        .where(
            random_unit(seed, "vertex", "neighbor")
            < F.expr("(16 * quota + 32) / degree")
        )
        .groupBy("vertex", "degree_floor", "quota")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("pool"))
    )
    sampled_wedges = store(
        neighbor_pools.selectExpr("*", "explode(sequence(1, quota)) AS draw")
        .withColumn("i", random_below(F.size("pool"), seed + 1, "vertex", "draw"))
        .withColumn(
            "gap", 1 + random_below(F.size("pool") - 1, seed + 2, "vertex", "draw")
        )
        .groupBy(
            "degree_floor", *canonical_pair("pool[i]", "pool[(i + gap) % size(pool)]")
        )
        .count()
    )
    return sum_by_key(
        ["degree_floor"],
        buckets.df,
        sampled_wedges.df.selectExpr("degree_floor", "count AS n_drawn"),
        lookup_join(graph.edges.df, sampled_wedges, EDGE_COLUMNS).selectExpr(
            "degree_floor", "count AS n_closed"
        ),
    ).select(
        *buckets.df.columns,
        safe_divide("n_closed", "n_drawn", 0.0).alias("closed_share"),
    )


def estimate_two_hop_reach(graph: Graph, precision: int = 11) -> DataFrame:
    """Estimate the number of other vertices within two hops, returning rows (vertex, degree, reach).

    Each neighborhood becomes a HyperLogLog sketch of 2^precision registers, and each vertex merges
    the sketches of its neighbors. The relative error is about 1.04 / sqrt(2^precision).
    """
    closed_neighborhoods = union_all(
        graph.arcs, graph.degrees.df.selectExpr("vertex", "vertex AS neighbor")
    )
    sketches = store(
        closed_neighborhoods.groupBy("vertex").agg(
            F.hll_sketch_agg("neighbor", precision).alias("sketch")
        )
    )
    # A sketch's estimate can depend on update order. A union with itself removes that dependence.
    merged_sketch = F.hll_union_agg("sketch")
    reach = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)) - 1
    agg_exprs = F.count("*").alias("degree"), F.greatest(reach, F.count("*")).alias(
        "reach"
    )
    # A partially merged sketch is larger than its few inputs, so partial aggregation only helps hubs.
    if not (hubs := graph.hubs):
        neighbor_sketches = graph.attach(
            graph.arcs, sketches, "neighbor", sketch="sketch"
        )
        return neighbor_sketches.repartition("vertex").groupBy("vertex").agg(*agg_exprs)

    # Hub sketches are dense and fan out to many rows, so join them only after the shuffle.
    hub_sketches = store(hubs.join(sketches.df, ["vertex"], "left_semi"))
    non_hub_sketches = replace(
        sketches, df=hubs.join(sketches.df, ["vertex"], "left_anti")
    )
    neighbor_sketches = graph.attach(
        graph.arcs, non_hub_sketches, "neighbor", "left", light="sketch"
    )
    non_hub_arcs, hub_arcs = (
        hubs.join(neighbor_sketches, ["vertex"], how)
        for how in ("left_anti", "left_semi")
    )

    def aggregate_reach(arcs: DataFrame) -> DataFrame:
        if hub_sketches.n_bytes <= SMALL_LIST_BYTES:
            arcs = arcs.join(
                F.broadcast(hub_sketches.df.toDF("neighbor", "heavy")),
                "neighbor",
                "left",
            )
        else:
            arcs = graph.attach(arcs, hub_sketches, "neighbor", "left", heavy="sketch")
        arcs = arcs.selectExpr("vertex", "coalesce(light, heavy) AS sketch")
        return arcs.groupBy("vertex").agg(*agg_exprs)

    return aggregate_reach(non_hub_arcs.repartition("vertex")).union(
        aggregate_reach(hub_arcs)
    )
