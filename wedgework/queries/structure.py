"""Queries on the components, cores and communities of the account graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.functions.rows import comma_separated
from wedgework.operators import (
    blocks,
    communities,
    components,
    dense_subgraph,
    detours,
    distances,
    inference,
    partition,
    peeling,
    ranking,
)
from wedgework.operators.graph import Graph
from wedgework.operators.patterns import Pattern, find_patterns
from wedgework.queries.common import ACCOUNT_GRAPH_CTES, account_graph
from wedgework.sources.tables import read_table

_SPOKES = [(1, 5), (2, 5), (3, 5), (4, 5)]
_RUNGS = [(1, 4), (2, 5), (3, 6)]
PATTERNS = {
    "wheel": Pattern([(1, 2), (2, 3), (3, 4), (4, 1), *_SPOKES]),
    "fan": Pattern([(1, 2), (2, 3), (3, 4), *_SPOKES], induced=True),
    "prism": Pattern(
        [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), *_RUNGS], induced=True
    ),
}


def component_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges, triangles and quadrilaterals in each connected component."""
    return components.component_motifs(account_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's k-core number, which limits where cycles and cliques can occur."""
    return peeling.core_numbers(account_graph(spark, data_dir))


def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4-truss, where every edge is in at least two triangles within the subgraph."""
    return peeling.k_truss(account_graph(spark, data_dir), k=4)


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's truss number, the largest k for which it is in the k-truss."""
    return peeling.truss_numbers(account_graph(spark, data_dir))


def triangle_dense_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a subgraph that approximately maximizes the number of triangles per account."""
    return dense_subgraph.triangle_dense_subgraph(account_graph(spark, data_dir))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping communities of triangles connected by shared edges (clique percolation)."""
    return communities.triangle_communities(account_graph(spark, data_dir))


def neighborhood_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's neighbors into circles, the connected components of its neighborhood."""
    return communities.neighborhood_circles(account_graph(spark, data_dir))


def cycle_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the biconnected components, bridges and articulation points of the mesh."""
    return blocks.cycle_blocks(
        Graph.from_edges(read_table(spark, data_dir, "mesh_edges"))
    )


def pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all wheel, fan and prism subgraphs in the account graph."""
    matches = find_patterns(account_graph(spark, data_dir), PATTERNS)
    return matches.withColumn("members", comma_separated("members"))


def edge_shortest_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest cycle through each mesh link, which gives the backup path if it fails."""
    return detours.shortest_cycles(
        Graph.from_edges(read_table(spark, data_dir, "mesh_edges"))
    )


def path_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of hop distances between accounts, up to the exact diameter."""
    return distances.path_length_profile(account_graph(spark, data_dir))


def segment_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's declared segment, or infer it from its strongest ties if missing."""
    profiles = read_table(spark, data_dir, "vertex_profiles")
    return inference.infer_segments(account_graph(spark, data_dir), profiles)


def structural_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared neighbors, and identify bridge vertices and outliers."""
    return communities.structural_clusters(account_graph(spark, data_dir))


def triangle_preserving_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the accounts into eight balanced shards while cutting few triangles."""
    return partition.triangle_preserving_partition(
        account_graph(spark, data_dir), n_shards=8
    )


def triangle_weighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts with 20 iterations of PageRank, weighted to favor edges in triangles."""
    return ranking.triangle_weighted_rank(
        account_graph(spark, data_dir), steps=20, damping=0.85
    )


TRIANGLE_WEIGHTED_RANK_SQL = f"""
WITH RECURSIVE {ACCOUNT_GRAPH_CTES},
shares AS MATERIALIZED (
    SELECT giver, taker, weight / sum(weight) OVER (PARTITION BY giver) AS part
    FROM (SELECT unnest([src, dst]) AS giver, unnest([dst, src]) AS taker, 1 + support AS weight
          FROM supports)),
walk(step, n, vertex, score) AS (
    SELECT 0, count(*) OVER (), vertex, 1 / count(*) OVER () FROM degrees
    UNION ALL
    SELECT step + 1, n, taker, 0.15 / n + 0.85 * sum(score * part)
    FROM walk JOIN shares ON giver = vertex WHERE step < 20 GROUP BY step, n, taker)
SELECT vertex, score FROM walk WHERE step = 20"""
