"""Test components, cores, trusses, communities and ranking against reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from tests.brute_force import ReferenceGraph
from tests.helpers import assert_rows_equal, create_edges_df, collect_rows
from wedgework import Graph
from wedgework.operators import (
    communities,
    components,
    dense_subgraph,
    partition,
    peeling,
    ranking,
)


def test_component_motifs(zoo, plain_zoo):
    motif_sets = plain_zoo.edges, plain_zoo.triangles, plain_zoo.quadrilaterals
    expected = [
        (
            min(members),
            len(members),
            *(sum(ids[0] in members for ids in motifs) for motifs in motif_sets),
        )
        for members in plain_zoo.components
    ]
    assert_rows_equal(components.component_motifs(zoo), expected)


def test_core_numbers(zoo, plain_zoo):
    cores = {v: k for k in range(1, 15) for v in plain_zoo.k_core(k).neighbors}
    assert_rows_equal(
        peeling.core_numbers(zoo),
        [(v, plain_zoo.degree(v), k) for v, k in cores.items()],
    )


def test_core_numbers_when_higher_cores_converge_slowly(spark):
    rng = Random(4)
    edges = [
        (rng.randrange(n), rng.randrange(n)) for n in (900, 300) for _ in range(1200)
    ]
    reference = ReferenceGraph(edges)
    cores = {v: k for k in range(1, 12) for v in reference.k_core(k).neighbors}
    result_df = peeling.core_numbers(Graph.from_edges(create_edges_df(spark, edges)))
    assert_rows_equal(
        result_df, [(v, reference.degree(v), k) for v, k in cores.items()]
    )


def test_truss_numbers(zoo, plain_zoo):
    trusses = {edge: k for k in range(2, 15) for edge in plain_zoo.k_truss(k).edges}
    assert_rows_equal(
        peeling.truss_numbers(zoo), [(*edge, k) for edge, k in trusses.items()]
    )


def test_cascading_removal_preserves_truss_numbers(zoo, plain_zoo, monkeypatch):
    monkeypatch.setattr(peeling, "STALLED_PASSES", 1)
    test_truss_numbers(zoo, plain_zoo)


def test_k_truss(zoo, plain_zoo):
    truss = plain_zoo.k_truss(4)
    expected = [(*edge, len(truss.common(*edge))) for edge in truss.edges]
    assert_rows_equal(peeling.k_truss(zoo, k=4), expected)


def test_triangle_dense_subgraph(zoo, plain_zoo):
    triangle_counts = dict(collect_rows(dense_subgraph.triangle_dense_subgraph(zoo)))
    subgraph = ReferenceGraph(
        edge for edge in plain_zoo.edges if triangle_counts.keys() >= set(edge)
    )
    assert triangle_counts == subgraph.triangles_at
    # In a densest subgraph, each vertex's triangle count is at least the subgraph's density
    # (triangles / vertices).
    threshold = len(subgraph.triangles) / len(triangle_counts) / 0.3
    denser_subgraph = plain_zoo.peeled(
        lambda g, a, b: min(g.triangles_at[a], g.triangles_at[b]) > threshold
    )
    assert not denser_subgraph.edges


def test_triangle_communities(zoo, plain_zoo):
    triangle_edges = (combinations(triangle, 2) for triangle in plain_zoo.triangles)
    edge_graph = ReferenceGraph(
        pair for triple in triangle_edges for pair in combinations(triple, 2)
    )
    community_ids = {}
    for edges in edge_graph.components:
        community_ids.update(dict.fromkeys(edges, min(edges)))
    counts = Counter(
        (*community_ids[ids[:2]], v) for ids in plain_zoo.triangles for v in ids
    )
    assert_rows_equal(
        communities.triangle_communities(zoo), [(*key, n) for key, n in counts.items()]
    )


def test_structural_clusters(zoo, plain_zoo):
    def is_similar(a, b):
        size_product = (plain_zoo.degree(a) + 1) * (plain_zoo.degree(b) + 1)
        return 4 * (len(plain_zoo.common(a, b)) + 2) ** 2 >= size_product

    similarity_graph = ReferenceGraph(
        edge for edge in plain_zoo.edges if is_similar(*edge)
    )
    cores = {
        v: v for v in similarity_graph.neighbors if similarity_graph.degree(v) >= 3
    }
    for members in ReferenceGraph(
        e for e in similarity_graph.edges if cores.keys() >= set(e)
    ).components:
        cores.update(dict.fromkeys(members, min(members)))
    candidates = {
        v: [cores[x] for x in similarity_graph.around(v) if x in cores]
        for v in plain_zoo.neighbors
    }
    cluster_ids = {
        v: min(clusters) for v, clusters in candidates.items() if clusters
    } | cores

    def get_role(v):
        if v in cluster_ids:
            return "core" if v in cores else "border"
        adjacent_clusters = {
            cluster_ids[x] for x in plain_zoo.around(v) if x in cluster_ids
        }
        return "bridge" if len(adjacent_clusters) > 1 else "outlier"

    assert set(map(get_role, plain_zoo.neighbors)) == {
        "core",
        "border",
        "bridge",
        "outlier",
    }
    expected = [(v, get_role(v), cluster_ids.get(v)) for v in plain_zoo.neighbors]
    assert_rows_equal(communities.structural_clusters(zoo), expected)


def test_triangle_weighted_rank(zoo, plain_zoo):
    weights = {
        v: {x: 1 + len(plain_zoo.common(v, x)) for x in neighbors}
        for v, neighbors in plain_zoo.neighbors.items()
    }
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contribs = {v: scores[v] / sum(weights[v].values()) for v in weights}
        scores = {
            v: 0.15 / len(weights)
            + 0.85 * sum(contribs[x] * w for x, w in weights[v].items())
            for v in weights
        }
    assert_rows_equal(ranking.triangle_weighted_rank(zoo, steps=7), scores.items())


def test_partition_is_balanced_and_preserves_most_triangles(zoo, plain_zoo):
    rows = collect_rows(partition.triangle_preserving_partition(zoo, n_shards=3))
    shard_ids = {vertex: shard_id for vertex, shard_id, _, _ in rows}
    cut_triangles = [
        ids for ids in plain_zoo.triangles if len({shard_ids[v] for v in ids}) > 1
    ]
    cut_counts = Counter(v for ids in cut_triangles for v in ids)
    expected = [
        (v, shard_ids[v], plain_zoo.triangles_at[v], cut_counts[v])
        for v in plain_zoo.neighbors
    ]
    assert sorted(rows) == sorted(expected)
    sizes = Counter(shard_ids.values())
    assert sizes.keys() == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    # Random shard assignment would cut 8 out of 9 triangles on average.
    assert len(cut_triangles) < len(plain_zoo.triangles) / 3
