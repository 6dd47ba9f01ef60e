"""Test distances, shortest cycles and segment inference against a breadth-first search reference."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, chain, islice, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import ReferenceGraph
from tests.helpers import assert_rows_equal, create_edges_df, create_df
from tests.samples import MAX_ID, MIN_ID, SAMPLE_EDGES, clique, random_graph
from wedgework import Graph
from wedgework.operators import detours
from wedgework.operators.detours import shortest_cycles
from wedgework.operators.inference import infer_segments

PROFILES_SCHEMA = "vertex bigint, segment string"
# Cycles of length 3-9 that share edges or a vertex, plus a bridge, leaves and an isolated edge.
CYCLE_EDGES = [
    *pairwise([*range(9), 0]),
    *pairwise([0, 20, 21, 3]),
    *pairwise([5, 22, 23, 24, 6]),
    *pairwise([7, 25, 26, 27, 7, MIN_ID]),
    *clique([MIN_ID, -1, MAX_ID]),
    *((0, leaf) for leaf in range(30, 35)),
    (40, 41),
]
SPARSE_EDGES = random_graph(Random(4), range(100, 190), 0.03)


def distances(graph: ReferenceGraph, sources) -> dict[int, int]:
    hops = dict.fromkeys(sources, 0)
    queue = list(sources)
    for vertex in queue:
        for neighbor in graph.around(vertex):
            if neighbor not in hops:
                hops[neighbor] = hops[vertex] + 1
                queue.append(neighbor)
    return hops


def expected_distance_profile(graph: ReferenceGraph) -> list[tuple]:
    counts = Counter(
        d for v in graph.neighbors for d in distances(graph, [v]).values() if d
    )
    cumulative_counts = accumulate(counts[hops] for hops in sorted(counts))
    return [
        (hops, counts.total() // 2, n / counts.total())
        for hops, n in enumerate(cumulative_counts, 1)
    ]


def subdivide_edges(edges, rng: Random) -> list[tuple[int, int]]:
    """Replace each edge or self-loop with a path through a random number of new vertices."""
    unused_ids = iter(rng.sample(range(1000, 9000), 8000))
    paths = (
        [a, *islice(unused_ids, rng.choice([0, 1, 8, 9, 14, 31])), b] for a, b in edges
    )
    return [edge for vertices in paths for edge in pairwise(vertices)]


def expected_cycle_lengths(edges: set) -> list[tuple]:
    def get_shortest_cycle_length(src: int, dst: int) -> int | None:
        path_length = distances(ReferenceGraph(edges - {(src, dst)}), [src]).get(dst)
        return path_length and path_length + 1

    return [(*edge, get_shortest_cycle_length(*edge)) for edge in edges]


def test_shortest_cycles(spark):
    edges = ReferenceGraph(CYCLE_EDGES + SPARSE_EDGES).edges
    expected = expected_cycle_lengths(edges)
    assert {row[2] for row in expected} >= {None, *range(3, 10)}
    assert_rows_equal(
        shortest_cycles(Graph.from_edges(create_edges_df(spark, edges))), expected
    )


def test_deferred_hub_expansion_preserves_cycle_lengths(spark, monkeypatch):
    monkeypatch.setattr(detours, "FEW_STEPS", 3)
    rng = Random(5)
    skewed_edges = [
        (rng.randrange(n), rng.randrange(120)) for n in (4, 30, 120) for _ in range(60)
    ]
    parallel_edges = [
        (200 + rng.randrange(3), 200 + rng.randrange(14)) for _ in range(45)
    ]
    edges = ReferenceGraph(skewed_edges + subdivide_edges(parallel_edges, rng)).edges
    assert_rows_equal(
        shortest_cycles(Graph.from_edges(create_edges_df(spark, edges))),
        expected_cycle_lengths(edges),
    )


def expected_segments(reference: ReferenceGraph, profiles) -> list[tuple]:
    segments = {v: name for v, s in profiles if (name := (s or "").strip(" ").lower())}
    hops = distances(reference, segments)
    for vertex in (v for v in hops if hops[v]):
        votes = Counter()
        for neighbor in reference.around(vertex):
            if hops[neighbor] < hops[vertex]:
                votes[segments[neighbor]] += 1 + len(reference.common(vertex, neighbor))
        segments[vertex] = max(sorted(votes), key=votes.get)
    assert max(hops.values()) > 3
    return [(v, segments.get(v), hops.get(v)) for v in reference.neighbors]


def test_infer_segments(any_plan):
    reference = ReferenceGraph(SAMPLE_EDGES + [(-a, -b) for a, b in SPARSE_EDGES])
    rng = Random(2)
    raw_labels = ["b", " B ", "É", "é ", "e", "\tb", "", " ", None]
    profiles = [(v, rng.choice(raw_labels)) for v in sorted(reference.neighbors)[::7]]
    graph = Graph.from_edges(create_edges_df(any_plan, reference.edges))
    assert_rows_equal(
        infer_segments(
            graph, create_df(any_plan, [*profiles, (10**9, "far")], PROFILES_SCHEMA)
        ),
        expected_segments(reference, profiles),
    )


def test_junctions_at_many_distances_converge_in_few_iterations(spark, stored):
    rng = Random(6)
    reference = ReferenceGraph(
        subdivide_edges(random_graph(rng, range(200), 0.02), rng)
    )
    profiles = list(zip(range(4), "abcb"))
    expected = expected_segments(reference, profiles)
    graph = Graph.from_edges(create_edges_df(spark, reference.edges))
    assert_rows_equal(
        infer_segments(graph, create_df(spark, profiles, PROFILES_SCHEMA)), expected
    )
    n_distances = len({hops for v, _, hops in expected if reference.degree(v) > 2})
    assert sum("nearest" in table.metrics for table in stored) < n_distances / 2


def test_long_chains_converge_in_few_iterations(spark, stored):
    main_cycle = [*range(3000), 0]
    chord_path = [0, *range(3000, 3499), 1000]
    isolated_cycle = [*range(-700, 0), -700]
    graph = Graph.from_edges(
        create_edges_df(
            spark, chain(*map(pairwise, (main_cycle, chord_path, isolated_cycle)))
        )
    )
    length_counts_df = shortest_cycles(graph).groupBy("cycle_length").count()
    assert_rows_equal(length_counts_df, [(700, 700), (1500, 1500), (2500, 2000)])
    inferred_df = infer_segments(
        graph, create_df(spark, [(400, "b"), (2000, "a")], PROFILES_SCHEMA)
    )
    expected = [("a", 1501, 800), ("b", 1998, 799), (None, 700, None)]
    assert_rows_equal(
        inferred_df.groupBy("segment").agg(F.count("*"), F.max("hops")), expected
    )
    assert len(stored) < 250
