"""Test clustering, graphlets and attribute counts against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from math import exp, log
from random import Random

from tests.brute_force import sorted_tuple
from tests.helpers import assert_rows_equal, create_edges_df, create_df
from tests.samples import SAMPLE_EDGES
from wedgework import Graph, Multigraph
from wedgework.operators import attributes


def test_top_weighted_triangles(any_plan, plain_zoo):
    counts = plain_zoo.copies
    ranked = sorted(
        (-counts[a, b] * counts[a, c] * counts[b, c], a, b, c)
        for a, b, c in plain_zoo.triangles
    )
    expected = [
        (rank, *ids, -neg_weight)
        for rank, (neg_weight, *ids) in enumerate(ranked[:60], 1)
    ]
    weighted_graph = Multigraph(create_edges_df(any_plan, SAMPLE_EDGES)).simple
    assert_rows_equal(attributes.top_weighted_triangles(weighted_graph, n=60), expected)


def test_directed_triangle_types(any_plan, plain_zoo):
    arcs = set(SAMPLE_EDGES)

    def classify(triangle):
        one_way_arcs = [
            (a, b) for a, b in permutations(triangle, 2) if (b, a) not in arcs
        ]
        sources = {a for a, _ in one_way_arcs}
        targets = {b for _, b in one_way_arcs}
        return {
            (0, 0, 0): "all_mutual",
            (1, 1, 1): "two_mutual",
            (2, 1, 2): "third_sends",
            (2, 2, 1): "third_receives",
            (2, 2, 2): "third_relays",
            (3, 2, 2): "transitive",
            (3, 3, 3): "cycle",
        }[len(one_way_arcs), len(sources), len(targets)]

    expected = Counter(map(classify, plain_zoo.triangles))
    assert len(expected) == len(attributes.TRIANGLE_TYPES)
    assert_rows_equal(
        attributes.directed_triangle_types(create_edges_df(any_plan, SAMPLE_EDGES)),
        expected.items(),
    )


def test_segment_triangle_counts_and_conductance(zoo, plain_zoo):
    normalized_labels = {"Öl": "öl", " öl ": "öl", "ol": "ol", "Z\t": "z\t"}
    rng = Random(3)
    profiled_vertices = rng.sample(sorted(plain_zoo.neighbors), 200)
    raw_labels = {
        v: rng.choice([*normalized_labels, " ", "", None])
        for v in [*profiled_vertices, 10**9]
    }
    segments = {
        v: normalized_labels.get(raw_labels.get(v), "unknown")
        for v in plain_zoo.neighbors
    }
    profiles_df = create_df(
        zoo.spark, raw_labels.items(), "vertex bigint, segment string"
    )

    segment_triples = [
        sorted_tuple(*(segments[v] for v in triangle))
        for triangle in plain_zoo.triangles
    ]
    assert_rows_equal(
        attributes.count_triangles_by_segment(zoo, profiles_df),
        [(*t, n) for t, n in Counter(segment_triples).items()],
    )

    def build_expected_row(segment, n_vertices):
        triangle_counts = Counter(triple.count(segment) for triple in segment_triples)
        cut = triangle_counts[1] + triangle_counts[2]
        volume = sum(triangle_counts.elements())
        return (
            segment,
            n_vertices,
            triangle_counts[3],
            cut,
            volume,
            cut / min(volume, 3 * len(segment_triples) - volume),
        )

    expected = [
        build_expected_row(*entry) for entry in Counter(segments.values()).items()
    ]
    assert_rows_equal(attributes.segment_conductance(zoo, profiles_df), expected)
