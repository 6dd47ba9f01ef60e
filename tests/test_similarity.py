"""Test neighborhood similarity operators against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import sorted_tuple, drop_null_rows
from tests.helpers import assert_rows_equal, create_df
from tests.samples import FEED_START
from wedgework.functions.randomness import random_bits
from wedgework.operators import overlap, similarity, temporal


def test_shared_pairs(zoo, plain_zoo):
    common_neighbors = {
        pair: sorted_tuple(*plain_zoo.common(*pair)) for pair in plain_zoo.pairs
    }
    expected = [
        (*pair, ids, len(ids)) for pair, ids in common_neighbors.items() if len(ids) > 1
    ]
    assert_rows_equal(overlap.shared_pairs(zoo), expected)


def test_suggest_links(zoo, plain_zoo):
    candidates_by_vertex = defaultdict(list)
    for u, v in set(plain_zoo.pairs) - plain_zoo.edges:
        if (n := len(plain_zoo.common(u, v))) > 1:
            candidates_by_vertex[u].append((-n, v))
            candidates_by_vertex[v].append((-n, u))
    expected = [
        (vertex, rank, candidate, -n)
        for vertex, candidates in candidates_by_vertex.items()
        for rank, (n, candidate) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert_rows_equal(similarity.suggest_links(zoo, per_vertex=3), expected)


def test_similar_neighborhoods(zoo, plain_zoo):
    threshold = Fraction(2, 5)
    sizes = [
        (
            u,
            v,
            len(plain_zoo.common(u, v)),
            len(plain_zoo.around(u) | plain_zoo.around(v)),
        )
        for u, v in plain_zoo.pairs
    ]
    expected = [
        (u, v, n, m, n / m) for u, v, n, m in sizes if n > 1 and n >= threshold * m
    ]
    assert_rows_equal(similarity.similar_neighborhoods(zoo, threshold), expected)


def test_triadic_closure_rate(zoo, plain_zoo):
    added_edges = Random(4).sample(plain_zoo.pairs, 300) + [(0, 10**9)]
    feed = [
        (i, v, u, "add", FEED_START)
        for i, (u, v) in enumerate(added_edges + added_edges[:50])
    ]
    schema = "change_id bigint, src bigint, dst bigint, op string, changed_at timestamp"
    pair_counts, closed_counts = (
        Counter(len(plain_zoo.common(*pair)) for pair in set(pairs) - plain_zoo.edges)
        for pairs in (plain_zoo.pairs, added_edges)
    )
    expected = [
        (k, n, closed_counts[k], closed_counts[k] / n)
        for k, n in pair_counts.items()
        if k
    ]
    assert_rows_equal(
        temporal.triadic_closure_rate(zoo, create_df(zoo.spark, feed, schema)), expected
    )


def test_score_pairs(zoo, plain_zoo):
    pairs = Random(5).sample(plain_zoo.pairs, 500)
    pairs += [(v, u) for u, v in pairs[:20]] + [pairs[0]] * 9
    pairs += [(0, 10**9), (10**9, 10**9 + 1), (0, 0), (None, 0), (None, None)]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]

    def compute_scores(u, v):
        common = plain_zoo.common(u, v)
        union = plain_zoo.around(u) | plain_zoo.around(v)
        adamic_adar = sum(1 / log(plain_zoo.degree(x)) for x in common)
        return (
            len(common),
            len(common) / max(len(union), 1),
            adamic_adar,
            plain_zoo.n_paths3(u, v),
        )

    result_df = similarity.score_pairs(
        zoo, create_df(zoo.spark, rows, "id bigint, u bigint, v bigint")
    )
    assert_rows_equal(
        result_df.select("id", "n_common", "jaccard", "adamic_adar", "n_paths3"),
        [(i, *compute_scores(u, v)) for i, u, v in drop_null_rows(rows) if u != v],
    )


@pytest.mark.parametrize("first_fingerprints_collide", [False, True])
def test_twin_vertices(zoo, plain_zoo, monkeypatch, first_fingerprints_collide):
    def colliding_random_bits(seed, column):
        return random_bits(seed, column) if seed > 1 else F.lit(0)

    if first_fingerprints_collide:
        monkeypatch.setattr(similarity, "random_bits", colliding_random_bits)
    vertices_by_neighborhood = defaultdict(list)
    for vertex, neighbors in plain_zoo.neighbors.items():
        vertices_by_neighborhood[frozenset(neighbors)].append(vertex)
    expected = [
        (vertex, min(twins), len(twins), len(neighbors))
        for neighbors, twins in vertices_by_neighborhood.items()
        for vertex in twins
        if len(twins) > 1
    ]
    assert_rows_equal(similarity.twin_vertices(zoo), expected)
