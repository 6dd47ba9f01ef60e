"""Scalability tests on dense graphs: intermediate work must stay proportional to output size."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from math import comb
from random import Random

from pyspark.sql import functions as F

from tests.brute_force import ReferenceGraph, line
from tests.helpers import (
    assert_rows_equal,
    create_edges_df,
    create_df,
    measure_peak_rows,
    collect_operator_row_counts,
)
from tests.samples import clique, random_graph
from wedgework import Graph, TwoSidedGraph, settings
from wedgework.operators import cliques, cohorts, overlap, peeling, similarity, temporal
from wedgework.operators.lockstep import lockstep_blocks
from wedgework.plans import scratch
from wedgework.session import overridden
from wedgework.sources.tables import CHANGE_SCHEMA


def test_shared_pairs_cost_scales_with_common_neighbor_count(spark):
    biclique = Graph.from_edges(
        create_edges_df(spark, product(range(100), range(100, 200)))
    )
    n_common = 2 * comb(100, 2) * 100
    assert_rows_equal(
        overlap.shared_pairs(biclique).agg(F.sum("n_common")), [(n_common,)]
    )
    assert overlap.common_neighbor_witnesses(biclique).count() <= 2 * n_common

    star = Graph.from_edges(create_edges_df(spark, product([0], range(1, 5000))))
    assert overlap.common_neighbor_witnesses(star).count() == 0


def test_overlapping_hubs_do_not_materialize_all_cohort_pairs(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(cohorts, "_USUAL_DEPTH", 6)
    rng = Random(0)
    rows = [edge for edge in product(range(-12, 0), range(400)) if rng.random() < 0.5]
    rows += random_graph(rng, range(400), 0.002)
    reference = ReferenceGraph(rows)
    candidates_by_vertex = defaultdict(list)
    n_common = {
        pair: len(reference.common(*pair))
        for pair in set(reference.pairs) - reference.edges
    }
    for (u, v), n in n_common.items():
        candidates_by_vertex[u].append((-n, v))
        candidates_by_vertex[v].append((-n, u))
    with overridden(spark, {settings.HOT_KEY_ROWS: "50"}):
        graph = Graph.from_edges(create_edges_df(spark, rows))
        assert_rows_equal(
            similarity.suggest_links(graph),
            (
                (vertex, rank, candidate, -n)
                for vertex, candidates in candidates_by_vertex.items()
                for rank, (n, candidate) in enumerate(sorted(candidates)[:5], 1)
                if n < -1
            ),
        )
        rates_df = temporal.triadic_closure_rate(
            graph, create_df(spark, [], CHANGE_SCHEMA)
        )
        n_pairs = Counter(filter(None, n_common.values()))
        assert_rows_equal(rates_df.select("n_common", "n_pairs"), n_pairs.items())
        assert max(table.n_rows for table in stored) < len(n_common) / 5
        assert_rows_equal(
            similarity.similar_neighborhoods(graph).select("u", "v"),
            (
                (u, v)
                for u, v in reference.pairs
                if 2 * len(reference.common(u, v))
                >= max(len(reference.around(u) | reference.around(v)), 4)
            ),
        )


def test_overlapping_hubs_keep_peak_rows_well_below_cohort_pair_count(spark):
    vertices = range(4096)
    rows = [
        (~hub, vertex) for vertex in vertices for hub in range(12) if vertex >> hub & 1
    ]
    n_pairs = Counter({k: comb(12, k) * (3 ** (12 - k) - 1) // 2 for k in range(1, 12)})
    n_pairs[1024] = comb(12, 2)
    sample, expected_links = vertices[3::97], []
    for v in sample:
        candidates = sorted(
            (-(v & other).bit_count(), other) for other in vertices if other != v
        )
        expected_links += [
            (v, rank, x, -n) for rank, (n, x) in enumerate(candidates[:5], 1) if n < -1
        ]
    graph = Graph.from_edges(create_edges_df(spark, rows))
    changes_df = create_df(spark, [], CHANGE_SCHEMA)
    rates_df, rates_peak_rows = measure_peak_rows(
        spark, lambda: temporal.triadic_closure_rate(graph, changes_df)
    )
    links_df, links_peak_rows = measure_peak_rows(
        spark, lambda: similarity.suggest_links(graph)
    )
    assert_rows_equal(rates_df.select("n_common", "n_pairs"), n_pairs.items())
    assert_rows_equal(links_df.where(F.col("vertex").isin(*sample)), expected_links)
    assert max(rates_peak_rows, links_peak_rows) < comb(len(vertices), 2) / 10


def test_maximal_cliques_of_a_vertex_are_not_collected_into_one_row(spark, stored):
    multipartite_edges = [
        (a, b) for a, b in combinations(range(24), 2) if a // 3 != b // 3
    ]
    graph = Graph.from_edges(
        create_edges_df(spark, multipartite_edges + clique(range(100, 160)))
    )
    assert_rows_equal(
        cliques.maximal_cliques(graph).groupBy("n_members").count(),
        [(8, 3**8), (60, 1)],
    )
    assert len(stored) < 15 and all(
        table.n_bytes < 2000 * table.n_rows for table in stored
    )


def test_lockstep_intermediates_stay_within_input_size_with_many_shared_groups(
    spark, stored
):
    rows = [*product(range(5), range(5000)), *product([9], range(6))]
    bipartite_graph = TwoSidedGraph(
        create_df(spark, rows, "member_id bigint, group_id bigint")
    )
    expected = [(line(range(5000)), 5000, 5, 0), (line(range(6)), 6, 6, 0)]
    assert_rows_equal(lockstep_blocks(bipartite_graph), expected)
    assert max(table.n_rows for table in stored) <= len(rows)


def test_later_peeling_iterations_write_only_decreased_values(spark, stored):
    path_edges = [(i, i + 1) for i in range(-6, 0)]
    graph = Graph.from_edges(create_edges_df(spark, clique(range(60)) + path_edges))
    stored.clear()
    assert_rows_equal(
        peeling.core_numbers(graph).groupBy("core").count(), [(1, 6), (59, 60)]
    )
    _, n_cells, *rows_per_iteration = (table.n_rows for table in stored)
    assert (
        n_cells == graph.edges.n_rows
        and len(rows_per_iteration) >= 5
        and max(rows_per_iteration) <= 2
    )


def test_later_peeling_iterations_skip_converged_cells(spark, monkeypatch):
    # A star converges immediately, while a ladder is peeled from its ends over several iterations.
    ladder_edges = [(~i, ~(i + 2)) for i in range(14)] + [
        (~i, ~(i + 1)) for i in range(0, 16, 2)
    ]
    star_df = spark.range(1, 400_000).selectExpr("0L AS src", "id AS dst")
    graph = Graph.from_edges(star_df.union(create_edges_df(spark, ladder_edges)))
    scan_row_counts = []
    original_write = scratch._write

    def record_scan_and_write(df, metrics):
        scan_row_counts.append(
            max(
                n
                for name, n in collect_operator_row_counts(df.select("*"))
                if "Scan" in name
            )
        )
        return original_write(df, metrics)

    monkeypatch.setattr(scratch, "_write", record_scan_and_write)
    assert_rows_equal(
        peeling.core_numbers(graph).groupBy("core").count(), [(1, 400_000), (2, 16)]
    )
    _, _, first_count, *later_counts = scan_row_counts
    assert (
        first_count == graph.edges.n_rows
        and len(later_counts) >= 3
        and max(later_counts) < first_count / 2
    )
