"""Tests for source mixing targets against exact fractions, and for pivotal rounding invariants."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import ceil, floor
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passthrough_columns,
    create_documents_df,
    with_conflicting_columns,
)
from wedgework.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from wedgework.llm.pivotal import pivotal_round

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "big": 2,
    "small": 9,
    "middle": 1,
    None: 1,
    "odd": 8,
    "twins": 1,
    "absent": 5,
}
RECIPE = MixConfig(volume=0.75, max_copies=2, fan_in=8)
ROWS = [
    *((i, "w " * Random(i).randrange(40), "big") for i in range(200, 500)),
    *(
        (i, "w " * (i % 30), ("middle", None, "unweighted")[i % 3])
        for i in range(500, 800)
    ),
    (900, "two words", "small"),
    *[(901, "w " * 20, "twins")] * 100,
    *((i, text, "odd") for i, text in EDGE_CASE_ROWS),
]


def create_weights_df(spark):
    return create_df(
        spark, [*WEIGHTS.items(), ("unweighted", None)], "source string, weight int"
    )


def test_pivotal_rounding_preserves_totals_and_expected_values():
    capacity, mass = np.array([[10, 200, 30, 30, 999, 5], [1, 150, 0, 17, 333, 4]])
    n_trials = 20_000
    group_ids = np.repeat(np.arange(n_trials), len(mass))
    random_draws = np.random.default_rng(0).integers(2**63, size=len(group_ids))
    inputs = (
        group_ids,
        random_draws,
        np.tile(mass, n_trials),
        np.tile(capacity, n_trials),
    )
    results = (
        pivotal_round(*inputs, np.full(len(group_ids), is_root))
        for is_root in (False, True)
    )
    intermediate, final = (result.reshape(n_trials, -1) for result in results)
    assert (intermediate.sum(axis=1) == mass.sum()).all()
    assert ((intermediate % capacity > 0).sum(axis=1) <= 1).all() and not (
        final % capacity
    ).any()
    assert final.mean(axis=0) / capacity == pytest.approx(mass / capacity, abs=0.015)


def test_each_source_is_within_one_document_of_target(any_plan):
    planned_rows = plan_mix(
        create_documents_df(any_plan, ROWS, SCHEMA), create_weights_df(any_plan), RECIPE
    ).collect()
    assert Counter(tuple(row)[:3] for row in planned_rows) == Counter(ROWS)
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(plain.split_on_whitespace(text))
    targets = plain.source_targets(sizes, WEIGHTS, Fraction(3, 4), 2)
    assert targets["small"] == 2 * sizes["small"] and targets["twins"] % sizes["twins"]
    for source, target in targets.items():
        rows, sampling_rate = [
            row for row in planned_rows if row.source == source
        ], target / sizes[source]
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) < max(row.size for row in rows)
        for row in rows:
            assert row.size == len(plain.split_on_whitespace(row.text))
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert row.copies in (
                (floor(sampling_rate), ceil(sampling_rate)) if row.size else (0,)
            )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    docs_df = create_documents_df(spark, ROWS[:300], SCHEMA)
    weights_df = create_weights_df(spark)
    planned_rows = collect_rows(
        plan_mix(docs_df, weights_df, MixConfig(1.4)).select("doc_id", "copies")
    )
    expected = [(doc_id,) for doc_id, copies in planned_rows for _ in range(copies)]
    shuffled_df = create_df(spark, ROWS[299::-1], SCHEMA).repartition(5)
    assert_rows_equal(
        mix_sources(shuffled_df, weights_df, MixConfig(1.4)).select("doc_id"), expected
    )
    reseeded_df = mix_sources(docs_df, weights_df, MixConfig(1.4, seed=1)).select(
        "doc_id"
    )
    assert sorted(collect_rows(reseeded_df)) != sorted(expected)


def test_copy_counts_are_order_independent_when_only_passthrough_columns_differ(spark):
    def collect_copy_counts(rows) -> list[tuple]:
        tied_df = create_df(spark, rows, f"{SCHEMA}, note int").withColumn(
            "tags", F.expr("map(1, note)")
        )
        return sorted(
            collect_rows(
                plan_mix(tied_df, create_weights_df(spark), MixConfig(1.5))[
                    "note", "copies"
                ]
            )
        )

    rows = [(1, "the same text", "big", note) for note in range(20)]
    assert collect_copy_counts(rows) == collect_copy_counts(rows[::-1])


def test_cyclic_weights_order_sources_by_code_point_nulls_last(spark):
    sources = ["", "B", "a", "\uffff", "😀", None]
    docs_df = create_documents_df(
        spark, [(1, "x", source) for source in sources * 2], SCHEMA
    )
    assert_rows_equal(
        cyclic_weights(docs_df, (3, 1, 2)), zip(sources, [3.0, 1.0, 2.0] * 2)
    )


def test_custom_size_column_empty_input_and_passthrough_columns(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    assert_rows_equal(plan_mix(empty_df, cyclic_weights(empty_df, [1])), [])
    rows = [(1, 7, "big"), (1, 7, "big"), (2, None, "big"), (3, -1, "small")]
    conflicting_df = with_conflicting_columns(
        create_documents_df(spark, rows, "doc_id int, tokens int, source string")
    )
    planned_df = plan_mix(
        conflicting_df, create_weights_df(spark), MixConfig(3), size="tokens"
    )
    assert_rows_equal(
        planned_df.select("size", "copies"), [(7, 3), (7, 3), (0, 0), (0, 0)]
    )
    assert_passthrough_columns(planned_df, "size", "copies")
