"""Tests for SetSketch properties, and for near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

from fractions import Fraction
from math import comb
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    assert_passthrough_columns,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from wedgework.llm import near_duplicates, prefix_filter, set_sketch, tiles
from wedgework.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wedgework.llm.set_sketch import JointEstimate
from wedgework.llm.shingles import SimilarityConfig

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)
NUMBERS = [f"n{i}" for i in range(400)]


def generate_templated_text(seed: int, n_words: int, step: int, n_values: int) -> str:
    """Generate a fixed text with every ``step``-th word drawn at random from ``n_values`` values."""
    randrange = Random(seed).randrange
    return " ".join(
        f"w{i}" if i % step != 3 else f"v{randrange(n_values)}" for i in range(n_words)
    )


TEXTS = [
    # A sparsely connected cluster whose edges are not found by pivot comparisons alone.
    *(
        apply_random_edits(
            apply_random_edits(generate_prose(1, 120), seed // 2, 3), 500 + seed, 1
        )
        for seed in range(50)
    ),
    # Templated texts with varying fields and lengths; many pairs fall on each side of the threshold.
    *(
        " ".join(generate_templated_text(seed, 96, 8, 2).split()[: 96 - seed % 9])
        for seed in range(60)
    ),
    # A transitive chain whose first and last texts share no shingles.
    *(" ".join(NUMBERS[start : start + 100]) for start in range(0, 150, 6)),
    # A Jaccard similarity of 17/20 equals the threshold; 16/19 falls just below it.
    *(" ".join(NUMBERS[300 : 300 + n]) for n in (19, 22)),
    *(" ".join(NUMBERS[350 : 350 + n]) for n in (18, 21)),
    *(f"{generate_prose(2, 60)} {generate_prose(10 + seed, 25)}" for seed in range(15)),
    "two\twords",
    "words two",
    "LA la la",
    "",
]


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return set_sketch.sketch(
        np.concatenate(sets), np.array([len(s) for s in sets]), 240
    )


def random_elements(*shape: int) -> np.ndarray:
    return np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64)


def test_sketches_are_mergeable_and_independent_of_batching():
    elements = random_elements(50_000)
    singleton, rest, empty = build_sketches(elements[:1], elements[1:], elements[:0])
    assert (
        set_sketch.merge_sketches(singleton, rest) == build_sketches(elements[::-1])
    ).all()
    assert (
        (singleton == build_sketches(elements[:1])).all()
        and singleton.all()
        and not empty.any()
    )


@pytest.mark.parametrize(
    ("n_left", "n_right", "n_either"), [(17, 20, 20), (90, 95, 100), (60, 70, 100)]
)
def test_joint_estimate_is_accurate_and_rejects_only_dissimilar_pairs(
    n_left, n_right, n_either
):
    unions = random_elements(600, n_either)
    jaccard = (n_left + n_right) / n_either - 1
    left = build_sketches(*unions[:, :n_left])
    right = build_sketches(*unions[:, -n_right:])
    estimate = JointEstimate(left, right, n_left, n_right)
    assert (left == right).mean() == pytest.approx(jaccard, abs=0.005)
    assert estimate.similarity().mean() == pytest.approx(jaccard, abs=0.005)
    assert estimate.similarity().std() <= 1.1 * np.sqrt(jaccard * (1 - jaccard) / 240)
    assert (estimate.may_reach(0.85, 1e-8) == (jaccard > 0.8)).all()
    n_differing = set_sketch.count_differing_registers(
        set_sketch.pack_low_bits(left), set_sketch.pack_low_bits(right)
    )
    assert n_differing.mean() == pytest.approx(240 * 0.75 * (1 - jaccard), rel=0.03)
    assert (
        (n_differing <= set_sketch.max_differing_registers(240, 0.85, 1e-8))
        == (jaccard > 0.8)
    ).all()


def test_uses_widest_bands_within_false_negative_bound():
    assert (
        STRICT_SIMILARITY.band_registers,
        STRICT_SIMILARITY.n_bands,
        SimilarityConfig().band_registers,
    ) == (6, 40, 5)
    with pytest.raises(ValueError, match="Too few registers"):
        SimilarityConfig(threshold=0.01)


def test_groups_match_all_pairs_reference(any_plan, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(prefix_filter, "BLOCK_POSTINGS", 3)
    rows = with_edge_case_rows(TEXTS)
    shingle_sets, groups = plain.group_similar_texts(
        [text for _, text in rows], 3, Fraction("0.85")
    )
    member_ids = (
        [rows[i][0] for i in group if rows[i][0] is not None] for group in groups
    )
    result_df = find_near_duplicates(
        create_documents_df(any_plan, rows), STRICT_SIMILARITY
    )
    assert_rows_equal(
        result_df,
        (
            (*row, len(shingles), component_id, row[0] == component_id)
            for row, shingles, component_id in zip(
                rows, shingle_sets, (min(ids, default=None) for ids in member_ids)
            )
        ),
    )


def test_candidate_pair_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.n_rows)
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_pair_count)
    monkeypatch.delattr(near_duplicates, "links_between_classes")
    similar_texts = [
        apply_random_edits(generate_prose(1, 300), seed, 1) for seed in range(1000)
    ]
    boilerplate = [
        f"{generate_prose(2, 60)} {generate_prose(10 + seed, 40)}"
        for seed in range(100)
    ]
    docs_df = create_documents_df(
        spark,
        enumerate([*similar_texts, *[generate_prose(3, 50)] * 1000, *boilerplate]),
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id"),
        zip([0, 1000, *range(2000, 2100)]),
    )
    assert sum(pair_counts) < 8 * 1100


def test_prunes_templated_page_pairs_without_comparing_full_shingle_sets(
    spark, monkeypatch
):
    pair_counts = []
    set_counts = []
    original_grouped = tiles.grouped

    def record_pair_count(df):
        sizes_df = df.groupBy("group").agg(
            *map(F.count_if, ("is_left", "is_right", F.lit(True)))
        )
        pair_counts.append(
            sum(
                comb(n, 2) if a == b == n else a * b
                for _, a, b, n in collect_rows(sizes_df)
            )
        )
        return original_grouped(df)

    def record_set_count(df):
        set_counts.append(df.count())
        return original_grouped(df)

    monkeypatch.setattr(prefix_filter, "grouped", record_pair_count)
    monkeypatch.setattr(tiles, "grouped", record_set_count)
    for n_pages in (3000, 6000):
        pages = [generate_templated_text(seed, 120, 6, 40) for seed in range(n_pages)]
        edited_pages = [apply_random_edits(page, 0, 3) for page in pages[::100]]
        deduplicated_df = drop_near_duplicates(
            create_documents_df(spark, enumerate(pages + edited_pages)),
            STRICT_SIMILARITY,
        )
        assert_rows_equal(deduplicated_df.select("doc_id"), zip(range(n_pages)))
        assert pair_counts[-1] < comb(n_pages, 2) / 10 and set_counts[-1] <= 2 * len(
            edited_pages
        )


def test_keeps_one_row_per_group_with_passthrough_columns(spark):
    a = generate_prose(1, 200)
    b = generate_prose(2, 200)
    rows = [(5, a), (5, a), (7, apply_random_edits(a, 0, 1)), (None, a)]
    rows += [(8, b), (8, apply_random_edits(b, 0, 1)), (9, None)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert sorted(collect_rows(deduplicated_df.select("doc_id"))) == [(5,), (8,), (9,)]
    assert_passthrough_columns(deduplicated_df)


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicates(create_documents_df(spark, [])), [])
