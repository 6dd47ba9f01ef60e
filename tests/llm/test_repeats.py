"""Tests for suffix sorting, anchors and repeated-passage removal against brute-force window counts."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, collect_operator_row_counts
from tests.llm import plain
from tests.llm.corpus import (
    assert_passthrough_columns,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from wedgework import settings as tuning
from wedgework.llm import anchors, repeats
from wedgework.llm.arrays import flatten_to_bytes
from wedgework.llm.repeats import remove_repeats
from wedgework.llm.suffixes import sort_suffixes
from wedgework.session import overridden

SHARED_PASSAGE = generate_prose(1, 90)
TEXTS = [
    *(
        f"{generate_prose(seed, seed)} {SHARED_PASSAGE} {generate_prose(-seed - 50, 40)}"
        for seed in range(2, 14)
    ),
    *(apply_random_edits(generate_prose(20, 300), seed, 3) for seed in range(4)),
    generate_prose(21, 50) + " | " + generate_prose(21, 50),
    *("é" * 99 + ending for ending in ("è", "ê", "")),
    "0123456789" * 20,
    "0123456789" * 20,
    "abcdefg" * 29,
    # These two halves would match the full text if windows crossed document boundaries.
    *(
        generate_prose(22, 40)[part]
        for part in (slice(150), slice(150, None), slice(None))
    ),
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), min_size=1
    ),
    st.data(),
)
def test_suffixes_are_sorted_up_to_given_depth(parts, data):
    text = b"".join(parts)
    depth = data.draw(st.integers(1, 120))
    suffix_array = sort_suffixes(np.frombuffer(text, np.uint8), depth).tolist()
    prefixes = [text[i : i + depth].ljust(depth, b"\0") for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )


@pytest.mark.parametrize("gram", [3, 11, 12])
def test_each_window_is_in_one_fragment_and_identical_windows_share_an_anchor(
    gram, monkeypatch
):
    monkeypatch.setattr(anchors, "_CHUNK_WINDOWS", 50)
    rng = Random(0)
    texts = [
        "".join(rng.choices("aab", k=n))
        for n in (0, 11, 12, 400, *[3] * 40, 13, 900, 5)
    ]
    positions = []
    anchors_by_window = defaultdict(set)
    for fragments in anchors.iter_fragments(
        *flatten_to_bytes(pa.array(texts)), 12, gram
    ):
        for text_index, start, n_bytes, anchor, _ in zip(*fragments):
            for i in range(start, start + n_bytes - 11):
                positions.append((text_index, i))
                anchors_by_window[texts[text_index][i : i + 12]].add(anchor)
    assert positions == [
        (t, i) for t, text in enumerate(texts) for i in range(len(text) - 11)
    ]
    assert all(
        len(window_anchors) == 1 for window_anchors in anchors_by_window.values()
    )


def assert_matches_reference(spark, rows, length):
    expected = plain.remove_repeated_spans([text for _, text in rows], length)
    result_df = remove_repeats(create_documents_df(spark, rows), length)
    assert_rows_equal(
        result_df.select("doc_id", "n_bytes", "spans.start", "spans.end", "kept_bytes"),
        (
            (i, len((text or "").encode()), *plain.unzip_spans(spans), kept_bytes)
            for (i, text), (spans, kept_bytes) in zip(rows, expected)
        ),
    )


def test_removes_repeated_passages(any_plan):
    assert_matches_reference(any_plan, with_edge_case_rows(TEXTS), 200)


def test_removes_short_repeats_with_small_alphabet(any_plan):
    rng = Random(1)
    texts = ("".join(rng.choices("aabé", k=rng.randrange(300))) for _ in range(40))
    assert_matches_reference(any_plan, list(enumerate(texts)), 14)


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    max_shard_sizes = []
    original_grouped = repeats.grouped

    def record_max_shard_size(df):
        max_shard_sizes.append(
            df.groupBy("group").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_grouped(df)

    monkeypatch.setattr(repeats, "grouped", record_max_shard_size)
    rows = [
        (
            i,
            f"{generate_prose(i + 9, 30)} {SHARED_PASSAGE[:230]} {generate_prose(i + 999, 30)}",
        )
        for i in range(600)
    ]
    with overridden(spark, {tuning.HOT_KEY_ROWS: "30"}):
        assert_matches_reference(spark, rows, 200)
    assert len(max_shard_sizes) == 3 and max(max_shard_sizes) <= 90


def test_duplicate_texts_are_anchored_once(spark, monkeypatch):
    fragment_counts = []
    original_routes = repeats._routes

    def record_fragment_count(fragments_df, shard_rows):
        fragment_counts.append(fragments_df.count())
        return original_routes(fragments_df, shard_rows)

    monkeypatch.setattr(repeats, "_routes", record_fragment_count)
    for n_copies in (1, 2000):
        assert_matches_reference(
            spark, list(enumerate([SHARED_PASSAGE] * n_copies)), 200
        )
    assert fragment_counts == [fragment_counts[0]] * 2


def test_duplicate_fragment_bytes_are_shuffled_once(spark, monkeypatch):
    shuffled_bytes = []
    original_grouped = repeats.grouped

    def record_shuffled_bytes(df):
        shuffled_bytes.append(df.selectExpr("sum(octet_length(bytes))").first()[0])
        operator_names = [name for name, _ in collect_operator_row_counts(df)]
        assert (
            operator_names.count("MapInArrow") == 1
            and "ReusedExchange" in operator_names
        )
        return original_grouped(df)

    monkeypatch.setattr(repeats, "grouped", record_shuffled_bytes)
    passage = generate_prose(3, 1000)
    assert_matches_reference(spark, [(i, f"{i} {passage}") for i in range(200)], 200)
    assert sum(shuffled_bytes) < 200 * len(passage) / 10


def test_empty_input_and_passthrough_columns(spark):
    assert_rows_equal(remove_repeats(create_documents_df(spark, [])), [])
    conflicting_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(TEXTS[:3]))
    )
    assert_passthrough_columns(remove_repeats(conflicting_df), "spans")
