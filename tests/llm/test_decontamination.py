"""Tests for the FM-index and benchmark decontamination against a sliding-window reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, create_df
from tests.llm import plain
from tests.llm.corpus import (
    assert_passthrough_columns,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from wedgework.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from wedgework.llm.fm_index import FMIndex

BENCHMARK_SCHEMA = "item_id bigint, text string"
SPAN_COLUMNS = ("spans.start", "spans.end")
QUESTION = generate_prose(1, 30)
BENCHMARK = [
    *[(9, QUESTION)] * 2,
    (10, f"{QUESTION} {generate_prose(2, 20)}"),
    (11, "Two, words!"),
    (11, "la la"),
    (None, generate_prose(901, 80)),
    (12, None),
    (13, "?!"),
]
TEXTS = [
    f"{generate_prose(3, 50)} {QUESTION.replace('an', 'AN').replace(' ', ' -- ')} {generate_prose(4, 50)}",
    f"{generate_prose(5, 2000)} {generate_prose(2, 20)}",
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:24]),
    "two",
    "words " + "x " * 37 + "two words",
    "x " * 39 + "two words",
]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3)),
    st.integers(1, 30),
    st.lists(st.integers(1, 4), min_size=1),
)
def test_fm_index_locates_all_occurrences(unit, n_copies, pattern):
    text, n = unit * n_copies, len(pattern)
    index = FMIndex(np.array(text, int), 5, sample_every=4)
    (first_row,), (n_rows,) = index.search(
        np.array(pattern), np.array([0]), np.array([n])
    )
    expected = [i for i in range(len(text)) if text[i : i + n] == pattern]
    assert sorted(index.locate(np.arange(first_row, first_row + n_rows))) == expected


def assert_matches_reference(spark, rows, benchmark_rows, rule):
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, benchmark_rows, BENCHMARK_SCHEMA),
        rule,
    )
    hits = plain.find_benchmark_hits(
        [text for _, text in rows], benchmark_rows, rule.window
    )
    assert_rows_equal(
        result_df.select(
            "doc_id", "n_words", "n_hit", *SPAN_COLUMNS, "item_ids", "contaminated"
        ),
        (
            (
                i,
                n,
                len(positions),
                *plain.unzip_spans(plain.positions_to_spans(positions)),
                tuple(ids),
                20 * len(positions) >= n > 0,
            )
            for (i, _), (n, positions, ids) in zip(rows, hits)
        ),
    )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(shard_bytes=1000, block_bytes=700)]
)
def test_hits_are_independent_of_shard_and_block_size(spark, rule):
    assert_matches_reference(spark, with_edge_case_rows(TEXTS), BENCHMARK, rule)


def test_documents_are_scanned_once_regardless_of_block_count(spark, tmp_path, capsys):
    create_documents_df(spark, enumerate(TEXTS)).write.parquet(
        str(tmp_path / "documents")
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents"))
    benchmark_df = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, ContaminationRule(block_bytes=100)
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert sorted(result_df.inputFiles()) == sorted(docs_df.inputFiles())
    assert sorted(result_df.collect()) == sorted(
        find_contamination(docs_df, benchmark_df).collect()
    )


def test_finds_single_window_at_any_offset_in_benchmark_item(spark):
    item_words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(item_words[i : i + n])
        for n in (12, 13)
        for i in range(len(item_words) - n + 1)
    ]
    benchmark_rows = [(1, "w3 w4 other"), (2, " ".join(item_words))]
    assert_matches_reference(
        spark, list(enumerate(texts)), benchmark_rows, ContaminationRule()
    )


@pytest.mark.parametrize("window", [1, 2, 5, 6])
def test_overlapping_windows_with_small_vocabulary(spark, window):
    rng = Random(0)

    def generate_rows(n_rows: int, min_words: int, max_words: int) -> list[tuple]:
        lengths = (rng.randint(min_words, max_words) for _ in range(n_rows))
        return list(enumerate(" ".join(rng.choices("abcd", k=k)) for k in lengths))

    assert_matches_reference(
        spark,
        generate_rows(80, 0, 60),
        generate_rows(25, 3, 9),
        ContaminationRule(window),
    )


def test_removes_matched_spans_and_drops_contaminated_documents(spark):
    texts = ["é: TWO  words, two words; é", TEXTS[-1], "clean", None]
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    cleaned_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "clean_text"
    )
    assert_rows_equal(cleaned_df, enumerate(["é: ; é", "x " * 39, "clean", None]))
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df), list(enumerate(texts))[1:]
    )


def test_empty_inputs_and_passthrough_columns(spark):
    assert_matches_reference(spark, [], BENCHMARK, ContaminationRule())
    assert_matches_reference(spark, [(1, QUESTION), (2, None)], [], ContaminationRule())
    assert_matches_reference(
        spark, [(1, QUESTION), (2, None)], [(1, "?!")], ContaminationRule()
    )
    conflicting_df = with_conflicting_columns(create_documents_df(spark, [(1, "x")]))
    benchmark_df = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    assert_passthrough_columns(
        find_contamination(conflicting_df, benchmark_df), "N_WORDS", "spans"
    )
    assert_passthrough_columns(
        drop_contaminated(conflicting_df, with_conflicting_columns(benchmark_df))
    )
