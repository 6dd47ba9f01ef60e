"""Tests for the built-in corpus queries and pipeline against a pure-Python reference on sample data."""

from __future__ import annotations

import zlib
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal, collect_rows, read_table_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from wedgework.llm import queries
from wedgework.llm.licenses import PHRASES


@pytest.fixture(scope="module")
def texts(small_dir) -> dict:
    return {
        doc_id: text for doc_id, text, *_ in read_table_rows(small_dir, "documents")
    }


def token_rows(texts: dict, doc_ids) -> list[tuple]:
    rows, offset = [], 0
    for doc_id in sorted(doc_ids):
        token_ids = np.array(
            [*plain.token_ids(queries.TRAINING_TOKENIZER, texts[doc_id]), 0], "<u4"
        )
        rows.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    return rows


def assert_mix_meets_targets(data_dir: str, texts: dict, copy_counts: Counter):
    sources = {row[0]: row[3] for row in read_table_rows(data_dir, "documents")}
    word_counts = {
        doc_id: len(plain.split_on_whitespace(text)) for doc_id, text in texts.items()
    }
    ids_by_source = {
        s: [i for i in texts if sources[i] == s]
        for s in sorted(map(sources.get, texts))
    }
    sizes = {
        source: sum(map(word_counts.get, ids)) for source, ids in ids_by_source.items()
    }
    targets = plain.source_targets(
        sizes, dict(zip(sizes, cycle([3, 1, 2]))), Fraction(3, 2), 2
    )
    assert copy_counts.keys() <= texts.keys() and max(copy_counts.values()) == 2
    for source, ids in ids_by_source.items():
        sampled_size = sum(word_counts[i] * copy_counts[i] for i in ids)
        assert abs(sampled_size - targets[source]) < max(map(word_counts.get, ids))


def test_token_shards(spark, small_dir, texts):
    assert_rows_equal(queries.token_shards(spark, small_dir), token_rows(texts, texts))


def test_repeated_passages(spark, small_dir, texts):
    sizes = [len(text.encode()) for text in texts.values()]
    results = zip(texts, sizes, plain.remove_repeated_spans(texts.values(), 200))
    expected = [
        (i, n, n - len(kept_bytes), len(spans), plain.digest(kept_bytes))
        for i, n, (spans, kept_bytes) in results
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)


def test_token_counts(spark, small_dir, texts):
    counts = {
        i: len(plain.token_ids(queries.COUNTING_TOKENIZER, t)) for i, t in texts.items()
    }
    expected = [(i, len(texts[i].encode()), n, n > 2048) for i, n in counts.items()]
    assert_rows_equal(queries.token_counts(spark, small_dir), expected)


def test_quality_verdicts(spark, small_dir, texts):
    results = collect_rows(queries.quality_verdicts(spark, small_dir))
    assert len(results) == len(texts)
    for doc_id, *counts, base_failed, passed, failed_rules in results:
        assert tuple(counts) == plain.quality_counts(texts[doc_id])
        assert base_failed == (counts[0] < 50 or 2 * counts[-1] > counts[0])
        assert passed == (not base_failed and not failed_rules)


def test_license_labels(spark, small_dir, texts):
    phrase_matches = {
        doc_id: plain.find_phrase_positions(text, PHRASES)
        for doc_id, text in texts.items()
    }
    assert_rows_equal(
        queries.license_labels(spark, small_dir).select(
            "doc_id", "n_base", "base_labels"
        ),
        [
            (i, len(matches), ",".join(sorted({label for _, label in matches})))
            for i, matches in phrase_matches.items()
        ],
    )


def test_benchmark_overlap(spark, small_dir, texts):
    hits = plain.find_benchmark_hits(
        texts.values(), read_table_rows(small_dir, "benchmark"), 13
    )
    assert_rows_equal(
        queries.benchmark_overlap(spark, small_dir),
        (
            (
                i,
                n,
                len(positions),
                len(ids),
                plain.digest(",".join(ids)),
                20 * len(positions) >= n > 0,
            )
            for i, (n, positions, ids) in zip(texts, hits)
        ),
    )


def test_source_mix(spark, small_dir, texts):
    copy_counts = collect_rows(
        queries.source_mix(spark, small_dir).selectExpr("doc_id", "taken DIV size")
    )
    assert_mix_meets_targets(small_dir, texts, Counter(dict(copy_counts)))


def test_near_duplicate_groups(spark, small_dir, texts):
    shingle_sets, groups = plain.group_similar_texts(
        texts.values(), 3, Fraction("0.85")
    )
    ids = list(texts)
    component_ids = [min(ids[i] for i in group) for group in groups]
    expected = [
        (i, len(s), component_id, i == component_id)
        for i, s, component_id in zip(ids, shingle_sets, component_ids)
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, small_dir), expected)


def test_each_stage_consumes_previous_stage_output(spark, small_dir, texts, tmp_path):
    passing_ids = collect_rows(
        queries.quality_verdicts(spark, small_dir).where("kept").select("doc_id")
    )
    passing_ids = sorted(doc_id for (doc_id,) in passing_ids)
    _, groups = plain.group_similar_texts(
        map(texts.get, passing_ids), 5, Fraction("0.8")
    )
    deduplicated_ids = [
        doc_id for i, doc_id in enumerate(passing_ids) if i == min(groups[i])
    ]
    hits = plain.find_benchmark_hits(
        map(texts.get, deduplicated_ids), read_table_rows(small_dir, "benchmark"), 13
    )
    clean_texts = {
        i: texts[i]
        for i, (n, positions, _) in zip(deduplicated_ids, hits)
        if 20 * len(positions) < n
    }
    assert len(texts) > len(passing_ids) > len(deduplicated_ids) > len(clean_texts)

    actual = sorted(
        collect_rows(corpus_pipeline.run(spark, small_dir, f"{tmp_path}/shards"))
    )
    copy_counts = Counter(doc_id for doc_id, *_ in actual)
    assert_mix_meets_targets(small_dir, clean_texts, copy_counts)
    assert actual == token_rows(texts, copy_counts.elements())


def test_each_stage_handles_edge_case_rows_as_documented(spark, small_dir):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
            "*", "string(NULL) source"
        )
    )
    *filters, (_, export) = corpus_pipeline.STAGES
    results = [stage(spark, docs_df, small_dir) for _, stage in filters]
    assert all(result.dtypes == docs_df.dtypes for result in results)
    high_quality, deduplicated, decontaminated, mixed = (
        Counter(collect_rows(df.select("doc_id", "text"))) for df in results
    )
    input_counts = Counter(EDGE_CASE_ROWS)
    word_counts = {
        row: len(plain.split_on_whitespace(row[1])) for row in EDGE_CASE_ROWS
    }
    assert high_quality and all(
        n == input_counts[row] and word_counts[row] >= 50
        for row, n in high_quality.items()
    )
    assert (
        deduplicated == Counter(set(EDGE_CASE_ROWS)) and decontaminated == input_counts
    )
    assert mixed.keys() == {row for row in input_counts if word_counts[row]}
    assert all(
        input_counts[row] <= n <= 2 * input_counts[row] for row, n in mixed.items()
    )
    assert_rows_equal(
        export(spark, docs_df, small_dir).select("doc_id", "n_tokens"),
        [
            (i, len(plain.token_ids(queries.TRAINING_TOKENIZER, text)) + 1)
            for i, text in EDGE_CASE_ROWS
        ],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_chained_stages_handle_edge_case_rows_and_empty_input(
    spark, small_dir, rows, tmp_path
):
    input_df = create_documents_df(spark, rows).selectExpr(
        "*", "string(doc_id % 2) AS source"
    )
    docs_df = with_conflicting_columns(input_df)
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        n_rows = docs_df.count()
        stage(spark, docs_df, small_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs_df.count() == n_rows and bool(n_rows) == bool(rows)
