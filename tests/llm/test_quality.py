"""Tests for quality counts against a pure-Python reference, and for each rule in isolation."""

from __future__ import annotations

from math import inf

import pytest

from tests.helpers import assert_rows_equal, collect_rows, read_table_rows
from tests.llm import plain
from tests.llm.corpus import (
    assert_passthrough_columns,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from wedgework.llm import quality
from wedgework.llm.quality import (
    COUNT_COLUMNS,
    RATIOS,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
)
from wedgework.llm.queries import read_table

LINES = [f"Line{i} tells the story{i} with word{i} after item{i}" for i in range(12)]
# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "n_words": LINES[0],
    "mean_word_length": " ".join(f"the {'long' * 9}{i}" for i in range(40)),
    "symbols_per_word": " ".join(LINES).replace("story", "###"),
    "capital_share": " ".join(LINES).upper(),
    "stop_word_share": " ".join(f"item{i}" for i in range(80)),
    "repeat_word_share": " ".join(LINES[:2] * 6),
    "dup_line_share": "\n".join(
        f"{x}\nab{i}\nab{i}\nMenu\nMenu" for i, x in enumerate(LINES)
    ),
    "bullet_line_share": "\n".join(f" - {line}" for line in LINES),
    "ellipsis_line_share": "\n".join(
        line + end for line, end in zip(LINES, ["... ", "…"] * 6)
    ),
}


def test_counts_match_reference(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\n\nx\n \n \nx\r\n<&>",
    ]
    rows = with_edge_case_rows([*texts, generate_prose(0, 500)])
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows_equal(
        evaluate_quality(create_documents_df(spark, rows)).select(
            "doc_id", *count_columns
        ),
        [(i, *plain.quality_counts(text)) for i, text in rows],
    )


def test_all_counts_and_rule_results_match_reference(spark, small_dir):
    def compute_expected(text: str | None) -> tuple:
        counts = *plain.quality_counts(text), *plain.style_counts(
            text, quality.STOP_WORDS
        )
        metrics = dict(zip(COUNT_COLUMNS, counts))
        metrics |= {
            name: metrics[a] / metrics[b]
            for name, (a, b) in RATIOS.items()
            if metrics[b]
        }
        bounds = ((r.measure, r.least or 0, r.most or inf) for r in quality.PROSE_RULES)
        failed_rules = [
            name
            for name, low, high in bounds
            if not low <= metrics.get(name, low) <= high
        ]
        return *counts, tuple(failed_rules), not failed_rules

    rows = with_edge_case_rows(
        [
            *LOW_QUALITY_TEXTS.values(),
            *(row[1] for row in read_table_rows(small_dir, "documents")),
        ]
    )
    assert_rows_equal(
        evaluate_quality(create_documents_df(spark, rows)),
        [(*row, *compute_expected(row[1])) for row in rows],
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    cases = {text: (rule,) for rule, text in LOW_QUALITY_TEXTS.items()}
    cases |= {"\n".join(LINES): (), None: ("n_words",)}
    docs_df = create_documents_df(spark, [(0, text) for text in cases])
    assert_rows_equal(
        evaluate_quality(docs_df).select("text", "failed_rules", "kept"),
        [
            (text, failed_rules, not failed_rules)
            for text, failed_rules in cases.items()
        ],
    )
    assert_rows_equal(drop_low_quality(docs_df), [(0, "\n".join(LINES))])


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    docs_df = create_documents_df(spark, [(n, "w " * n) for n in range(5)])
    assert_rows_equal(
        drop_low_quality(docs_df, [QualityRule("n_words", 2, 3)]).select("doc_id"),
        [(2,), (3,)],
    )
    assert drop_low_quality(docs_df, [], stop_words=[]).count() == 5
    with pytest.raises(ValueError, match="Unknown measure"):
        QualityRule("beauty", least=1)


def test_rules_agree_with_labels(spark, medium_dir):
    quality_df = evaluate_quality(read_table(spark, medium_dir, "documents"))
    predictions = dict(
        collect_rows(quality_df.where("n_words >= 50").select("doc_id", "kept"))
    )
    pairs = [
        (label, predictions[i])
        for i, label, _ in read_table_rows(medium_dir, "labels")
        if i in predictions
    ]
    assert sum(bool(label) == prediction for label, prediction in pairs) >= 0.95 * len(
        pairs
    )
    plan = quality_df.where("kept")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_empty_input_and_passthrough_columns(spark):
    assert_rows_equal(evaluate_quality(create_documents_df(spark, [])), [])
    conflicting_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "\n".join(LINES))])
    )
    assert_passthrough_columns(evaluate_quality(conflicting_df), "kept", "N_WORDS")
    assert_passthrough_columns(drop_low_quality(conflicting_df))
