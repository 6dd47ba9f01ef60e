"""Tests for license scanning against hand-labeled cases and brute-force template matching."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df
from tests.llm import plain
from tests.llm.corpus import (
    assert_passthrough_columns,
    create_documents_df,
    with_conflicting_columns,
    with_edge_case_rows,
)
from wedgework.llm import sieve
from wedgework.llm.containment import TemplateIndex
from wedgework.llm.licenses import NOTICES, PHRASES, scan_licenses, create_templates_df
from wedgework.plans import scratch

# Synthetic notices used as test data; they do not license anything.
GNU_NOTICE_TEMPLATE = (
    "Frob is free software; you can redistribute it and/or modify it under the terms of the\n"
    " * GNU {} Public License as published by the Free Software Foundation; either\n"
    " * version 2 of the License, or (at your option) any later version.\n\n"
)
GPL, LGPL, AGPL = (
    GNU_NOTICE_TEMPLATE.format(f"{kind} General") for kind in ("", "Lesser", "Affero")
)
EXPECTED_LABELS = {
    "All of the seats were reserved for the human rights delegation.": "",
    "The driver's license of the MIT student was released under the court order.": "",
    LGPL: "lgpl",
    AGPL: "agpl",
    GPL: "gpl",
    GPL + LGPL: "gpl,lgpl",
    AGPL + GPL: "agpl,gpl",
    "under the terms of the\nGNU General Public License": "gpl",
    "under the terms of the GNU\nLesser General Public License": "lgpl",
    "The general public may license a gnu, if the terms of its care are under review.": "",
    "Photo: Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
    "Released UNDER the\nMIT-License; under the mit license_": "mit",
    "wunder the mit license, under the mit licenses, under the mit lİcense": "",
    "cc by cc by nc\nLicensed under the Apache License, Version 2.0.": "apache-2,cc-by-nc",
    "Licensed under the GNU General Public License, version 3.\nreserved: rights, all": "gpl",
    "All rights reserved. " * 300: "all-rights-reserved",
}


def expected_row(doc_id, text, templates, threshold):
    phrase_matches = plain.find_phrase_positions(text, PHRASES)
    notices = plain.find_notices(text, templates, threshold)
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    return (
        doc_id,
        len(plain.plain_words(text)),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        tuple(sorted(phrase_labels)),
        tuple(sorted(phrase_labels | {label for _, label, _ in notices})),
        max((score for *_, score in notices), default=0.0),
        tuple(f"{start} {label}" for start, label, _ in notices),
    )


def assert_matches_reference(result_df, rows, templates, threshold):
    formatted_df = result_df.selectExpr(
        "*", "transform(notices, n -> n.start || ' ' || n.label)"
    )
    expected = [expected_row(*row, templates, Fraction(threshold)) for row in rows]
    assert_rows_equal(formatted_df.drop("text", "notices"), expected)


def generate_random_case() -> tuple[list, list]:
    rng = Random(0)
    vocabulary = [*"abcdefghijklmnopqrs", "É", "é", "T"]

    def generate_line(word_limit: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(1, 23), k=rng.randrange(word_limit))
        )

    templates = [(f"t{i // 2}", generate_line(30)) for i in range(30)]
    templates += [(None, "a"), ("x", None), ("y", "zz")]
    return templates, [
        (i, "\n".join(generate_line(40) for _ in range(4))) for i in range(60)
    ]


def test_detects_default_phrases_and_notices(spark, monkeypatch):
    plans, original_write = [], scratch._write

    def record_plan(df, metrics):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(df, metrics)

    monkeypatch.setattr(scratch, "_write", record_plan)
    rows = [*with_edge_case_rows(EXPECTED_LABELS), *[(None, GPL)] * 2]
    result_df = scratch.store(scan_licenses(create_documents_df(spark, rows))).df
    labels_df = result_df.where("doc_id >= 100").selectExpr(
        "text", "array_join(labels, ',')"
    )
    assert_rows_equal(labels_df, EXPECTED_LABELS.items())
    assert_matches_reference(result_df, rows, NOTICES, "0.9")
    n_template_plans, plan = 1, "".join(plans)
    assert "Python" not in plan and "Arrow" not in plan
    assert "".join(plans[n_template_plans:]).count("regexp_extract_all") == 2


@pytest.mark.parametrize("threshold", ["0.7", "1"])
def test_reports_best_matches_as_notices(any_plan, threshold):
    templates, rows = generate_random_case()
    templates_df = create_df(any_plan, templates, "label string, text string")
    result_df = scan_licenses(
        create_documents_df(any_plan, rows), templates_df, float(threshold)
    )
    assert_matches_reference(result_df, rows, templates, threshold)


def test_saturated_prefilters_have_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_CELL_BITS", 1)
    (templates, rows), threshold = generate_random_case(), Fraction("0.8")
    templates_df, docs_df = (
        create_df(
            spark, [(key, plain.plain_words(text)) for key, text in pairs], schema
        )
        for pairs, schema in (
            (templates, "label string, words array<string>"),
            (rows, "id int, words array<string>"),
        )
    )
    index = TemplateIndex(templates_df, docs_df, threshold)
    matches_df = index.matches(
        docs_df.select("id", F.inline(index.blocks(F.col("words")))), ["id"]
    )
    expected = [
        (i, label, *window)
        for i, text in rows
        for label, template in templates
        for window in plain.find_matching_windows(text, template, threshold)
        if label
    ]
    assert len(expected) > 1000
    assert_rows_equal(
        matches_df.select("id", "label", "start", "n_common", "n_aligned"), expected
    )


def test_empty_inputs_and_passthrough_columns(spark):
    assert_rows_equal(scan_licenses(create_documents_df(spark, [])), [])
    conflicting_df = with_conflicting_columns(create_documents_df(spark, [(1, LGPL)]))
    result_df = scan_licenses(
        conflicting_df, create_templates_df(spark, []), phrases={}
    )
    assert_rows_equal(result_df.select("labels", "score"), [((), 0.0)])
    assert_passthrough_columns(result_df, "N_WORDS", "labels")
