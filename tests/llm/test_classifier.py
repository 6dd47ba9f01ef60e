"""Tests for the quality classifier: word vectors, network training and held-out evaluation."""

from __future__ import annotations

import re
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.helpers import assert_rows_equal, create_df, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_passthrough_columns,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from wedgework.llm import classifier, network, queries
from wedgework.llm.classifier import fit_classifier, score_documents
from wedgework.llm.network import Network, TrainingConfig
from wedgework.llm.word_vectors import RandomIndexing, learn_word_vectors

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_INDEXING = RandomIndexing(n_slots=500, n_dimensions=16)


def hash_to_slots(text: str | None) -> list[int]:
    punct = re.escape(punctuation)
    tokens = re.findall(f"\n+|[{punct}]+|[^\0- {punct}]+", text or "")
    return [
        xxh3_64_intdigest(token.encode()) % SMALL_INDEXING.n_slots for token in tokens
    ]


def test_word_vectors_and_mean_pooling_match_reference(spark):
    rows = with_edge_case_rows(["no no no, no!!\n\nNo", "!", "?"])
    dimensions, signs = SMALL_INDEXING.index_vectors()
    index_vectors, sums = np.zeros(
        (2, SMALL_INDEXING.n_slots, SMALL_INDEXING.n_dimensions)
    )
    index_vectors[np.arange(SMALL_INDEXING.n_slots), dimensions] = signs
    slots_per_doc = [hash_to_slots(text) for _, text in rows]
    for slots in slots_per_doc:
        for i, slot in enumerate(slots):
            sums[slot] += (
                index_vectors[slots[max(i - 2, 0) : i + 3]].sum(axis=0)
                - index_vectors[slot]
            )
    vectors = learn_word_vectors(create_documents_df(spark, rows), SMALL_INDEXING)
    expected_vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    assert vectors.table == pytest.approx(expected_vectors, abs=1e-6)

    expected_pooled = np.zeros((len(rows), 2, SMALL_INDEXING.n_dimensions))
    for features, slots in zip(expected_pooled, slots_per_doc):
        for i, slot in enumerate(slots):
            features[int(slot in slots[max(i - 4, 0) : i])] += expected_vectors[
                slot
            ] / len(slots)
    pooled = vectors.pool(pa.array([text for _, text in rows]))
    assert pooled == pytest.approx(expected_pooled.reshape(len(rows), -1), abs=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    weights = tuple(rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1))

    def compute_loss() -> float:
        logits = Network(0, 1, weights).logits(inputs)
        l2_penalty = 0.05 * (np.square(weights[0]).sum() + np.square(weights[2]).sum())
        return np.mean(np.logaddexp(0, logits) - labels * logits) + l2_penalty

    for weight, gradient in zip(
        weights, network.compute_gradients(weights, inputs, labels, 0.1)
    ):
        for idx in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            )


def test_network_learns_nonlinear_probabilities():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (6000, 2))
    true_probs = 1 / (1 + np.exp(-10 * features.prod(axis=1)))
    labels = (rng.random(6000) < true_probs).astype(float)
    model = network.fit_network(features[:4000], labels[:4000], TrainingConfig())
    assert np.abs(model.probabilities(features) - true_probs)[4000:].mean() < 0.04


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scored = collect_rows(queries.quality_scores(spark, medium_dir))
    labels = {
        doc_id: quality for doc_id, quality, _ in read_table_rows(medium_dir, "labels")
    }
    held_out = {
        i: (score, predicted)
        for i, is_held_out, score, predicted in scored
        if is_held_out
    }
    eval_rows = [
        (labels[i], *prediction) for i, prediction in held_out.items() if i in labels
    ]
    assert np.mean([label == predicted for label, _, predicted in eval_rows]) >= 0.95
    assert np.mean([(label - score) ** 2 for label, score, _ in eval_rows]) < 0.04

    flipped_labels = [(i, quality ^ (i in held_out)) for i, quality in labels.items()]
    create_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = queries.read_table(spark, medium_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(collect_rows(queries.quality_scores(spark, str(tmp_path)))) == sorted(
        scored
    )


def test_handles_edge_case_rows_and_respects_max_examples(any_plan, monkeypatch):
    captured_labels = []

    def spy_fit_network(features, labels, training):
        captured_labels.append(sorted(labels))
        return network.fit_network(features, labels, training)

    monkeypatch.setattr(classifier, "fit_network", spy_fit_network)
    # Simulate low-quality documents: every other text is uppercased with exclamation marks added.
    texts = [
        (
            generate_prose(i, 60)
            if i % 2
            else generate_prose(i, 60).upper().replace(" ", "!! ")
        )
        for i in range(40)
    ]
    rows = with_edge_case_rows(texts)
    label_rows = [(100 + i, i % 2) for i in range(30)]
    label_rows += [(70, 0), (70, 1), (71, 1), (None, 0), (-3, None), (-2, 7), (999, 0)]
    docs_df = with_conflicting_columns(create_documents_df(any_plan, rows))
    labels_df = with_conflicting_columns(create_df(any_plan, label_rows, LABELS_SCHEMA))
    scored_df = score_documents(
        docs_df,
        fit_classifier(docs_df, labels_df, TrainingConfig(n_steps=300), SMALL_INDEXING),
    )
    assert_passthrough_columns(scored_df)
    actual = collect_rows(scored_df.select("text", "score"))
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= scores[text] == x <= 1 for text, x in actual
    )
    assert (
        scores[None] == scores[""]
        and [scores[t] > 0.5 for t in texts[30:]] == [False, True] * 5
    )
    fit_classifier(
        docs_df, labels_df, TrainingConfig(max_examples=10, n_steps=1), SMALL_INDEXING
    )
    assert (
        captured_labels[0] == [*[0] * 15, 0.5, *[1] * 16]
        and len(captured_labels[1]) == 10
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "a text")])
    untrained = fit_classifier(
        empty_df, create_df(spark, [], LABELS_SCHEMA), indexing=SMALL_INDEXING
    )
    assert_rows_equal(score_documents(empty_df, untrained), [])
    assert_rows_equal(score_documents(single_doc_df, untrained), [(1, "a text", 0.5)])
