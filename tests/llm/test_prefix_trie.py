"""Tests for prefix tries and their rollup against a brute-force reference. All turns are synthetic."""

from __future__ import annotations

from math import log2
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from wedgework import settings as tuning
from wedgework.llm import rollup
from wedgework.llm.digests import compute_id_digests
from wedgework.llm.prefix_trie import build_prefix_trie
from wedgework.llm.queries import trie_digests
from wedgework.session import overridden

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_matches_reference(spark, conversations: dict):
    rows = [
        (c, 3 * i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    normalized = {
        c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()
    }
    ids_df = create_df(spark, zip([*conversations, None]), "conv_id bigint")
    assert_rows_equal(
        trie_digests(create_documents_df(spark, rows, TURNS_SCHEMA), ids_df),
        plain.trie_nodes(normalized),
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 3, 9, 200]), min_size=1, max_size=150))
def test_centroid_decomposition_covers_each_ancestor_once_with_logarithmic_depth(
    parent_offsets,
):
    parents = np.maximum(np.arange(len(parent_offsets)) - parent_offsets, -1)
    expected = np.eye(len(parent_offsets), dtype=int)
    actual = np.zeros((len(parent_offsets),) * 2, int)
    for node in np.flatnonzero(parents >= 0):
        expected[node] += expected[parents[node]]
    levels = list(rollup.centroid_levels(parents))
    for nodes, roots, on_spine, is_below in levels:
        actual[np.ix_(nodes, nodes)] += np.outer(is_below, on_spine) & (
            roots[:, None] == roots
        )
    assert (actual == expected).all() and len(levels) <= log2(len(parent_offsets)) + 1


def test_highly_branched_trie_matches_reference(any_plan):
    rng = Random(0)
    turns = [
        ("user", "a b"),
        ("user", "a b"),
        ("usera", " b"),
        ("assistant", "a b"),
        (None, None),
    ]
    conv_ids = [-(2**63), *range(-4, 14), 2**63 - 1]
    assert_matches_reference(
        any_plan, {c: rng.choices(turns, k=c % 5) for c in conv_ids}
    )


def test_long_chain_is_halved_until_it_fits_in_one_task(spark, monkeypatch):
    max_node_counts = []
    original_split = rollup._split

    def record_max_node_count(df, *args):
        max_node_counts.append(df.selectExpr("max(n_nodes)").first()[0])
        return original_split(df, *args)

    monkeypatch.setattr(rollup, "_split", record_max_node_count)
    chain = [("user", f"turn {i % 7}") for i in range(300)]
    branches = {c: [*chain[: 23 * c], ("assistant", "no")] for c in range(13)}
    edge_case_turns = [("user", text) for text in EDGE_CASE_TEXTS]
    with overridden(spark, {tuning.HOT_KEY_ROWS: "50"}):
        assert_matches_reference(
            spark,
            {**branches, 6: chain, 20: chain, 21: edge_case_turns, 22: edge_case_turns},
        )
    assert len(max_node_counts) == 3 and all(
        2 * b <= a for a, b in zip(max_node_counts, max_node_counts[1:])
    )


def test_ties_duplicates_custom_token_counts_and_conflicting_columns(spark):
    ordered_turns = [(None, "z", "first", 7), (0, "a", "tie", None), (0, "b", "tie", 2)]
    rows = [(1, *turn) for turn in [*ordered_turns, ordered_turns[-1]]] + [
        (None, 0, "a", "stray", 1)
    ]
    rows += [(2, i, *turn[1:]) for i, turn in enumerate(ordered_turns)]
    turns_df = with_conflicting_columns(
        create_documents_df(spark, rows, f"{TURNS_SCHEMA}, length int")
    )
    trie = build_prefix_trie(turns_df, n_tokens="length")
    assert_rows_equal(
        trie.nodes.select("depth", "n_convs", "n_tokens", "saved_tokens"),
        [(0, 2, 0, 9), (1, 2, 7, 9), (2, 2, 0, 2), (3, 2, 2, 2), (4, 1, 2, 0)],
    )
    depths = dict(collect_rows(trie.nodes.select("node", "depth")))
    assert {conv_id: depths[node] for conv_id, node in collect_rows(trie.ends)} == {
        1: 4,
        2: 3,
    }


def test_empty_input(spark):
    assert_rows_equal(trie_digests(create_documents_df(spark, [], TURNS_SCHEMA)), [])


def test_long_id_list_is_hashed_in_chunks(spark):
    ids = range(-300_000, 300_000, 3)
    ids_df = spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "pmod(id, 2) AS parity", "id"
    )
    expected = [
        (p, plain.digest(",".join(str(i) for i in ids if i % 2 == p))) for p in (0, 1)
    ]
    assert_rows_equal(compute_id_digests(ids_df, "parity", "id"), expected)
