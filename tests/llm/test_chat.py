"""Tests for chat formatting: exact output and round trips. All turns are synthetic test data."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from wedgework.llm.chat import format_chats, extract_loss_text, parse_turns
from wedgework.llm.queries import chat_digests

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", *"<|\\>\n$1 😀", "assistant"]


def generate_adversarial_turns() -> list[tuple]:
    rng = Random(0)

    def random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    def random_role() -> str | None:
        return rng.choice(["user", "assistant", "assistant", None, random_text()])

    conv_ids = [None, *range(25)]
    turn_ids = [None, *range(12)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_ids), random_role(), random_text())
        for _ in range(400)
    ]
    return [
        *rows,
        *rows[:20],
        *((99, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]


def group_by_conversation(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [t[2:] for t in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def get_assistant_text(turns) -> str:
    return "".join(text for role, text in turns if role == "assistant")


def test_produces_expected_text_and_loss_spans(spark):
    turns = zip(
        ["user", "user", "assistant", "assistant", "user"],
        ["é<|a", None, "b", "cd", "e"],
    )
    turns_df = with_conflicting_columns(
        create_documents_df(
            spark, [(1, i, *t) for i, t in enumerate(turns)], TURNS_SCHEMA
        )
    )
    (chat,) = format_chats(turns_df).collect()
    assert chat.formatted == (
        "<|im_start|>user\né<\\|a<|im_sep|><|im_end|>\n"
        "<|im_start|>assistant\nb<|im_sep|>cd<|im_end|>\n"
        "<|im_start|>user\ne<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["b", "cd"]


@pytest.mark.parametrize("turns_per_part", [1000, 16])
def test_turns_and_loss_text_round_trip(any_plan, turns_per_part):
    rows = generate_adversarial_turns()
    text_col = F.col("formatted")
    parts_df = format_chats(
        create_documents_df(any_plan, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    turns_col = parse_turns(text_col, F.col("open_role")).alias("turns")
    parsed_df = parts_df.select(
        "*", turns_col, extract_loss_text(text_col, F.col("loss_spans"))
    )
    actual = defaultdict(list)
    for part in sorted(parsed_df.collect(), key=lambda row: row.part):
        assert len(part.turns) <= turns_per_part and part[-1] == get_assistant_text(
            part.turns
        )
        actual[part.conv_id] += map(tuple, part.turns)
    assert actual == group_by_conversation(rows)
    assert "Python" not in parsed_df._jdf.queryExecution().executedPlan().toString()


def test_text_and_loss_mask_are_independent_of_part_size(spark):
    def format_and_concat(turns_per_part: int) -> tuple[dict, dict]:
        turns_df = create_documents_df(
            spark, generate_adversarial_turns(), TURNS_SCHEMA
        )
        parts_df = format_chats(turns_df, turns_per_part=turns_per_part)
        texts, masks = defaultdict(str), defaultdict(list)
        for part in sorted(parts_df.collect(), key=lambda row: row.part):
            offset = len(texts[part.conv_id])
            masks[part.conv_id] += [
                (start + offset, end + offset) for start, end in part.loss_spans
            ]
            texts[part.conv_id] += part.formatted
        return texts, masks

    assert format_and_concat(1000) == format_and_concat(16) == format_and_concat(1)


def test_digests_cover_whole_conversations(spark, small_dir):
    long_conversation = [
        (-5, i, "assistant" if i % 3 else "user", f"<|{i}") for i in range(2500)
    ]
    rows = [*read_table_rows(small_dir, "conversations"), *long_conversation]
    assert_rows_equal(
        chat_digests(create_documents_df(spark, rows, TURNS_SCHEMA)).drop(
            "formatted_chars"
        ),
        (
            (
                conv_id,
                len(turns),
                plain.digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                len(get_assistant_text(turns)),
                plain.digest(get_assistant_text(turns)),
            )
            for conv_id, turns in group_by_conversation(rows).items()
        ),
    )


def test_handles_empty_input(spark):
    assert_rows_equal(chat_digests(create_documents_df(spark, [], TURNS_SCHEMA)), [])
