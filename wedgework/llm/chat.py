"""Format chat turns as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message:

    <|im_start|>user\\nfirst turn<|im_sep|>second turn<|im_end|>\\n

Text is escaped so that it cannot inject a special token and turns round-trip exactly: a
backslash is inserted between the two characters of ``<|``, and likewise into ``<\\|``,
``<\\\\|`` and so on. Roles are URL-encoded, which leaves typical role names unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.columns import PassthroughFrame, index_range, let, null_to_empty
from wedgework.plans.numbering import with_row_number
from wedgework.plans.scratch import store
from wedgework.plans.skew import HotKeys, lookup_join

START = "<|im_start|>"
BREAK = "<|im_sep|>"
END = "<|im_end|>\n"
_SORT_COLUMNS = ["lacks_turn", "turn", "role", "text"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def format_chats(
    turns: DataFrame,
    *,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1000,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Format conversations as rows of (conv_id, part, n_parts, open_role, formatted, loss_spans).

    ``loss_spans`` holds the code point range [``start``, ``end``) of the text of each turn whose
    role is in ``trained_roles``. Most conversations produce one row. Those with more than
    ``turns_per_part`` turns are split into parts, numbered from 0, to bound what a task collects.
    Concatenating the parts gives the same transcript regardless of the split points. ``open_role``
    is the role of the message continued from the previous part, if any.

    A null text or role is treated as empty, and long texts are not truncated. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows become duplicate turns. Rows
    with a null ``conv_id`` form one conversation. Empty input produces empty output. Other columns
    are ignored.
    """
    turns_df = PassthroughFrame(
        turns, id=conv_id, turn=turn, role=role, text=text
    ).df.select(
        F.struct("id").alias("conversation"),
        F.isnull("turn").alias("lacks_turn"),
        "turn",
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )

    def escape_turn(raw_turn: Column) -> Column:
        return F.struct(
            F.url_encode(raw_turn.role).alias("role"),
            F.regexp_replace(raw_turn.text, r"<(\\*+\|)", r"<\\$1").alias("text"),
            raw_turn.role.isin(list(trained_roles)).alias("is_trained"),
        )

    def render_part(sorted_turns: Column) -> Column:
        open_role = F.url_encode("open_role")
        formatted = _format_messages(
            sorted_turns, open_role.isNotNull(), F.col("stays_open")
        ).alias("formatted")
        return F.struct(
            formatted, _compute_loss_spans(sorted_turns, open_role).alias("loss_spans")
        )

    return (
        _split_into_parts(turns_df, turns_per_part)
        .groupBy("conversation", "part", "n_parts")
        .agg(
            F.expr(
                f"sort_array(collect_list(IF(side = 0, ({', '.join(_SORT_COLUMNS)}), NULL))) AS turns"
            ),
            F.expr("collect_list(IF(side < 0, role, NULL)) AS before"),
            F.expr("collect_list(IF(side > 0, role, NULL)) AS after"),
        )
        .withColumn(
            "open_role", F.expr("IF(before = array(turns[0].role), before[0], NULL)")
        )
        .withColumn("stays_open", F.expr("after = array(element_at(turns, -1).role)"))
        .select(
            *(
                F.col("conversation.id").alias("conv_id"),
                "part",
                "n_parts",
                "open_role",
            ),
            F.inline(F.array(let(F.transform("turns", escape_turn), render_part))),
        )
    )


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation, or a part with its ``open_role``, into (role, text) turns."""
    if open_role is not None:
        remainder = F.substr(formatted, F.lit(len(BREAK) + 1))
        formatted = F.coalesce(
            F.concat(_format_header(F.url_encode(open_role)), remainder), formatted
        )

    def parse_message(message: Column) -> Column:
        def build_turns(header_and_body: Column) -> Column:
            role = F.url_decode(
                F.substr(header_and_body[0], F.lit(len(START) + 1))
            ).alias("role")
            texts = F.split(header_and_body[1], re.escape(BREAK))
            return F.transform(
                texts, lambda text: F.struct(role, _unescape(text).alias("text"))
            )

        return let(F.split(message, "\n", 2), build_turns)

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(F.substring(formatted, span.start + 1, span.end - span.start))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _format_header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only multi-part conversations need their turns ranked.

    Each part also includes the preceding and following turn, with ``side`` set to -1 and 1.
    """
    key = ["conversation"]
    single_part_cols = {
        "part": F.expr("0L"),
        "n_parts": F.expr("1L"),
        "side": F.expr("0L"),
    }
    long_chats = store(
        df.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > turns_per_part)
    )
    if not long_chats.n_rows:
        return df.withColumns(single_part_cols)
    joined_df = lookup_join(
        df, long_chats, key, "left", HotKeys.counted(long_chats.df, key, "n")
    )
    prev_position = "greatest(position - 1, 0)"
    next_position = "least(position + 1, n - 1)"
    part_range = f"sequence({prev_position} DIV {turns_per_part}, {next_position} DIV {turns_per_part})"
    parts_df = (
        with_row_number(joined_df.where("n IS NOT NULL"), key, _SORT_COLUMNS)
        .selectExpr(
            "*",
            f"explode({part_range}) AS part",
            f"(n - 1) DIV {turns_per_part} + 1 AS n_parts",
        )
        .selectExpr(
            *df.columns,
            "part",
            "n_parts",
            f"position DIV {turns_per_part} - part AS side",
        )
    )
    return (
        joined_df.where("n IS NULL")
        .drop("n")
        .withColumns(single_part_cols)
        .unionByName(parts_df)
    )


def _format_messages(turns: Column, is_open: Column, stays_open: Column) -> Column:
    """Group consecutive turns with the same role and format each group as one message."""

    def append_run_start(acc: Column, i: Column) -> Column:
        same_role = turns[i].role == F.get(turns, i - 1).role
        return F.when(same_role, acc).otherwise(F.array_append(acc, i))

    def format_message(start: Column, end: Column) -> Column:
        run = F.slice(turns, start + 1, F.coalesce(end, F.size(turns)) - start)
        header = F.when(is_open & (start == 0), BREAK).otherwise(
            _format_header(turns[start].role)
        )
        terminator = F.when(stays_open & end.isNull(), "").otherwise(END)
        return F.concat(header, F.array_join(run.text, BREAK), terminator)

    run_starts = F.aggregate(
        index_range(F.size(turns)), F.array().cast("array<int>"), append_run_start
    )
    messages = let(
        run_starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), format_message)
    )
    return F.array_join(messages, "")


def _compute_loss_spans(turns: Column, open_role: Column) -> Column:
    """Compute loss spans from string lengths, mirroring the layout of ``_format_messages``."""

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        terminator_length = F.when(acc.role.isNull(), 0).otherwise(len(END))
        prefix_length = terminator_length + len(START) + F.length(turn.role) + 1
        start = acc.end + F.when(turn.role == acc.role, len(BREAK)).otherwise(
            prefix_length
        )
        end = start + F.length(turn.text)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.is_trained, extended_spans).otherwise(acc.spans)
        return F.struct(turn.role.alias("role"), end.alias("end"), spans.alias("spans"))

    initial_state = F.struct(
        open_role.alias("role"),
        F.lit(0).alias("end"),
        F.array().cast(_SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(turns, initial_state, accumulate_turn).spans
