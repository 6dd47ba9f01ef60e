"""Build a prefix trie of conversations and count the tokens saved by prefix sharing.

A node's 128-bit id is the XOR of the hashes of its turns, each hashed with its position. Unlike a
chained hash, this can be computed block by block, so no task needs a whole conversation. Texts are
hashed map-side and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.randomness import random_bits
from wedgework.llm.columns import (
    WHITESPACE_CHARS,
    PassthroughFrame,
    null_to_empty,
    split_into_words,
)
from wedgework.llm.rollup import subtree_sums
from wedgework.plans.numbering import with_row_number
from wedgework.plans.scratch import scratch_scope, store
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import union_all

_HASH_COLUMNS = ("high", "low")
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of conversation turns.

    ``nodes`` has one row per node, including the empty root:

    - ``node`` and ``parent``, binary ids, and ``depth``, the number of turns;
    - ``conv_id``, the smallest conversation id with this prefix, and ``parent_conv_id``, the same
      for the parent;
    - ``n_convs``, ``n_children``, and the ``n_tokens`` of the last turn;
    - subtree totals, including the node itself: ``n_leaves``, and ``saved_tokens``, the tokens
      saved by processing each node's turn once for all conversations that share it.

    ``ends`` has one row (conv_id, node) per conversation, mapping it to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    n_tokens: str | None = None,
) -> PrefixTrie:
    """Build a trie that merges conversation prefixes with identical roles and texts.

    ``conversations`` may supply additional integer ids for conversations with no turns. Tokens are
    counted by splitting on ASCII whitespace, unless ``n_tokens`` names a column of counts.

    Null roles and texts are treated as empty and null counts as 0. Long texts are not truncated.
    Null turn numbers sort first, ties are broken by role and then by text hash, and duplicate rows
    count as repeated turns. Rows with a null ``conv_id`` are dropped. If there are no
    conversations, the trie has no nodes, not even a root. Other columns are ignored.
    """
    df = PassthroughFrame(
        turns, id=conv_id, turn=turn, role=role, text=text, size=n_tokens or text
    ).df
    token_count = (
        F.coalesce("size", F.lit(0))
        if n_tokens
        else F.size(split_into_words("text", WHITESPACE_CHARS))
    )
    message = (null_to_empty("role"), null_to_empty("text"))
    path = F.col("id").cast("long").alias("path")
    hashes = (
        random_bits(seed, *message).alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    hashed = df.select(
        path,
        "turn",
        message[0].alias("role"),
        token_count.cast("long").alias("n"),
        *hashes,
    )
    with scratch_scope() as store_result:
        hashed = store(hashed.where("path IS NOT NULL")).df
        paths = hashed.select("path")
        if conversations is not None:
            paths = paths.union(
                PassthroughFrame(conversations, id=conv_id).df.select(path).dropna()
            )
        roots = paths.distinct().selectExpr("path", "0L AS depth", "0L AS n")
        path_nodes = store(
            union_all(_steps(hashed), roots.withColumn("node", F.lit(bytes(16))))
        ).df
        terminal_nodes = path_nodes.groupBy(F.col("path").alias("conv_id")).agg(
            F.expr("max_by(node, depth) node")
        )
        return PrefixTrie(
            store_result(_build_nodes(path_nodes)).df, store_result(terminal_nodes).df
        )


def _steps(turns: DataFrame) -> DataFrame:
    """Return one row (path, depth, n, node, parent) per turn.

    A window computes a running XOR within each block of turns, starting from a carry row that
    holds the XOR of all preceding blocks.
    """
    turn_hashes = with_row_number(
        turns, ["path"], ["turn", "role", *_HASH_COLUMNS]
    ).select(
        *("path", "n"),
        F.expr("position + 1 AS depth"),
        F.expr(f"position DIV {settings.hot_key_rows(turns.sparkSession)} AS block"),
        *(F.xxhash64("position", name).alias(name) for name in _HASH_COLUMNS),
    )
    carry_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        turn_hashes.groupBy("path", "block")
        .agg(*(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS))
        .withColumns(
            {name: F.bit_xor(name).over(carry_window) for name in _HASH_COLUMNS}
        )
        .where("block > 0")
    )
    running_window = Window.partitionBy("path", "block").orderBy("depth")
    running_xor = {name: F.bit_xor(name).over(running_window) for name in _HASH_COLUMNS}
    node = _encode_node_id(running_xor.values())
    parent = _encode_node_id(running_xor[h].bitwiseXOR(F.col(h)) for h in _HASH_COLUMNS)
    return (
        union_all(turn_hashes, carries)
        .select("path", "depth", "n", node.alias("node"), parent.alias("parent"))
        .where("depth IS NOT NULL")
    )


def _encode_node_id(hash_parts: Iterable[Column]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(part), 16, "0") for part in hash_parts)))


def _build_nodes(path_nodes: DataFrame) -> DataFrame:
    merged = store(
        path_nodes.groupBy("node", "parent", "depth").agg(
            F.min("path").alias("path"),
            F.count("*").alias("n_convs"),
            F.max("n").alias("n_tokens"),
        )
    ).df
    child_counts = merged.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = store(merged.join(child_counts, "node", "left").fillna(0, "n_children"))
    node_metrics = (
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * n_tokens AS saved_tokens",
    )
    totals = subtree_sums(
        nodes.df.selectExpr("*", *node_metrics), path_nodes, _TOTAL_COLUMNS
    )
    parents = nodes.where("n_children > 0").select(parent="node", parent_conv_id="path")
    hot_keys = HotKeys.counted(nodes.df, ["node"], "n_children")
    return lookup_join(
        nodes.df.join(totals, "node"), parents, ["parent"], "left", hot_keys
    ).selectExpr(
        *("node", "parent", "depth", "path AS conv_id", "parent_conv_id"),
        *("n_convs", "n_children", "n_tokens", *_TOTAL_COLUMNS),
    )
