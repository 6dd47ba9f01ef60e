"""Prefix filtering for set similarity joins: prune nearly all pairs without shuffling the sets.

Shingles are ordered globally, rarest first. The overlap of two sets is bounded by each set's
``rest``, the length of its suffix starting at their first common shingle. For a match, that shingle
must lie in a short prefix of both sets, and in an even shorter *leading* prefix of the smaller one
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Page
boilerplate consists of frequent shingles that fall outside the prefix, so pages that share only
boilerplate are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.arrays import (
    flatten_to_bytes,
    run_start_mask,
    lengths_to_row_indices,
    concat_ranges,
)
from wedgework.llm.columns import index_range, let
from wedgework.llm.set_sketch import max_differing_registers, count_differing_registers
from wedgework.llm.shingles import SimilarityConfig
from wedgework.llm.tasks import (
    Batches,
    Columns,
    slices_by_weight,
    grouped,
    map_batches,
    rebatch_by_group,
)
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.skew import HotKeys, lookup_join

BLOCK_POSTINGS = 512
_BATCH_POSTINGS, _CHUNK_PAIRS = 1 << 14, 1 << 17
# A token has four kinds of postings: leading (0) or non-leading (1) outside its largest class, and
# leading (2) or non-leading (3) inside it. Entry i lists the kinds that kind i is compared with.
_PARTNERS = [[0, 1, 2, 3], [0, 2], [0, 1], [0]]


def with_prefixes(
    members: MaterializedTable, similarity: SimilarityConfig
) -> MaterializedTable:
    """Return the members that could match another class, with a ``prefix`` array of (token, rest).

    Shingles unique to one class sort first and cannot be the common shingle. Shingles that occur
    in the same members are collapsed into one *token*. The full sets and sketches are dropped.
    """
    shingles = members.df.select(
        "node", "label", "n_shingles", F.explode("shingles").alias("key")
    )
    shared = store(
        shingles.groupBy("key")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("bit_xor(xxhash64(node)) AS token"),
            F.expr("min(label) < max(label) AS is_shared"),
        )
        .where("is_shared")
        .drop("is_shared")
    )

    def build_prefix(tokens: Column) -> Column:
        def can_be_first_match(i: Column) -> Column:
            in_prefix = similarity.is_reached(
                F.col("n_shared") - i, F.col("n_shingles")
            )
            return in_prefix & ~tokens[i].eqNullSafe(F.get(tokens, i - 1))

        def build_posting(i: Column) -> Column:
            return F.struct(
                tokens[i].alias("token"), (F.col("n_shared") - i).alias("rest")
            )

        return F.transform(
            F.filter(index_range(F.size(tokens)), can_be_first_match), build_posting
        )

    prefixes = (
        lookup_join(
            shingles, shared, ["key"], hot=HotKeys.counted(shared.df, ["key"], "n")
        )
        .groupBy("node", "n_shingles")
        .agg(
            F.count("*").alias("n_shared"),
            F.collect_list(F.struct("n", "token")).alias("shared"),
        )
        .where(similarity.is_reached(F.col("n_shared"), F.col("n_shingles")))
        .select("node", let(F.sort_array("shared").token, build_prefix).alias("prefix"))
    )
    output_columns = (
        name for name in members.df.columns if name not in ("shingles", "registers")
    )
    return store(lookup_join(prefixes, members.select(*output_columns), ["node"]))


def find_candidate_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct (node, block, other) rows where block ``other`` has a candidate match.

    ``members`` is the output of ``with_prefixes`` plus a ``block`` column. Pairs that share a token
    are filtered by set size and suffix length, which is exact, and then by their sketches' low bits.
    """
    postings = members.select("*", F.inline("prefix")).drop("prefix")
    tiled = grouped(_partition_into_tiles(postings, similarity))
    schema = "node long, block long, other long"
    return map_batches(
        tiled, partial(_filter_tile_candidates, similarity), schema
    ).distinct()


def _partition_into_tiles(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Hash a frequent token's postings into buckets, with one ``group`` per compared bucket pair."""

    def can_match_size(size_column: str) -> Column:
        return similarity.is_reached(
            F.col("rest"), F.expr(f"n_shingles + {size_column} - rest")
        )

    postings = postings.withColumn("leads", can_match_size("n_shingles"))
    kind_counts = "array(a - major.a, b - major.b, major.a, major.b)"
    n_parts = f"transform({kind_counts}, n -> int(ceil(n / {BLOCK_POSTINGS})))"
    token_stats = store(
        postings.groupBy("token", "label")
        .agg(
            *map(
                F.expr,
                ("count_if(leads) a", "count_if(NOT leads) b", "min(n_shingles) size"),
            )
        )
        .groupBy("token")
        .agg(
            *map(
                F.expr, ("sum(a) a", "sum(b) b", "sum(a + b) n", "min(size) smallest")
            ),
            F.expr("max((a + b AS n, a, b, label)) AS major"),
        )
        .where("a > 0 AND major.n < n")
        .selectExpr(
            *("token", "n", "smallest", "major.label AS major"),
            f"IF(n > {BLOCK_POSTINGS}, {n_parts}, array(1, 0, 0, 0)) AS n_parts",
        )
    )
    return (
        lookup_join(
            postings,
            token_stats,
            ["token"],
            hot=HotKeys.counted(token_stats.df, ["token"], "n"),
        )
        .where(can_match_size("smallest"))
        .selectExpr(
            "*",
            f"IF(n > {BLOCK_POSTINGS}, 2 * int(label = major) + int(!leads), 0) kind",
        )
        .withColumn("part", F.expr("4 * pmod(xxhash64(node), n_parts[kind]) + kind"))
        .withColumn("partner", F.explode(F.lit(_PARTNERS)[F.col("kind")]))
        .withColumn("number", F.explode(index_range(F.expr("n_parts[partner]"))))
        .withColumn("other", F.expr("4L * number + partner"))
        .selectExpr(
            "xxhash64(token, least(part, other), greatest(part, other)) AS group",
            "part <= other AS is_left",
            "part >= other AS is_right",
            *("node", "label", "block", "n_shingles", "rest", "low_bits"),
        )
    )


def _filter_tile_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    max_diff = max_differing_registers(
        similarity.n_registers, similarity.threshold, similarity.risk
    )
    for tiles in rebatch_by_group(batches, _BATCH_POSTINGS):
        columns = "node", "label", "block", "n_shingles", "rest"
        nodes, labels, blocks, sizes, suffix_lengths = (
            tiles[name].to_numpy() for name in columns
        )
        bits = (
            flatten_to_bytes(tiles["low_bits"])[0]
            .view(np.uint64)
            .reshape(len(tiles), 2, -1)
        )
        unique_blocks, codes = np.unique(blocks, return_inverse=True)
        for a, b in _iter_pair_indices(tiles):
            max_overlap = np.minimum(suffix_lengths[a], suffix_lengths[b])
            is_candidate = similarity.is_reached(
                max_overlap, sizes[a] + sizes[b] - max_overlap
            )
            is_candidate &= labels[a] != labels[b]
            a, b = a[is_candidate], b[is_candidate]
            is_candidate = count_differing_registers(bits[a], bits[b]) <= max_diff
            src = np.append(a[is_candidate], b[is_candidate])
            dst = np.append(b[is_candidate], a[is_candidate])
            src, dst = np.divmod(
                np.unique(src * len(unique_blocks) + codes[dst]), len(unique_blocks)
            )
            yield {
                "node": nodes[src],
                "block": blocks[src],
                "other": unique_blocks[dst],
            }


def _iter_pair_indices(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile's pairs, in chunks of bounded size."""
    groups, is_left, is_right = (
        np.asarray(tiles[x]) for x in ("group", "is_left", "is_right")
    )
    order = np.lexsort((is_right, groups))
    starts = np.flatnonzero(run_start_mask(groups))
    ends = np.append(starts[1:], len(groups))
    tile_index = lengths_to_row_indices(ends - starts)
    first_right = ends - np.add.reduceat(is_right, starts, dtype=np.int64)
    pair_starts = np.maximum(first_right[tile_index], np.arange(len(groups)) + 1)
    n_pairs = is_left[order] * (ends[tile_index] - pair_starts)
    for chunk in slices_by_weight(n_pairs, _CHUNK_PAIRS):
        yield np.repeat(order[chunk], n_pairs[chunk]), order[
            concat_ranges(pair_starts[chunk], n_pairs[chunk])
        ]
