"""Find the remaining similarity edges among candidates without materializing every pair.

Members are partitioned into blocks, and each pair of blocks forms a tile of bounded size. A full
shingle set is shuffled to a tile only if ``prefix_filter`` finds a candidate match in the other
block. Each set is therefore shuffled at most once per candidate edge, or once per block when there
are many candidates. A tile emits only edges that merge components, so it has fewer edges than
members.

Similar members usually have the same ``home`` key and share its blocks. The largest component for
each key gets dedicated blocks, so the cost of a huge near-duplicate cluster with a few outliers is
roughly linear in its row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.llm.arrays import flatten_to_bytes, lengths_to_offsets, concat_ranges
from wedgework.llm.prefix_filter import find_candidate_blocks
from wedgework.llm.set_sketch import REGISTER, JointEstimate
from wedgework.llm.shingles import SimilarityConfig
from wedgework.llm.tasks import Batches, Columns, grouped, map_batches, rebatch_by_group
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.skew import HotKeys, lookup_join

BLOCK_MEMBERS = 256
_SHINGLES_PER_MEMBER = 2048


def links_between_classes(
    members: DataFrame, shingle_sets: MaterializedTable, similarity: SimilarityConfig
) -> DataFrame:
    """Return label edges (src, dst) that connect all components with similar members.

    ``members`` is the output of ``prefix_filter.with_prefixes`` plus a ``home`` column.
    ``shingle_sets`` holds the sketch registers and shingles of each node.
    """
    candidates = store(find_candidate_blocks(_assign_blocks(members), similarity)).df
    full_sets = shingle_sets.select("node", "label", "registers", "shingles")
    tiled = lookup_join(
        candidates, full_sets, ["node"], hot=HotKeys.among(["node"], candidates)
    ).selectExpr(
        "xxhash64(least(block, other), greatest(block, other)) AS group",
        "block <= other AS is_left",
        "block >= other AS is_right",
        *("label", "registers", "shingles"),
    )
    return map_batches(
        grouped(tiled), partial(_search_tiles, similarity), "src long, dst long"
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    load = (
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_MEMBER, F.lit(1)) / BLOCK_MEMBERS
    )
    block_counts = store(
        members.groupBy("home", "label")
        .agg(F.sum(load).alias("load"), F.count("*").alias("n"))
        .groupBy("home")
        .agg(
            F.expr("max_by(label, load) AS major"),
            F.expr("IF(sum(load) > 1, ceil(max(load)), 0) AS n_major"),
            F.expr("greatest(ceil(sum(load) - max(load)), 1) AS n_minor"),
            F.expr("sum(n) AS n"),
        )
    )
    block_index = F.expr(
        "IF(label = major AND n_major > 0, n_minor + pmod(xxhash64(node), n_major),"
        " pmod(xxhash64(node), n_minor))"
    )
    joined = lookup_join(
        members,
        block_counts,
        ["home"],
        hot=HotKeys.counted(block_counts.df, ["home"], "n"),
    )
    return joined.select(
        *members.columns, F.xxhash64("home", block_index).alias("block")
    )


def _search_tiles(similarity: SimilarityConfig, batches: Batches) -> Iterator[Columns]:
    for tile in rebatch_by_group(batches, limit=1):
        if edges := list(_spanning_links(tile, similarity)):
            yield dict(zip(("src", "dst"), np.array(edges).T, strict=True))


def _spanning_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges by comparing each left member with right members of other components."""
    labels = tile["label"].to_numpy().copy()
    registers = (
        flatten_to_bytes(tile["registers"])[0].view(REGISTER).reshape(len(tile), -1)
    )
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    encoded = tile["shingles"].flatten().dictionary_encode()
    offsets = lengths_to_offsets(sizes)
    shingles = encoded.indices.to_numpy()
    in_left_set = np.zeros(len(encoded.dictionary), bool)
    is_pending = np.array(tile["is_right"])
    for left in np.flatnonzero(tile["is_left"]):
        is_pending[left] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[left]))
        if not len(candidates):
            continue
        estimate = JointEstimate(
            registers[left], registers[candidates], sizes[left], sizes[candidates]
        )
        candidates = candidates[
            estimate.may_reach(similarity.threshold, similarity.risk)
        ]
        left_shingles = shingles[offsets[left] : offsets[left + 1]]
        in_left_set[left_shingles] = True
        is_shared = in_left_set[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_left_set[left_shingles] = False
        n_common = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.is_reached(n_common, sizes[left] + sizes[candidates] - n_common)
        ]
        matched_labels = np.unique(labels[matches])
        yield from ((labels[left], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[left]
