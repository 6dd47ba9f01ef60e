"""Remove every repeated passage from a corpus using sharded suffix arrays.

Identical windows have identical anchors (see ``anchors``), so the corpus's suffix array can be
partitioned by anchor into independent shards. Each pass has four steps:

1. Deduplicate the texts, flag those with duplicates, and split each into anchored fragments once.
2. Group the fragments by anchor, without their bytes. A window whose anchor occurs once is unique.
   For the remaining fragments, fetch the bytes of just one representative per distinct content.
3. Sort each shard's suffixes by bucket-pointer refinement, and report each window that equals a
   neighbor in sort order or belongs to a duplicated text or fragment.
4. Split any anchor too frequent for one shard across several. Each of those shards forwards one
   copy of each distinct window to the next pass, whose longer anchors separate them.

The last pass uses the whole window as its anchor, so it sees at most one copy per earlier shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wedgework import settings
from wedgework.functions.randomness import random_below
from wedgework.llm.anchors import iter_fragments
from wedgework.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_true_runs,
)
from wedgework.llm.columns import PassthroughFrame, let, null_to_empty
from wedgework.llm.suffixes import equal_windows, sort_suffixes
from wedgework.llm.tasks import (
    Batches,
    Columns,
    byte_lengths,
    grouped,
    map_batches,
    rebatch_by_group,
)
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.skew import PARTS_PER_PARTITION, HotKeys, lookup_join

_SHARD_BYTES, _ROW_BYTES = 1 << 19, 32
_FRAGMENTS = "digest binary, start int, n_bytes int, content long, part long, is_dealt boolean, n int"
_NO_GIANTS = pa.table({"part": [0], "n_parts": [1]}).slice(1)


def remove_repeats(
    documents: DataFrame, length: int = 200, *, text: str = "text"
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Adds ``n_bytes``, ``spans`` (the maximal removed ranges
    as byte offsets ``start`` and exclusive ``end``) and ``kept_bytes``, which is binary because a
    span may end inside a multi-byte character.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    searched in full. Each row is a separate document regardless of its id, so duplicate rows count
    as repeats of each other. Empty input gives empty output. Other columns pass through, including
    nulls, unless a result column replaces them.
    """
    if not 8 <= length <= 1 << 16:
        raise ValueError("length must be between 8 and 65536 bytes.")
    passthrough = PassthroughFrame(documents, text=text)
    texts = _with_content_hash(
        passthrough.df.withColumn("bytes", null_to_empty("text").cast("binary"))
    )
    spans = _find_repeated_spans(
        texts, length, (length // 4, length - length // 8, length)
    ).df
    # Most texts in a crawl contain a repeat, so always use a shuffle join for the spans.
    with_spans = lookup_join(
        texts, SizedFrame(spans), ["digest"], "left", HotKeys.sampled(["digest"], texts)
    )
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    result_columns = {
        "n_bytes": F.octet_length("bytes").cast("long"),
        "spans": F.col("spans"),
        "kept_bytes": let(
            F.col("bytes"), lambda data: _remove_spans(data, F.col("spans"))
        ),
    }
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", empty_spans))
    return passthrough.restore(with_spans.withColumns(result_columns), *result_columns)


def _with_content_hash(df: DataFrame) -> DataFrame:
    """Add a ``digest`` column holding the first 128 bits of the SHA-256 of ``bytes``.

    The digest must be non-nullable. Otherwise a join would push a filter into one of the two
    consumers of ``_deduplicate_texts``, preventing them from reusing its shuffle.
    """
    digest = F.substring(F.unhex(F.sha2("bytes", 256)), 1, 16)
    return df.withColumn("digest", F.coalesce(digest, F.lit(b"")))


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int]
) -> MaterializedTable:
    """Return (digest, spans) for each distinct text with a repeat, one pass per anchor length."""
    with scratch_scope() as store_result:
        pass_result = store(
            _run_search_pass(texts, length, anchor_lengths[0]), n_open="count(bytes)"
        )
        repeated_spans = pass_result.df.where("bytes IS NULL").drop("bytes")
        if pass_result.metrics["n_open"]:
            unresolved = pass_result.df.dropna().selectExpr(
                "digest AS owner", "start AS shift", "bytes"
            )
            passages = _with_content_hash(unresolved)
            passage_spans = _find_repeated_spans(passages, length, anchor_lengths[1:])
            repeated_spans = repeated_spans.union(
                lookup_join(
                    passages,
                    passage_spans,
                    ["digest"],
                    hot=HotKeys.among(["digest"], passages),
                )
                .select("owner", "shift", F.inline("spans"))
                .selectExpr("owner", "shift + start", "shift + end")
            )
        span_list = F.collect_list(F.struct("start", "end"))
        return store_result(
            repeated_spans.groupBy("digest").agg(let(span_list, _merged).alias("spans"))
        )


def _run_search_pass(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Run one pass, returning repeated spans (null ``bytes``) and passages for the next pass."""
    texts = texts.where(F.octet_length("bytes") >= length)
    shard_rows, hot_anchors = 1 << 62, _NO_GIANTS
    if gram < length:
        shard_rows = settings.hot_key_rows(texts.sparkSession)
        hot_anchors = _find_hot_anchors(texts, length, gram, shard_rows)
    distinct_texts = _deduplicate_texts(texts)
    routes = _routes(
        _build_fragments(distinct_texts, length, gram, hot_anchors), shard_rows
    )

    def attach_fragment_bytes(data: Column) -> Column:
        def with_bytes(route: Column) -> Column:
            fragment_bytes = F.substring(data, route.start + 1, route.n_bytes)
            return route.withField("bytes", F.when(route.is_example, fragment_bytes))

        return F.transform("routes", with_bytes)

    routed = (
        distinct_texts.join(routes, "digest")
        .select(
            "digest", "is_copied", F.inline(let(F.col("bytes"), attach_fragment_bytes))
        )
        .drop("n_bytes", "is_example")
    )
    schema = "digest binary, start int, end int, bytes binary"
    return map_batches(grouped(routed), partial(_search_shards, length=length), schema)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return one row per distinct text. Duplicates are combined map-side, before the shuffle."""
    return texts.groupBy("digest").agg(
        F.first("bytes").alias("bytes"), (F.count("*") > 1).alias("is_copied")
    )


def _build_fragments(
    distinct_texts: DataFrame, length: int, gram: int, giants: pa.Table
) -> DataFrame:
    return map_batches(
        distinct_texts,
        partial(_extract_anchored_fragments, length, gram, giants),
        _FRAGMENTS,
    )


def _find_hot_anchors(
    texts: DataFrame, length: int, gram: int, shard_rows: int
) -> pa.Table:
    """Sample the texts to find the most frequent anchors and the number of salt buckets for each.

    A few per partition are enough, since no remaining anchor can then dominate a partition. Hot
    anchors only affect how fragments are partitioned, not the result.
    """
    sample_one_in = max(1, shard_rows // 10)
    max_parts = PARTS_PER_PARTITION * settings.shuffle_partitions(texts.sparkSession)
    sample = _deduplicate_texts(
        texts.where(random_below(sample_one_in, 0, "digest") == 0)
    )
    return (
        _build_fragments(sample, length, gram, _NO_GIANTS)
        .groupBy("part")
        .agg(F.ceil(F.count("*") * sample_one_in / shard_rows).alias("n_parts"))
        .where("n_parts > 1")
        .orderBy(F.desc("n_parts"), "part")
        .limit(max_parts)
        .withColumn("n_parts", F.least("n_parts", F.lit(max_parts)))
        .toArrow()
    )


def _routes(fragments: DataFrame, shard_rows: int) -> DataFrame:
    """Collect each text's fragments whose anchor may repeat, assigning each a shard ``group``.

    Within a group, the first fragment with a given ``content`` is its representative
    (``is_example``).
    """
    ordered_window = Window.partitionBy("part").orderBy("content", "digest", "start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    route = F.struct(
        *("start", "n_bytes", "content"),
        F.expr(f"xxhash64(part, place DIV {shard_rows}) AS group"),
        F.expr(f"is_dealt OR n_rows > {shard_rows} AS is_split"),
        F.expr(f"place % {shard_rows} = 0 OR content != previous AS is_example"),
    )
    ranked = fragments.select(
        "*",
        (F.row_number().over(ordered_window) - 1).alias("place"),
        F.lag("content").over(ordered_window).alias("previous"),
        F.count("*").over(full_window).alias("n_rows"),
    )
    candidates = ranked.where("is_dealt OR n_rows > 1 OR n > 1")
    return candidates.groupBy("digest").agg(F.collect_list(route).alias("routes"))


def _extract_anchored_fragments(
    length: int, gram: int, giants: pa.Table, batches: Batches
) -> Iterator[Columns]:
    """Yield fragments keyed by anchor (``part``), salting hot anchors with the text's digest."""
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["bytes"])
        if not (chunks := list(iter_fragments(data, offsets, length, gram))):
            continue
        text_idx, start, n_bytes, anchor, n_positions = map(
            np.concatenate, zip(*chunks, strict=True)
        )
        n_parts = (
            giants["n_parts"].take(pc.index_in(anchor, giants["part"])).fill_null(1)
        )
        n_parts = n_parts.to_numpy().astype(np.uint64)
        salts = flatten_to_bytes(batch["digest"])[0].view(np.uint64)[::2]
        byte_starts = offsets[text_idx] + start
        view = memoryview(data)
        fragment_bytes = map(
            view.__getitem__,
            map(slice, byte_starts.tolist(), (byte_starts + n_bytes).tolist()),
        )
        yield {
            "digest": batch["digest"].take(text_idx),
            "start": start,
            "n_bytes": n_bytes,
            "content": np.fromiter(
                map(xxh3_64_intdigest, fragment_bytes), np.uint64
            ).view(np.int64),
            "part": anchor ^ (salts[text_idx] % n_parts * GOLDEN_GAMMA).view(np.int64),
            "is_dealt": n_parts > 1,
            "n": n_positions + np.asarray(batch["is_copied"])[text_idx],
        }


def _search_shards(batches: Batches, length: int) -> Iterator[Columns]:
    def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
        return byte_lengths(batch["bytes"]) + _ROW_BYTES

    for shard in rebatch_by_group(batches, _SHARD_BYTES, estimate_row_bytes):
        yield from _search_shard(shard, length)


def _search_shard(shard: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Find repeats by suffix-sorting the shard's distinct fragments, weighted by frequency."""
    content_hashes = shard["content"].to_numpy()
    representatives = np.flatnonzero(shard["bytes"].is_valid())
    distinct_hashes, first_indices = np.unique(
        content_hashes[representatives], return_index=True
    )
    fragment_of_row = distinct_hashes.searchsorted(content_hashes)
    data, offsets = flatten_to_bytes(
        shard["bytes"].take(representatives[first_indices])
    )
    is_copied, is_split = (
        np.asarray(shard[name]) for name in ("is_copied", "is_split")
    )
    fragment_of_byte = lengths_to_row_indices(np.diff(offsets))

    suffixes = sort_suffixes(data, length)
    is_window = np.arange(len(data)) + length <= offsets[1:][fragment_of_byte]
    windows = suffixes[is_window[suffixes]]
    is_first = ~equal_windows(data, windows, length)
    window_groups = np.cumsum(is_first)
    weights = np.bincount(fragment_of_row, 1 + is_copied)[fragment_of_byte[windows]]

    def build_spans(
        window_starts: np.ndarray, rows: np.ndarray, with_bytes: bool
    ) -> Columns:
        """Merge consecutive ``window_starts`` into spans, with text offsets for each of ``rows``."""
        mask = np.zeros(len(data), bool)
        mask[window_starts] = True
        run_starts, run_ends = find_true_runs(mask)
        bounds = run_starts.searchsorted(offsets)
        n_runs = np.diff(bounds)[fragment_of_row[rows]]
        run = concat_ranges(bounds[fragment_of_row[rows]], n_runs)
        row = np.repeat(rows, n_runs)
        run_starts, n_bytes = (
            run_starts[run],
            run_ends[run] - run_starts[run] + length - 1,
        )
        start = (
            shard["start"].to_numpy()[row] + run_starts - offsets[fragment_of_row[row]]
        )
        content = pa.nulls(len(row), pa.binary())
        if with_bytes:
            content = to_binary_array(
                data[concat_ranges(run_starts, n_bytes)], lengths_to_offsets(n_bytes)
            )
        digest = shard["digest"].take(row)
        return {
            "digest": digest,
            "start": start,
            "end": start + n_bytes,
            "bytes": content,
        }

    yield build_spans(
        windows[np.bincount(window_groups, weights)[window_groups] > 1],
        np.arange(len(shard)),
        False,
    )
    if is_split.any():
        split_rows = np.flatnonzero(is_split)
        _, first_per_fragment = np.unique(
            fragment_of_row[split_rows], return_index=True
        )
        yield build_spans(windows[is_first], split_rows[first_per_fragment], True)


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted(pairs: Column) -> Column:
        opening_spans = F.filter(
            pairs, lambda p, i: (i == 0) | (p.start > F.get(pairs, i - 1).end)
        )
        closing_spans = F.filter(
            pairs,
            lambda p, i: F.coalesce(F.get(pairs, i + 1).start > p.end, F.lit(True)),
        )
        return _zip_spans(opening_spans.start, closing_spans.end)

    return let(
        _zip_spans(F.sort_array(spans.start), F.sort_array(spans.end)), merge_sorted
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from ``data``. Casts between binary and string are lossless."""
    gaps = _zip_spans(
        F.array_prepend(spans.end, 0), F.array_append(spans.start, F.octet_length(data))
    )
    segments = F.transform(
        gaps, lambda gap: F.substring(data, gap.start + 1, gap.end - gap.start)
    )
    return F.array_join(segments.cast("array<string>"), "").cast("binary")


def _zip_spans(starts: Column, ends: Column) -> Column:
    return F.arrays_zip(starts, ends).cast("array<struct<start: int, end: int>>")
