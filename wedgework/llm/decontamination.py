"""Detect benchmark text in training documents, using one FM-index per document shard.

Each task indexes the words of its documents one shard at a time and runs a backward search for the
benchmark's windows. The benchmark is the query set. Spark splits it into blocks of bounded size and
distributes them to the executors' disks, where tasks read them one at a time. Documents are
therefore read and indexed once and never shuffled, regardless of the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_true_runs,
)
from wedgework.llm.columns import SEPARATORS, PassthroughFrame
from wedgework.llm.fm_index import FMIndex
from wedgework.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    make_arrow_udf,
    slices_by_bytes,
)
from wedgework.llm.words import TokenizedBatch, split_words
from wedgework.plans.scratch import new_scratch_path
from wedgework.sources.tables import write_table

RESULT_COLUMNS = ("n_words", "n_hit", "spans", "item_ids", "clean_text", "contaminated")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>, clean_text string"
_BLOCKS_SCHEMA = "vocabulary array<binary>, codes array<int>, n_words array<int>, item_ids array<string>"
# Index symbols: document separator, out-of-vocabulary word, and start of the shard's vocabulary.
_SEPARATOR, _ABSENT, _FIRST_WORD = 1, 2, 3
_Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds, and the shard and block sizes used by the search.

    A window is ``window`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document is contaminated if matching windows cover at least one word and at least
    ``min_share`` of its words.
    """

    window: int = 13
    min_share: float = 0.05
    shard_bytes: int = 4 << 20
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if self.window < 1 or not 0 <= self.min_share <= 1:
            raise ValueError("window must be positive, and min_share between 0 and 1.")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    text: str = "text",
) -> DataFrame:
    """Flag the words in each document that match a window of the ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds
    ``n_words``, ``n_hit``, the merged ``spans`` of matched words (``start``, exclusive ``end``),
    the matched ``item_ids`` as sorted strings, ``clean_text`` with the spans removed, and
    ``contaminated``.

    Null and empty texts in either input have no words, and long texts are not truncated. Items
    that share an id count as one item; items with a null id still match but are not listed. Each
    document row is evaluated independently, including duplicates, and either input may be empty.
    Other columns pass through unless a result column replaces them.
    """
    frame = PassthroughFrame(documents, text=text)
    return frame.restore(
        _with_contamination_columns(frame.df, benchmark, rule), *RESULT_COLUMNS
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    text: str = "text",
) -> DataFrame:
    """Drop rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    frame = PassthroughFrame(documents, text=text)
    return frame.restore(
        _with_contamination_columns(frame.df, benchmark, rule).where("NOT contaminated")
    )


def _with_contamination_columns(
    df: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    search_fn = partial(
        _search_shards, _distribute_benchmark_blocks(benchmark, rule.block_bytes), rule
    )
    matches = F.col("found")
    min_share = Fraction(rule.min_share).limit_denominator(1_000_000)
    meets_threshold = (
        matches.n_hit * min_share.denominator >= matches.n_words * min_share.numerator
    )
    result_cols = {
        **{name: matches[name] for name in ("n_words", "n_hit", "spans")},
        "item_ids": F.sort_array(F.array_distinct(matches.item_ids)),
        "clean_text": F.coalesce(matches.clean_text, "text"),
        "contaminated": (matches.n_hit > 0) & meets_threshold,
    }
    search_udf = make_arrow_udf(df.sparkSession, search_fn, _MATCHES_SCHEMA)
    return df.withColumn("found", search_udf("text")).withColumns(result_cols)


def _distribute_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Write the benchmark with one row per block, and return the names of its ``SparkFiles``."""

    def encode_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slices_by_bytes(batch["text"], block_bytes):
                words = split_words(batch["text"][row_slice], SEPARATORS)
                block = {
                    "vocabulary": words.spellings,
                    "codes": words.codes,
                    "n_words": np.diff(words.offsets),
                    "item_ids": batch["id"][row_slice],
                }
                yield {
                    name: _lists(np.array([0, len(values)]), values)
                    for name, values in block.items()
                }

    spark = benchmark.sparkSession
    items_df = benchmark.where("text != ''").selectExpr("string(item_id) AS id", "text")
    n_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks_df = map_batches(
        items_df.repartition(n_bytes // block_bytes + 1), encode_blocks, _BLOCKS_SCHEMA
    )
    files = write_table(blocks_df, new_scratch_path(spark, "benchmark")).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rpartition("/")[2] for file in files]


@dataclass(frozen=True)
class _BenchmarkWindows:
    """A block of the benchmark. Window ``i`` is ``codes[starts[i]:ends[i]]`` of ``items[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.RecordBatch, window_size: int) -> _BenchmarkWindows:
        vocabulary, codes, n_words, item_ids = (
            column.flatten() for column in block.columns
        )
        n_words = n_words.to_numpy().astype(np.int64)
        n_windows = np.maximum(n_words - window_size + 1, n_words > 0)
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows)
        items = lengths_to_row_indices(n_windows)
        ends = starts + np.minimum(n_words, window_size)[items]
        return cls(vocabulary, codes.to_numpy(), starts, ends, items, item_ids)


def _read_blocks(files: list[str], window_size: int) -> Iterator[_BenchmarkWindows]:
    for name in files:
        with pq.ParquetFile(SparkFiles.get(name)) as file:
            for block in file.iter_batches(batch_size=1, use_threads=False):
                yield _BenchmarkWindows.of(block, window_size)


def _search_shards(
    files: list[str], rule: ContaminationRule, texts: pa.Array
) -> pa.Array:
    shards = (
        texts[row_slice] for row_slice in slices_by_bytes(texts, rule.shard_bytes)
    )
    return pa.concat_arrays(
        [_search_shard(s, _read_blocks(files, rule.window)) for s in shards]
    )


def _search_shard(texts: pa.Array, blocks: Iterable[_BenchmarkWindows]) -> pa.Array:
    """Search one shard. Positions count its words, plus one separator after each document."""
    words = split_words(texts, SEPARATORS)
    doc_offsets = words.offsets + np.arange(len(texts) + 1)
    symbols = np.insert(words.codes + _FIRST_WORD, words.offsets[1:], _SEPARATOR)
    index = FMIndex(symbols, len(words.spellings) + _FIRST_WORD)

    is_hit = np.zeros(len(symbols), bool)
    doc_indices = [np.zeros(0, np.int64)]
    item_ids = [pa.array([], pa.string())]
    for windows in blocks:
        starts, ends, phrases, matched_windows, matched_phrases = _find_occurrences(
            index, words, windows
        )
        is_hit |= _coverage_mask(starts, ends, len(symbols))
        has_item_id = np.asarray(windows.item_ids.is_valid())[
            windows.items[matched_windows]
        ]
        matched_docs, matched_items = _join_pairs(
            _distinct_pairs(doc_offsets.searchsorted(starts, "right") - 1, phrases),
            _distinct_pairs(
                matched_phrases[has_item_id],
                windows.items[matched_windows][has_item_id],
            ),
        )
        doc_indices.append(matched_docs)
        item_ids.append(windows.item_ids.take(matched_items))
    doc_indices = np.concatenate(doc_indices)

    span_starts, span_ends = find_true_runs(is_hit)
    span_offsets = span_starts.searchsorted(doc_offsets)
    span_docs = lengths_to_row_indices(np.diff(span_offsets))
    spans = [bounds - doc_offsets[span_docs] for bounds in (span_starts, span_ends)]
    results = {
        "n_words": np.diff(words.offsets),
        "n_hit": np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
        "spans": _lists(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
        "item_ids": _lists(
            lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
            pa.concat_arrays(item_ids).take(doc_indices.argsort()),
        ),
        "clean_text": _remove_word_spans(
            texts, words, span_docs, span_starts - span_docs, span_ends - span_docs
        ),
    }
    return pa.record_batch(results).to_struct_array()


def _find_occurrences(
    index: FMIndex, words: TokenizedBatch, windows: _BenchmarkWindows
) -> tuple[np.ndarray, ...]:
    """Locate windows in the index, deduplicating them into *phrases* that are located only once.

    Returns each occurrence's start, end and phrase, then each matched window and its phrase.
    """
    shard_codes = pc.index_in(
        windows.vocabulary.cast(words.spellings.type), words.spellings
    )
    symbols = (shard_codes.fill_null(_ABSENT - _FIRST_WORD).to_numpy() + _FIRST_WORD)[
        windows.codes
    ]
    candidates = _prefilter_windows(index, symbols, windows)
    first_row, n_rows = index.search(
        symbols, windows.starts[candidates], windows.ends[candidates]
    )
    matched = np.flatnonzero(n_rows)
    lengths = windows.ends[candidates] - windows.starts[candidates]
    _, unique_indices, matched_phrases = np.unique(
        first_row[matched] << 32 | lengths[matched],
        return_index=True,
        return_inverse=True,
    )
    unique_indices = matched[unique_indices]
    starts = index.locate(
        concat_ranges(first_row[unique_indices], n_rows[unique_indices])
    )
    phrases = lengths_to_row_indices(n_rows[unique_indices])
    return (
        starts,
        starts + lengths[unique_indices][phrases],
        phrases,
        candidates[matched],
        matched_phrases,
    )


def _prefilter_windows(
    index: FMIndex, symbols: np.ndarray, windows: _BenchmarkWindows
) -> np.ndarray:
    """Return candidate windows, using far fewer searches than checking every window.

    The block is split into *seeds* half a window long, so every full-length window contains a
    complete seed. If a seed is missing from the index, no window containing it can match.
    """
    seed_size = ((windows.ends - windows.starts).max(initial=1) + 1) // 2
    bounds = np.arange(0, len(symbols) + 2 * seed_size, seed_size).clip(
        max=len(symbols)
    )
    _, n_rows = index.search(symbols, bounds[:-1], bounds[1:])
    seed_indices = -(-windows.starts // seed_size)
    return np.flatnonzero(
        (n_rows[seed_indices] > 0) | ((seed_indices + 1) * seed_size > windows.ends)
    )


def _remove_word_spans(
    texts: pa.Array,
    words: TokenizedBatch,
    span_docs: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.Array:
    """Remove words in [``span_starts``, ``span_ends``), returning null for texts with no spans."""
    data, offsets = flatten_to_bytes(texts)
    byte_starts = words.starts[span_starts]
    lengths = words.ends[span_ends - 1] - byte_starts
    n_removed = np.bincount(span_docs, lengths, len(texts)).astype(np.int64)
    clean_texts = to_binary_array(
        np.delete(data, concat_ranges(byte_starts, lengths)),
        offsets - lengths_to_offsets(n_removed),
    )
    return pc.if_else(n_removed > 0, clean_texts, None)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    return (
        np.cumsum(np.bincount(starts, minlength=n) - np.bincount(ends, minlength=n)) > 0
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> _Pairs:
    pairs = np.unique(left.astype(np.int64) << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _join_pairs(left: _Pairs, right: _Pairs) -> _Pairs:
    """Join ``left`` (a, b) to sorted ``right`` (b, c) on b and return the distinct (a, c) pairs."""
    low, high = (right[0].searchsorted(left[1], side) for side in ("left", "right"))
    return _distinct_pairs(
        left[0].repeat(high - low), right[1][concat_ranges(low, high - low)]
    )


def _lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
