"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Each word has a sparse random *index vector* with a few +1 and -1 entries. Its word vector is the
L2-normalized sum of the index vectors of its context words across the corpus, so words with similar
contexts get similar vectors. The sums are integers, so a single scan computes them exactly in any
order. Words are hashed into a fixed number of slots, which bounds model size for any vocabulary.

A word is a run of letters, digits and non-ASCII characters, or of ASCII punctuation, or of line
feeds. Case is preserved because writing style is as strong a quality signal as content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from wedgework.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from wedgework.llm.columns import PassthroughFrame
from wedgework.llm.tasks import Batches, Columns, map_batches, slices_by_bytes
from wedgework.plans.tally import sum_by_key

_SLICE_BYTES = 1 << 19
# Maximum number of 64-bit cells in each task's partial sums and in the table the driver collects.
_MAX_CELLS = 1 << 24
_SPACE, _BREAK, _MARK, _LETTER = range(4)
_BYTE_KINDS = bytes(
    (
        _BREAK
        if c == "\n"
        else _SPACE if c <= " " else _MARK if c in punctuation else _LETTER
    )
    for c in map(chr, range(256))
)


@dataclass(frozen=True)
class RandomIndexing:
    """Random indexing settings: model size and context window (words on each side)."""

    n_slots: int = 1 << 15
    n_dimensions: int = 64
    n_nonzero: int = 4
    window: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.n_slots, self.window, self.n_nonzero) < 1
            or self.n_dimensions % self.n_nonzero
        ):
            raise ValueError(
                "Sizes must be positive, and n_nonzero must divide n_dimensions."
            )
        if self.n_slots * self.n_dimensions > _MAX_CELLS:
            raise ValueError("The vectors would be too large to send to every task.")

    def index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dimensions and signs of each slot's non-zero entries, one row per entry."""
        rng = np.random.default_rng(self.seed)
        shape = (self.n_nonzero, self.n_slots)
        stride = self.n_dimensions // self.n_nonzero
        starts = stride * np.arange(self.n_nonzero)[:, None]
        return starts + rng.integers(stride, size=shape), rng.choice([-1, 1], shape)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one vector per hash slot. Slots with no observed context are zero."""

    table: np.ndarray
    window: int

    @property
    def n_features(self) -> int:
        """The length of a pooled feature vector."""
        return 2 * self.table.shape[1]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool all word vectors of each text into two parts. Texts without words get zeros.

        The second part is the contribution of words repeated within the previous ``2 * window``
        words, and the first covers the rest. A plain mean cannot distinguish a repetitive text
        from a short one.
        """
        pooled = np.zeros((len(texts), self.n_features), np.float32)
        for chunk in slices_by_bytes(texts, _SLICE_BYTES):
            slots, row_indices = _words(texts[chunk], len(self.table))
            is_repeat = np.zeros(len(slots), bool)
            for lag in range(1, 2 * self.window + 1):
                is_repeat[lag:] |= (slots[lag:] == slots[:-lag]) & (
                    row_indices[lag:] == row_indices[:-lag]
                )
            keys = (2 * row_indices + is_repeat) * len(self.table) + slots
            keys, counts = np.unique(keys, return_counts=True)
            part_indices, slots = np.divmod(keys, len(self.table))
            weights = (counts / np.bincount(row_indices)[part_indices // 2]).astype(
                np.float32
            )
            starts = np.flatnonzero(run_start_mask(part_indices))
            sums = np.add.reduceat(self.table[slots] * weights[:, None], starts)
            pooled[chunk].reshape(-1, self.table.shape[1])[part_indices[starts]] = sums
        return pooled


def learn_word_vectors(
    documents: DataFrame,
    options: RandomIndexing = RandomIndexing(),
    *,
    text: str = "text",
) -> WordVectors:
    """Train word vectors on the full text of every row. Null and empty texts are ignored."""
    names = [f"x{i}" for i in range(options.n_dimensions)]
    schema = ", ".join(f"{name} long" for name in ("slot", *names))
    texts = PassthroughFrame(documents, text=text).df.select("text")
    sums = sum_by_key(
        ["slot"],
        map_batches(texts, partial(_sum_context_vectors, options, names), schema),
    ).toArrow()
    table = np.zeros((options.n_slots, options.n_dimensions))
    table[sums["slot"].to_numpy()] = np.column_stack([sums[name] for name in names])
    norms = np.linalg.norm(table, axis=1, keepdims=True)
    return WordVectors(
        (table / np.maximum(norms, 1)).astype(np.float32), options.window
    )


def _sum_context_vectors(
    options: RandomIndexing, names: list[str], batches: Batches
) -> Iterator[Columns]:
    """Pre-aggregate a task's context vectors to one row per slot, regardless of word frequency."""
    index_entries = list(zip(*options.index_vectors(), strict=True))
    sums = np.zeros((options.n_slots, options.n_dimensions), np.int64)
    for texts in (batch["text"] for batch in batches):
        for chunk in slices_by_bytes(texts, _SLICE_BYTES):
            for targets, contexts in _context_pairs(
                *_words(texts[chunk], len(sums)), options.window
            ):
                row_offsets = targets * options.n_dimensions
                for dimensions, signs in index_entries:
                    np.add.at(
                        sums.ravel(),
                        row_offsets + dimensions[contexts],
                        signs[contexts],
                    )
    slots = np.flatnonzero(sums.any(axis=1))
    yield {"slot": slots, **dict(zip(names, sums[slots].T, strict=True))}


def _context_pairs(
    slots: np.ndarray, row_indices: np.ndarray, window: int
) -> Iterator[tuple]:
    for lag in range(1, window + 1):
        in_same_text = row_indices[lag:] == row_indices[:-lag]
        left = slots[:-lag][in_same_text]
        right = slots[lag:][in_same_text]
        yield from ((left, right), (right, left))


def _words(texts: pa.Array, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return each word's hash slot and source row index, in order."""
    data, offsets = flatten_to_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != _SPACE
    words = to_binary_array(
        data[byte_classes != _SPACE], lengths_to_offsets(np.diff(boundaries)[is_word])
    )
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    slots = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64) % n_slots
    n_words = np.diff(boundaries[:-1][is_word].searchsorted(offsets))
    return slots.view(np.int64)[encoded.indices.to_numpy()], lengths_to_row_indices(
        n_words
    )
