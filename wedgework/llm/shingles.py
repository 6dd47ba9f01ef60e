"""Word shingling and similarity settings for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from wedgework.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from wedgework.llm.columns import WHITESPACE_CHARS
from wedgework.llm.words import split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``threshold``.

    ``risk`` bounds the false-negative probability for a pair exactly at the threshold, separately
    for LSH banding and the likelihood test. The probability drops sharply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_registers: int = 240
    risk: float = 1e-8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Needs shingle_words >= 1 and a threshold above 0 and at most 1."
            )
        if not self.band_registers:
            raise ValueError("Too few registers for this threshold and risk.")

    @property
    def band_registers(self) -> int:
        """The largest LSH band width that ``risk`` allows, which minimizes false positives."""
        n = self.n_registers
        valid_widths = (
            r
            for r in range(1, n + 1)
            if (1 - self.threshold**r) ** (n // r) <= self.risk
        )
        return max(valid_widths, default=0)

    @property
    def n_bands(self) -> int:
        """The number of LSH bands per sketch."""
        return self.n_registers // self.band_registers

    def is_reached(self, intersection_size, union_size):
        """Check the threshold in exact integer arithmetic, on Spark columns or NumPy arrays."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        return intersection_size * denominator >= union_size * numerator


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and its offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts, WHITESPACE_CHARS)
    vocabulary = words.spellings.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    padding = shingle_words - 1
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)
    starts = concat_ranges(
        words.offsets[:-1] + padding * np.arange(len(texts)), n_shingles
    )
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        hashes = mix64(hashes + padded[position:][starts])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][n_shingles > 0]] = True
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
