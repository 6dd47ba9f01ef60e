"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from wedgework.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts, in order, with A-Z lower-cased.

    Word ``i`` is ``spellings[codes[i]]`` and spans ``starts[i]:ends[i]`` in the batch's bytes.
    Text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    spellings: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: str) -> TokenizedBatch:
    """Split texts on the ASCII character class ``separators``. Null texts yield no words."""
    data, offsets = flatten_to_bytes(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(lowercased.translate(_word_byte_mask(separators)), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(lowercased, np.uint8)[in_word]
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy(), starts, ends, word_offsets
    )


@cache
def _word_byte_mask(separators: str) -> bytes:
    return bytes(re.match(f"[{separators}]", chr(byte)) is None for byte in range(256))
