"""Cached tokenization that encodes each distinct pre-token once.

A tokenizer splits a text into pre-tokens and encodes each independently. A text can therefore be
split into *pieces* at any pre-token boundary, and its token ids are the concatenation of the
pieces' ids. Nearly all pieces produced here are single pre-tokens, and nearly all pieces in a
corpus are repeats, so they cache well.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wedgework.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from wedgework.llm.tasks import slices_by_bytes

MAX_CACHED_PIECES = 1 << 20
_IDS_PER_CACHED_PIECE = 6
_SLICE_BYTES = 1 << 20
_CALL_BYTES = 1 << 14
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)

# The split pattern of word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Splitting steps end a pre-token at each of our split points; local steps never act across one.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_SPACE, _STOP, _ALPHANUMERIC = 1, 2, 3
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(".,;:!?", _STOP),
    **dict.fromkeys(string.ascii_letters + string.digits, _ALPHANUMERIC),
}
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), 0) for byte in range(256))


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces: text ``t`` is ``spellings[codes[offsets[t]:offsets[t + 1]]]``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def totals(self, piece_values: np.ndarray) -> np.ndarray:
        """Sum ``piece_values``, one per distinct piece, over the pieces of each text."""
        return np.diff(lengths_to_offsets(piece_values[self.codes])[self.offsets])


class PieceHashTable:
    """An open-addressing hash table from pieces to non-negative integers, in two flat arrays.

    A key is the piece's padded bytes followed by its length, so hash collisions cannot cause false
    hits. Pieces too long to fit in a key are never stored.
    """

    def __init__(self, capacity: int, kind: type = np.int64):
        n_slots = 2 << max(capacity - 1, 1).bit_length()
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
        self._values = np.full(n_slots, -1, kind)
        self.room = capacity

    @staticmethod
    def keys_of(pieces: pa.Array) -> np.ndarray:
        """Return the key for each piece, or all zeros if the piece is too long."""
        data, offsets = flatten_to_bytes(pieces)
        lengths = np.diff(offsets)
        lengths[lengths >= _KEY_BYTES] = 0
        padded = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
            offsets[:-1]
        ]
        keys = padded.view(np.uint64) & _KEY_MASKS.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        return keys

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if it is missing."""
        result = np.full(len(keys), -1, np.int64)
        pending, slots = self._homes(keys)
        while len(pending):
            values = self._values[slots]
            hit = self._holds(slots, keys.take(pending, axis=0))
            result[pending[hit]] = values[hit]
            collided = ~hit & (values >= 0)
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._values)
        return result

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert keys up to the remaining capacity. They must be distinct and not yet present."""
        pending, slots = (column[: self.room] for column in self._homes(keys))
        self.room -= len(pending)
        while len(pending):
            free = self._values[slots] < 0
            self._keys[slots[free]] = keys[pending[free]]
            inserted = self._holds(slots, keys[pending])
            self._values[slots[inserted]] = values[pending[inserted]]
            pending = pending[~inserted]
            slots = (slots[~inserted] + 1) % len(self._values)

    def _homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        valid_indices = np.flatnonzero(keys[:, 2])
        hashes = mix64(keys[:, 0] + mix64(keys[:, 1] * GOLDEN_GAMMA + keys[:, 2]))
        return valid_indices, (hashes[valid_indices] % len(self._values)).view(np.int64)

    def _holds(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        differences = self._keys.take(slots, axis=0) ^ keys
        return (differences[:, 0] | differences[:, 1] | differences[:, 2]) == 0


class PieceEncoder:
    """A tokenizer with a fixed-size cache that is cleared when full.

    Token ids match the library's exactly, without added special tokens, truncation or padding. If
    splitting is not known to be safe for the tokenizer, each text is treated as a single piece.
    """

    def __init__(self, definition: str, cache_capacity: int = MAX_CACHED_PIECES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _can_cut(json.loads(definition))
        self._capacity = cache_capacity
        self._pool = np.empty(cache_capacity * _IDS_PER_CACHED_PIECE, np.uint32)
        self._cache = PieceHashTable(cache_capacity)
        self._used = 0

    def cut(self, texts: pa.Array) -> Iterator[Pieces]:
        """Split texts into pieces, yielding one batch of complete texts at a time."""
        for batch_slice in slices_by_bytes(texts, _SLICE_BYTES):
            data, offsets = flatten_to_bytes(texts[batch_slice])
            splits = (
                _find_split_points(data, offsets)
                if self._can_cut
                else np.unique(offsets)
            )
            encoded = to_binary_array(data, splits).dictionary_encode()
            yield Pieces(
                encoded.dictionary,
                encoded.indices.to_numpy(),
                splits.searchsorted(offsets),
            )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of distinct pieces and the token count of each."""
        keys = PieceHashTable.keys_of(pieces)
        entries = self._cache.get(keys)
        hit = entries >= 0
        new_ids, new_lengths = self._tokenize(pieces.filter(~hit))
        lengths = entries & 0xFFFFFFFF
        lengths[~hit] = new_lengths
        ids = np.empty(lengths.sum(), np.uint32)
        is_cached = np.repeat(hit, lengths)
        ids[is_cached] = self._pool[concat_ranges(entries[hit] >> 32, lengths[hit])]
        ids[~is_cached] = new_ids
        self._remember(keys[~hit], new_ids, new_lengths)
        return ids, lengths

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield concatenated token ids and per-text counts for each batch of complete texts."""
        for pieces in self.cut(texts):
            ids, lengths = self.encode(pieces.spellings)
            starts = lengths_to_offsets(lengths)[pieces.codes]
            yield ids[concat_ranges(starts, lengths[pieces.codes])], pieces.totals(
                lengths
            )

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(pieces), np.int64)
        for batch_slice in slices_by_bytes(pieces, _CALL_BYTES):
            texts = (
                pieces[batch_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths[batch_slice] = np.bincount(
                np.array(encoded.word_ids, int), minlength=len(texts)
            )
        return np.array(ids, np.uint32), lengths

    def _remember(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        cacheable = keys[:, -1] != 0
        keys = keys[cacheable]
        ids = ids[np.repeat(cacheable, lengths)]
        lengths = lengths[cacheable]
        if len(ids) > len(self._pool):
            return
        if len(keys) > self._cache.room or self._used + len(ids) > len(self._pool):
            self._cache, self._used = PieceHashTable(self._capacity), 0
        self._cache.put(
            keys, (self._used + lengths_to_offsets(lengths)[:-1]) << 32 | lengths
        )
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)


_worker_encoders: dict[str, PieceEncoder] = {}


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer definition, broadcast so that executors do not need a copy of the file."""

    digest: str
    n_ids: int
    _definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> BroadcastTokenizer:
        """Load and broadcast a local ``tokenizers`` JSON file."""
        definition = Path(path).read_text("utf-8")
        n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        digest = sha256(definition.encode()).hexdigest()
        return cls(digest, n_ids, spark.sparkContext.broadcast(definition))

    def encoder(self) -> PieceEncoder:
        """Return this worker's encoder, cached across tasks until another tokenizer is used."""
        if self.digest not in _worker_encoders:
            _worker_encoders.clear()
            _worker_encoders[self.digest] = PieceEncoder(self._definition.value)
        return _worker_encoders[self.digest]


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split points before whitespace runs and between a letter or digit and punctuation."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    # UTF-8 encodes non-ASCII whitespace as C2 xx, or as E1, E2 or E3 followed by two bytes.
    may_be_space = data <= 0x20
    may_be_space[1:] |= data[:-1] == 0xC2
    may_be_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (classes[1:] == _SPACE) & ~may_be_space[:-1]
    is_split[1:-1] |= (classes[1:] == _STOP) & (classes[:-1] == _ALPHANUMERIC)
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _can_cut(definition: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    def is_split_safe(token: dict) -> bool:
        content = token["content"]
        needs_context = any(
            map(token.get, ("lstrip", "rstrip", "single_word", "normalized"))
        )
        return (
            not needs_context
            and len(_find_split_points(*flatten_to_bytes(pa.array([content])))) == 2
        )

    steps = [*_steps(definition["normalizer"]), *_steps(definition["pre_tokenizer"])]
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _steps(step: dict | None) -> list[dict]:
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []
