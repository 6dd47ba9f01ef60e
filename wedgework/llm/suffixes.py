"""Suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.
Suffixes are first bucketed by their leading q-gram, and each stores a pointer to its bucket. A
bucket whose suffixes share a prefix of ``offset`` bytes is sorted by the pointers of the suffixes
starting ``offset`` bytes later. Its pointers are then updated in place and its sub-buckets refined
in turn. Later buckets read pointers that already distinguish long prefixes, so need fewer steps.
"""

from __future__ import annotations

import numpy as np

from wedgework.llm.arrays import singleton_mask, run_start_mask

# Number of bucket refinement sweeps. Each sweep reuses the pointers updated by earlier ones.
_NUM_SWEEPS = 16


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of zero-padded ``data``, sorted on at least ``depth`` bytes."""
    n = len(data)
    position_bits = n.bit_length()
    q = (63 - position_bits) // 8
    qgrams = _words(data).byteswap() >> (64 - 8 * q)
    sorted_keys = np.sort(qgrams.view(np.int64) << position_bits | np.arange(n))
    suffix_array = sorted_keys & ((1 << position_bits) - 1)
    pointers = np.full(n + depth, -1, np.int32)
    unsorted = _update_bucket_pointers(
        suffix_array,
        pointers,
        np.arange(n),
        run_start_mask(sorted_keys >> position_bits),
    )
    sweep_ids = pointers[suffix_array[unsorted]] // (n // _NUM_SWEEPS + 1)
    for slots in np.split(unsorted, np.flatnonzero(run_start_mask(sweep_ids))[1:]):
        offset = q
        while len(slots) and offset < depth:
            slots = _refine_buckets(suffix_array, pointers, slots, offset)
            offset += q
    return suffix_array


def equal_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Flag each window in ``starts`` that equals the previous one. Requires ``length`` >= 8."""
    words = _words(data)
    candidates = np.arange(1, len(starts))
    current, previous = starts[1:], starts[:-1]
    for offset in (length - 8, *range(0, length - 8, 8)):
        matches = words[offset:][current] == words[offset:][previous]
        if not matches.all():
            candidates = candidates[matches]
            current = current[matches]
            previous = previous[matches]
    equals_previous = np.zeros(len(starts), bool)
    equals_previous[candidates] = True
    return equals_previous


def _refine_buckets(
    suffix_array: np.ndarray, pointers: np.ndarray, slots: np.ndarray, offset: int
) -> np.ndarray:
    """Sort the complete buckets at ``slots`` and return the slots of their unsorted sub-buckets."""
    suffixes = suffix_array[slots]
    keys = (pointers[suffixes].astype(np.int64) << 32) + pointers[offset:][suffixes]
    sort_order = np.argsort(keys, kind="stable")
    suffix_array[slots] = suffixes[sort_order]
    return _update_bucket_pointers(
        suffix_array, pointers, slots, run_start_mask(keys[sort_order])
    )


def _update_bucket_pointers(
    suffix_array: np.ndarray,
    pointers: np.ndarray,
    slots: np.ndarray,
    is_bucket_start: np.ndarray,
) -> np.ndarray:
    """Point each suffix to its bucket's first slot. Return the slots of non-singleton buckets."""
    pointers[suffix_array[slots]] = np.maximum.accumulate(slots * is_bucket_start)
    return slots[~singleton_mask(is_bucket_start)]


def _words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,)).copy()
