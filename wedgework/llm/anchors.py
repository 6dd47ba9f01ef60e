"""Compute anchors: shuffle keys that send identical text windows to the same task.

A window's anchor is its minimizer, the smallest of its n-gram hashes. Consecutive windows usually
share an anchor and are shuffled together as one *fragment* of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from wedgework.llm.arrays import GOLDEN_GAMMA, run_start_mask

_CHUNK_WINDOWS = 1 << 16
_FRAGMENT_WINDOWS = 1 << 10
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Fragments(NamedTuple):
    """Runs of windows with the same anchor. ``n_places`` is 1 if they also share its position."""

    text: np.ndarray
    start: np.ndarray
    n_bytes: np.ndarray
    anchor: np.ndarray
    n_places: np.ndarray


def iter_fragments(
    data: np.ndarray, offsets: np.ndarray, length: int, ngram_size: int
) -> Iterator[Fragments]:
    """Yield fragments that cover every ``length``-byte window of each text exactly once.

    The bytes are processed in chunks, so memory usage does not grow with text length.
    """
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
        hashes = _hash_ngrams(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1], ngram_size
        )
        minimizer_pos = _find_minimizers(hashes, length - ngram_size + 1)
        local_offsets = (
            offsets[
                slice(
                    *offsets.searchsorted(
                        [chunk_start, chunk_start + len(minimizer_pos) + length]
                    )
                )
            ]
            - chunk_start
        )
        boundaries = np.concatenate([local_offsets, local_offsets - length + 1])
        is_run_start = run_start_mask(minimizer_pos)
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(minimizer_pos))]
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        n_windows = np.diff(run_starts, append=len(minimizer_pos))
        text_idx = offsets.searchsorted(chunk_start + run_starts, "right") - 1
        in_bounds = chunk_start + run_starts + length <= offsets[text_idx + 1]
        run_starts = run_starts[in_bounds]
        n_windows = n_windows[in_bounds]
        text_idx = text_idx[in_bounds]
        anchors = hashes[minimizer_pos[run_starts]].view(np.int64)
        # Merge runs with the same anchor, or periodic text would split into one-window fragments.
        is_fragment_start = (
            run_start_mask(anchors)
            | run_start_mask(text_idx)
            | run_start_mask(run_starts // _FRAGMENT_WINDOWS)
        )
        first_run_idx = np.flatnonzero(is_fragment_start)
        yield Fragments(
            text=text_idx[first_run_idx],
            start=chunk_start
            + run_starts[first_run_idx]
            - offsets[text_idx[first_run_idx]],
            n_bytes=np.add.reduceat(n_windows, first_run_idx) + length - 1,
            anchor=anchors[first_run_idx],
            n_places=np.diff(first_run_idx, append=len(run_starts)),
        )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the polynomial rolling hash, modulo 2 ** 64, of each byte n-gram."""
    powers, inverse_powers = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * inverse_powers[
        : len(data) - ngram_size + 1
    ]


def _find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of hashes."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return tuple(np.cumprod(np.full(n, base, np.uint64)) for base in bases)
