"""An FM-index over integer symbols with vectorized batch queries.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000. The wavelet
tree is laid out level by level, as in Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015.
"""

from __future__ import annotations

import numpy as np

from wedgework.llm.arrays import singleton_mask, run_start_mask, lengths_to_offsets


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A sequence of symbols less than ``n_symbols``, stored as one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for shift in reversed(range((n_symbols - 1).bit_length())):
            ones = (symbols >> shift & 1).astype(bool)
            self._levels.append(
                (shift, RankBitVector(ones), len(ones) - np.count_nonzero(ones))
            )
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])
        self._leaves = self._descend(
            np.arange(n_symbols), np.zeros(n_symbols, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_zeros in self._levels:
            is_one = bits.get(positions)
            n_ones = bits.rank(positions)
            symbols = symbols << 1 | is_one
            positions = np.where(is_one, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, bits, n_zeros in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class FMIndex:
    """A substring search index over a text with symbols from 1 to ``n_symbols`` - 1.

    Stores the Burrows-Wheeler transform (BWT) of the text and a suffix array sampled every
    ``sample_every`` text positions.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, sample_every: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text, n_symbols)
        is_sampled = suffix_array % sample_every == 0
        self._first_row = lengths_to_offsets(np.bincount(text, minlength=n_symbols))
        self._transform = WaveletTree(text[suffix_array - 1], n_symbols)
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first BWT row and the match count for each pattern ``symbols[start:end]``."""
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._first_row[-1])
        active, offset = np.flatnonzero(ends > starts), 1
        while len(active):
            symbol = symbols[ends[active] - offset]
            for bound in (low, high):
                bound[active] = self._first_row[symbol] + self._transform.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (ends[active] - offset > starts[active])
            ]
            offset += 1
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each BWT row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            done = self._is_sampled.get(rows)
            positions[pending[done]] = (
                self._samples[self._is_sampled.rank(rows[done])] + n_steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~done])
            rows = self._first_row[symbols] + ranks
            pending = pending[~done]
            n_steps = n_steps + 1
        return positions


def _build_suffix_array(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``text`` must end with a 0 sentinel that appears nowhere else.
    """
    n, symbol_bits = len(text), n_symbols.bit_length()
    prefix_len = 62 // symbol_bits
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + n]
    suffix_array = np.arange(n)
    tied_idx = np.arange(n)
    ranks = np.empty(n, np.int64)
    while len(tied_idx):
        sort_order = np.argsort(keys)
        suffix_array[tied_idx] = suffix_array[tied_idx][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffix_array[tied_idx]] = np.maximum.accumulate(tied_idx * is_run_start)
        tied_idx = tied_idx[~singleton_mask(is_run_start)]
        keys = (
            ranks[suffix_array[tied_idx]] * n
            + ranks[suffix_array[tied_idx] + prefix_len]
        )
        prefix_len *= 2
    return suffix_array
