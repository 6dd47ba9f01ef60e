"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021.

Each element draws an exponentially distributed value per register. A register stores the logarithm
of the minimum, truncated to an integer. The sketch of a union is the register-wise maximum, and the
probability that two sets match on a register is at least their Jaccard similarity.
"""

from __future__ import annotations

from math import lgamma

import numpy as np

from wedgework.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_row_indices,
    mix64,
    to_unit_floats,
)

# The paper's configuration for two-byte registers, which supports sets of up to 10 ** 18 elements.
BASE = 1.001
RATE = 20
REGISTER = np.dtype("<u2")

_POINTS_PER_STEP = 1 << 15


def sketch(elements: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Empty sets produce all zeros.

    Each element generates ascending values using exponential spacings and assigns them to random
    registers. It stops once it exceeds its set's largest register minimum, usually after one value.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = lengths_to_row_indices(sizes)
    states = elements
    last_points = np.zeros(len(elements))
    while len(states):
        n_points = np.clip(_POINTS_PER_STEP // len(states), 1, n_registers)
        increments = GOLDEN_GAMMA * np.arange(1, n_points + 1, dtype=np.uint64)[:, None]
        draws = mix64(states + increments)
        points = last_points - np.cumsum(np.log(to_unit_floats(draws)), axis=0)
        registers = ((draws & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(), (set_ids * n_registers + registers).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        states = states[active] + increments[-1]
        last_points = points[-1][active]
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def pack_low_bits(registers: np.ndarray) -> np.ndarray:
    """Pack each sketch's two lowest bit planes into 64-bit words, an 8x size reduction."""
    padded = np.pad(registers, ((0, 0), (0, -registers.shape[1] % 64)))
    return np.packbits(np.stack([padded & 1, padded & 2], axis=1), axis=-1).view(
        np.uint64
    )


def count_differing_registers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the registers that differ between pairs of ``pack_low_bits`` outputs."""
    diff_bits = left ^ right
    return np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=-1)


def max_differing_registers(n_registers: int, threshold: float, risk: float) -> int:
    """Return the cutoff for ``count_differing_registers``.

    A pair with similarity ``threshold`` exceeds it with probability at most ``risk``. The count is
    binomial, and a quarter of the unequal registers match in their low bits by chance.
    """
    p_differ = max(0.75 * (1 - threshold), np.finfo(float).tiny)
    counts = np.arange(n_registers + 1)
    log_fact = np.array([lgamma(k + 1) for k in counts])
    log_pmf = (
        log_fact[-1]
        - log_fact
        - log_fact[::-1]
        + counts * np.log(p_differ)
        + counts[::-1] * np.log1p(-p_differ)
    )
    return int((np.exp(log_pmf)[::-1].cumsum() > risk).sum()) - 1


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches of non-empty sets with known sizes.

    Uses the number of registers that are larger on the left, larger on the right, and equal.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ):
        self._more = (left > right).sum(axis=-1)
        self._fewer = (left < right).sum(axis=-1)
        self._same = left.shape[-1] - self._more - self._fewer
        self._u = n_left / (n_left + n_right)
        self._v = n_right / (n_left + n_right)

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity, in closed form for a base near 1."""
        u, v = self._u, self._v
        x = u * u * (self._same + self._fewer)
        y = v * v * (self._same + self._more)
        root = np.sqrt((x - y) ** 2 + 4 * self._more * self._fewer * (u * v) ** 2)
        return (x + y - root) / (2 * u * v * (self._same + self._more + self._fewer))

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed counts at ``similarity``, up to a constant."""
        p_greater = _larger_register_probability(self._u - self._v * similarity)
        p_less = _larger_register_probability(self._v - self._u * similarity)
        outcomes = (
            (self._more, p_greater),
            (self._fewer, p_less),
            (self._same, 1 - p_greater - p_less),
        )
        return sum(n * np.log(np.maximum(p, np.finfo(float).tiny)) for n, p in outcomes)

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Check whether each pair may meet ``threshold``, using a likelihood-ratio test.

        A pair exactly at the threshold is rejected with a probability of about ``risk``.
        """
        estimate = self.similarity()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= np.log(risk))


def _larger_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is larger than the other set's.

    ``exclusive_share`` is the fraction of the union that belongs only to that set.
    """
    return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / np.log(BASE)
