"""Deterministic, hash-based pseudorandom values.

Each value depends only on the seed and the row's values, never on partitioning or row order, so a
task retried after executor loss produces the same sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def random_bits(seed: int | Column, *columns: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer for each distinct value of ``columns``."""
    return F.xxhash64(F.lit(seed), *columns)


def random_unit(seed: int | Column, *columns: Column | str) -> Column:
    """Return a pseudorandom double in [0, 1) for each distinct value of ``columns``."""
    bits = F.shiftrightunsigned(random_bits(seed, *columns), 64 - _DOUBLE_BITS)
    return bits / float(1 << _DOUBLE_BITS)


def random_below(
    limit: int | Column, seed: int | Column, *columns: Column | str
) -> Column:
    """Return a pseudorandom integer in [0, limit) for each distinct value of ``columns``."""
    return F.pmod(random_bits(seed, *columns), F.lit(limit))
