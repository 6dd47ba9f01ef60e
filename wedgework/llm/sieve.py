"""A Bloom filter built from native Spark expressions, usable in higher-order array functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wedgework.plans.sizes import SizedFrame

# The filter uses about one 64-bit cell per key, capped at 2 ** 17 cells (1 MiB).
MAX_CELL_BITS = 17


def build_membership_filter(keys: SizedFrame) -> Callable[..., Column]:
    """Build a Bloom filter predicate that takes one argument per column of ``keys``.

    Every row of ``keys`` matches, along with a small share of false positives.
    """
    index_bits = min(int(keys.n_rows).bit_length() or 1, MAX_CELL_BITS)

    def compute_probes(*key: Column | str) -> list[Column]:
        return [F.hash(*key), F.hash(*key, F.lit(1)), F.hash(*key, F.lit(2))]

    # A probe's high bits select the cell. Its low six bits select the bit (shifts ignore the rest).
    nonzero_cells = dict(
        keys.df.select(
            F.explode(F.array(*compute_probes(*keys.df.columns))).alias("probe")
        )
        .groupBy(F.shiftrightunsigned("probe", 32 - index_bits))
        .agg(F.expr("bit_or(shiftleft(1L, ~probe))"))
        .collect()
    )
    serialized_cells = ",".join(
        str(nonzero_cells.get(cell, 0)) for cell in range(1 << index_bits)
    )
    cells = F.split(F.lit(serialized_cells), ",").cast("array<long>")

    def is_bit_set(probe: Column) -> Column:
        cell = cells[F.shiftrightunsigned(probe, 32 - index_bits)]
        return F.call_function("shiftleft", cell, probe) < 0

    return lambda *key: reduce(and_, map(is_bit_set, compute_probes(*key)))
