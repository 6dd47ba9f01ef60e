"""A Bloom filter of ids, stored as two 64-bit columns. Each id's hash sets one bit per column.

The filter can prove that an id is absent or that two sets differ, but never membership or equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOOM_COLUMNS = ("mark0", "mark1")


def bloom_aggregates(id_expr: str) -> list[Column]:
    """Return aggregate expressions that build ``BLOOM_COLUMNS`` from a group's ids."""
    return [
        F.expr(f"bit_or({_bit_mask_sql(id_expr, i)}) AS {col}")
        for i, col in enumerate(BLOOM_COLUMNS)
    ]


def bloom_from_array(array_expr: str) -> list[Column]:
    """Return expressions that build ``BLOOM_COLUMNS`` from an array of ids."""
    return [
        F.expr(
            f"aggregate({array_expr}, 0L, (bits, id) -> bits | {_bit_mask_sql('id', i)}) AS {col}"
        )
        for i, col in enumerate(BLOOM_COLUMNS)
    ]


def bloom_might_contain(id_expr: str) -> str:
    """Return a SQL predicate on ``BLOOM_COLUMNS`` that is false only if the id is absent."""
    return " AND ".join(
        f"({col} & {_bit_mask_sql(id_expr, i)}) != 0"
        for i, col in enumerate(BLOOM_COLUMNS)
    )


def _bit_mask_sql(id_expr: str, word_index: int) -> str:
    return f"shiftleft(1L, shiftright(hash(bigint({id_expr})), {6 * word_index}) & 63)"
