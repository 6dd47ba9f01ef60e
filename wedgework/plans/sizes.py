"""DataFrame size estimation. Only DataFrames with known size bounds are broadcast."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

from wedgework import settings

_WORD_BYTES = 8
# Per-row hash table overhead, excluding column values.
_ROW_OVERHEAD_BYTES = 6 * _WORD_BYTES


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and variable-width column sizes in bytes.

    Unspecified bounds default to infinity.
    """

    df: DataFrame
    n_rows: float = math.inf
    column_bytes: Mapping[str, float] = field(default_factory=dict)

    @cached_property
    def n_bytes(self) -> float:
        """An upper bound on the DataFrame's in-memory size as a hash table."""
        widths = {
            column.name: fixed_width(column.dataType) for column in self.df.schema
        }
        variable_sizes = (
            self.column_bytes.get(name, math.inf) for name in widths if not widths[name]
        )
        return self.n_rows * (
            _ROW_OVERHEAD_BYTES + sum(filter(None, widths.values()))
        ) + sum(variable_sizes)

    @cached_property
    def is_small(self) -> bool:
        """Whether the DataFrame is known to fit within the broadcast threshold."""
        return self.n_bytes <= settings.broadcast_bytes(self.df.sparkSession)

    def select(self, *names: str, **renamed: str) -> SizedFrame:
        """Select ``names``, then each ``renamed`` column or SQL expression aliased to its key."""
        projections = {**{name: name for name in names}, **renamed}
        projected_df = self.df.selectExpr(
            *(f"{expr} AS {name}" for name, expr in projections.items())
        )
        sizes = {
            name: self.column_bytes.get(expr, math.inf)
            for name, expr in projections.items()
        }
        return SizedFrame(projected_df, self.n_rows, sizes)

    def where(self, condition: Column | str, n_rows: float = math.inf) -> SizedFrame:
        """Filter by ``condition``, optionally tightening the row count bound to ``n_rows``."""
        return SizedFrame(
            self.df.where(condition), min(n_rows, self.n_rows), self.column_bytes
        )

    def discard(self) -> None:
        """Delete any files this table owns. This is a no-op for views of other tables."""


def fixed_width(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, (ArrayType, BinaryType, StringType)):
        return None
    if isinstance(data_type, StructType):
        widths = [fixed_width(f.dataType) for f in data_type]
        return None if None in widths else 2 * _WORD_BYTES + sum(widths)
    return 3 * _WORD_BYTES if isinstance(data_type, DecimalType) else _WORD_BYTES


def byte_width_expr(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of ``expr`` in bytes."""
    if width := fixed_width(data_type):
        return str(width)
    if isinstance(data_type, StructType):
        payload_size = " + ".join(
            byte_width_expr(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    elif not isinstance(data_type, ArrayType):
        payload_size = f"octet_length({expr})"
    elif width := fixed_width(data_type.elementType):
        payload_size = f"array_size({expr}) * {width}"
    else:
        payload_size = f"aggregate({expr}, 0, (n, x) -> n + {byte_width_expr('x', data_type.elementType)})"
    return f"coalesce({payload_size}, 0) + {3 * _WORD_BYTES}"
