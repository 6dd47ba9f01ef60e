"""Expressions that reshape a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(names: Sequence[str], *rows: Sequence[str | int]) -> Column:
    """Explode each input row into multiple rows in a single scan.

    Each of ``rows`` holds one SQL expression per column name, so
    ``explode_rows(("src", "dst"), ("a", "b"), ("b", "a"))`` yields both directions of the edge a-b.
    """
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in zip(names, row, strict=True))
        for row in rows
    )
    return F.expr(f"inline(array({', '.join(f'named_struct({s})' for s in structs)}))")


def canonical_pair(
    a: str, b: str, names: tuple[str, str] = ("src", "dst")
) -> tuple[Column, Column]:
    """Canonicalize an unordered pair of non-null id columns as (smaller, larger)."""
    return F.expr(f"least({a}, {b}) AS {names[0]}"), F.expr(
        f"greatest({a}, {b}) AS {names[1]}"
    )


def comma_separated(ids: Column | str) -> Column:
    """Format an array of ids as a string of comma-separated decimal integers."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(ids.cast("array<string>"), ",")
