"""Parsing and validation of edge-list lines.

A well-formed line is two signed 64-bit integers separated by one space, optionally followed by a
space and arbitrary text. Whitespace is not trimmed, and headers and comments are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_LINE_PATTERN = r"\A[+-]?[0-9]+ [+-]?[0-9]+(?: |\z)"


def parse_edge_line(line: Column) -> Column:
    """Parse a line into ``src`` and ``dst``. At least one is null if the line is malformed.

    Uses a generator expression to block predicate pushdown, which would parse the line again.
    """
    src_field = F.substring_index(line, " ", 1)
    dst_field = F.substring_index(F.substring_index(line, " ", 2), " ", -1)
    edge = F.struct(
        src_field.try_cast("bigint").alias("src"),
        dst_field.try_cast("bigint").alias("dst"),
    )
    return F.inline_outer(F.when(line.rlike(EDGE_LINE_PATTERN), F.array(edge)))


def reject_reason(line: Column) -> Column:
    """Return the rejection reason for a malformed line."""
    return (
        F.when(line.rlike(EDGE_LINE_PATTERN), "out_of_range")
        .when(line.contains(" "), "not_integer")
        .otherwise("too_few_fields")
    )
