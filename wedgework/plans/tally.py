"""Combine per-key values from several tables with one aggregation instead of outer joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column by ``keys``, defaulting to 0.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task. If
    ``keys`` is empty, the result has exactly one row.
    """
    combined_df = union_all(*dfs)
    sums = [
        F.expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in combined_df.columns
        if c not in keys
    ]
    return combined_df.groupBy(*keys).agg(*sums)
