"""Skew-aware joins and aggregations that salt hot keys across tasks without dropping rows.

The ``hot`` argument holds the keys to salt, or None if no skew is expected. It only affects
partitioning and never changes the result of a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, NumericType

from wedgework import settings
from wedgework.plans.scratch import ScratchScope, MaterializedTable, current_scope
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.tally import sum_by_key

# Hot key tables up to this size are broadcast regardless of the session's broadcast threshold.
SMALL_LIST_BYTES = 1 << 20
# Using far more salt buckets than partitions would only replicate more rows.
PARTS_PER_PARTITION = 8


class HotKeys:
    """Keys with too many rows for one task, along with their row counts on each side of a join.

    Hot keys are detected lazily and cached. Key columns are matched by position, so one instance
    can be reused for joins on differently named columns.
    """

    def __init__(
        self,
        count: Callable[[], DataFrame],
        n_sides: int,
        scope: ScratchScope | None = None,
    ):
        self._count = count
        self._scope = scope or current_scope()
        self._sides = [f"_n{i}" for i in range(n_sides)]

    @classmethod
    def counted(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        *n_rows: str,
        scope: ScratchScope | None = None,
    ) -> HotKeys:
        """Detect hot keys from per-key counts, where ``n_rows`` gives each side's row count."""
        return cls(lambda: counts.selectExpr(*keys, *n_rows), len(n_rows), scope)

    @classmethod
    def among(cls, keys: Sequence[str], *dfs: DataFrame) -> HotKeys:
        """Detect hot keys by counting the rows per key on each side of the join."""

        def count_by_key() -> DataFrame:
            unit_counts = (
                df.selectExpr(*keys, f"1 AS _n{i}") for i, df in enumerate(dfs)
            )
            return sum_by_key(keys, *unit_counts)

        return cls(count_by_key, len(dfs))

    @classmethod
    def sampled(cls, keys: Sequence[str], df: DataFrame) -> HotKeys:
        """Detect hot keys by sampling ``df``, avoiding a full shuffle on high-cardinality keys."""

        def estimate_counts() -> DataFrame:
            sample_weight = max(1, settings.hot_key_rows(df.sparkSession) // 10)
            sample_df = df.sample(fraction=1 / sample_weight, seed=0)
            return sum_by_key(
                keys, sample_df.selectExpr(*keys, f"{sample_weight} AS _n0")
            )

        return cls(estimate_counts, 1)

    @property
    def df(self) -> DataFrame | None:
        """The key columns followed by row counts (``_n0``, ``_n1``), or None if no key is hot."""
        return self._table.df if self._table.n_rows else None

    def join(
        self, input_df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``input_df`` with the hot key table, broadcasting the table if it is small.

        Otherwise, use a shuffle join and salt only the heavy hitters that would fill a partition.
        Each accounts for a minimum fraction of the rows, so only a few hashes need broadcasting.
        """
        keys, spark = list(keys), input_df.sparkSession
        hot_keys_df = self.df.toDF(*keys, *self._sides)
        if self._table.is_small or self._table.n_bytes <= SMALL_LIST_BYTES:
            return input_df.join(F.broadcast(hot_keys_df), keys, how)
        key_hash = F.xxhash64(*keys).alias("_hash")
        heavy_hitters = (
            hot_keys_df.where(
                self._n_rows
                > self._table.metrics["n_rows"] / _max_salt_buckets(input_df)
            )
            .select(key_hash, F.lit(settings.shuffle_partitions(spark)).alias("_ways"))
            .distinct()
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            flagged_df = df.select("*", key_hash).join(
                F.broadcast(heavy_hitters), "_hash", "left"
            )
            return flagged_df.select(*df.columns, salt)

        n_buckets = "coalesce(_ways, 1)"
        replicated_df = add_salt(hot_keys_df, _explode_salts(n_buckets, "_way"))
        joined_df = add_salt(input_df, _salt(input_df, n_buckets, "_way")).join(
            replicated_df, [*keys, "_way"], how
        )
        return joined_df.drop("_way")

    @property
    def _n_rows(self) -> Column:
        return F.expr(" + ".join(self._sides))

    @cached_property
    def _table(self) -> MaterializedTable:
        counts = self._count()
        counts = counts.toDF(*counts.columns[: -len(self._sides)], *self._sides)
        threshold = settings.hot_key_rows(counts.sparkSession)
        hot_keys_df = counts.where(
            " OR ".join(f"{count_col} > {threshold}" for count_col in self._sides)
        )
        return self._scope.store(hot_keys_df, n_rows=F.sum(self._n_rows))


def has_hot_keys(hot: HotKeys | None) -> bool:
    """Return whether any key needs salting."""
    return hot is not None and hot.df is not None


def lookup_join(
    df: DataFrame,
    lookup: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` with a lookup table that has few rows per key.

    A small lookup table is broadcast. Otherwise, hot keys are salted and the matching lookup rows
    are replicated to every salt bucket.
    """
    keys = list(keys)
    if lookup.is_small:
        return df.join(F.broadcast(lookup.df), keys, how)
    if not has_hot_keys(hot):
        return df.join(lookup.df, keys, how)
    n_buckets = _parts(df, "_n0")
    salted_df = hot.join(df, keys).select(*df.columns, _salt(df, n_buckets, "_salt"))
    replicated_df = hot.join(lookup.df, keys).select(
        *lookup.df.columns, _explode_salts(n_buckets, "_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: HotKeys | None
) -> DataFrame:
    """Perform a many-to-many inner join, salting each hot key into a 2D grid of small tiles."""
    if not has_hot_keys(hot):
        return left.join(right, list(keys))
    tile_size = f"sqrt(double(_n0) * _n1 / {_max_salt_buckets(left)})"
    left_buckets = _parts(left, "_n0", tile_size)
    right_buckets = _parts(left, "_n1", tile_size)
    left = hot.join(left, keys).select(
        *left.columns,
        _hash_salt(left, left_buckets, "_x"),
        _explode_salts(right_buckets, "_y"),
    )
    right = hot.join(right, keys).select(
        *right.columns,
        _explode_salts(left_buckets, "_x"),
        _hash_salt(right, right_buckets, "_y"),
    )
    tile_keys = [*keys, "_x", "_y"]
    return (
        _repartition_by_tile(left, *tile_keys)
        .hint("merge")
        .join(right, tile_keys)
        .drop("_x", "_y")
    )


def many_to_many_join(
    df: DataFrame, table: SizedFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, broadcasting a small ``table`` or using ``grid_join``."""
    if table.is_small:
        return lookup_join(df, table, keys)
    return grid_join(df, table.df, keys, HotKeys.among(keys, df, table.df))


def self_join_pairs(
    df: DataFrame, keys: Sequence[str], item_col: str, hot: HotKeys | None
) -> DataFrame:
    """Self-join on ``keys`` to enumerate row pairs, for results that need the pairs themselves.

    ``item_col`` must be unique within a key. Non-key columns are returned twice, with suffixes 1
    and 2, where side 1 has the smaller ``item_col``. Rows of a hot key are hashed into blocks, and
    each pair of blocks is joined in a separate tile, so no task holds the whole group.
    """
    value_columns = [name for name in df.columns if name not in keys]
    join_keys = list(keys)
    predicates = [f"{item_col}1 < {item_col}2"]
    if has_hot_keys(hot):
        n_blocks = _parts(df, "_n0", f"_n0 / {math.isqrt(2 * _max_salt_buckets(df))}")
        df = (
            hot.join(df, keys)
            .select(
                "*",
                _hash_salt(df, n_blocks, "_own"),
                _explode_salts(n_blocks, "_other"),
            )
            .selectExpr(
                *df.columns,
                "shiftleft(least(_own, _other), 16) + greatest(_own, _other) AS _tile",
                "_own - _other AS _side",
            )
        )
        join_keys.append("_tile")
        predicates.append("_side1 = -_side2")
        df = _repartition_by_tile(df, F.xxhash64(*join_keys))
    predicates += (f"{name}1 = {name}2" for name in join_keys)
    left, right = (df.toDF(*(name + suffix for name in df.columns)) for suffix in "12")
    left_hash, right_hash = (
        F.xxhash64(*(name + suffix for name in join_keys)) for suffix in "12"
    )
    # Both sides reuse the same shuffle. The hash is the only sort key, so Spark can use radix sort.
    join_condition = (left_hash == right_hash) & F.expr(
        f"({' AND '.join(predicates)}) IS TRUE"
    )
    return (
        left.hint("merge")
        .join(right, join_condition)
        .selectExpr(
            *(f"{name}1 AS {name}" for name in keys),
            *(name + suffix for suffix in "12" for name in value_columns),
        )
    )


def with_group_size(
    df: DataFrame, keys: Sequence[str], name: str, hot: HotKeys | None
) -> DataFrame:
    """Add each key's row count as column ``name``. ``hot`` must hold exact counts for ``df``."""
    if not has_hot_keys(hot):
        return df.withColumn(name, F.count("*").over(Window.partitionBy(*keys)))
    salted_df = hot.join(df, keys).select(
        "*", _hash_salt(df, _parts(df, "_n0"), "_salt")
    )
    group_size = F.coalesce(
        "_n0", F.count("*").over(Window.partitionBy(*keys, "_salt"))
    )
    return salted_df.select(*df.columns, group_size.alias(name))


def _repartition_by_tile(df: DataFrame, *tile_keys: Column | str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small tiles that have large outputs."""
    return df.repartition(settings.shuffle_partitions(df.sparkSession), *tile_keys)


def _max_salt_buckets(df: DataFrame) -> int:
    return PARTS_PER_PARTITION * settings.shuffle_partitions(df.sparkSession)


def _parts(df: DataFrame, n_rows: str, bucket_size: str = "1") -> str:
    """Build SQL for a key's salt bucket count. Non-hot keys have null counts and get one bucket."""
    bucket_size = f"greatest({bucket_size}, {settings.hot_key_rows(df.sparkSession)})"
    return f"int(least(greatest(ceil({n_rows} / {bucket_size}), 1), {_max_salt_buckets(df)}))"


def _salt(df: DataFrame, n_buckets: str, name: str) -> Column:
    """Compute a salt from each row's numeric columns and source partition id.

    The partition id spreads duplicate rows across buckets and, unlike row position, is stable
    across task retries. String columns are excluded so the scan can still prune them.
    """
    numeric_args = "".join(
        f", `{c.name}`" for c in df.schema if isinstance(c.dataType, NumericType)
    )
    return F.expr(
        f"int(pmod(hash(0{numeric_args}) + bigint(spark_partition_id()), {n_buckets})) AS {name}"
    )


def _hash_salt(df: DataFrame, n_buckets: str, name: str) -> Column:
    """Compute a salt from row values only, so it is identical on both sides of a self-join."""
    hash_columns = (
        f"`{c.name}`"
        for c in df.schema
        if not isinstance(c.dataType, ArrayType | BinaryType)
    )
    return F.expr(
        f"int(pmod(xxhash64({', '.join(hash_columns)}), {n_buckets})) AS {name}"
    )


def _explode_salts(n_buckets: str, name: str) -> Column:
    return F.expr(f"explode(sequence(0, {n_buckets} - 1)) AS {name}")
