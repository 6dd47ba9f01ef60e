"""Row numbering, running totals and row replication for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.plans.scratch import store
from wedgework.plans.skew import HotKeys, lookup_join

REPEAT_CHUNK = 100_000


def range_partition_and_sort(df: DataFrame, *order: str) -> DataFrame:
    """Sort rows globally, allowing ties to span partitions so they do not cause skew."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each key in ascending ``order``.

    A window would sort all rows of a key in one task. Instead, range partitioning splits large keys
    into sorted runs, and a window over just one row per run computes each run's starting offset.
    """
    run_keys = [*keys, "_run"]
    id_columns = {
        "_run": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = store(
        range_partition_and_sort(df, *keys, *order).withColumns(id_columns)
    ).df
    run_window = Window.partitionBy(*keys).orderBy("_run")
    offsets = store(
        sorted_df.groupBy(*run_keys)
        .agg(F.min("_serial").alias("_first"), F.count("*").alias("_n"))
        .select(
            *run_keys,
            "_n",
            (F.sum("_n").over(run_window) - F.expr("_n + _first")).alias("_shift"),
        )
    )
    hot_runs = HotKeys.counted(offsets.df, run_keys, "_n")
    return lookup_join(sorted_df, offsets, run_keys, hot=hot_runs).select(
        *df.columns, F.expr("_serial + _shift AS position")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``total``, the running sum of ``value_col`` per key. ``order`` must be unique per key.

    As in ``with_row_number``, large keys are split into sorted runs, offset by earlier runs' sums.
    """
    run_keys = [*keys, "_run"]
    sorted_df = store(
        range_partition_and_sort(df, *keys, *order).withColumn(
            "_run", F.spark_partition_id()
        )
    ).df
    preceding_runs = (
        Window.partitionBy(*keys)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = store(
        sorted_df.groupBy(*run_keys)
        .agg(F.sum(value_col).alias("_sum"))
        .select(*run_keys, F.sum("_sum").over(preceding_runs).alias("_carry"))
        .where("_carry != 0")
    )
    local_total = F.sum(value_col).over(Window.partitionBy(*run_keys).orderBy(*order))
    total = (local_total + F.coalesce("_carry", F.lit(0))).alias("total")
    return lookup_join(sorted_df, offsets, run_keys, "left").select(*df.columns, total)


def replicate_rows(df: DataFrame, count_col: str, most: int) -> DataFrame:
    """Replicate each row by its ``count_col`` value, which must be from 1 to ``most`` inclusive.

    Large counts are split into chunks and repartitioned before being exploded.
    """
    columns = [name for name in df.columns if name != count_col]
    if most > REPEAT_CHUNK:
        df = (
            df.selectExpr(
                "*", f"explode(sequence(0, {count_col} - 1, {REPEAT_CHUNK})) AS _done"
            )
            .repartition(
                settings.shuffle_partitions(df.sparkSession), *columns, "_done"
            )
            .selectExpr(
                *columns, f"least({count_col} - _done, {REPEAT_CHUNK}) AS {count_col}"
            )
        )
    explode_expr = f"explode(array_repeat(true, int({count_col}))) AS _copy"
    return df.selectExpr(*columns, explode_expr).drop("_copy")
