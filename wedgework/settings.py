"""Spark settings for tuning this library. None of them affects query results."""

from __future__ import annotations

import re
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

SCRATCH_FOLDER = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.wedgework.broadcastBytes"
HOT_KEY_ROWS = "spark.wedgework.hotKeyRows"
BUCKET_ROWS = "spark.wedgework.bucketRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, of a table that may be broadcast.

    Defaults to 1/128 of the smallest JVM heap, capped at 256 MiB. Returns -1, which disables
    size-based broadcasts, if the session has disabled Spark's automatic broadcast joins.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    default = min(_min_heap_bytes(spark.sparkContext) // 128, 256 << 20)
    return int(spark.conf.get(BROADCAST_BYTES, str(default)))


@cache
def _min_heap_bytes(context: SparkContext) -> int:
    driver_heap = context._jvm.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if is_local(context)
        else min(driver_heap, context._jsc.sc().executorMemory() << 20)
    )


def is_local(context: SparkContext) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", context.master) is not None


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "1000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_rows(spark: SparkSession) -> int:
    """Return the rows per bucket of a stored table. A lookup scans at least one whole bucket."""
    return int(spark.conf.get(BUCKET_ROWS, "2000000"))
