"""Shared stream sources and the base class for streaming jobs.

A motif joins edges that can arrive at any time and under different keys. A streaming operator's
keyed state cannot support this without collecting all of a hub's edges under one key, so state is
stored in tables and each micro-batch runs as a batch job against them. Tables are versioned by
batch number, which gives exactly-once semantics when a batch is replayed after a restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wedgework.plans.scratch import scratch_scope
from wedgework.sources.tables import CHANGE_SCHEMA


def change_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream edge changes from the Parquet files that arrive in ``folder``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(CHANGE_SCHEMA)
        .parquet(folder)
    )


def line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files that arrive in ``folder`` into a single ``line`` column."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(folder)
        .selectExpr("value AS line")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


class StreamJob(ABC):
    """Base class for streaming jobs that store their state tables and checkpoint under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing ``stream``, resuming from the last checkpoint.

        With a ``trigger_interval`` such as "1 minute", the query runs until stopped. Otherwise it
        terminates after processing all available data.
        """
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            stream.writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data in ``stream`` and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch. Versions start at 1, and replays must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch, batch_id + 1)
