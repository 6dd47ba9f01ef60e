"""Run Arrow kernels on executors in bounded-size batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wedgework.llm.arrays import run_start_mask, lengths_to_offsets
from wedgework.plans.shipping import ship_library

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray]

# Spark's default of 64 MiB suits small rows. Full documents reach that limit, and a task holds
# several copies of each batch off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    rows: DataFrame, kernel: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``, casting the named columns it yields to ``schema``."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    return rows.mapInArrow(apply_kernel, schema)


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap an array-to-array kernel in an Arrow UDF, casting its result to ``return_type``."""
    _prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_kernel(values: pa.Array) -> pa.Array:
        return kernel(values).cast(arrow_type)

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, without splitting any text."""
    return slices_by_weight(byte_lengths(texts), target_bytes)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def grouped(rows: DataFrame) -> DataFrame:
    """Repartition and sort within partitions by ``group``, as ``rebatch_by_group`` requires."""
    return rows.repartition("group").sortWithinPartitions("group")


def rebatch_by_group(
    batches: Batches,
    limit: int,
    weight_fn: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``group`` to a weight of about ``limit``, without splitting groups.

    Unlike ``applyInArrow``, this lets one kernel call process thousands of small groups.
    """

    def split_batch(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        weights = np.diff(
            lengths_to_offsets(weight_fn(batch))[bounds] if weight_fn else bounds
        )
        return (
            batch[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in slices_by_weight(weights, limit)
        )

    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(batch["group"].to_numpy()))
        yield from split_batch(batch, group_starts)
        pending = [batch[group_starts[-1] :]]
    yield from pending


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and ship the library to executors."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    ship_library(spark)
