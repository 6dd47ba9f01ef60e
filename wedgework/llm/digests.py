"""Compute digests of id lists that may be too large to fit in a single row."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import comma_separated
from wedgework.llm.tasks import Batches, Columns, map_batches

_CHUNK_BITS, _BATCH_ROWS = 16, 1 << 14


def compute_id_digests(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return one row per key with the ``sha256`` of its integer ids, ascending and comma-joined.

    Ids are chunked by range so they can be sorted and serialized in parallel. SHA-256 is
    sequential, so a single task then hashes all chunks of a key in order.
    """
    chunks = (
        df.groupBy(key_col, F.shiftright(id_col, _CHUNK_BITS).alias("chunk"))
        .agg(
            comma_separated(F.sort_array(F.collect_list(id_col)))
            .cast("binary")
            .alias("ids")
        )
        .repartition(key_col)
        .sortWithinPartitions(key_col, "chunk")
        .select(F.col(key_col).alias("key"), "ids")
    )
    schema = f"key {dict(df.dtypes)[key_col]}, sha256 string"
    return map_batches(chunks, _digest_batches, schema).withColumnRenamed(
        "key", key_col
    )


def _digest_batches(batches: Batches) -> Iterator[Columns]:
    def iter_digests() -> Iterator[tuple]:
        chunks = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for key, key_chunks in groupby(chunks, itemgetter(0)):
            hasher = sha256(next(key_chunks)[1])
            for _, ids in key_chunks:
                hasher.update(b"," + ids)
            yield key, hasher.hexdigest()

    rows = iter_digests()
    while batch := list(islice(rows, _BATCH_ROWS)):
        keys, hashes = zip(*batch, strict=True)
        yield {"key": pa.array(keys), "sha256": pa.array(hashes)}
