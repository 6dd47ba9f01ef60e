"""Write and read a corpus as binary token shards ordered by document id.

    data/        the shards, in the ``planes`` format
    documents/   Parquet document index (doc_id, shard, offset, n_tokens)
    shards/      Parquet shard manifest (shard, start, n_tokens, n_documents), written last

Each task attempt writes a uniquely named shard, and Spark commits the index rows of only one
attempt. Orphaned files that a lost executor leaves in ``data`` are never referenced or read.
Tasks access shards through ``pyarrow.fs``, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wedgework import filesystem
from wedgework.llm.arrays import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from wedgework.llm.columns import JOIN_KEY, PassthroughFrame, with_join_key
from wedgework.llm.pieces import BroadcastTokenizer
from wedgework.llm.planes import ShardLayout, PlaneReader, PlaneWriter
from wedgework.llm.tasks import Batches, Columns, map_batches
from wedgework.plans.numbering import range_partition_and_sort
from wedgework.plans.scratch import store
from wedgework.plans.skew import lookup_join
from wedgework.sources.tables import write_table

_DOCUMENT_INDEX_SCHEMA = "doc_id long, shard string, offset long, n_tokens long"
_IDS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory at ``path``.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. Each range partition becomes one shard,
    so the session's shuffle settings determine shard size. Returns the ``shards`` manifest.

    Null and empty texts encode to just ``end_id``, and long texts are not truncated. Duplicate rows
    are preserved. Ties on the integer ``doc_id`` are broken by a hash of the text, and null ids
    sort last. Empty input produces a directory with no shards. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_file)
    layout = ShardLayout.fitting(
        max(tokenizer.n_ids - 1, end_id), block_ids, plane_bits
    )
    if end_id < 0:
        raise ValueError("end_id must not be negative.")
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    hadoop_fs, data_path = filesystem.resolve_path(spark, f"{path}/data")
    hadoop_fs.mkdirs(data_path)
    data_uri = data_path.toString()

    def write_shard(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(iter(batches), None)) is None:
            return
        task = TaskContext.get()
        encoder = tokenizer.encoder()
        shard_name = f"shard-{task.partitionId():08d}-{task.taskAttemptId()}.planes"
        arrow_fs, base_path = _resolve_filesystem(data_uri)
        with arrow_fs.open_output_stream(f"{base_path}/{shard_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], batches):
                start, lengths = writer.n_ids, []
                for ids, n_ids in encoder.encode_texts(batch["text"]):
                    writer.append(np.insert(ids, np.cumsum(n_ids), end_id))
                    lengths.append(n_ids + 1)
                n_tokens = np.concatenate(lengths)
                yield {
                    "doc_id": batch["id"],
                    "shard": pa.repeat(shard_name, len(batch)),
                    "offset": start + lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                }
            writer.finish()

    texts = with_join_key(
        PassthroughFrame(documents, id=doc_id, text=text).df.select("id", "text"),
        "text",
    )
    sorted_texts = range_partition_and_sort(texts, *JOIN_KEY).drop(*JOIN_KEY)
    doc_index = write_table(
        map_batches(sorted_texts, write_shard, _DOCUMENT_INDEX_SCHEMA),
        f"{path}/documents",
    )
    shards = doc_index.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_documents")
    )
    # The unpartitioned window is safe because it processes only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = shards.select("shard", start.alias("start"), "n_tokens", "n_documents")
    return write_table(manifest, f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_token_files`` output as one row (doc_id, start, n_tokens, ids) per document.

    ``start`` is the document's token offset within the corpus. ``ids`` is binary, with one
    little-endian unsigned 32-bit integer per token, including the end token.
    """
    if not filesystem.exists(spark, f"{path}/shards/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished token files.")
    data_uri = filesystem.resolve_path(spark, f"{path}/data")[1].toString()

    def read_documents(batches: Batches) -> Iterator[Columns]:
        arrow_fs, base_path = _resolve_filesystem(data_uri)
        for group in chain.from_iterable(map(_group_nearby_documents, batches)):
            offsets = group["offset"].to_numpy()
            n_tokens = group["n_tokens"].to_numpy()
            start = int(offsets.min())
            stop = int((offsets + n_tokens).max())
            with arrow_fs.open_input_file(
                f"{base_path}/{group['shard'][0].as_py()}"
            ) as file:
                ids = PlaneReader(file).read(start, stop)[
                    concat_ranges(offsets - start, n_tokens)
                ]
            yield {
                "doc_id": group["doc_id"],
                "start": group["start"].to_numpy() + offsets,
                "n_tokens": n_tokens,
                "ids": to_binary_array(
                    ids.view(np.uint8), 4 * lengths_to_offsets(n_tokens)
                ),
            }

    shard_starts = store(
        spark.read.schema("shard string, start long").parquet(f"{path}/shards")
    )
    doc_index = lookup_join(
        spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(f"{path}/documents"),
        shard_starts,
        ["shard"],
    )
    # The index is far smaller than the token data, so its input splits would yield too few tasks.
    partition_keys = "shard", F.expr(f"offset div {_IDS_PER_READ}")
    partitioned = doc_index.repartition(max(shard_starts.n_rows, 1), *partition_keys)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        partitioned.sortWithinPartitions("shard", "offset"), read_documents, schema
    )


def _group_nearby_documents(places: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group consecutive index rows by shard and ``_IDS_PER_READ``-sized offset range."""
    is_new_shard = run_start_mask(
        places["shard"].dictionary_encode().indices.to_numpy()
    )
    starts = np.flatnonzero(
        is_new_shard | run_start_mask(places["offset"].to_numpy() // _IDS_PER_READ)
    )
    return (places[start:stop] for start, stop in pairwise([*starts, len(places)]))


def _resolve_filesystem(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", hadoop_uri), safe="/:@"))
