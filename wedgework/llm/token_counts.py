"""Count tokens per document using a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of the most frequent pre-tokens.
Misses fall back to the second tier, a per-worker cache in front of the tokenizer. Pre-tokens are
never shuffled, and the table's contents affect only performance, not the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.llm.columns import PassthroughFrame, null_to_empty
from wedgework.llm.pieces import PieceHashTable, BroadcastTokenizer
from wedgework.llm.tasks import Batches, Columns, map_batches, make_arrow_udf

_SAMPLE_TASKS = 8


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    *,
    text: str = "text",
    table_pieces: int = 1 << 16,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, as counted by the ``tokenizers`` library.

    No BOS or EOS tokens are added, and nothing is truncated or padded. The broadcast table holds
    at most ``table_pieces`` pre-tokens, at up to 100 bytes each, selected by frequency from a
    sample of about ``sample_rows`` documents.

    Null and empty texts have a count of 0, and long texts are counted in full. Rows are counted
    independently, including duplicates, and empty input produces empty output. Other columns pass
    through, including nulls, unless a result column overwrites them.
    """
    spark = documents.sparkSession
    frame = PassthroughFrame(documents, text=text)
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_file)
    texts = frame.df.select("text")
    sample = texts.sample(
        fraction=min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    )
    broadcast_table = spark.sparkContext.broadcast(
        build_piece_table(sample, tokenizer, table_pieces)
    )

    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        encoder, totals = tokenizer.encoder(), []
        for pieces in encoder.cut(batch):
            lengths = broadcast_table.value.get(
                PieceHashTable.keys_of(pieces.spellings)
            )
            is_miss = lengths < 0
            _, lengths[is_miss] = encoder.encode(pieces.spellings.filter(is_miss))
            totals.append(pieces.totals(lengths))
        return pa.array(np.concatenate(totals))

    count_columns = {
        "n_bytes": F.octet_length(null_to_empty("text")).cast("long"),
        "n_tokens": make_arrow_udf(spark, count_batch_tokens, "long")("text"),
    }
    return frame.restore(frame.df.withColumns(count_columns), *count_columns)


def build_piece_table(
    sample: DataFrame, tokenizer: BroadcastTokenizer, max_pieces: int
) -> PieceHashTable:
    """Build a token count lookup for up to ``max_pieces`` frequent pre-tokens in column ``text``.

    A fixed number of tasks each emit at most that many candidates, which bounds the data collected
    to the driver.
    """

    def find_top_pieces(batches: Batches) -> Iterator[Columns]:
        encoder, top_pieces = tokenizer.encoder(), []
        for pieces in (
            pieces for batch in batches for pieces in encoder.cut(batch["text"])
        ):
            counts = pa.table(
                {"piece": pieces.spellings, "n": np.bincount(pieces.codes)}
            )
            cacheable = counts.filter(
                PieceHashTable.keys_of(pieces.spellings)[:, -1] != 0
            )
            top_pieces = [
                _most_frequent(pa.concat_tables([*top_pieces, cacheable]), max_pieces)
            ]
        for table in top_pieces:
            columns = {
                name: table[name].combine_chunks() for name in table.column_names
            }
            yield {**columns, "length": encoder.encode(columns["piece"])[1]}

    schema = "piece binary, length int, n long"
    candidates = map_batches(
        sample.repartition(_SAMPLE_TASKS), find_top_pieces, schema
    ).toArrow()
    selected = _most_frequent(candidates, max_pieces)
    table = PieceHashTable(len(selected), np.int16)
    table.put(
        PieceHashTable.keys_of(selected["piece"].combine_chunks()),
        selected["length"].to_numpy(),
    )
    return table


def _most_frequent(counts: pa.Table, n_rows: int) -> pa.Table:
    keys = [name for name in counts.column_names if name != "n"]
    totals = counts.group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return totals.rename_columns({"n_sum": "n"}).sort_by([("n", "descending")])[:n_rows]
