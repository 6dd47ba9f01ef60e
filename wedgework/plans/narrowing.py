"""Prefilter a large table before a shuffle join with a key set that is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from wedgework.plans.scratch import store
from wedgework.plans.sizes import SizedFrame

# Each key sets one bit per word of its block, giving a false positive rate of about 3%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 64
# Below this ratio of rows to keys, the filter is not selective enough to justify its cost.
_MIN_ROWS_PER_KEY = 2


def bloom_prefilter(
    table: SizedFrame, key_table: SizedFrame, keys: Sequence[str]
) -> SizedFrame:
    """Filter ``table`` to rows whose ``keys`` occur in ``key_table``, allowing false positives.

    Broadcasts a Bloom filter about 1/30 the size of the keys. Filtering is skipped if the filter is
    too large to broadcast, or if the downstream join can broadcast ``key_table`` itself. Use an
    inner join downstream, since Spark would push a semi join below the filter.
    """
    if (
        key_table.is_small
        or table.is_small
        or _MIN_ROWS_PER_KEY * key_table.n_rows >= table.n_rows
    ):
        return table
    if table.df.select(*keys).dtypes != key_table.df.select(*keys).dtypes:
        return table
    n_blocks = int(key_table.n_rows) // _KEYS_PER_BLOCK + 1
    keys_sql = ", ".join(keys)
    hash_exprs = (
        f"pmod(xxhash64({keys_sql}), {n_blocks}) AS _block",
        f"xxhash64(1, {keys_sql}) AS _bits",
    )
    bit_masks = {
        f"_word{i}": f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    )
    bloom_filter = (
        key_table.df.selectExpr(*hash_exprs)
        .repartition("_block")
        .groupBy("_block")
        .agg(*word_aggs)
    )
    if not SizedFrame(bloom_filter, n_blocks).is_small:
        return table
    filtered_df = (
        table.df.selectExpr("*", *hash_exprs)
        .join(F.broadcast(store(bloom_filter).df), "_block")
        .where(
            " AND ".join(f"({word} & {mask}) != 0" for word, mask in bit_masks.items())
        )
    )
    return SizedFrame(
        filtered_df.select(*table.df.columns), table.n_rows, table.column_bytes
    )
