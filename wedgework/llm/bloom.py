"""A blocked Bloom filter over 64-bit hashes, built by a Spark aggregation.

Each hash selects one block of eight 64-bit words (one cache line) and one bit in each word
(see Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from wedgework.llm.arrays import mix64
from wedgework.llm.tasks import Batches, Columns, map_batches
from wedgework.plans.sizes import SizedFrame

_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """An approximate set of hashes that allows false positives but no false negatives."""

    blocks: np.ndarray

    @classmethod
    def of(
        cls, keys: SizedFrame, bits_per_key: int, max_bytes: int
    ) -> BlockedBloomFilter:
        """Build from the ``hash`` column. False positives rise once size hits ``max_bytes``."""
        n_bytes = min(int(keys.n_rows) * bits_per_key // 8, max_bytes)
        n_blocks = max(n_bytes // _BLOCK_BYTES, 1)

        def compute_block_masks(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                block_idx, masks = _get_blocks_and_masks(
                    batch["hash"].to_numpy(), n_blocks
                )
                yield {
                    "block": block_idx,
                    **dict(zip(_WORD_COLUMNS, masks.view(np.int64).T, strict=True)),
                }

        schema = ", ".join(f"{name} long" for name in ("block", *_WORD_COLUMNS))
        nonempty_blocks = (
            map_batches(keys.df.select("hash"), compute_block_masks, schema)
            .groupBy("block")
            .agg(*(F.bit_or(word).alias(word) for word in _WORD_COLUMNS))
            .toArrow()
        )
        blocks = np.zeros((n_blocks, len(_WORD_COLUMNS)), np.int64)
        blocks[nonempty_blocks["block"].to_numpy()] = np.column_stack(
            [nonempty_blocks[word] for word in _WORD_COLUMNS]
        )
        return cls(blocks.view(np.uint64))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is False for each hash that is definitely absent."""
        block_idx, masks = _get_blocks_and_masks(hashes, len(self.blocks))
        return (self.blocks[block_idx] & masks == masks).all(axis=1)


def _get_blocks_and_masks(
    hashes: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    shifts = 6 * np.arange(len(_WORD_COLUMNS), dtype=np.uint64)
    bit_positions = mix64(hashes.view(np.uint64))[:, None] >> shifts & 63
    return hashes % n_blocks, np.uint64(1) << bit_positions
