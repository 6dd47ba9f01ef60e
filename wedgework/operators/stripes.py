"""A graph as a block-partitioned sparse matrix, for jobs that iterate over all edges many times.

Vertices are hash-partitioned into *stripes*, and the edges between two stripes form a *tile*. For
each edge, the endpoint with the higher degree in the tile is mirrored to the other stripe, which
stores the edge. This spreads a hub's edges over all stripes, and two stripes exchange values only
for their mirrored vertices.

A pass cogroups the stripes with their incoming messages (*parcels*): arrays in an order known to
both sides, so no ids are sent. All passes in one plan reuse the same shuffle of the stripes.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import union_materialized, store
from wedgework.plans.shipping import ship_library

# Use one stripe per core, or more if each would otherwise exceed this many edges.
STRIPE_EDGES = 1 << 24

_PARCELS = "stripe int, sender int, arrays array<binary>, n_changes bigint"
_ARROW_PARCELS = pa.schema(
    {
        "stripe": "int32",
        "sender": "int32",
        "arrays": pa.list_(pa.binary()),
        "n_changes": "int64",
    }
)
# Sentinel sender id for a stripe's local state.
_KEPT = -1
_HEADER = struct.Struct("<cqb")

Arrays = Iterable[np.ndarray]


class Tile(NamedTuple):
    """One stripe's part of the tile that it shares with ``peer``.

    ``lent`` indexes the local vertices mirrored to the peer. Edges run from ``near``, an index into
    the local vertices, to ``far``, an index into the peer's ``lent``, and are sorted by ``far``.
    """

    peer: int
    lent: np.ndarray
    near: np.ndarray
    far: np.ndarray
    weights: np.ndarray


class Stripe:
    """Task-local view of a stripe: vertex ``ids``, ``strengths`` (weighted degrees), tiles and messages."""

    def __init__(self, parts: pa.Table, messages: pa.Table):
        self._number = parts["stripe"][0].as_py()
        self._parts = _index_by_sender(parts)
        self._parcels = _index_by_sender(messages)
        self.ids, self.strengths = _decompress_arrays(self._parts.pop(_KEPT))

    def tiles(self) -> Iterator[Tile]:
        """Yield the stripe's tiles, decompressing one at a time."""
        for peer, part in self._parts.items():
            mirrored_idx, local_idx, n_edges, weights = _decompress_arrays(part)
            yield Tile(
                peer,
                mirrored_idx,
                local_idx,
                np.repeat(np.arange(len(n_edges)), n_edges),
                weights,
            )

    def received(self, sender: int = _KEPT) -> list[np.ndarray]:
        """Return the previous pass's message from ``sender``, or by default the local state."""
        return _decompress_arrays(self._parcels[sender])

    def send(
        self,
        build_message: Callable[[Tile], Arrays],
        state: Arrays = (),
        n_changes: int = 0,
    ) -> pa.Table:
        """Build the output of a pass: one message for each tile's peer, plus the local state."""
        rows = [
            (tile.peer, self._number, _compress_arrays(build_message(tile)), 0)
            for tile in self.tiles()
        ]
        return _table(
            [*rows, (self._number, _KEPT, _compress_arrays(state), n_changes)]
        )


class StripedGraph:
    """A graph partitioned into stripes.

    ``weights`` may have a few rows (src, dst, weight) per edge, which are summed.
    """

    def __init__(self, graph: Graph, weights: DataFrame):
        spark, edges = graph.spark, graph.edges
        ship_library(spark)
        n_edges = edges.n_rows if math.isfinite(edges.n_rows) else edges.df.count()
        self._n = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_edges / STRIPE_EDGES)
        )
        src_stripe, dst_stripe = (
            F.pmod(F.xxhash64(endpoint), F.lit(self._n)).cast("int")
            for endpoint in EDGE_COLUMNS
        )
        tile_parts = (
            weights.select(
                F.least(src_stripe, dst_stripe).alias("low"),
                F.greatest(src_stripe, dst_stripe).alias("high"),
                F.when(src_stripe <= dst_stripe, F.col("src"))
                .otherwise(F.col("dst"))
                .alias("src"),
                F.when(src_stripe <= dst_stripe, F.col("dst"))
                .otherwise(F.col("src"))
                .alias("dst"),
                "weight",
            )
            .groupBy("low", "high")
            .applyInArrow(_split_tile_by_stripe, _PARCELS)
        )
        self._stripes = store(
            self._grouped(tile_parts).applyInArrow(_assemble_stripe, _PARCELS)
        )

    def first_pass(
        self, kernel: Callable[[Stripe], pa.Table], schema: str = _PARCELS
    ) -> DataFrame:
        """Run ``kernel`` on each stripe. It must return ``Stripe.send`` output or rows of ``schema``."""
        stripes = self._grouped(union_materialized([self._stripes]))
        return stripes.applyInArrow(
            lambda parts: kernel(Stripe(parts, parts[:0])), schema
        )

    def next_pass(
        self,
        messages: DataFrame,
        kernel: Callable[[Stripe], pa.Table],
        schema: str = _PARCELS,
    ) -> DataFrame:
        """Run ``kernel`` as in ``first_pass``, with the ``messages`` from the previous pass."""
        cogrouped = self._grouped(union_materialized([self._stripes])).cogroup(
            self._grouped(messages)
        )
        return cogrouped.applyInArrow(
            lambda parts, incoming: kernel(Stripe(parts, incoming)), schema
        )

    def _grouped(self, rows: DataFrame) -> GroupedData:
        """Group by stripe, using the stripe id as the partition id.

        Hash partitioning so few keys would give some tasks several stripes and others none.
        """
        return rows.repartitionById(self._n, "stripe").groupBy("stripe")


def _split_tile_by_stripe(rows: pa.Table) -> pa.Table:
    """Split a tile's edges between its stripes, along with each stripe's vertices in the tile."""
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    src, dst = (rows[endpoint].cast("int64").to_numpy() for endpoint in EDGE_COLUMNS)
    if low == high:
        src_ids, endpoint_idx = np.unique(
            np.concatenate([src, dst]), return_inverse=True
        )
        dst_ids, (src, dst) = src_ids, np.split(endpoint_idx, 2)
    else:
        (src_ids, src), (dst_ids, dst) = (
            np.unique(endpoints, return_inverse=True) for endpoints in (src, dst)
        )
    edge_keys, inverse_idx = np.unique(src * len(dst_ids) + dst, return_inverse=True)
    weights = _sum_by_position(inverse_idx, rows["weight"].to_numpy(), len(edge_keys))
    src, dst = np.divmod(edge_keys, len(dst_ids))
    src_strengths = _sum_by_position(src, weights, len(src_ids))
    dst_strengths = _sum_by_position(dst, weights, len(dst_ids))
    # Alternate the tie-break direction between tiles to keep the stripes balanced.
    is_src_mirrored = np.bincount(src)[src] + (low + high) % 2 > np.bincount(dst)[dst]
    local_idx = np.where(is_src_mirrored, dst, src)
    remote_idx = np.where(is_src_mirrored, src, dst)

    def encode_part(
        ids: np.ndarray,
        strengths: np.ndarray,
        local_mask: np.ndarray,
        peer_mask: np.ndarray,
    ) -> list:
        edge_idx = np.flatnonzero(local_mask)[
            np.argsort(remote_idx[local_mask], kind="stable")
        ]
        mirrored_idx = np.flatnonzero(np.bincount(remote_idx[peer_mask]))
        n_edges = np.bincount(remote_idx[edge_idx])
        return _compress_arrays(
            (
                ids,
                strengths,
                mirrored_idx,
                local_idx[edge_idx],
                n_edges[n_edges > 0],
                weights[edge_idx],
            )
        )

    if low == high:
        all_edges_mask = np.ones(len(edge_keys), bool)
        return _table(
            [
                (
                    low,
                    low,
                    encode_part(
                        src_ids,
                        src_strengths + dst_strengths,
                        all_edges_mask,
                        all_edges_mask,
                    ),
                    0,
                )
            ]
        )
    return _table(
        [
            (
                low,
                high,
                encode_part(src_ids, src_strengths, ~is_src_mirrored, is_src_mirrored),
                0,
            ),
            (
                high,
                low,
                encode_part(dst_ids, dst_strengths, is_src_mirrored, ~is_src_mirrored),
                0,
            ),
        ]
    )


def _assemble_stripe(rows: pa.Table) -> pa.Table:
    """Build a stripe's vertex index and remap the tile-local indices of its parts to it."""
    stripe = rows["stripe"][0].as_py()
    tile_parts = _index_by_sender(rows)
    ids = np.concatenate(
        [_decompress_array(part[0].as_py()) for part in tile_parts.values()]
    )
    ids.sort()
    ids = ids[np.append(True, ids[1:] != ids[:-1])]
    strengths = np.zeros(len(ids), np.int64)
    remapped_parts = []
    for peer, part in tile_parts.items():
        tile_ids, tile_strengths, mirrored_idx, local_idx, *rest = _decompress_arrays(
            part
        )
        positions = np.searchsorted(ids, tile_ids)
        strengths[positions] += tile_strengths
        remapped_parts.append(
            (
                stripe,
                peer,
                _compress_arrays(
                    (positions[mirrored_idx], positions[local_idx], *rest)
                ),
                0,
            )
        )
    return _table(
        [*remapped_parts, (stripe, _KEPT, _compress_arrays((ids, strengths)), 0)]
    )


def _sum_by_position(
    positions: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    return np.bincount(positions, weights, length).astype(np.int64)


def _table(rows: list[tuple]) -> pa.Table:
    return pa.table([list(column) for column in zip(*rows)], schema=_ARROW_PARCELS)


def _index_by_sender(rows: pa.Table) -> dict[int, pa.ListScalar]:
    """Map each sender to its arrays, sorted by sender so that sums do not depend on row order."""
    senders = rows["sender"].to_pylist()
    return {senders[i]: rows["arrays"][i] for i in np.argsort(senders)}


def _compress_arrays(arrays: Arrays) -> list[bytes]:
    return [_compress_array(values) for values in arrays]


def _decompress_arrays(arrays: pa.ListScalar) -> list[np.ndarray]:
    return [_decompress_array(data.as_py()) for data in arrays]


def _compress_array(values: np.ndarray) -> bytes:
    """Losslessly compress 64-bit values by splitting them into byte planes and applying zstd."""
    bits = int(np.bitwise_or.reduce(values.view(np.uint64)))
    width = max(1, math.ceil(bits.bit_length() / 8))
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.flatten()
    header = _HEADER.pack(values.dtype.kind.encode(), len(values), width)
    return header + pa.compress(planes, "zstd", asbytes=True)


def _decompress_array(data: bytes) -> np.ndarray:
    kind, length, width = _HEADER.unpack_from(data)
    planes = pa.decompress(memoryview(data)[_HEADER.size :], length * width, "zstd")
    values = np.zeros((length, 8), np.uint8)
    for i, plane in enumerate(np.frombuffer(planes, np.uint8).reshape(width, length)):
        values[:, i] = plane
    return values.view(f"{kind.decode()}8").ravel()
