"""Run the ``peeling`` passes for the k-cores of a large graph without reshuffling its edges.

Each vertex's *level* starts at its degree, and each pass lowers it to the h-index of its neighbors'
levels. Levels are upper bounds on the core numbers, and equal them at convergence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph
from wedgework.operators.stripes import Arrays, Stripe, StripedGraph, Tile
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.sizes import SizedFrame

# Passes in one plan share one shuffle of the stripes, but only the last is checked for convergence.
PASSES_PER_CHECKPOINT = 8
# Iteration has stalled if the number of updated vertices has not halved in this many checkpoints.
STALL_WINDOW = 6


def core_bounds(graph: Graph) -> tuple[MaterializedTable, bool]:
    """Return core number upper bounds (vertex, degree, core), and whether they are exact.

    They are exact unless iteration stalls, as on a long path that peels one vertex per pass.
    """
    with scratch_scope() as keep:
        stripes = StripedGraph(
            graph, graph.edges.df.selectExpr(*EDGE_COLUMNS, "1 AS weight")
        )
        checkpoint = SizedFrame(
            stripes.first_pass(
                lambda stripe: _build_level_messages(stripe, stripe.strengths)
            )
        )
        update_counts = []
        while not update_counts or (
            update_counts[-1] and not _has_stalled(update_counts)
        ):
            messages = checkpoint.df
            for _ in range(PASSES_PER_CHECKPOINT):
                messages = stripes.next_pass(messages, _lowered)
            previous_checkpoint, checkpoint = checkpoint, store(
                messages, n_fallen="sum(n_changes)"
            )
            previous_checkpoint.discard()
            update_counts.append(checkpoint.metrics["n_fallen"])
        bounds = stripes.next_pass(
            checkpoint.df, _build_core_table, "vertex bigint, degree bigint, core int"
        )
        return keep(bounds), not update_counts[-1]


def _has_stalled(update_counts: list[int]) -> bool:
    return (
        len(update_counts) > STALL_WINDOW
        and 2 * update_counts[-1] > update_counts[-1 - STALL_WINDOW]
    )


def _build_level_messages(
    stripe: Stripe, levels: np.ndarray, n_updated: int = 0
) -> pa.Table:
    """Send each peer the levels of the vertices mirrored to it and of its own vertices' neighbors.

    Neighbor levels are pre-aggregated into counts, so a hub does not get one entry per neighbor.
    """
    n_bits = int(levels.max()).bit_length()

    def build_message(tile: Tile) -> Arrays:
        packed_keys, counts = np.unique(
            tile.far << n_bits | levels[tile.near], return_counts=True
        )
        index_deltas = np.diff(packed_keys >> n_bits, prepend=0)
        return levels[tile.lent], index_deltas, packed_keys & (1 << n_bits) - 1, counts

    return stripe.send(build_message, [levels], n_updated)


def _lowered(stripe: Stripe) -> pa.Table:
    """Run one h-index pass, binning each vertex's neighbors by level from its own down to 1."""
    (levels,) = stripe.received()
    ends = np.cumsum(levels)
    starts = ends - levels
    bins = np.zeros(ends[-1], np.int64)

    def add_to_bins(
        vertices: np.ndarray, neighbor_levels: np.ndarray, weights: np.ndarray | int
    ) -> None:
        np.add.at(
            bins,
            np.maximum(ends[vertices] - neighbor_levels, starts[vertices]),
            weights,
        )

    for tile in stripe.tiles():
        remote_levels, index_deltas, neighbor_levels, counts = stripe.received(
            tile.peer
        )
        add_to_bins(tile.near, remote_levels[tile.far], 1)
        add_to_bins(tile.lent[np.cumsum(index_deltas)], neighbor_levels, counts)
    # Level h is in bin end - h, and the h-index is at least h if the vertex's bins up to that one
    # sum to h or more. Adding one per bin makes the cumulative sum strictly increasing, so the
    # threshold can be found by binary search.
    prefix_sums = np.cumsum(np.add(bins, 1, out=bins), out=bins)
    offsets = np.append(0, prefix_sums[ends[:-1] - 1])
    new_levels = ends - np.searchsorted(prefix_sums, offsets + levels, side="right")
    return _build_level_messages(
        stripe, new_levels, int(np.count_nonzero(new_levels < levels))
    )


def _build_core_table(stripe: Stripe) -> pa.Table:
    cores = stripe.received()[0].astype(np.int32)
    return pa.table({"vertex": stripe.ids, "degree": stripe.strengths, "core": cores})
