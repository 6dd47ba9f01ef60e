"""Rank vertices using PageRank with edges weighted by triangle count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.edges import EDGE_COLUMNS
from wedgework.operators.graph import Graph, ApproxRankedGraph
from wedgework.operators.stripes import Stripe, StripedGraph
from wedgework.operators.triangles import triangle_edge_counts
from wedgework.plans.scratch import store
from wedgework.plans.sizes import SizedFrame
from wedgework.plans.tally import sum_by_key

# Steps in one plan reuse the stripe shuffle, but their own shuffle files stay on disk until it ends.
STEPS_PER_TABLE = 20


def triangle_weighted_rank(
    graph: Graph, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as (vertex, score), weighting edges by 1 + triangle count. Scores sum to 1."""
    n_vertices = max(graph.degrees.n_rows, 1)
    if steps < 1:
        return graph.degrees.df.select("vertex", F.lit(1 / n_vertices).alias("score"))
    triangle_counts = sum_by_key(
        EDGE_COLUMNS, triangle_edge_counts(ApproxRankedGraph(graph))
    )
    weights = graph.edges.df.selectExpr(*EDGE_COLUMNS, "1L AS weight").union(
        triangle_counts
    )
    stripes = StripedGraph(graph, weights)

    def compute_scores(stripe: Stripe) -> np.ndarray:
        return (1 - damping) / n_vertices + damping * _sum_inflows(stripe)

    def build_score_table(stripe: Stripe) -> pa.Table:
        return pa.table({"vertex": stripe.ids, "score": compute_scores(stripe)})

    messages = stripes.first_pass(
        lambda stripe: _build_outflow_messages(stripe, 1 / n_vertices)
    )
    checkpoint = SizedFrame(messages)
    for step in range(1, steps):
        if step % STEPS_PER_TABLE == 0:
            previous_checkpoint = checkpoint
            checkpoint = store(messages)
            previous_checkpoint.discard()
            messages = checkpoint.df
        messages = stripes.next_pass(
            messages,
            lambda stripe: _build_outflow_messages(stripe, compute_scores(stripe)),
        )
    return stripes.next_pass(messages, build_score_table, "vertex bigint, score double")


def _build_outflow_messages(stripe: Stripe, scores: np.ndarray | float) -> pa.Table:
    """Build the rank messages for each peer stripe.

    A message holds the outflow per unit weight of the vertices replicated to that peer, and the
    partial inflow sums for the vertices the peer owns.
    """
    unit_flows = scores / stripe.strengths
    return stripe.send(
        lambda tile: (
            unit_flows[tile.lent],
            np.bincount(tile.far, unit_flows[tile.near] * tile.weights),
        )
    )


def _sum_inflows(stripe: Stripe) -> np.ndarray:
    totals = np.zeros(len(stripe.ids))
    for tile in stripe.tiles():
        unit_flows, partial_sums = stripe.received(tile.peer)
        np.add.at(totals, tile.near, unit_flows[tile.far] * tile.weights)
        totals[tile.lent] += partial_sums
    return totals
