"""Test that cardinality sketches are shuffled in their compact representation."""

from __future__ import annotations

from itertools import product

import pytest

from tests.helpers import NO_BROADCAST_CONF, create_edges_df, collect_rows
from tests.volume.shuffles import measure_shuffles
from wedgework import Graph
from wedgework.operators import sampling
from wedgework.session import overridden


def test_partially_aggregated_sketches_are_not_shuffled_for_leaves(spark):
    n = 3000
    with overridden(spark, NO_BROADCAST_CONF):
        star = Graph.from_edges(create_edges_df(spark, product([-1], range(n))))
        result_df, shuffled_bytes = measure_shuffles(
            lambda: sampling.estimate_two_hop_reach(star), "dataSize"
        )
    assert [reach for _, _, reach in collect_rows(result_df)] == [
        pytest.approx(n, rel=0.1)
    ] * (n + 1)
    assert shuffled_bytes < 1500 * n
