"""Test that circles in small neighborhoods are computed in a single pass."""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

from tests.helpers import assert_rows_equal, create_edges_df
from wedgework import Graph
from wedgework.operators import communities


def test_small_neighborhoods_skip_connected_components_search(spark, stored):
    path = Random(4).sample(range(20), 20)
    edges = [*product([-1], range(21)), *pairwise(path)]
    result_df = communities.neighborhood_circles(
        Graph.from_edges(create_edges_df(spark, edges))
    )
    assert_rows_equal(
        result_df.where("vertex = -1"),
        [*((-1, x, 0, 20) for x in path), (-1, 20, 20, 1)],
    )
    assert len(stored) <= 5
