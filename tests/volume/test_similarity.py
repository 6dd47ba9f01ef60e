"""Test that clearly dissimilar pairs are pruned before candidate verification."""

from __future__ import annotations

from itertools import product
from random import Random

from tests.helpers import assert_rows_equal, create_edges_df
from wedgework import Graph
from wedgework.operators import similarity


def test_few_dissimilar_pairs_become_candidates(spark, stored):
    rng = Random(3)
    edges = [(rng.randrange(1000), rng.randrange(1000)) for _ in range(5000)]
    edges += product([-1, -2], range(10))
    result_df = similarity.similar_neighborhoods(
        Graph.from_edges(create_edges_df(spark, edges))
    )
    assert_rows_equal(result_df.where("u < 0"), [(-2, -1, 10, 10, 1.0)])
    assert max(table.n_rows for table in stored if table.df.columns == ["u", "v"]) < 200
