"""Evaluate the trained models on held-out data."""

from __future__ import annotations

import shutil

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_edges_df, create_df
from tests.samples import clique
from wedgework import Graph
from wedgework.models.logistic import LogisticModel
from wedgework.models.roles import vertex_roles
from wedgework.sources.tables import read_table


def area_under_curve(scores, labels) -> float:
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def assert_beats_baselines(holdout_rows, training_labels):
    """Assert that the model is no worse than the best feature on AUC and beats a constant on MSE.

    Each row of ``holdout_rows`` is (best single feature, score, label).
    """
    best_feature, scores, labels = np.array(holdout_rows, dtype=float).T
    assert ((0 <= scores) & (scores <= 1)).all()
    assert area_under_curve(scores, labels) >= area_under_curve(best_feature, labels)
    base_rate = np.mean(training_labels)
    assert np.mean((scores - labels) ** 2) < np.mean((base_rate - labels) ** 2)


@pytest.mark.parametrize(
    ("outcomes", "chance"), [([None], 1 / 2), ([True, True, None], 3 / 4)]
)
def test_model_predicts_constant_when_a_class_is_missing(spark, outcomes, chance):
    training_df = create_df(spark, enumerate(outcomes), "x bigint, outcome boolean")
    model = LogisticModel.fit(training_df, ["x"], "outcome")
    assert_rows_equal(
        training_df.select(model.probability), [(chance,)] * len(outcomes)
    )


def test_few_distinct_feature_vectors_each_get_their_own_role(spark):
    graph = Graph.from_edges(create_edges_df(spark, [(1, 2), *clique([3, 4, 5])]))
    roles_df = vertex_roles(graph).select("vertex", "role")
    assert_rows_equal(roles_df, [(1, 0), (2, 0), (3, 1), (4, 1), (5, 1)])
