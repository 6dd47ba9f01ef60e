"""Predict which suggested links will be accepted, using local graph features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.models.logistic import LogisticModel
from wedgework.operators.graph import Graph
from wedgework.operators.similarity import score_pairs

FEATURES = (
    "int(n_common > 0)",
    "log1p(n_common)",
    "log1p(adamic_adar)",
    "jaccard",
    "log1p(n_paths3)",
    "log1p(least(u_degree, v_degree))",
    "log1p(greatest(u_degree, v_degree))",
)


def predict_links(graph: Graph, suggestions: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on suggestions shown before ``cutoff`` and score those shown at or after it.

    ``suggestions`` has columns (pair_id, u, v, shown_at, accepted). Returns (pair_id, n_common,
    score), where ``score`` is the acceptance probability. Labels of scored rows are never used.
    """
    pair_features = score_pairs(graph, suggestions)
    is_training = F.col("shown_at") < F.lit(cutoff)
    model = LogisticModel.fit(pair_features.where(is_training), FEATURES, "accepted")
    return pair_features.where(~is_training).select(
        "pair_id", "n_common", model.probability.alias("score")
    )
