"""Logistic regression over named feature expressions, fitted with Spark ML."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.plans.scratch import store

# Mild L2 regularization keeps the weights finite when a feature perfectly separates the classes.
PENALTY = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and a weight for each feature's SQL expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a model to the boolean column ``label_col``, ignoring rows with a null label.

        If either class is missing, return an intercept-only model of the smoothed positive rate.
        """
        feature_values = F.array(
            *(F.expr(feature).cast("double") for feature in features)
        )
        training = store(
            examples.where(F.col(label_col).isNotNull()).select(
                feature_values.alias("values"),
                F.col(label_col).cast("double").alias("label"),
            ),
            n_true="count_if(label = 1)",
        )
        n_positive = training.metrics["n_true"]
        n_negative = training.n_rows - n_positive
        if not (n_positive and n_negative):
            return cls(math.log((n_positive + 1) / (n_negative + 1)), {})
        # With this few features, reweighted least squares (IRLS) needs far fewer passes than L-BFGS.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=PENALTY, tol=1e-2
        )
        model = estimator.fit(
            training.df.withColumn("features", array_to_vector("values"))
        )
        return cls(model.intercept, dict(zip(features, map(float, model.coefficients))))

    @property
    def probability(self) -> Column:
        """The positive-class probability, as a native column expression."""
        terms = (weight * F.expr(feature) for feature, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
