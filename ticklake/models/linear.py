"""Linear models with distributed training and prediction through native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Floating-point sums across partitions vary slightly between runs; rounding keeps coefficients reproducible.
COEFFICIENT_DECIMALS = 8


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of named feature columns."""

    weights: dict[str, float]
    intercept: float = 0.0

    def predict(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit(estimator: Estimator, df: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit an MLlib linear or logistic regression on ``features`` and the ``label`` column of ``df``."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    )
    weights = model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
    return LinearModel(
        dict(zip(features, weights)), round(model.intercept, COEFFICIENT_DECIMALS)
    )


def fit_ridge(
    df: DataFrame,
    label: Column,
    prior: LinearModel,
    strength: float,
    sample_weight: Column | None = None,
) -> LinearModel:
    """Fit a weighted ridge regression on the features of ``prior``, shrinking toward its weights by ``strength``.

    The normal equations are computed in one aggregation and are solvable for any row count. The prior
    matters less as the data grows, and empty input returns it. Add a constant feature to fit an intercept.
    """
    features = [col(name) for name in prior.weights]
    prior_weights = np.array([*prior.weights.values()])
    weighted_features = (
        features
        if sample_weight is None
        else [sample_weight * feature for feature in features]
    )
    sums = df.agg(
        *[
            F.sum(left * right)
            for left in weighted_features
            for right in (*features, label)
        ]
    ).first()
    moments = np.array([value or 0.0 for value in sums]).reshape(len(features), -1)
    weights = np.linalg.solve(
        moments[:, :-1] + strength * np.eye(len(features)),
        moments[:, -1] + strength * prior_weights,
    )
    return LinearModel(
        dict(zip(prior.weights, weights.round(COEFFICIENT_DECIMALS).tolist()))
    )
