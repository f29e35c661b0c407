"""Logistic regression models trained with MLlib and scored with native column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from quillrank.workspace import materialize

# Round the weights so that floating-point summation order does not affect scores or break ties.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with weights keyed by feature column name."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def margin(self) -> Column:
        """Return the log-odds."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.margin()))


def fit_logistic(
    examples: DataFrame, default_model: LogisticModel, regularization: float = 1e-3
) -> LogisticModel:
    """Fit a model on examples with ``label, weight`` and the feature columns of ``default_model``.

    Returns ``default_model`` unchanged unless both classes are present.
    """
    feature_cols = list(default_model.weights)
    features = array(*(col(name).cast("double") for name in feature_cols))
    training = materialize(
        examples.select(
            col("label").cast("double"), "weight", features.alias("features")
        )
    )
    if training.select("label").distinct().count() < 2:
        return default_model
    estimator = LogisticRegression(
        regParam=regularization, weightCol="weight", maxIter=50, tol=1e-5
    )
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in model.coefficients.toArray()
    )
    return LogisticModel(
        dict(zip(feature_cols, weights)), round(model.intercept, _WEIGHT_DECIMALS)
    )
