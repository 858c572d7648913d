"""Logistic regression trained with MLlib and stored as a human-readable coefficients table."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.functions.literals import create_literal_df

_COEFFICIENTS_SCHEMA = "term STRING, weight DOUBLE"
_INTERCEPT = "(intercept)"

# Gradients are summed in nondeterministic order, so round the weights to keep reruns reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over named, non-null feature columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        regularization: float = 0.01,
    ) -> "LogisticModel":
        """Train on a boolean label. If either class is missing, predict the smoothed base rate."""
        positives, negatives = examples.agg(
            F.count_if(label), F.count_if(~F.col(label))
        ).first()
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        training = examples.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=regularization, tol=1e-4).fit(training)
        weights = model.coefficients.toArray().round(_DECIMALS).tolist()
        return cls(round(model.intercept, _DECIMALS), dict(zip(features, weights)))

    @classmethod
    def from_table(cls, coefficients: DataFrame) -> "LogisticModel":
        """Load a model from a coefficients table produced by `to_table`."""
        weights = {row.term: row.weight for row in coefficients.collect()}
        return cls(weights.pop(_INTERCEPT), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients table, with one row for the intercept and one per feature."""
        return create_literal_df(
            spark,
            [(_INTERCEPT, self.intercept), *self.weights.items()],
            _COEFFICIENTS_SCHEMA,
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
