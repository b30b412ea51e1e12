"""Logistic regression over named feature columns, stored as a small table of weights."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.scratch import materialize
from clicktrail.sources.tables import literal_table, read_stored, write_table


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        reg_param: float = 1e-4,
    ) -> LogisticModel:
        """Fit to the boolean ``label_col``. If either class is missing, fit only a smoothed base rate."""
        feature_array = F.array(*(F.col(name).cast("double") for name in feature_cols))
        examples = materialize(
            df.select(
                F.col(label_col).cast("double").alias("label"),
                feature_array.alias("features"),
            )
        )
        n_positive, n_negative = examples.agg(
            *(F.count_if(F.col("label") == outcome) for outcome in (1, 0))
        ).first()
        if not (n_positive and n_negative):
            return cls(
                math.log((n_positive + 1) / (n_negative + 1)),
                dict.fromkeys(feature_cols, 0.0),
            )
        # With few features, iteratively reweighted least squares needs far fewer passes than a gradient method.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, maxIter=15, tol=1e-2
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a saved model."""
        weights = dict(read_stored(spark, path).select("term", "weight").collect())
        return cls(weights.pop("intercept"), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one row per ``term`` with its ``weight``."""
        terms = [("intercept", self.intercept), *self.weights.items()]
        write_table(literal_table(spark, terms, "term string, weight double"), path)

    def log_odds(self) -> Column:
        """Return an expression that computes the predicted log-odds from the feature columns."""
        terms = (
            F.col(name).cast("double") * weight
            for name, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return an expression for the predicted probability."""
        return 1 / (1 + F.exp(-self.log_odds()))
