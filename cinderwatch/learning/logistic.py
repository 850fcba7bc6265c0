"""Logistic regression for `is_fire`: fitted with MLlib, stored as one row and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.functions.numbers import clamp
from cinderwatch.sources.published_table import PublishedTable

# Cap the log odds so the probability never rounds to exactly 1 in double precision.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LogisticModel:
    weights: Mapping[str, float]
    intercept: float
    cut_off: float = 0.5

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], reg_param: float = 0.0
    ) -> LogisticModel:
        """Fit on all `examples`, falling back to the smoothed base rate if either class is missing."""
        n_positive, n_negative = examples.agg(
            F.count_if("is_fire"), F.count_if(~F.col("is_fire"))
        ).first()
        if not n_positive or not n_negative:
            return cls(
                dict.fromkeys(features, 0.0),
                math.log((n_positive + 1) / (n_negative + 1)),
            )
        training_data = examples.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("is_fire").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=reg_param, family="binomial").fit(
            training_data
        )
        return cls(
            dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
        )

    def probability(self) -> Column:
        """Return the predicted fire probability, strictly between 0 and 1."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))

    def save(self, spark: SparkSession, path: str) -> None:
        params = {
            "features": list(self.weights),
            "weights": list(self.weights.values()),
            "intercept": self.intercept,
            "cut_off": self.cut_off,
        }
        df = spark.range(1, numPartitions=1).select(
            *(F.lit(v).alias(name) for name, v in params.items())
        )
        PublishedTable(path).replace(df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        row = PublishedTable(path).read(spark).first()
        return cls(dict(zip(row.features, row.weights)), row.intercept, row.cut_off)
