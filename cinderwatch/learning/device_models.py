"""Lightweight per-device models, each fitted with a single aggregation over all readings."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions.risk import (
    DEFAULT_RULE,
    MEASUREMENTS,
    RiskRule,
    is_plausible,
)
from cinderwatch.operators.skew import join_lookup

# Added to each variance, so that the covariance matrix of a stuck sensor can still be inverted.
_RIDGE = 1e-4


def fit_device_gaussians(
    readings: DataFrame, min_readings: int = 30, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Estimate each device's mean vector and covariance matrix from its plausible, non-risk readings."""
    covariances = (
        (F.var_pop(a) + _RIDGE if a == b else F.covar_pop(a, b)).alias(f"cov_{a}_{b}")
        for a, b in combinations_with_replacement(MEASUREMENTS, 2)
    )
    return (
        readings.where(is_plausible() & ~rule.holds())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(m).alias(f"mean_{m}") for m in MEASUREMENTS),
            *covariances,
        )
        .where(F.col("readings") >= min_readings)
    )


def _squared_mahalanobis() -> Column:
    """Sum each measurement's squared standardised residual, conditioned on the preceding measurements."""
    residual = {name: F.col(name) - F.col(f"mean_{name}") for name in MEASUREMENTS}
    cov = {
        (a, b): F.col(f"cov_{a}_{b}")
        for a, b in combinations_with_replacement(MEASUREMENTS, 2)
    }
    total = F.lit(0.0)
    for index, pivot in enumerate(MEASUREMENTS):
        variance = cov[pivot, pivot]
        remaining = MEASUREMENTS[index + 1 :]
        total += residual[pivot] * residual[pivot] / variance
        for name in remaining:
            residual[name] -= residual[pivot] * cov[pivot, name] / variance
        for a, b in combinations_with_replacement(remaining, 2):
            cov[a, b] -= cov[pivot, a] * cov[pivot, b] / variance
    return total


def score_mahalanobis_distance(
    readings: DataFrame,
    models: DataFrame,
    max_distance: float = 4.0,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute each plausible reading's Mahalanobis distance from its device's model and flag anomalies."""
    return (
        join_lookup(readings.where(is_plausible()), models, "device_id")
        .select(
            "reading_id",
            "device_id",
            rule.holds().alias("is_fire_risk"),
            F.sqrt(_squared_mahalanobis()).alias("distance"),
        )
        .withColumn("is_anomaly", F.col("distance") > max_distance)
    )


def fit_humidity_response(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit a per-device least-squares regression of smoke on humidity, using readings from normal conditions."""
    is_normal = (
        F.col("temperature").between(-40, 35)
        & (F.col("humidity") > 0)
        & (F.col("humidity") <= 100)
        & F.col("smoke").between(0, 0.3)
    )
    # Merging partial aggregates can give a constant column a tiny nonzero variance, producing a spurious slope.
    slope = F.when(
        F.min("humidity") < F.max("humidity"), F.regr_slope("smoke", "humidity")
    )
    residual_variance = F.var_pop("smoke") - slope * slope * F.var_pop("humidity")
    return (
        readings.where(is_normal)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("calm_readings"),
            slope.alias("slope"),
            (F.avg("smoke") + slope * (50 - F.avg("humidity"))).alias("smoke_at_50"),
            F.sqrt(
                F.when(residual_variance < 0, 0.0).otherwise(residual_variance)
            ).alias("residual_rms"),
        )
        .where(F.col("calm_readings") >= min_readings)
    )
