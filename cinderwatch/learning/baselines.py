"""Estimate each device's baseline temperature by iterative sigma clipping.

Readings are first aggregated into a temperature histogram per device. Devices with a bounded number
of distinct values are clipped to convergence within a single task. The rest use one distributed
aggregation per iteration. Both paths give the same result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions.numbers import is_finite
from cinderwatch.operators.rows import union_by_name
from cinderwatch.operators.skew import join_lookup
from cinderwatch.workspace import truncate_lineage, save

# Prevents tiny fluctuations of a low-variance sensor from being treated as outliers.
MIN_STDDEV = 0.01

VALUES_PER_TASK = 100_000

_RESULT_FIELDS = ("rounds", "kept_readings", "removed_readings", "baseline", "spread")


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray, n_sigma: float
) -> tuple[int, int, int, float, float]:
    total_count, iterations = counts.sum(), 0
    while True:
        inlier_count = counts.sum()
        mean = values @ (counts / inlier_count)
        deviations = np.abs(values - mean)
        stddev = max(math.sqrt(deviations**2 @ counts / inlier_count), MIN_STDDEV)
        is_outlier = deviations > n_sigma * stddev
        if not is_outlier.any():
            return iterations, inlier_count, total_count - inlier_count, mean, stddev
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1


def _sigma_clip_in_tasks(histogram: DataFrame, n_sigma: float) -> DataFrame:
    @F.pandas_udf(
        "rounds int, kept_readings long, removed_readings long, baseline double, spread double"
    )
    def clip_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(*bins, n_sigma) for bins in zip(values, counts)],
            columns=_RESULT_FIELDS,
        )

    device_bins = histogram.groupBy("device_id").agg(
        F.collect_list(F.struct("temperature", "count")).alias("bins")
    )
    return device_bins.select(
        "device_id", clip_udf("bins.temperature", "bins.count").alias("fit")
    ).select("device_id", "fit.*")


def _sigma_clip_distributed(histogram: DataFrame, n_sigma: float) -> DataFrame:
    """Sigma-clip with one aggregation per iteration. A device's inliers form one range, so only that is tracked."""
    value = F.col("temperature")
    count = F.col("count")
    active_ranges = histogram.groupBy("device_id").agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.sum(value * count) / F.sum(count)).alias("centre"),
        F.sum(count).alias("total"),
    )
    # Centre on the previous mean to avoid catastrophic cancellation in the variance.
    deviation = value - F.col("centre")
    mean_shift = F.sum(deviation * count) / F.sum(count)
    variance = (
        F.sum(deviation * deviation * count) / F.sum(count) - mean_shift * mean_shift
    )
    max_deviation = n_sigma * F.col("spread")
    lower_bound = F.col("baseline") - max_deviation
    upper_bound = F.col("baseline") + max_deviation
    has_outliers = (F.col("least") < lower_bound) | (F.col("greatest") > upper_bound)

    results = []
    while not active_ranges.isEmpty():
        stats = save(
            join_lookup(histogram, active_ranges, "device_id")
            .where(value.between(F.col("low"), F.col("high")))
            .groupBy("device_id", "centre", "total")
            .agg(
                F.lit(len(results)).alias("rounds"),
                F.sum(count).alias("kept_readings"),
                (F.col("total") - F.sum(count)).alias("removed_readings"),
                (F.col("centre") + mean_shift).alias("baseline"),
                F.sqrt(F.greatest(variance, F.lit(MIN_STDDEV**2))).alias("spread"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            )
            .withColumn("goes_on", is_finite("spread") & has_outliers)
        )
        results.append(
            stats.where(~F.col("goes_on")).select("device_id", *_RESULT_FIELDS)
        )
        active_ranges = stats.where("goes_on").select(
            "device_id",
            F.greatest("least", lower_bound).alias("low"),
            F.least("greatest", upper_bound).alias("high"),
            F.col("baseline").alias("centre"),
            "total",
        )
    return union_by_name(*results)


def compute_robust_baselines(
    readings: DataFrame, n_sigma: float = 3.0, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute each device's temperature mean and standard deviation after clipping at `n_sigma` to convergence."""
    if n_sigma <= 1:
        raise ValueError("Clipping at one spread or less could remove every reading.")
    histogram = truncate_lineage(
        readings.where(is_finite("temperature"))
        .groupBy("device_id", "temperature")
        .count()
    )
    distinct_counts = histogram.groupBy("device_id").agg(F.count("*").alias("values"))
    high_cardinality_devices = truncate_lineage(
        distinct_counts.where(F.col("values") > values_per_task)
    )
    results = []
    if not high_cardinality_devices.isEmpty():
        flagged_bins = truncate_lineage(
            join_lookup(histogram, high_cardinality_devices, "device_id", "left")
        )
        results.append(
            _sigma_clip_distributed(
                flagged_bins.where(F.col("values").isNotNull()), n_sigma
            )
        )
        histogram = flagged_bins.where(F.col("values").isNull())
    alarm_limit = F.col("baseline") + n_sigma * F.col("spread")
    return union_by_name(_sigma_clip_in_tasks(histogram, n_sigma), *results).withColumn(
        "alarm_limit", alarm_limit
    )
