"""Approximate quantiles and distinct counts from fixed-size sketches, built map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import ColumnOrName, clock, labels
from cinderwatch.functions.numbers import is_finite
from cinderwatch.functions.risk import DEFAULT_RULE, MEASUREMENTS, RiskRule
from cinderwatch.operators.history import hour_start, with_location
from cinderwatch.operators.rows import union_by_name

# A quantile's rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

_DEVICE_COUNTS = ("active_devices", "devices_at_risk")

MEASUREMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_quantiles(
    value: ColumnOrName, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one named aggregate column per quantile, all estimated from the same sketch."""
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _distinct_sketch(value: ColumnOrName, condition: Column | None = None) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashed = F.xxhash64(value)
    return F.hll_sketch_agg(
        hashed if condition is None else F.when(condition, hashed), _SKETCH_BITS
    )


def compute_measurement_quantiles(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of each measurement per location, ignoring non-finite values."""

    def summarize(measurement: str) -> Column:
        value = F.when(is_finite(measurement), F.col(measurement))
        estimates = estimate_quantiles(value, MEASUREMENT_QUANTILES)
        return F.struct(F.count(value).alias("value_count"), *estimates).alias(
            measurement
        )

    return (
        with_location(readings, devices)
        .groupBy("location")
        .agg(*map(summarize, MEASUREMENTS))
        .unpivot("location", list(MEASUREMENTS), "measurement", "summary")
        .select("location", "measurement", "summary.*")
        .where(F.col("value_count") > 0)
    )


def build_hourly_device_sketches(
    readings: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Build mergeable hourly HLL sketches of active devices and of devices at risk."""
    return readings.groupBy(hour_start()).agg(
        _distinct_sketch("device_id").alias("active_devices"),
        _distinct_sketch("device_id", rule.holds()).alias("devices_at_risk"),
    )


def combine_device_sketches(*sketches: DataFrame) -> DataFrame:
    return (
        union_by_name(*sketches)
        .groupBy("hour_start")
        .agg(*(F.hll_union_agg(name).alias(name) for name in _DEVICE_COUNTS))
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per hour, per day and overall, using only `build_hourly_device_sketches` output."""
    periods = F.create_map(
        *(F.lit("hour"), F.col("hour_start")),
        *(F.lit("day"), clock.floor_to("hour_start", clock.DAY)),
        *(F.lit("all"), F.lit(None)),
    )
    # A placeholder row ensures that empty input still yields an overall count of zero.
    placeholder = sketches.sparkSession.sql("SELECT 'all' AS grain")
    return (
        union_by_name(
            sketches.select(
                F.explode(periods).alias("grain", "period_start"), *_DEVICE_COUNTS
            ),
            placeholder,
        )
        .groupBy("grain", "period_start")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DEVICE_COUNTS
            )
        )
    )


def estimate_series_cardinality(samples: DataFrame) -> DataFrame:
    """Per metric and label key, count samples and estimate the number of distinct label values and series."""
    # Samples in a series share their labels, so pre-aggregating leaves far fewer rows to explode.
    label_sets = samples.groupBy(
        "metric", F.map_entries("labels").alias("entries")
    ).count()
    return (
        label_sets.select(
            "metric",
            "count",
            labels.canonicalize_labels(F.col("entries")).alias("entries"),
        )
        .select(
            "metric",
            "count",
            F.xxhash64("entries").alias("series"),
            F.inline("entries"),
        )
        .groupBy("metric", F.col("key").alias("label_key"))
        .agg(
            F.sum("count").alias("sample_rows"),
            F.hll_sketch_estimate(_distinct_sketch("value")).alias("distinct_values"),
            F.hll_sketch_estimate(_distinct_sketch("series")).alias("distinct_series"),
        )
    )
