"""Day-ahead temperature forecasts based on each device's daily seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.operators.quantiles import compute_exact_medians
from cinderwatch.workspace import truncate_lineage

# Hourly levels further than this from the device median indicate a fire or a heater and have no predictive value.
_OUTLIER_THRESHOLD_DEGREES = 10.0


def backtest(
    levels: DataFrame, end_time: datetime, test_hours: int = 24, min_history: int = 24
) -> DataFrame:
    """Forecast the hourly levels for the last `test_hours` up to `end_time`, using only earlier levels.

    `forecast` is the device's mean level for that hour of the day, excluding outliers, and falls back
    to its overall median. The median also serves as the naive `baseline`.
    """
    is_test = F.col("hour_start") > clock.timestamp_literal(end_time) - clock.duration(
        test_hours * clock.HOUR
    )
    levels = levels.withColumn("hour_of_day", F.hour("hour_start"))
    history = levels.where(~is_test)
    medians = compute_exact_medians(history, ["device_id"], "level", "hour_start")
    medians = truncate_lineage(medians.where(F.col("group_size") >= min_history))
    seasonal_means = (
        history.join(medians, "device_id")
        .where(F.abs(F.col("level") - F.col("median")) <= _OUTLIER_THRESHOLD_DEGREES)
        .groupBy("device_id", "hour_of_day")
        .agg(F.avg("level").alias("usual"))
    )
    return (
        levels.where(is_test)
        .join(medians, "device_id")
        .join(seasonal_means, ["device_id", "hour_of_day"], "left")
        .select(
            "device_id",
            "hour_start",
            F.col("level").alias("actual"),
            F.coalesce("usual", "median").alias("forecast"),
            F.col("median").alias("baseline"),
        )
    )


def build_error_report(forecasts: DataFrame) -> DataFrame:
    """Return one row with the approximate median absolute error of the forecast and the baseline."""
    errors = (
        F.percentile_approx(F.abs(F.col(name) - F.col("actual")), 0.5).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    )
    return forecasts.agg(F.count("*").alias("hours"), *errors)
