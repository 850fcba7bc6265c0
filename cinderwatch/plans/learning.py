"""Train models on historical readings. Each query saves its model or report in the workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderwatch.batch import training
from cinderwatch.learning import baselines
from cinderwatch.plans.common import devices, backfill_options, readings, verdicts
from cinderwatch.sources.catalog import table
from cinderwatch.sources.parquet_log import ParquetLog
from cinderwatch.streaming import message_jobs
from cinderwatch.workspace import new_unique_path


def learned_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fire probability of each held-out labelled reading, training on the other labelled readings."""
    output_paths = new_unique_path(spark, "fire-model"), new_unique_path(
        spark, "fire-model-quality"
    )
    return training.train_fire_model(
        readings(spark, data_dir), verdicts(spark, data_dir), *output_paths
    )


def learned_alarm_confirmer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each held-out rule alarm is confirmed, training on the other labelled alarms."""
    inputs = (
        readings(spark, data_dir),
        verdicts(spark, data_dir),
        devices(spark, data_dir),
    )
    output_paths = new_unique_path(spark, "alarm-confirmer"), new_unique_path(
        spark, "alarm-confirmer-quality"
    )
    return training.train_alarm_confirmer(*inputs, *output_paths)


def learned_model_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's abnormal messages as a stream, using a model trained on historical readings."""
    model_path = new_unique_path(spark, "fire-model")
    results = ParquetLog(new_unique_path(spark, "fire-scores"))
    training.ensure_fire_model(
        readings(spark, data_dir), verdicts(spark, data_dir), model_path
    )
    source = table(data_dir, "sensor_messages")
    message_jobs.score_by_saved_model(
        spark, source, results, model_path, backfill_options(spark)
    )
    return results.read(spark)


def device_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five climate clusters and return each device's climate profile and cluster."""
    return training.cluster_by_climate(
        readings(spark, data_dir), new_unique_path(spark, "climate-groups")
    )


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading by its Mahalanobis distance from its device's baseline measurements."""
    return training.score_anomalies(
        readings(spark, data_dir), new_unique_path(spark, "device-models")
    )


def robust_device_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline temperature, excluding outliers, and derive an alarm threshold from it."""
    return baselines.compute_robust_baselines(readings(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's hourly temperatures on the last day with a forecast from the preceding days."""
    report_path = new_unique_path(spark, "forecast-errors")
    return training.backtest_forecast(readings(spark, data_dir), report_path).drop(
        "baseline"
    )


def smoke_humidity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calibration table of each smoke sensor's sensitivity to humidity."""
    return training.calibrate_smoke(
        readings(spark, data_dir), new_unique_path(spark, "calibration")
    )
