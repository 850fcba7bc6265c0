"""Jobs that train models on historical readings. Each job saves its fitted model and returns the model's scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from cinderwatch.functions.risk import MEASUREMENTS
from cinderwatch.learning import (
    alarm_confirmer,
    climate,
    device_models,
    fire_model,
    forecast,
)
from cinderwatch.learning.fire_model import is_held_out
from cinderwatch.learning.logistic import LogisticModel
from cinderwatch.operators import sensor_health, series
from cinderwatch.sources.published_table import PublishedTable
from cinderwatch.workspace import truncate_lineage

_log = logging.getLogger(__name__)


def _save_report(report: DataFrame, path: str) -> None:
    """Save and log a single-row report."""
    saved = PublishedTable(path).replace(report).read(report.sparkSession)
    _log.info("%s: %s", path, saved.first().asDict())


def train_fire_model(
    readings: DataFrame, verdicts: DataFrame, model_path: str, report_path: str
) -> DataFrame:
    """Fit the fire model on the training set, and evaluate it against the threshold rule on the holdout set."""
    examples = fire_model.build_labelled_examples(readings, verdicts)
    model = LogisticModel.fit(examples.where(~is_held_out()), MEASUREMENTS)
    model.save(readings.sparkSession, model_path)
    held_out = examples.where(is_held_out())
    _save_report(fire_model.quality_report(held_out, model), report_path)
    return held_out.select(
        "reading_id", "is_fire", model.probability().alias("fire_probability")
    )


def ensure_fire_model(
    readings: DataFrame, verdicts: DataFrame, model_path: str
) -> None:
    """Fit the fire model on all labelled readings if no saved model exists.

    An existing model is kept because a restarted stream must use the same model.
    """
    spark = readings.sparkSession
    if not PublishedTable(model_path).recover(spark).exists(spark):
        LogisticModel.fit(
            fire_model.build_labelled_examples(readings, verdicts), MEASUREMENTS
        ).save(spark, model_path)


def train_alarm_confirmer(
    readings: DataFrame,
    verdicts: DataFrame,
    devices: DataFrame,
    model_path: str,
    report_path: str,
) -> DataFrame:
    """Fit the alarm confirmer and its decision threshold on the training set, and evaluate on the holdout set."""
    examples = alarm_confirmer.build_alarm_features(readings, verdicts, devices)
    model = alarm_confirmer.fit(examples.where(~is_held_out()))
    model.save(readings.sparkSession, model_path)
    predictions = alarm_confirmer.confirm(examples.where(is_held_out()), model)
    _save_report(alarm_confirmer.build_quality_report(predictions), report_path)
    return predictions


def cluster_by_climate(
    readings: DataFrame, model_path: str, num_clusters: int = 5
) -> DataFrame:
    """Fit the climate clustering model, and assign a `cluster_no` to each device's climate."""
    climates = climate.compute_device_climates(readings)
    model = climate.ClimateClusterModel.fit(climates, num_clusters)
    model.save(readings.sparkSession, model_path)
    return climates.withColumn("cluster_no", model.nearest())


def score_anomalies(readings: DataFrame, model_path: str) -> DataFrame:
    """Fit a multivariate Gaussian per device, and score its readings by Mahalanobis distance."""
    models = PublishedTable(model_path).replace(
        device_models.fit_device_gaussians(readings)
    )
    return device_models.score_mahalanobis_distance(
        readings, models.read(readings.sparkSession)
    )


def calibrate_smoke(readings: DataFrame, path: str) -> DataFrame:
    """Fit, write and return each smoke sensor's humidity response."""
    table = PublishedTable(path).replace(device_models.fit_humidity_response(readings))
    return table.read(readings.sparkSession)


def backtest_forecast(readings: DataFrame, report_path: str) -> DataFrame:
    """Forecast the last day from the preceding days, and report the forecast and baseline errors."""
    hourly_medians = truncate_lineage(
        sensor_health.compute_hourly_median_temperature(readings)
    )
    forecasts = truncate_lineage(
        forecast.backtest(hourly_medians, series.get_max_timestamp(readings))
    )
    _save_report(forecast.build_error_report(forecasts), report_path)
    return forecasts
