"""Inputs and options shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderwatch.models.recorded import (
    CONFIRM_ENDPOINT,
    SCORE_ENDPOINT,
    RecordedModel,
    recorded_endpoint,
)
from cinderwatch.operators import decoding
from cinderwatch.operators.rows import spread
from cinderwatch.sources.catalog import load
from cinderwatch.streaming.runner import RunOptions
from cinderwatch.workspace import new_unique_path


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_readings")


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "devices")


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "reading_verdicts")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "sensor_messages"))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.decode(messages(spark, data_dir))


def recorded_scorer(spark: SparkSession, data_dir: str) -> RecordedModel:
    return recorded_endpoint(load(spark, data_dir, "model_replies"), SCORE_ENDPOINT)


def recorded_confirmer(spark: SparkSession, data_dir: str) -> RecordedModel:
    return recorded_endpoint(load(spark, data_dir, "model_replies"), CONFIRM_ENDPOINT)


def backfill_options(spark: SparkSession) -> RunOptions:
    """Return options for a run that starts from a new checkpoint, processes all input and stops."""
    return RunOptions(new_unique_path(spark, "checkpoint"))
