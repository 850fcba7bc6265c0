"""Batch scoring with rules and models, and model service health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.functions.risk import (
    DEFAULT_ABNORMAL_FILTER,
    DEFAULT_RULE,
    MEASUREMENTS,
)
from cinderwatch.models import stand_ins
from cinderwatch.models.function import FunctionModel
from cinderwatch.operators import model_health, scoring, wire
from cinderwatch.operators.decoding import READING_FIELDS
from cinderwatch.operators.rows import spread
from cinderwatch.plans.common import (
    decoded_messages,
    readings,
    recorded_confirmer,
    recorded_scorer,
)
from cinderwatch.sources.catalog import load


def risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored readings that indicate a fire risk."""
    return readings(spark, data_dir).select(
        "reading_id", DEFAULT_RULE.holds().alias("is_fire_risk")
    )


def alert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an alert level to each stored reading."""
    level = DEFAULT_RULE.alert_level().alias("alert_level")
    return readings(spark, data_dir).select("reading_id", "device_id", "ts", level)


def abnormal_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored readings that are abnormal enough to require model scoring."""
    return readings(spark, data_dir).select(
        "reading_id", DEFAULT_ABNORMAL_FILTER.holds().alias("is_abnormal")
    )


def drop_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only messages that are abnormal or failed to decode."""
    return scoring.drop_normal(decoded_messages(spark, data_dir)).select(
        "message_id", "error", "payload"
    )


def rule_scoring_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic in batch mode, returning exactly one rule result or error record per message."""
    return scoring.score_by_rule(decoded_messages(spark, data_dir)).drop("received_at")


def select_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages flagged by the fire risk rule."""
    return scoring.select_risks(rule_scoring_batch(spark, data_dir)).select(
        "message_id", *READING_FIELDS
    )


def encode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise rule results and error records to JSON for publishing."""
    return wire.to_messages(
        scoring.score_by_rule(decoded_messages(spark, data_dir)),
        wire.rule_result_text(),
    )


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring model's raw response to each abnormal message, or null if none was received."""
    abnormal_messages = decoded_messages(spark, data_dir).where(
        F.col("error").isNull() & DEFAULT_ABNORMAL_FILTER.holds()
    )
    return (
        recorded_scorer(spark, data_dir)
        .ask(abnormal_messages, F.col("payload"))
        .select("message_id", "status", "body")
    )


def model_scoring_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic in batch mode, returning one model result per abnormal message plus error records."""
    results = scoring.score_by_model(
        decoded_messages(spark, data_dir), recorded_scorer(spark, data_dir)
    )
    return results.drop("received_at")


def merge_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully scored abnormal messages with the prediction and derived alert level."""
    successful_results = model_scoring_batch(spark, data_dir).where(
        ~F.col("model_failed")
    )
    return successful_results.select(
        "message_id", "device_id", "alert_level", "model_prediction"
    )


def model_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abnormal messages that fell back to HIGH because the model returned no valid response."""
    fallback_results = model_scoring_batch(spark, data_dir).where("model_failed")
    return fallback_results.select(
        "message_id", "device_id", *MEASUREMENTS, "alert_level"
    )


def confirm_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged messages verified by the confirmation model, with its predicted risk level."""
    rule_results = scoring.score_by_rule(decoded_messages(spark, data_dir))
    confirmation_results = scoring.confirm_risks(
        rule_results, recorded_confirmer(spark, data_dir), wire.rule_result_text()
    )
    return confirmation_results.where("confirmed").select(
        "message_id", "device_id", "risk_level"
    )


def supplied_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score abnormal stored readings with a Python model, using the stub model as an example."""
    scored_readings = scoring.score_readings(
        readings(spark, data_dir), FunctionModel(stand_ins.reading_model)
    )
    return scored_readings.select(
        "reading_id", "device_id", "alert_level", "model_failed"
    )


def model_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when most calls to a model service failed."""
    return model_health.find_outage_windows(load(spark, data_dir, "model_replies"))


def model_level_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the risk levels that the scoring and confirmation models assigned to the same messages."""
    return model_health.compute_level_agreement(
        spread(load(spark, data_dir, "model_replies"))
    )


def approx_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call counts, failure counts and approximate latency percentiles per model service."""
    return model_health.compute_hourly_latency(load(spark, data_dir, "model_replies"))
