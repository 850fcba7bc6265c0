"""Decode, validate and profile the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.batch.messages import quarantine, replay_repaired
from cinderwatch.functions import json_values
from cinderwatch.functions.risk import MEASUREMENTS
from cinderwatch.operators import decoding, topic_health
from cinderwatch.operators.rows import spread, with_json
from cinderwatch.plans.common import (
    decoded_messages,
    messages,
    recorded_confirmer,
    recorded_scorer,
)
from cinderwatch.sources.catalog import load
from cinderwatch.sources.parquet_log import file_topic
from cinderwatch.workspace import new_unique_path


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five reading fields of each successfully decoded message."""
    decoded = decoded_messages(spark, data_dir).where(F.col("error").isNull())
    return decoded.select("message_id", *decoding.READING_FIELDS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing keys and the reading with defaults applied for each incomplete decoded message."""
    decoded = decoded_messages(spark, data_dir).where(F.col("error").isNull())
    expected_keys = ("timestamp", "device_id", *MEASUREMENTS)
    missing_keys = F.concat_ws(
        ",",
        *(
            F.when(json_values.field("document", key).isNull(), key)
            for key in expected_keys
        ),
    )
    return (
        with_json(decoded, "payload", "document")
        .select(
            "message_id", missing_keys.alias("absent_keys"), *decoding.READING_FIELDS
        )
        .where(F.col("absent_keys") != "")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the measurements of each JSON object to numbers; unparseable values become null."""
    is_object = F.col("error").isNull() | (F.col("error") == decoding.BAD_NUMBER)
    return (
        decoded_messages(spark, data_dir)
        .where(is_object)
        .select("message_id", *MEASUREMENTS)
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each decoded message's event time, using the arrival time if missing and null if unparseable."""
    decoded = decoded_messages(spark, data_dir).where(F.col("error").isNull())
    return decoding.with_event_time(decoded).select(
        "message_id", "timestamp_text", "has_timestamp", "ts"
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's ingest validation status and any rejection reason."""
    is_valid = F.col("reason").isNull().alias("is_valid")
    return decoding.validate(messages(spark, data_dir)).select(
        "message_id", is_valid, "reason"
    )


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and raw payload of each message that cannot be decoded for scoring."""
    failed = decoded_messages(spark, data_dir).where(F.col("error").isNotNull())
    return failed.select("message_id", "error", F.col("payload").alias("original_data"))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of messages rejected at ingest, with their reasons and raw payloads."""
    return quarantine(
        messages(spark, data_dir), new_unique_path(spark, "quarantine")
    ).read(spark)


def repair_quoted_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payload as intact, repaired or unreadable, and store repaired payloads for replay."""
    replay_topic = file_topic(new_unique_path(spark, "replay"))
    report = replay_repaired(
        messages(spark, data_dir), new_unique_path(spark, "repair-report"), replay_topic
    )
    return report.read(spark).select("message_id", "state", "json_text")


def stamp_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and device ID that each valid upload would be published with."""
    enriched = decoding.enrich_uploads(spread(load(spark, data_dir, "device_uploads")))
    return decoding.filter_valid_messages(enriched).select(
        "upload_id", "timestamp_text", "device_id", "key_count"
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's payload keys and JSON types to detect schema drift."""
    return topic_health.profile_fields(messages(spark, data_dir))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly statistics on the lag between event time and arrival in the topic."""
    return topic_health.compute_delivery_lag(messages(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter device IDs by approximate message count."""
    return topic_health.find_heavy_senders(messages(spark, data_dir))


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly message counts across ingest, scoring and confirmation."""
    models = recorded_scorer(spark, data_dir), recorded_confirmer(spark, data_dir)
    return topic_health.reconcile_flow(messages(spark, data_dir), *models)
