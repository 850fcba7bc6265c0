"""Run each streaming message job as a backfill over a full table."""

from __future__ import annotations

import sqlite3
from collections.abc import Callable
from contextlib import closing
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.functions import json_values
from cinderwatch.models import Model
from cinderwatch.operators import decoding, scoring, wire
from cinderwatch.operators.decoding import READING_FIELDS
from cinderwatch.operators.rows import union_by_name, with_json
from cinderwatch.plans.common import (
    backfill_options,
    recorded_confirmer,
    recorded_scorer,
)
from cinderwatch.sources.catalog import table
from cinderwatch.sources.database import DatabaseTable, build_table_ddl
from cinderwatch.sources.parquet_log import ParquetLog, file_topic
from cinderwatch.streaming import live_tables, message_jobs
from cinderwatch.workspace import new_unique_path

# Constraints on the test database: finite measurements and device IDs of at most 20 UTF-16 code units.
_SQLITE_CHECK_CONSTRAINTS = (
    "CHECK (max(abs(temperature), abs(humidity), abs(smoke)) < 9e999)",
    # A string never has more code units than bytes, so only long IDs need the Python UDF call.
    "CHECK (length(CAST(device_id AS BLOB)) <= 20 OR utf16_units(device_id) <= 20)",
)


def _raw_topic(data_dir: str) -> ParquetLog:
    return table(data_dir, "sensor_messages")


def _create_log(spark: SparkSession, name: str) -> ParquetLog:
    return ParquetLog(new_unique_path(spark, name))


def _create_topic(spark: SparkSession, name: str) -> ParquetLog:
    return file_topic(new_unique_path(spark, name))


def _run_relay(
    spark: SparkSession, source: ParquetLog, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    sink = _create_log(spark, "relayed")
    message_jobs.transform_stream(
        spark, source, transform, sink, backfill_options(spark)
    )
    return sink.read(spark)


def _run_ingest(spark: SparkSession, data_dir: str) -> tuple[ParquetLog, ParquetLog]:
    readings_log = _create_log(spark, "readings")
    forward_topic = _create_topic(spark, "valid-messages")
    quarantine = _create_log(spark, "quarantine")
    message_jobs.ingest(
        spark,
        _raw_topic(data_dir),
        readings_log,
        forward_topic,
        quarantine,
        backfill_options(spark),
    )
    return readings_log, forward_topic


def _key_by_message_id(readings: DataFrame) -> DataFrame:
    return readings.drop("received_at").withColumnRenamed("reading_id", "message_id")


def _create_sqlite_table(spark: SparkSession) -> DatabaseTable:
    """Create a SQLite readings table (no server needed) with constraints that ingest validation does not check."""
    db_dir_uri = urlsplit(new_unique_path(spark, "database"))
    if db_dir_uri.scheme not in ("", "file"):
        raise ValueError(
            "A SQLite file needs a shared folder that every machine has mounted."
        )
    Path(db_dir_uri.path).mkdir(parents=True)

    def connect() -> sqlite3.Connection:
        connection = sqlite3.connect(f"{db_dir_uri.path}/readings.sqlite", timeout=600)
        connection.create_function(
            "utf16_units", 1, lambda text: len(text.encode("utf-16-le")) // 2
        )
        return connection

    with closing(connect()) as connection:
        connection.execute(
            f"CREATE TABLE {build_table_ddl('readings', *_SQLITE_CHECK_CONSTRAINTS)}"
        )
    # SQLite allows only one writer at a time.
    return DatabaseTable(connect, "readings", placeholder="?", max_connections=4)


def _run_rule_scoring(spark: SparkSession, data_dir: str) -> ParquetLog:
    results = _create_topic(spark, "rule-results")
    message_jobs.score_by_rule(
        spark, _raw_topic(data_dir), results, backfill_options(spark)
    )
    return results


def _run_model_scoring(spark: SparkSession, data_dir: str, model: Model) -> ParquetLog:
    results = _create_topic(spark, "model-results")
    message_jobs.score_by_model(
        spark, _raw_topic(data_dir), results, model, backfill_options(spark)
    )
    return results


def _run_risk_confirmation(
    spark: SparkSession, data_dir: str, model: Model
) -> DataFrame:
    alerts = _create_log(spark, "alerts")
    quarantine = _create_log(spark, "quarantine")
    results = _run_rule_scoring(spark, data_dir)
    message_jobs.confirm_risks(
        spark, results, alerts, quarantine, model, backfill_options(spark)
    )
    return alerts.read(spark)


def _summarise_confirmations(alert_log: DataFrame) -> DataFrame:
    return alert_log.groupBy("message_id", "device_id").agg(
        F.bool_or(F.col("kind") == scoring.CONFIRMED).alias("confirmed"),
        F.max("risk_level").alias("risk_level"),
    )


def source_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's raw messages to an archive and return its contents."""
    return _run_relay(spark, _raw_topic(data_dir), lambda messages: messages)


def source_json_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from the earliest offset and return each message's JSON type, or null if it is not JSON."""
    json_type = json_values.type_name("document").alias("json_type")
    return _run_relay(
        spark,
        _raw_topic(data_dir),
        lambda df: with_json(df, "payload", "document").select("message_id", json_type),
    )


def sink_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish historical readings as JSON sensor messages."""
    return _run_relay(
        spark, table(data_dir, "sensor_readings"), wire.readings_to_messages
    )


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid messages to a new readings table, keyed by topic offset."""
    return _run_relay(
        spark,
        _raw_topic(data_dir),
        lambda batch: decoding.to_readings(decoding.validate(batch)),
    )


def store_then_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the ingest job forwards after storing them."""
    _, forward_topic = _run_ingest(spark, data_dir)
    return forward_topic.read(spark)


def ingest_store_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings stored by the ingest job, joined to their forwarded payloads."""
    readings_log, forward_topic = _run_ingest(spark, data_dir)
    forwarded = forward_topic.read(spark).select(
        "message_id", F.col("payload").alias("forwarded")
    )
    return _key_by_message_id(readings_log.read(spark)).join(
        forwarded, "message_id", "left"
    )


def database_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a new SQLite database and return each message's outcome and any rejection reason."""
    db_table = _create_sqlite_table(spark)
    forward_topic = _create_topic(spark, "valid-messages")
    quarantine = _create_log(spark, "quarantine")
    message_jobs.ingest(
        spark,
        _raw_topic(data_dir),
        db_table,
        forward_topic,
        quarantine,
        backfill_options(spark),
    )

    reading_ids = (
        _raw_topic(data_dir).read(spark).select(F.col("message_id").alias("reading_id"))
    )
    stored = _key_by_message_id(db_table.rows_for(reading_ids)).withColumn(
        "outcome", F.lit("stored")
    )
    outcome = F.when(F.col("reason") == decoding.DATABASE_REFUSED, "refused").otherwise(
        "invalid"
    )
    quarantined = quarantine.read(spark).select(
        "message_id", outcome.alias("outcome"), "reason"
    )
    forwarded = forward_topic.read(spark).select(
        "message_id", F.col("payload").alias("forwarded")
    )
    return union_by_name(quarantined, stored).join(forwarded, "message_id", "left")


def stamp_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich device uploads with metadata and return the published sensor messages."""
    output_topic = _create_topic(spark, "stamped-messages")
    skipped_log = _create_log(spark, "skipped-uploads")
    message_jobs.stamp_uploads(
        spark,
        table(data_dir, "device_uploads"),
        output_topic,
        skipped_log,
        backfill_options(spark),
    )
    return decoding.decode(output_topic.read(spark)).select(
        F.col("message_id").alias("upload_id"),
        "timestamp_text",
        "device_id",
        F.size(F.json_object_keys("payload")).alias("key_count"),
        F.col("payload").alias("message"),
    )


def rule_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule scoring and return the published result or error record for each message."""
    results = wire.parse_results(_run_rule_scoring(spark, data_dir).read(spark))
    return results.select(
        "message_id",
        *READING_FIELDS,
        "is_fire_risk",
        "alert_level",
        "error",
        "original_data",
    )


def model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run model scoring against recorded model replies and return the published results."""
    results = _run_model_scoring(spark, data_dir, recorded_scorer(spark, data_dir))
    prediction_cols = ("alert_level", "model_failed", "model_prediction")
    return wire.parse_results(results.read(spark)).select(
        "message_id", *READING_FIELDS, *prediction_cols, "error", "original_data"
    )


def sink_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log, with one entry per flagged risk and one per confirmed risk."""
    return _run_risk_confirmation(spark, data_dir, recorded_confirmer(spark, data_dir))


def risk_confirmation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model confirmation status of each published risk, derived from the alert log."""
    return _summarise_confirmations(sink_alert_log(spark, data_dir))


def end_to_end_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the single-stream alert pipeline and combine its four outputs into one outcome per message."""
    logs = [
        _create_log(spark, name)
        for name in ("readings", "quarantine", "rule-results", "alerts")
    ]
    outputs = message_jobs.AlertOutputs(*logs)
    model = recorded_confirmer(spark, data_dir)
    message_jobs.raise_alerts(
        spark, _raw_topic(data_dir), outputs, model, backfill_options(spark)
    )

    readings, quarantine, results, alerts = (log.read(spark) for log in logs)
    scored = results.select(
        "message_id",
        F.get_json_object("payload", "$.timestamp").alias("scored_timestamp"),
    )
    is_confirmed = F.col("confirmed")
    outcome = (
        F.when(is_confirmed, scoring.CONFIRMED)
        .when(~is_confirmed, scoring.FLAGGED)
        .otherwise("normal")
    )
    accepted = (
        readings.withColumnsRenamed({"reading_id": "message_id", "ts": "stored_ts"})
        .join(scored, "message_id", "left")
        .join(_summarise_confirmations(alerts).drop("device_id"), "message_id", "left")
        .select(
            "message_id",
            outcome.alias("outcome"),
            "device_id",
            "stored_ts",
            "scored_timestamp",
            "risk_level",
        )
    )
    return union_by_name(
        accepted, quarantine.select("message_id", F.lit("rejected").alias("outcome"))
    )


def result_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rule and model scoring outputs into the results table and return it."""
    results = live_tables.maintain_results(
        spark,
        _run_rule_scoring(spark, data_dir),
        _run_model_scoring(spark, data_dir, recorded_scorer(spark, data_dir)),
        new_unique_path(spark, "results"),
        _create_log(spark, "error-records"),
        backfill_options(spark),
    )
    return results.read(spark)
