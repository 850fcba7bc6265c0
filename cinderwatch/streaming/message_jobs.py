"""Streaming jobs that process sensor messages from upload to alert.

    uploads -> stamp -> [raw] -> ingest -> readings table
                                    `-> [valid] -> rule scoring  -> [rule results]  -> confirm -> alerts
                                               `-> model scoring -> [model results] -> result store

Writes are idempotent per batch key, so a restart completes missing outputs without duplicating any.
A broker can still deliver a message twice, so the jobs that raise alerts or write to a database
also deduplicate by message id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.functions.risk import (
    DEFAULT_ABNORMAL_FILTER,
    DEFAULT_RULE,
    AbnormalReadingFilter,
    RiskRule,
)
from cinderwatch.learning import fire_model
from cinderwatch.learning.logistic import LogisticModel
from cinderwatch.models import Model
from cinderwatch.operators import decoding, scoring, wire
from cinderwatch.operators.rows import spread
from cinderwatch.sources import BatchKey, Sink, Source
from cinderwatch.sources.database import ReadingsDatabase
from cinderwatch.streaming.runner import (
    RunOptions,
    first_deliveries,
    run_stream,
    run_with_state,
)
from cinderwatch.workspace import cached


def transform_stream(
    spark: SparkSession,
    source: Source,
    transform: Callable[[DataFrame], DataFrame],
    destination: Sink,
    options: RunOptions,
) -> None:
    """Apply `transform` to each micro-batch and append the result to `destination`."""
    run_stream(
        lambda: source.read_stream(spark),
        lambda batch, batch_key: destination.append(
            transform(spread(batch)), batch_key
        ),
        options,
    )


def stamp_uploads(
    spark: SparkSession,
    source: Source,
    destination: Sink,
    skipped: Sink,
    options: RunOptions,
) -> None:
    """Publish uploads as sensor messages, routing those that are not JSON objects to `skipped`."""

    def process_batch(uploads: DataFrame, batch_key: BatchKey) -> None:
        with cached(decoding.enrich_uploads(spread(uploads))) as enriched:
            is_valid = F.col("reason").isNull()
            column_mapping = {"upload_id": "message_id", "taken_at": "received_at"}
            messages = enriched.where(is_valid).withColumnsRenamed(column_mapping)
            destination.append(wire.to_messages(messages, F.col("message")), batch_key)
            skipped.append(
                enriched.where(~is_valid).select(*uploads.columns, "reason"), batch_key
            )

    run_stream(lambda: source.read_stream(spark), process_batch, options)


def _store_or_quarantine(
    validated: DataFrame,
    table: Sink | ReadingsDatabase,
    quarantine: Sink,
    batch_key: BatchKey,
) -> DataFrame:
    """Store valid messages, quarantine invalid or database-rejected ones, and return those stored."""
    if isinstance(table, ReadingsDatabase):
        validated = decoding.with_database_rejections(
            validated, table.store(decoding.to_readings(validated))
        )
    else:
        table.append(decoding.to_readings(validated), batch_key)
    quarantine.append(decoding.to_quarantine(validated), batch_key)
    return decoding.filter_valid_messages(validated)


def ingest(
    spark: SparkSession,
    source: Source,
    table: Sink | ReadingsDatabase,
    downstream: Sink,
    quarantine: Sink,
    options: RunOptions,
    drop_repeats: bool = False,
) -> None:
    """Store valid messages as readings, and only then forward their payloads unchanged.

    `drop_repeats` deduplicates by message id, at the cost of a shuffle. Enable it if another job
    writes to the source through a broker. It is always enabled when `table` is a database.
    """
    seen_ids = options.state_table("message_id")
    drop_repeats = drop_repeats or isinstance(table, ReadingsDatabase)

    def process_batch(messages: DataFrame, batch_key: BatchKey) -> None:
        if drop_repeats:
            validated = first_deliveries(
                spread(messages), seen_ids, batch_key, decoding.validate
            )
        else:
            validated = cached(decoding.validate(spread(messages)))
        with validated as new_messages:
            stored = _store_or_quarantine(new_messages, table, quarantine, batch_key)
            downstream.append(wire.to_messages(stored, F.col("payload")), batch_key)

    run_with_state(lambda: source.read_stream(spark), seen_ids, process_batch, options)


def score_by_rule(
    spark: SparkSession,
    source: Source,
    destination: Sink,
    options: RunOptions,
    rule: RiskRule = DEFAULT_RULE,
) -> None:
    """Publish a rule result or an error record for every message."""

    def score(messages: DataFrame) -> DataFrame:
        results = scoring.score_by_rule(decoding.decode(messages), rule)
        return wire.to_messages(results, wire.rule_result_text())

    transform_stream(spark, source, score, destination, options)


def score_by_model(
    spark: SparkSession,
    source: Source,
    destination: Sink,
    model: Model,
    options: RunOptions,
    abnormal_filter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER,
) -> None:
    """Publish the model's prediction for every abnormal message, and error records for invalid ones."""

    def score(messages: DataFrame) -> DataFrame:
        results = scoring.score_by_model(
            decoding.decode(messages), model, abnormal_filter
        )
        return wire.to_messages(results, wire.model_result_text())

    transform_stream(spark, source, score, destination, options)


def score_by_saved_model(
    spark: SparkSession,
    source: Source,
    results: Sink,
    model_path: str,
    options: RunOptions,
    abnormal_filter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER,
) -> None:
    """Append a saved fire model's probability and alert level for every abnormal message."""
    model = LogisticModel.load(spark, model_path)
    transform_stream(
        spark,
        source,
        lambda df: fire_model.score_messages(
            decoding.decode(df), model, abnormal_filter
        ),
        results,
        options,
    )


def confirm_risks(
    spark: SparkSession,
    source: Source,
    alert_log: Sink,
    quarantine: Sink,
    model: Model,
    options: RunOptions,
) -> None:
    """Log every flagged rule result, and log it again as confirmed if a second model agrees.

    Results are deduplicated within and across batches, so a redelivery causes no log entry or model call.
    """
    seen_ids = options.state_table("message_id")

    def process_batch(messages: DataFrame, batch_key: BatchKey) -> None:
        flagged_or_invalid = wire.parse_results(spread(messages)).where(
            F.col("is_fire_risk") | F.col("reason").isNotNull()
        )
        flagged_or_invalid = flagged_or_invalid.select(
            *messages.columns, "device_id", "is_fire_risk", "reason"
        )
        with first_deliveries(flagged_or_invalid, seen_ids, batch_key) as new_results:
            alert_log.append(
                scoring.build_alert_log(
                    scoring.confirm_risks(new_results, model, F.col("payload"))
                ),
                batch_key,
            )
            quarantine.append(decoding.to_quarantine(new_results), batch_key)

    run_with_state(lambda: source.read_stream(spark), seen_ids, process_batch, options)


@dataclass(frozen=True)
class AlertOutputs:
    readings: Sink | ReadingsDatabase
    quarantine: Sink
    results: Sink
    alert_log: Sink


def raise_alerts(
    spark: SparkSession,
    source: Source,
    outputs: AlertOutputs,
    model: Model,
    options: RunOptions,
    rule: RiskRule = DEFAULT_RULE,
) -> None:
    """Run ingestion, rule scoring and confirmation as one stream that parses each message once.

    Readings are written first, so every alert always has a stored reading. Alerts are deduplicated by message id.
    """
    seen_ids = options.state_table("message_id")

    def process_batch(messages: DataFrame, batch_key: BatchKey) -> None:
        with cached(decoding.validate(spread(messages))) as validated:
            results = scoring.score_by_rule(
                _store_or_quarantine(
                    validated, outputs.readings, outputs.quarantine, batch_key
                ),
                rule,
            )
            payload = wire.rule_result_text()
            outputs.results.append(wire.to_messages(results, payload), batch_key)
            with first_deliveries(
                scoring.select_risks(results), seen_ids, batch_key
            ) as risks:
                outputs.alert_log.append(
                    scoring.build_alert_log(
                        scoring.confirm_risks(risks, model, payload)
                    ),
                    batch_key,
                )

    run_with_state(lambda: source.read_stream(spark), seen_ids, process_batch, options)
