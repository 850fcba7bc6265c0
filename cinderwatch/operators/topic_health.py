"""Health metrics for the raw topic: field profiles, delivery lag, heavy senders and flow reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock, json_values
from cinderwatch.functions.risk import (
    DEFAULT_ABNORMAL_FILTER,
    DEFAULT_RULE,
    AbnormalReadingFilter,
    RiskRule,
)
from cinderwatch.models import Model
from cinderwatch.operators import decoding, scoring, wire
from cinderwatch.operators.history import hour_start
from cinderwatch.operators.quantiles import is_percentile_row, with_ranks
from cinderwatch.operators.rows import (
    union_by_name,
    with_columns_evaluated_once,
    with_json,
)
from cinderwatch.workspace import truncate_lineage


def _parse_json_objects(messages: DataFrame) -> DataFrame:
    return with_json(messages, "payload", "document").where(
        json_values.is_object("document")
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the frequency and the first and last arrival time of each top-level key and JSON type."""
    # Append a null entry to every object so that the null-key group counts the objects.
    entries = F.concat(
        F.map_entries(json_values.object_members("document")), F.array(F.lit(None))
    )
    field_counts = truncate_lineage(
        _parse_json_objects(messages)
        .select("received_at", F.inline(entries))
        .groupBy(
            F.col("key").alias("field_name"),
            json_values.type_name("value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    object_count = (
        field_counts.where(F.col("field_name").isNull()).select("messages").scalar()
    )
    share = (F.col("messages") / object_count).alias("share")
    return field_counts.where(F.col("field_name").isNotNull()).select(
        "field_name", "json_type", "messages", share, "first_seen", "last_seen"
    )


def compute_delivery_lag(messages: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Compute exact percentiles of the lag from event time to arrival time, per arrival hour."""
    sent_at = clock.parse_message_time(
        json_values.field("document", "timestamp").cast("string")
    )
    lag, count = F.col("lag"), F.col("count")
    lag_counts = truncate_lineage(
        with_columns_evaluated_once(
            with_json(messages, "payload", "document"), sent_at=sent_at
        )
        .where(F.col("sent_at").isNotNull())
        .withColumn(
            "lag", clock.to_seconds("received_at") - clock.to_seconds("sent_at")
        )
        .groupBy(hour_start("received_at"), "lag")
        .count()
    )
    return (
        with_ranks(lag_counts, ["hour_start"], ["lag"], count)
        .groupBy("hour_start")
        .agg(
            F.sum(count).alias("messages"),
            F.sum(F.when(lag < 0, count).otherwise(0)).alias("early_messages"),
            F.sum(F.when(lag > late_seconds, count).otherwise(0)).alias(
                "late_messages"
            ),
            F.max(F.when(is_percentile_row(50), lag)).alias("p50_seconds"),
            F.max(F.when(is_percentile_row(99), lag)).alias("p99_seconds"),
            F.max(lag).alias("max_seconds"),
        )
    )


def find_heavy_senders(messages: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return the device ids that account for at least `min_share` of the messages.

    The counts are exact: parsing costs far more than counting, and heavy hitters benefit most from
    partial aggregation before the shuffle, so a sketch would save little.
    """
    raw_device_id = json_values.field("document", "device_id")
    device_id = F.when(raw_device_id.isNull(), decoding.DEFAULT_DEVICE_ID).otherwise(
        json_values.string_value(raw_device_id)
    )
    senders = with_columns_evaluated_once(
        _parse_json_objects(messages), device_id=device_id
    ).where(F.col("device_id").isNotNull())
    sender_counts = truncate_lineage(
        senders.groupBy("device_id").agg(F.count("*").alias("estimated_messages"))
    )
    total_messages = sender_counts.agg(F.sum("estimated_messages")).scalar()
    return sender_counts.withColumn("total_messages", total_messages).where(
        F.col("estimated_messages") >= min_share * F.col("total_messages")
    )


def reconcile_flow(
    messages: DataFrame,
    scorer: Model,
    confirmer: Model,
    rule: RiskRule = DEFAULT_RULE,
    abnormal_filter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER,
) -> DataFrame:
    """Count the messages that reach each pipeline stage, per arrival hour.

    This reuses the jobs' own operators, so the counts cannot drift from what the jobs do.
    """
    is_stored = F.col("reason").isNull()
    validated_df = decoding.validate(messages)
    # Scan the topic once: keep full rows for messages the models need and aggregate the rest to counts.
    message = F.when(
        is_stored & (rule.holds() | abnormal_filter.holds()),
        F.struct(*validated_df.columns),
    )
    message_counts = truncate_lineage(
        validated_df.groupBy(
            hour_start("received_at"),
            is_stored.alias("stored"),
            message.alias("message"),
        ).count()
    )
    messages_to_score = message_counts.where(F.col("message").isNotNull()).select(
        "message.*"
    )

    count, one = F.col("count"), F.lit(1)
    ingest_counts = message_counts.select(
        "hour_start",
        count.alias("received"),
        F.when(F.col("stored"), count).alias("stored"),
        F.when(~F.col("stored"), count).alias("rejected"),
    )
    confirmation_counts = scoring.confirm_risks(
        scoring.score_by_rule(messages_to_score, rule),
        confirmer,
        wire.rule_result_text(),
    ).select(
        hour_start("received_at"), one.alias("flagged"), F.col("confirmed").cast("int")
    )
    scoring_counts = scoring.score_by_model(
        messages_to_score, scorer, abnormal_filter
    ).select(
        hour_start("received_at"),
        one.alias("abnormal"),
        F.col("model_failed").cast("int").alias("model_failures"),
    )
    stage_counts = union_by_name(ingest_counts, confirmation_counts, scoring_counts)
    return stage_counts.groupBy("hour_start").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in stage_counts.columns[1:])
    )
