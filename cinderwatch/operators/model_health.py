"""Model service health metrics derived from the reply log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderwatch.functions import clock, json_values
from cinderwatch.models import HTTP_OK
from cinderwatch.models.recorded import CONFIRM_ENDPOINT, SCORE_ENDPOINT
from cinderwatch.operators.history import hour_start
from cinderwatch.operators.rows import with_json
from cinderwatch.operators.sketches import estimate_quantiles

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _is_failed_call() -> Column:
    return ~F.col("status").eqNullSafe(HTTP_OK)


def find_outage_windows(
    replies: DataFrame, step_seconds: int = 5 * clock.MINUTE, min_calls: int = 3
) -> DataFrame:
    """Find runs of consecutive intervals in which more than half of an endpoint's calls failed."""
    calls = replies.withColumn(
        "step", clock.step_at_or_before("replied_at", step_seconds)
    )
    # The window partition has one row per interval, regardless of the endpoint's call volume.
    outage_id = F.col("step") - F.row_number().over(
        Window.partitionBy("endpoint").orderBy("step")
    )
    outage_window = Window.partitionBy("endpoint", "outage")
    outage_steps = (
        calls.groupBy("endpoint", "step")
        .agg(
            F.count("*").alias("calls"), F.count_if(_is_failed_call()).alias("failures")
        )
        .where((F.col("calls") >= min_calls) & (2 * F.col("failures") > F.col("calls")))
        .withColumn("outage", outage_id)
        .withColumns(
            {
                "started_at": clock.step_to_timestamp(
                    F.min("step").over(outage_window), step_seconds
                ),
                "ended_at": clock.step_to_timestamp(
                    F.max("step").over(outage_window) + 1, step_seconds
                ),
                "calls": F.sum("calls").over(outage_window),
                "failures": F.sum("failures").over(outage_window),
            }
        )
    )
    return (
        calls.where(_is_failed_call())
        .select("endpoint", "step", "message_id")
        .distinct()
        .join(outage_steps, ["endpoint", "step"])
        .groupBy("endpoint", "started_at", "ended_at", "calls", "failures")
        .agg(F.count_distinct("message_id").alias("messages_hit"))
    )


def compute_level_agreement(replies: DataFrame) -> DataFrame:
    """Cross-tabulate risk levels from the first scoring and confirmation replies, for messages with both."""
    parsed = with_json(replies, F.when(~_is_failed_call(), F.col("body")), "reply")
    levels = parsed.withColumn(
        "level", json_values.string_value(json_values.field("reply", "risk_level"))
    )

    def get_first_reply(endpoint: str) -> Column:
        return F.min(
            F.when(F.col("endpoint") == endpoint, F.struct("reply_id", "level"))
        )

    score_level_total = F.sum("messages").over(Window.partitionBy("score_level"))
    return (
        levels.groupBy("message_id")
        .agg(
            get_first_reply(SCORE_ENDPOINT).alias("score"),
            get_first_reply(CONFIRM_ENDPOINT).alias("confirm"),
        )
        .dropna()
        .groupBy(
            F.col("score.level").alias("score_level"),
            F.col("confirm.level").alias("confirm_level"),
        )
        .agg(F.count("*").alias("messages"))
        .withColumn("share", F.col("messages") / score_level_total)
    )


def compute_hourly_latency(replies: DataFrame) -> DataFrame:
    """Count calls and failures per endpoint and hour, and estimate latency percentiles of successful calls."""
    latency = F.when(~_is_failed_call(), F.col("latency_ms"))
    return replies.groupBy("endpoint", hour_start("replied_at")).agg(
        F.count("*").alias("calls"),
        F.count_if(_is_failed_call()).alias("failures"),
        F.count(latency).alias("timed_calls"),
        *estimate_quantiles(latency, LATENCY_QUANTILES),
    )
