"""Transformations for stateful streaming jobs, each combining a micro-batch with prior state.

State is an ordinary DataFrame. Where order matters, it is unioned with the batch as rows with a null
id. These sort first within each key, so the same windows work for the first and all later batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import MEASUREMENTS, RiskRule, all_finite
from cinderwatch.operators.history import get_device_locations, with_location
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.operators.rows import union_by_name
from cinderwatch.operators.timelines import (
    interleave,
    with_timeline_position,
    with_merged_span_bounds,
)


def deduplicate_messages(messages: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return messages with a non-null id whose payload was not seen in the preceding `lookback_seconds`."""
    # Payloads share a prefix, so sorting by hash first avoids most string comparisons.
    hashed = messages.withColumn("hash", F.xxhash64("payload"))
    order = KeyOrder(hashed, ["hash", "payload"], ["received_at", "message_id"])
    is_recent = F.col("received_at") - F.col("previous.received_at") <= clock.duration(
        lookback_seconds
    )
    is_duplicate = F.col("payload").isNotNull() & F.coalesce(is_recent, F.lit(False))
    deduped = order.with_previous(hashed, "received_at").where(
        F.col("message_id").isNotNull() & ~is_duplicate
    )
    return deduped.select(*messages.columns)


def get_recent_payloads(messages: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return the payloads still inside the deduplication window, with their latest arrival time."""
    max_received_at = messages.agg(F.max("received_at")).scalar()
    return (
        messages.where(
            F.col("received_at") >= max_received_at - clock.duration(lookback_seconds)
        )
        .groupBy("payload")
        .agg(F.max("received_at").alias("received_at"))
    )


def device_states(readings: DataFrame, rule: RiskRule) -> DataFrame:
    """Return each device's latest reading, alert level and running totals. Supports streaming input."""
    return (
        readings.groupBy("device_id")
        .agg(
            F.max(F.struct("ts", "reading_id", *MEASUREMENTS)).alias("newest"),
            F.count("*").alias("readings"),
            F.max(F.when(rule.holds(), F.col("ts"))).alias("last_risk_at"),
        )
        .select("device_id", "newest.*", "readings", "last_risk_at")
        .withColumn("alert_level", rule.alert_level())
        .select(
            "device_id",
            "reading_id",
            "ts",
            *MEASUREMENTS,
            "alert_level",
            "readings",
            "last_risk_at",
        )
    )


def with_previous_max_ts(
    readings: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Add `newest_before`, the maximum `ts` of the device's readings that arrived earlier."""
    order = KeyOrder(readings, ["device_id"], arrival_order)
    return order.with_max_before(readings, newest_before=F.col("ts"))


def with_alarm_state(
    flags: DataFrame, streak_length: int, arrival_order: Sequence[str]
) -> DataFrame:
    """Compute each device's alarm state in arrival order, dropping late and duplicate readings.

    Input rows have `is_risk`. Output rows hold the resulting state: `streak`, `raised`, `alarm_no`,
    and `changed`, which marks an alarm transition. On input, the first three are populated for state
    rows and null for readings.

    Only the first step processes all rows of a hot key. It keeps at most one row per second of the batch,
    however many devices share the id, so the remaining steps can share a regular window.
    """
    df = with_previous_max_ts(flags, arrival_order)
    df = df.where(
        F.col("newest_before").isNull() | (F.col("ts") > F.col("newest_before"))
    )
    window = Window.partitionBy("device_id").orderBy("ts")
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    is_risk = F.col("is_risk")
    position = F.col("position")

    df = df.withColumn(
        "position", F.sum(F.coalesce("streak", F.lit(1))).over(cumulative)
    )
    last_risk, last_normal = (
        F.max(F.when(cond, position)).over(preceding) for cond in (is_risk, ~is_risk)
    )
    df = df.withColumn(
        "streak",
        position - F.zeroifnull(F.when(is_risk, last_normal).otherwise(last_risk)),
    )
    new_state = F.coalesce("raised", F.when(F.col("streak") >= streak_length, is_risk))

    was_raised = F.coalesce(
        F.last(new_state, ignorenulls=True).over(preceding), F.lit(False)
    )
    df = df.withColumn("was_raised", was_raised).withColumn(
        "raised", F.coalesce(new_state, "was_raised")
    )
    df = df.withColumn(
        "changed",
        F.col("reading_id").isNotNull() & (F.col("raised") != F.col("was_raised")),
    )
    alarm_increment = F.coalesce(
        "alarm_no", (F.col("changed") & F.col("raised")).cast("long")
    )
    return df.withColumn("alarm_no", F.sum(alarm_increment).over(cumulative)).select(
        *flags.columns, "changed"
    )


def build_partial_windows(
    readings: DataFrame,
    devices: DataFrame,
    slide_seconds: int,
    slides_per_window: int,
    rule: RiskRule,
) -> DataFrame:
    """Build mergeable partial aggregates for each location's sliding windows.

    Each window has one group per device at risk and one for all non-risk readings, which keeps the
    distinct device count exact without collecting the device ids into a single row.
    """
    enriched = with_location(readings.where(all_finite()), devices)
    slide_aggregates = merge_partial_windows(
        enriched.select(
            "location",
            clock.floor_to("ts", slide_seconds).alias("window_start"),
            F.when(rule.holds(), F.col("device_id")).alias("risk_device"),
            F.lit(1).alias("readings"),
            F.col("temperature").alias("max_temperature"),
            F.col("smoke").alias("max_smoke"),
        )
    )
    window_starts = (
        F.col("window_start") - clock.duration(i * slide_seconds)
        for i in range(slides_per_window)
    )
    return slide_aggregates.withColumn(
        "window_start", F.explode(F.array(*window_starts))
    )


def _window_maxima() -> list[Column]:
    return [F.max(name).alias(name) for name in ("max_temperature", "max_smoke")]


def merge_partial_windows(*partials: DataFrame) -> DataFrame:
    grouped = union_by_name(*partials).groupBy(
        "location", "window_start", "risk_device"
    )
    return grouped.agg(F.sum("readings").alias("readings"), *_window_maxima())


def finalise_windows(partials: DataFrame) -> DataFrame:
    risk_readings = F.when(
        F.col("risk_device").isNotNull(), F.col("readings")
    ).otherwise(0)
    return partials.groupBy("location", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.sum(risk_readings).alias("risk_readings"),
        F.count_distinct("risk_device").alias("devices_at_risk"),
        *_window_maxima(),
    )


def build_activity_spans(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Bucket each device's readings into spans with no internal gap longer than `gap_seconds`."""
    return (
        readings.groupBy(
            "device_id", clock.step_at_or_before("ts", gap_seconds).alias("step")
        )
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("readings"),
        )
        .drop("step")
    )


def build_risk_spans(
    readings: DataFrame, devices: DataFrame, gap_seconds: int, rule: RiskRule
) -> DataFrame:
    return build_activity_spans(readings.where(rule.holds()), gap_seconds).join(
        get_device_locations(devices), "device_id"
    )


def sessionise_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans from `build_risk_spans` and from previous calls into one row per session and device."""
    return (
        with_merged_span_bounds(spans, ["location"], gap_seconds)
        .groupBy("location", "started_at", "ended_at", "device_id")
        .agg(F.sum("readings").alias("readings"))
    )


def sessions_from_members(members: DataFrame) -> DataFrame:
    return members.groupBy(
        "location", "started_at", F.col("ended_at").alias("last_risk_at")
    ).agg(F.sum("readings").alias("readings"), F.count("*").alias("device_count"))


def build_initial_gaps(spans: DataFrame) -> DataFrame:
    """Return an initial unbounded gap for each device, with null `last_seen_at` and `resumed_at`."""
    null_ts = F.lit(None).cast("timestamp_ntz")
    return spans.select(
        "device_id", null_ts.alias("last_seen_at"), null_ts.alias("resumed_at")
    ).distinct()


def split_gaps(gaps: DataFrame, spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each device's `gaps` around new activity `spans`, dropping gaps of `gap_seconds` or less."""
    is_disjoint = (F.col("ended_at") <= F.col("last_seen_at")) | (
        F.col("started_at") >= F.col("resumed_at")
    )
    join_condition = (F.col("sender") == F.col("device_id")) & ~F.coalesce(
        is_disjoint, F.lit(False)
    )
    window = Window.partitionBy("device_id", "last_seen_at").orderBy("started_at")
    gap_start = F.coalesce(F.lag("ended_at").over(window), "last_seen_at").alias(
        "last_seen_at"
    )
    gap_before = F.when(
        F.col("started_at").isNotNull(),
        F.struct(gap_start, F.col("started_at").alias("resumed_at")),
    )
    gap_after = F.struct(
        F.coalesce("ended_at", "last_seen_at").alias("last_seen_at"), "resumed_at"
    )
    new_gaps = F.array_compact(
        F.array(
            gap_before, F.when(F.lead("started_at").over(window).isNull(), gap_after)
        )
    )
    is_too_short = F.col("resumed_at") - F.col("last_seen_at") <= clock.duration(
        gap_seconds
    )
    return (
        gaps.join(
            spans.withColumnRenamed("device_id", "sender"), join_condition, "left"
        )
        .withColumn("parts", new_gaps)
        .select("device_id", F.inline("parts"))
        .where(~F.coalesce(is_too_short, F.lit(False)))
    )


def filter_silence_gaps(gaps: DataFrame, overdue_before: Column) -> DataFrame:
    """Keep gaps after a device's first reading that are closed or started before `overdue_before`."""
    gap_start = F.col("last_seen_at")
    return gaps.where(
        gap_start.isNotNull()
        & (F.col("resumed_at").isNotNull() | (gap_start < overdue_before))
    )


def match_replies(calls: DataFrame, timeout_seconds: int) -> DataFrame:
    """Match each request to its earliest reply within the timeout. Rows with a `reply_id` are replies."""
    is_reply = F.col("reply_id").isNotNull()
    requests = calls.where(~is_reply).select("message_id", "received_at")
    replies = calls.where(is_reply).select("message_id", "replied_at", "reply_id")
    order, timeline = interleave(
        with_timeline_position(replies, "replied_at", "reply_id"),
        # Shift each request back one microsecond so that a reply with the same timestamp sorts after it.
        with_timeline_position(
            requests, F.col("received_at") - clock.microsecond(), "message_id"
        ),
        ["message_id"],
    )
    reply = F.when(is_reply, F.struct("reply_id", "replied_at"))
    within_timeout = F.col("answer.replied_at") <= F.col(
        "received_at"
    ) + clock.duration(timeout_seconds)
    return (
        order.with_upcoming(timeline, answer=reply)
        .where("is_probe")
        .withColumn("answer", F.when(within_timeout, F.col("answer")))
        .select(
            "message_id",
            "received_at",
            "answer.*",
            F.col("answer").isNull().alias("timed_out"),
        )
    )
