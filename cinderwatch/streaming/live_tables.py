"""Streaming jobs that keep a queryable table up to date, regardless of input order and batching.

Readings can be hours late and must still count, so there is no watermark. Each job keeps partial
aggregates in a state table, reads only the rows that a batch can affect, and appends those that
change. The cost of a batch therefore depends on its size, not on its lateness or the length of the
history. The result is written before the state, so a restart can complete an interrupted batch.
Each job returns its result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import (
    DEFAULT_ABNORMAL_FILTER,
    DEFAULT_RULE,
    AbnormalReadingFilter,
    RiskRule,
)
from cinderwatch.models import HTTP_OK
from cinderwatch.models.recorded import SCORE_ENDPOINT
from cinderwatch.operators import decoding, incremental, wire
from cinderwatch.operators.rows import (
    broadcast_if_small,
    filter_overlapping_ranges,
    spread,
    union_by_name,
    collect_value_ranges,
)
from cinderwatch.sources import BatchKey, Sink, Source
from cinderwatch.sources.keyed_log import KeyedLog
from cinderwatch.streaming.runner import (
    RunOptions,
    first_deliveries,
    run_stream,
    run_with_state,
)
from cinderwatch.workspace import cached, truncate_lineage


def _get_daily_affected_ranges(
    spans: DataFrame, key_col: str, margin_seconds: int
) -> DataFrame:
    """Return the time range that new spans can affect, per `sender` and day.

    Grouping by day limits the impact of a bad timestamp to its own day.
    """
    margin = clock.duration(margin_seconds)
    return spans.groupBy(
        F.col(key_col).alias("sender"), F.col("started_at").cast("date").alias("day")
    ).agg(
        (F.min("started_at") - margin).alias("earliest"),
        (F.max("ended_at") + margin).alias("latest"),
    )


def _filter_to_affected_ranges(
    df: DataFrame, key_col: str, start_col: str, end_col: str, ranges: DataFrame
) -> DataFrame:
    """Keep rows whose interval overlaps an affected range for their key. A null bound is unbounded."""
    is_disjoint = F.coalesce(
        (F.col(start_col) > F.col("latest")) | (F.col(end_col) < F.col("earliest")),
        F.lit(False),
    )
    candidates = filter_overlapping_ranges(
        df, start_col, end_col, collect_value_ranges(ranges, "earliest", "latest")
    )
    return candidates.join(
        broadcast_if_small(ranges),
        (F.col(key_col) == F.col("sender")) & ~is_disjoint,
        "semi",
    )


def maintain_device_states(
    spark: SparkSession,
    source: Source,
    path: str,
    options: RunOptions,
    rule: RiskRule = DEFAULT_RULE,
) -> KeyedLog:
    """Maintain one row per device with its latest reading and alert level.

    Uses Spark's built-in streaming aggregation, since the state is one small row per device and
    is partially aggregated before the shuffle.
    """
    table = KeyedLog(path, ["device_id"])

    def process_batch(updates: DataFrame, batch_key: BatchKey) -> None:
        if table.has_applied(spark, batch_key):
            # Force evaluation: Spark only commits its state store for a batch that has been computed.
            updates.count()
        else:
            table.upsert(updates, batch_key)

    run_stream(
        lambda: incremental.device_states(source.read_stream(spark), rule),
        process_batch,
        options,
        "update",
    )
    return table


def maintain_location_windows(
    spark: SparkSession,
    source: Source,
    devices: DataFrame,
    path: str,
    options: RunOptions,
    slide_seconds: int = 5 * clock.MINUTE,
    slides_per_window: int = 2,
    rule: RiskRule = DEFAULT_RULE,
) -> KeyedLog:
    """Maintain sliding-window risk counts per location, updating them as late readings arrive."""
    window_keys = ["window_start", "location"]
    state = options.state_table(*window_keys, "risk_device")
    result = KeyedLog(path, window_keys)

    def process_batch(readings: DataFrame, batch_key: BatchKey) -> None:
        with cached(
            incremental.build_partial_windows(
                readings, devices, slide_seconds, slides_per_window, rule
            )
        ) as partials:
            merged = truncate_lineage(
                incremental.merge_partial_windows(
                    partials, state.rows_for(partials, *window_keys)
                )
            )
        result.upsert(incremental.finalise_windows(merged), batch_key)
        state.upsert(merged, batch_key)

    run_with_state(lambda: source.read_stream(spark), state, process_batch, options)
    return result


def maintain_risk_sessions(
    spark: SparkSession,
    source: Source,
    devices: DataFrame,
    path: str,
    options: RunOptions,
    quiet_seconds: int = 10 * clock.MINUTE,
    rule: RiskRule = DEFAULT_RULE,
) -> KeyedLog:
    """Maintain alarm sessions per location. A late reading may merge two sessions, replacing their rows."""
    state = options.state_table("ended_at", "started_at", "location", "device_id")
    result = KeyedLog(path, ["started_at", "location"])

    def process_batch(readings: DataFrame, batch_key: BatchKey) -> None:
        spans = truncate_lineage(
            incremental.build_risk_spans(readings, devices, quiet_seconds, rule)
        )
        before = spans.limit(0)
        if state.exists(spark):
            ranges = _get_daily_affected_ranges(spans, "location", quiet_seconds)
            before = truncate_lineage(
                state.read(
                    spark,
                    lambda df: _filter_to_affected_ranges(
                        df, "location", "started_at", "ended_at", ranges
                    ),
                )
            )
        with cached(
            incremental.sessionise_spans(union_by_name(spans, before), quiet_seconds)
        ) as after:
            result.revise(
                *map(incremental.sessions_from_members, (before, after)), batch_key
            )
            state.revise(before, after, batch_key)

    run_with_state(lambda: source.read_stream(spark), state, process_batch, options)
    return result


def _get_max_timestamp(df: DataFrame, time_col: str) -> Column:
    return F.lit(df.agg(F.max(time_col).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )


def _find_gaps_to_recompute(
    gaps: DataFrame, spans: DataFrame, crosses_threshold: Column
) -> DataFrame:
    """Return gaps that new spans may split, open gaps of their devices, and open gaps crossing the threshold."""
    is_open = F.col("resumed_at").isNull()
    ranges = _get_daily_affected_ranges(spans, "device_id", 0)
    active_devices = broadcast_if_small(spans.select("device_id").distinct())
    return union_by_name(
        _filter_to_affected_ranges(
            gaps.where(~is_open), "device_id", "last_seen_at", "resumed_at", ranges
        ),
        gaps.where(is_open & ~crosses_threshold).join(
            active_devices, "device_id", "semi"
        ),
        gaps.where(is_open & crosses_threshold & F.col("device_id").isNotNull()),
    )


def maintain_reporting_gaps(
    spark: SparkSession,
    source: Source,
    path: str,
    options: RunOptions,
    silent_seconds: int = 2 * clock.HOUR,
) -> KeyedLog:
    """Maintain reporting gaps per device, emitting each as soon as event time passes the threshold.

    The state holds each device's gaps, including those before its first and after its last reading,
    since a new reading can only split a gap. A row with a null `device_id` stores the maximum event time.
    """
    state = options.state_table("last_seen_at", "resumed_at", "device_id")
    result = KeyedLog(path, ["last_seen_at", "device_id"])
    threshold = clock.duration(silent_seconds)

    def process_batch(readings: DataFrame, batch_key: BatchKey) -> None:
        spans = truncate_lineage(
            incremental.build_activity_spans(readings, silent_seconds)
        )
        initial_gaps = incremental.build_initial_gaps(spans)
        before = old_max_ts_df = initial_gaps.limit(0)
        old_max_ts = new_max_ts = _get_max_timestamp(spans, "ended_at")
        if state.exists(spark):
            old_max_ts_df = state.read(
                spark, lambda df: df.where(F.col("device_id").isNull())
            )
            old_max_ts = _get_max_timestamp(old_max_ts_df, "last_seen_at")
            new_max_ts = F.greatest(old_max_ts, new_max_ts)
            crosses_threshold = F.col("last_seen_at").between(
                old_max_ts - threshold, new_max_ts - threshold
            )
            before = truncate_lineage(
                state.read(
                    spark,
                    lambda df: _find_gaps_to_recompute(df, spans, crosses_threshold),
                )
            )

        gaps = union_by_name(before, initial_gaps.join(before, "device_id", "anti"))
        with cached(incremental.split_gaps(gaps, spans, silent_seconds)) as after:
            reported_gaps = incremental.filter_silence_gaps(
                before, old_max_ts - threshold
            )
            result.revise(
                reported_gaps,
                incremental.filter_silence_gaps(after, new_max_ts - threshold),
                batch_key,
            )
            new_max_ts_df = spark.range(1, numPartitions=1).select(
                new_max_ts.alias("last_seen_at")
            )
            state.revise(
                union_by_name(before, old_max_ts_df),
                union_by_name(after, new_max_ts_df),
                batch_key,
            )

    run_with_state(
        lambda: source.read_stream(spark).select("device_id", "ts"),
        state,
        process_batch,
        options,
    )
    return result


def maintain_reply_outcomes(
    spark: SparkSession,
    messages: Source,
    replies: Source,
    path: str,
    options: RunOptions,
    timeout_seconds: int = 2 * clock.MINUTE,
    abnormal_filter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER,
) -> KeyedLog:
    """Match each abnormal message to the scoring model's reply within the timeout.

    Either stream may run ahead. A message is marked as timed out until an on-time reply has been read.
    """
    state = options.state_table("message_id", "reply_id")
    result = KeyedLog(path, ["message_id"])

    def build_stream() -> DataFrame:
        is_successful_score = (F.col("endpoint") == SCORE_ENDPOINT) & (
            F.col("status") == HTTP_OK
        )
        score_replies = (
            replies.read_stream(spark)
            .where(is_successful_score)
            .select("message_id", "reply_id", "replied_at")
        )
        return union_by_name(messages.read_stream(spark), score_replies)

    def process_batch(batch: DataFrame, batch_key: BatchKey) -> None:
        events = truncate_lineage(
            decoding.decode(spread(batch))
            .where(
                F.col("reply_id").isNotNull()
                | (F.col("error").isNull() & abnormal_filter.holds())
            )
            .select("message_id", "received_at", "reply_id", "replied_at")
        )
        # Keep the earliest arrival time of a redelivered message or reply.
        min_times = (F.min(name).alias(name) for name in ("received_at", "replied_at"))
        with cached(
            union_by_name(events, state.rows_for(events, "message_id"))
            .groupBy(*state.keys)
            .agg(*min_times)
        ) as calls:
            result.upsert(incremental.match_replies(calls, timeout_seconds), batch_key)
            state.upsert(calls, batch_key)

    run_with_state(build_stream, state, process_batch, options)
    return result


def _combine_results(*results: DataFrame) -> DataFrame:
    """Merge results into one row per message. Each column comes from one stream, so its non-null values agree."""
    combined = union_by_name(*results)
    value_cols = [name for name in combined.columns if name != "message_id"]
    return combined.groupBy("message_id").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


def maintain_results(
    spark: SparkSession,
    rule_results: Source,
    model_results: Source,
    path: str,
    errors: Sink,
    options: RunOptions,
) -> KeyedLog:
    """Maintain one row per message with its rule and model results, deduplicating redeliveries.

    Error records are written to `errors` once per message and job.
    """
    table = KeyedLog(path, ["message_id"])
    seen_errors = options.state_table("message_id", "job")

    def build_stream() -> DataFrame:
        return union_by_name(
            rule_results.read_stream(spark).withColumn("job", F.lit("rule")),
            model_results.read_stream(spark).withColumn("job", F.lit("model")),
        )

    def process_batch(messages: DataFrame, batch_key: BatchKey) -> None:
        is_model_result = F.col("job") == "model"
        failure = F.when(
            F.col("reason").isNotNull(), F.struct("reason", "payload")
        ).when(
            F.col("error").isNotNull(),
            F.struct(
                F.col("error").alias("reason"), F.col("original_data").alias("payload")
            ),
        )
        results = wire.parse_results(spread(messages)).select(
            "message_id",
            F.when(~is_model_result, F.col("device_id")).alias("device_id"),
            F.when(~is_model_result, F.col("timestamp_text")).alias("timestamp_text"),
            F.when(~is_model_result, F.col("alert_level")).alias("rule_level"),
            is_model_result.alias("has_model_result"),
            F.when(is_model_result, F.col("alert_level")).alias("model_level"),
            "model_failed",
            "job",
            failure.alias("failure"),
        )
        with cached(results):
            is_failure = F.col("failure").isNotNull()
            updates = results.where(~is_failure).drop("job", "failure")
            table.upsert(_combine_results(updates, table.rows_for(updates)), batch_key)
            failures = results.where(is_failure).select(
                "message_id", "job", "failure.*"
            )
            with first_deliveries(failures, seen_errors, batch_key) as new_failures:
                errors.append(new_failures, batch_key)

    run_with_state(build_stream, seen_errors, process_batch, options)
    return table
