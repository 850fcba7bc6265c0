"""Streaming jobs whose output for a row depends on the rows that arrived before it.

Rows within a batch may be in any order, but batches must be in arrival order. Readings are ordered
by `arrival_order`: ids alone are not enough, as they only increase within a topic partition.

State is kept in a table rather than in Spark's state store, where one task would process all rows of
a hot key. A batch writes state only for its own keys, and does so after its outputs. A replayed batch
either finds the previous state and completes the outputs, or finds itself already applied and is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import DEFAULT_RULE, MEASUREMENTS, RiskRule
from cinderwatch.operators import incremental
from cinderwatch.operators.rows import union_by_name
from cinderwatch.sources import BatchKey, Sink, Source
from cinderwatch.sources.keyed_log import KeyedLog
from cinderwatch.streaming.runner import RunOptions, run_with_state
from cinderwatch.workspace import cached

ARRIVAL_ORDER = ("received_at", "reading_id")


def _run_ordered_stream(
    spark: SparkSession,
    source: Source,
    state: KeyedLog,
    process_batch: Callable[[DataFrame, BatchKey], None],
    options: RunOptions,
) -> None:
    if getattr(source, "files_per_batch", None):
        raise ValueError(
            "This job needs whole deliveries in their order, which files_per_batch may cut through."
        )
    run_with_state(lambda: source.read_stream(spark), state, process_batch, options)


def _get_available_columns(
    readings: DataFrame, arrival_order: Sequence[str]
) -> list[str]:
    """Return the ordering columns, omitting `received_at` if it is missing.

    Historical data not written by ingest lacks that column and is ordered by id.
    """
    return [
        name
        for name in arrival_order
        if name != "received_at" or name in readings.columns
    ]


def drop_resends(
    spark: SparkSession,
    source: Source,
    destination: Sink,
    options: RunOptions,
    within_seconds: int = 10 * clock.MINUTE,
) -> None:
    """Deduplicate messages, dropping any whose payload also arrived at most `within_seconds` earlier."""
    state = options.state_table("payload")

    def process_batch(batch: DataFrame, batch_key: BatchKey) -> None:
        recent_payloads = state.read(spark) if state.exists(spark) else batch.limit(0)
        messages = union_by_name(batch, recent_payloads)
        destination.append(
            incremental.deduplicate_messages(messages, within_seconds), batch_key
        )
        state.revise(
            recent_payloads,
            incremental.get_recent_payloads(messages, within_seconds),
            batch_key,
        )

    _run_ordered_stream(spark, source, state, process_batch, options)


def route_late_readings(
    spark: SparkSession,
    source: Source,
    on_time_sink: Sink,
    late_sink: Sink,
    options: RunOptions,
    late_seconds: int = 10 * clock.MINUTE,
    rule: RiskRule = DEFAULT_RULE,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Split readings by whether they lag their device's latest event time by more than `late_seconds`."""
    state = options.state_table("device_id")

    def process_batch(batch: DataFrame, batch_key: BatchKey) -> None:
        readings = union_by_name(batch, state.rows_for(batch))
        with_max_ts = incremental.with_previous_max_ts(
            readings, _get_available_columns(batch, arrival_order)
        )
        exceeds_threshold = F.col("newest_before") - F.col("ts") > clock.duration(
            late_seconds
        )
        is_late = F.coalesce(exceeds_threshold, F.lit(False))
        with cached(with_max_ts.where(F.col("reading_id").isNotNull())) as new_readings:
            on_time_sink.append(
                new_readings.where(~is_late).select(*readings.columns), batch_key
            )
            detail_cols = ("newest_before", rule.holds().alias("is_fire_risk"))
            late_sink.append(
                new_readings.where(is_late).select(*readings.columns, *detail_cols),
                batch_key,
            )
        state.upsert(
            readings.groupBy("device_id").agg(F.max("ts").alias("ts")), batch_key
        )

    _run_ordered_stream(spark, source, state, process_batch, options)


def debounce_alarms(
    spark: SparkSession,
    source: Source,
    alert_log: Sink,
    options: RunOptions,
    streak_length: int = 3,
    rule: RiskRule = DEFAULT_RULE,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Log each device's alarm as raised or cleared after `streak_length` consecutive risky or normal readings."""
    state = options.state_table("device_id")
    state_columns = {"streak": "long", "raised": "boolean", "alarm_no": "long"}

    def process_batch(batch: DataFrame, batch_key: BatchKey) -> None:
        flags = batch.withColumn("is_risk", rule.holds()).drop(*MEASUREMENTS)
        flags = flags.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in state_columns.items()
            }
        )
        flags = union_by_name(flags, state.rows_for(flags))
        order_cols = _get_available_columns(batch, arrival_order)
        with cached(
            incremental.with_alarm_state(flags, streak_length, order_cols)
        ) as alarm_states:
            transition = (
                F.when(F.col("raised"), "raised")
                .otherwise("cleared")
                .alias("transition")
            )
            changes = alarm_states.where("changed").select(
                "reading_id", "device_id", "ts", transition, "alarm_no"
            )
            alert_log.append(changes, batch_key)
            latest_values = (
                F.max_by(name, "ts").alias(name)
                for name in ("ts", "is_risk", *state_columns)
            )
            state.upsert(
                alarm_states.groupBy("device_id").agg(*latest_values), batch_key
            )

    _run_ordered_stream(spark, source, state, process_batch, options)
