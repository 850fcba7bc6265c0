"""Run each stateful streaming job as a backfill over a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderwatch.plans.common import devices, backfill_options
from cinderwatch.sources.catalog import table
from cinderwatch.sources.parquet_log import ParquetLog, file_topic
from cinderwatch.streaming import live_tables, ordered_jobs
from cinderwatch.workspace import new_unique_path


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic by dropping payloads resent within ten minutes."""
    deduped_topic = file_topic(new_unique_path(spark, "unique-messages"))
    ordered_jobs.drop_resends(
        spark,
        table(data_dir, "sensor_messages"),
        deduped_topic,
        backfill_options(spark),
    )
    return deduped_topic.read(spark)


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrived more than ten minutes behind their device's latest event time."""
    on_time_log, late_log = (
        ParquetLog(new_unique_path(spark, name))
        for name in ("timely-readings", "late-readings")
    )
    source = table(data_dir, "sensor_readings")
    ordered_jobs.route_late_readings(
        spark, source, on_time_log, late_log, backfill_options(spark)
    )
    return late_log.read(spark).select(
        "reading_id", "device_id", "ts", "newest_before", "is_fire_risk"
    )


def stream_alarm_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's alarm transitions; raising or clearing an alarm takes three consecutive readings."""
    transitions = ParquetLog(new_unique_path(spark, "alarm-transitions"))
    ordered_jobs.debounce_alarms(
        spark, table(data_dir, "sensor_readings"), transitions, backfill_options(spark)
    )
    return transitions.read(spark)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and alert level for each device."""
    source = table(data_dir, "sensor_readings")
    path = new_unique_path(spark, "device-states")
    return live_tables.maintain_device_states(
        spark, source, path, backfill_options(spark)
    ).read(spark)


def stream_location_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk counts per location in ten-minute windows that slide by five minutes."""
    source = table(data_dir, "sensor_readings")
    path = new_unique_path(spark, "location-windows")
    windows = live_tables.maintain_location_windows(
        spark, source, devices(spark, data_dir), path, backfill_options(spark)
    )
    return windows.read(spark)


def stream_risk_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's risk readings into session windows with a ten-minute inactivity gap."""
    source = table(data_dir, "sensor_readings")
    path = new_unique_path(spark, "risk-sessions")
    sessions = live_tables.maintain_risk_sessions(
        spark, source, devices(spark, data_dir), path, backfill_options(spark)
    )
    return sessions.read(spark)


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting gaps longer than two hours and when each device resumed reporting."""
    source = table(data_dir, "sensor_readings")
    path = new_unique_path(spark, "silences")
    reporting_gaps = live_tables.maintain_reporting_gaps(
        spark, source, path, backfill_options(spark)
    )
    return reporting_gaps.read(spark)


def stream_reply_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the scoring model replied to each abnormal message within the two-minute timeout."""
    sources = table(data_dir, "sensor_messages"), table(data_dir, "model_replies")
    path = new_unique_path(spark, "reply-outcomes")
    return live_tables.maintain_reply_outcomes(
        spark, *sources, path, backfill_options(spark)
    ).read(spark)
