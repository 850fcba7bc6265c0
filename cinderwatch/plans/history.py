"""Table maintenance for stored readings, and reports on reading history and sensor health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.batch import history as upkeep
from cinderwatch.batch.metrics import export_detection_counters
from cinderwatch.functions import clock
from cinderwatch.functions.risk import RiskRule
from cinderwatch.operators import fleet, history, sensor_health, sketches
from cinderwatch.operators.rows import union_by_name
from cinderwatch.plans.common import devices, messages, readings
from cinderwatch.sources.catalog import load
from cinderwatch.workspace import new_unique_path

# Candidate thresholds for the backfill: less sensitive to heat, more sensitive to smoke.
PROPOSED_RULE = RiskRule(temperature=40, humidity=35, smoke=0.6)

RETENTION_CUT_OFF = datetime(2025, 3, 5)


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's messages into the history, keeping one reading per device and second."""
    paths = new_unique_path(spark, "merged-history"), new_unique_path(
        spark, "quarantine"
    )
    merged_table = upkeep.upsert_messages(
        readings(spark, data_dir), messages(spark, data_dir), *paths
    )
    return merged_table.read(spark).drop("reading_date")


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into date partitions, deduplicating resent readings."""
    return upkeep.compact(
        readings(spark, data_dir), new_unique_path(spark, "compacted-history")
    ).read(spark)


def history_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose alert level changes under the proposed thresholds."""
    levels_table = upkeep.backfill_alert_levels(
        readings(spark, data_dir), new_unique_path(spark, "levels"), PROPOSED_RULE
    )
    return levels_table.read(spark).where(F.col("old_level") != F.col("new_level"))


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive expired readings, then return each reading's table and any fire that puts it on retention hold."""
    paths = new_unique_path(spark, "live-readings"), new_unique_path(spark, "archive")
    device_registry = devices(spark, data_dir)
    incidents = load(spark, data_dir, "incident_reports")
    upkeep.write_partitioned_by_date(readings(spark, data_dir), paths[0])
    tables = upkeep.archive_expired(
        *paths, RETENTION_CUT_OFF, device_registry, incidents
    )
    live_df, archive_df = (
        table.read(spark).withColumn("kept_in", F.lit(name))
        for name, table in zip(("live", "archive"), tables)
    )
    is_expired = F.col("ts") < clock.timestamp_literal(RETENTION_CUT_OFF)
    on_hold_df = live_df.where(
        is_expired & upkeep.date_partition_starts_before(RETENTION_CUT_OFF)
    )
    recent_df = live_df.where(
        ~is_expired & (F.col("reading_date") >= RETENTION_CUT_OFF.date())
    )
    return union_by_name(
        fleet.with_retention_hold(on_hold_df, device_registry, incidents),
        recent_df,
        archive_df,
    ).drop("reading_date")


def device_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every reporting or registered id for silent devices, misspelt ids and alarms without a location."""
    return fleet.audit_device_registry(
        readings(spark, data_dir), devices(spark, data_dir)
    )


def site_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which at most half of a location's sensors had sent a usable reading in the past hour."""
    return fleet.find_coverage_gaps(readings(spark, data_dir), devices(spark, data_dir))


def hourly_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly summaries per device after loading the history in three increments."""
    path = new_unique_path(spark, "hourly-summaries")
    summary_table = upkeep.backfill_hourly_summaries(
        readings(spark, data_dir), path, increments=3
    )
    return summary_table.read(spark).select(
        "device_id",
        "hour_start",
        "readings",
        "risk_readings",
        "faulty_readings",
        "min_temperature",
        "max_temperature",
        "mean_temperature",
        "mean_humidity",
        "max_smoke",
    )


def location_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fire risk by location and date, with subtotals and a grand total."""
    return history.risk_by_location(readings(spark, data_dir), devices(spark, data_dir))


def reading_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings to ten-minute intervals, filling gaps of up to an hour."""
    return history.fill_gaps(readings(spark, data_dir))


def detection_counter_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's cumulative reading and detection counts, and export them as metric samples."""
    paths = new_unique_path(spark, "counters"), new_unique_path(
        spark, "counter-samples"
    )
    return export_detection_counters(
        readings(spark, data_dir), devices(spark, data_dir), *paths
    ).read(spark)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reported identical values."""
    return sensor_health.find_stuck_runs(readings(spark, data_dir))


def peer_temperature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily temperature drift relative to the other sensors at its site."""
    return sensor_health.compute_temperature_drift(
        readings(spark, data_dir), devices(spark, data_dir)
    )


def measurement_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day shift in measurement distributions for each device make."""
    return sensor_health.compute_distribution_shift(
        readings(spark, data_dir), devices(spark, data_dir)
    )


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each measurement per location."""
    return sketches.compute_measurement_quantiles(
        readings(spark, data_dir), devices(spark, data_dir)
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting and alarming devices per hour, per day and overall, from stored hourly sketches."""
    sketch_table = upkeep.update_device_sketches(
        readings(spark, data_dir), new_unique_path(spark, "device-sketches")
    )
    return sketches.active_devices(sketch_table.read(spark))
