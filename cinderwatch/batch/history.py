"""Maintenance jobs for stored readings. Each job returns the table it wrote."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import DEFAULT_RULE, RiskRule
from cinderwatch.operators import decoding, fleet, history, sketches
from cinderwatch.operators.rows import matching, union_by_name
from cinderwatch.sources import BatchKey
from cinderwatch.sources.parquet_log import ParquetLog
from cinderwatch.sources.published_table import PublishedTable
from cinderwatch.workspace import ScratchSpace, cached

_DATE_PARTITION_COLUMN = "reading_date"


def compact(readings: DataFrame, path: str) -> PublishedTable:
    """Deduplicate the readings and write them partitioned by date, overwriting any previous output."""
    return PublishedTable(path, _DATE_PARTITION_COLUMN).replace(
        history.deduplicate_readings(readings)
    )


def backfill_alert_levels(
    readings: DataFrame,
    path: str,
    new_rule: RiskRule,
    old_rule: RiskRule = DEFAULT_RULE,
) -> PublishedTable:
    """Write each reading's old and new alert level, overwriting any previous backfill."""
    return PublishedTable(path).replace(history.rescore(readings, new_rule, old_rule))


def upsert_messages(
    readings: DataFrame, messages: DataFrame, path: str, quarantine_path: str
) -> PublishedTable:
    """Upsert valid messages by device and timestamp into a table initialised from `readings`.

    `action` records the last operation applied to a row. Only affected date partitions are rewritten.
    """

    def to_table_rows(df: DataFrame, action: str) -> DataFrame:
        return history.get_latest_per_second(df).select(
            "*", F.lit(action).alias("action"), history.reading_date()
        )

    def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
        return history.apply_changes(current, to_table_rows(changes, "inserted"))

    table = PublishedTable(path, _DATE_PARTITION_COLUMN)
    if not table.recover(readings.sparkSession).exists(readings.sparkSession):
        table.replace(to_table_rows(readings, "kept"))
    with cached(
        decoding.select_storage_columns(decoding.validate(messages))
    ) as validated:
        PublishedTable(quarantine_path).replace(decoding.to_quarantine(validated))
        table.upsert(
            decoding.to_readings(validated)
            .drop("received_at")
            .select("*", history.reading_date()),
            merge,
        )
    return table


def load_hourly_summaries(increment: DataFrame, path: str) -> PublishedTable:
    """Merge readings into the hourly summaries at `path`. Increments may overlap, repeat or arrive out of order.

    Each load atomically appends the new ids and their summaries to a write-ahead log, then merges
    the summaries into the table. If it fails between the two steps, the next load completes the merge.
    """
    spark = increment.sparkSession
    table = PublishedTable(path, _DATE_PARTITION_COLUMN)
    load_log = ParquetLog(f"{path}/_progress/loads")

    def merge_latest_load() -> int:
        if logged_loads := load_log.deliveries(spark):
            summaries = (
                logged_loads[-1]
                .read(spark)
                .where(F.col("reading_id").isNull())
                .drop("reading_id")
            )
            table.upsert(
                summaries, history.combine_hours, BatchKey("load", len(logged_loads))
            )
        return len(logged_loads)

    if load_count := merge_latest_load():
        loaded_ids = matching(
            load_log.read(spark).select("reading_id"), increment.select("reading_id")
        )
        increment = increment.join(loaded_ids, "reading_id", "anti")
    load_log.append(
        union_by_name(
            increment.select("reading_id"), history.summarise_hours(increment)
        ),
        BatchKey("load", load_count + 1),
    )
    merge_latest_load()
    return table


def backfill_hourly_summaries(
    readings: DataFrame, path: str, increments: int
) -> PublishedTable:
    """Load all readings in equal-width id ranges, so a failure loses at most one range of work."""
    min_id, max_id = (
        bound or 0
        for bound in readings.agg(F.min("reading_id"), F.max("reading_id")).first()
    )
    for start_id, end_id in pairwise(
        min_id + (max_id - min_id) * i // increments for i in range(increments + 1)
    ):
        load_hourly_summaries(
            readings.where(F.col("reading_id").between(start_id, end_id)), path
        )
    return PublishedTable(path, _DATE_PARTITION_COLUMN)


def write_partitioned_by_date(readings: DataFrame, path: str) -> PublishedTable:
    """Write the readings partitioned by date without deduplicating, overwriting any previous output."""
    return PublishedTable(path, _DATE_PARTITION_COLUMN).replace(
        readings.withColumn(_DATE_PARTITION_COLUMN, history.reading_date())
    )


def date_partition_starts_before(cutoff: datetime) -> Column:
    """Match date partitions that can contain readings before `cutoff`. Filtering on `ts` does not prune partitions."""
    return F.col(_DATE_PARTITION_COLUMN).cast(
        "timestamp_ntz"
    ) < clock.timestamp_literal(cutoff)


def archive_expired(
    live_path: str,
    archive_path: str,
    cutoff: datetime,
    devices: DataFrame,
    incidents: DataFrame,
) -> tuple[PublishedTable, PublishedTable]:
    """Move readings before `cutoff` to the archive, and return the live and archive tables.

    Readings under a retention hold for a reported fire stay in the live table, which must have been
    written by `compact` or `write_partitioned_by_date`. Rows are archived before they are deleted and
    already archived ids are skipped, so a failed run is safe to retry. Partitions with nothing to
    archive are not rewritten.
    """
    spark = devices.sparkSession
    live = PublishedTable(live_path, _DATE_PARTITION_COLUMN).recover(spark)
    archive = PublishedTable(archive_path, _DATE_PARTITION_COLUMN)
    candidates = live.read(spark).where(F.col(_DATE_PARTITION_COLUMN) <= cutoff.date())
    should_archive = (F.col("ts") < clock.timestamp_literal(cutoff)) & F.col(
        "held_by"
    ).isNull()
    with ScratchSpace(spark) as scratch:
        # Apply the exact partition filter after computing holds, because readings with the same id share a hold.
        with_holds = fleet.with_retention_hold(candidates, devices, incidents)
        with_holds = scratch.save(
            with_holds.where(date_partition_starts_before(cutoff))
        )
        to_archive = with_holds.where(should_archive).drop("held_by")
        archive.upsert(
            to_archive,
            lambda existing, new: union_by_name(
                existing, new.join(existing, "reading_id", "anti")
            ),
        )
        affected_dates = live.partitions_of(to_archive)
        live.replace(
            with_holds.where(
                ~should_archive
                & F.col(_DATE_PARTITION_COLUMN).cast("string").isin(affected_dates)
            ).drop("held_by"),
            affected_dates,
        )
    return live, archive


def update_device_sketches(readings: DataFrame, path: str) -> PublishedTable:
    """Merge readings into the hourly distinct-device sketches. Safe for late and duplicate readings."""
    return PublishedTable(path).upsert(
        sketches.build_hourly_device_sketches(readings),
        sketches.combine_device_sketches,
    )
