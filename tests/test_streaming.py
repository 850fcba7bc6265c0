"""Tests for streaming jobs across multiple micro-batches, restarts and mid-batch failures."""

from dataclasses import replace
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinderwatch.batch.history import load_hourly_summaries
from cinderwatch.functions.clock import DAY, HOUR
from cinderwatch.models.function import FunctionModel
from cinderwatch.plans.common import devices
from cinderwatch.sources import BatchKey, kafka
from cinderwatch.sources.catalog import (
    SCHEMAS,
    STORED_READINGS_SCHEMA,
    load,
    read_table,
    table,
)
from cinderwatch.sources.folders import Folder
from cinderwatch.sources.parquet_log import ParquetLog
from cinderwatch.streaming import live_tables, message_jobs, ordered_jobs
from cinderwatch.streaming.runner import RunOptions, run_stream
from tests.awkward_tables import at, create_df
from tests.compare import assert_same_rows, collect_rows


class IncrementalSource:
    """A streaming source that tests populate one batch at a time."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.name = name
        self.numbers = count()
        self.source = ParquetLog(str(folder / f"feed-{name}"), SCHEMAS[name])

    def add(self, rows):
        self.source.append(
            create_df(self.spark, self.name, rows), BatchKey("test", next(self.numbers))
        )

    def in_pieces(self, data_dir, num_batches=3):
        """Append a table in batches of ascending ID ranges, yielding the source after each batch."""
        rows = sorted(
            collect_rows(load(self.spark, data_dir, self.name)), key=lambda row: row[0]
        )
        for i in range(num_batches):
            self.add(
                rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches][
                    ::-1
                ]
            )
            yield self.source


@pytest.fixture
def readings(spark, tmp_path):
    return IncrementalSource(spark, tmp_path, "sensor_readings")


@pytest.fixture
def messages(spark, tmp_path):
    return IncrementalSource(spark, tmp_path, "sensor_messages")


@pytest.fixture
def logs(tmp_path):
    return lambda *names: [ParquetLog(str(tmp_path / name)) for name in names]


@pytest.fixture
def flaky(options, monkeypatch):
    """Inject a crash after every output and state commit in the second batch, and return options with retries."""
    original_publish = Folder.publish

    def publish_then_crash(folder, staging_dir, name):
        original_publish(folder, staging_dir, name)
        if "/feed-" not in folder.path and name.endswith("-000000000001"):
            raise OSError("crash")

    monkeypatch.setattr(Folder, "publish", publish_then_crash)
    return replace(options, attempts=10)


def test_stream_startup_fails_after_ten_attempts(tmp_path):
    attempt_counter = count()

    def open_stream():
        raise ConnectionError(f"start {next(attempt_counter) + 1}")

    with pytest.raises(ConnectionError, match="start 10"):
        run_stream(open_stream, print, RunOptions(str(tmp_path), retry_wait_seconds=0))


def test_consumers_track_offsets_independently(spark, messages, logs, tmp_path):
    def consume(name):
        (sink,) = logs(name)
        message_jobs.transform_stream(
            spark,
            messages.source,
            lambda df: df,
            sink,
            RunOptions(f"{tmp_path}/at-{name}"),
        )
        return sorted(row.message_id for row in sink.read(spark).collect())

    messages.add([(1, at(0), "{}")])
    assert consume("early") == [1]
    messages.add([(2, at(1), None)])
    assert consume("early") == consume("late") == [1, 2]


def test_late_reading_merges_two_sessions(spark, readings, options, tmp_path):
    devices_df = create_df(spark, "devices", [("a", "site", None, None, None)])
    ids = count()

    def update_sessions(smoke, *event_seconds):
        readings.add(
            [
                (next(ids), "a", at(seconds), 20.0, 50.0, smoke)
                for seconds in event_seconds
            ]
        )
        sessions = live_tables.maintain_risk_sessions(
            spark, readings.source, devices_df, str(tmp_path / "table"), options
        )
        return sessions.read(spark).select("started_at", "last_risk_at", "readings")

    separate_sessions = [
        (at(seconds), at(seconds), 1) for seconds in (3000, 4200, 90_000)
    ]
    assert_same_rows(update_sessions(0.9, 3000, 4200, 90_000), separate_sessions)
    assert_same_rows(update_sessions(0.1, 3600), separate_sessions)
    assert_same_rows(
        update_sessions(0.9, 3600), [(at(3000), at(4200), 3), separate_sessions[2]]
    )


def test_open_gaps_are_reported_and_corrected_by_late_readings(
    spark, readings, options, tmp_path
):
    ids = count()

    def update_gaps(**hour_by_device):
        readings.add(
            [
                (next(ids), device, at(hour * HOUR), 20.0, 50.0, 0.1)
                for device, hour in hour_by_device.items()
            ]
        )
        gaps = live_tables.maintain_reporting_gaps(
            spark, readings.source, str(tmp_path / "table"), options
        )
        return gaps.read(spark)

    assert_same_rows(update_gaps(a=0), [])
    assert_same_rows(update_gaps(b=7), [("a", at(0), None)])
    assert_same_rows(update_gaps(a=7), [("a", at(0), at(7 * HOUR))])
    assert_same_rows(
        update_gaps(a=3),
        [("a", at(0), at(3 * HOUR)), ("a", at(3 * HOUR), at(7 * HOUR))],
    )
    assert_same_rows(update_gaps(a=5), [("a", at(0), at(3 * HOUR))])
    assert_same_rows(update_gaps(c=9), [("a", at(0), at(3 * HOUR))])
    assert_same_rows(update_gaps(), [("a", at(0), at(3 * HOUR))])
    assert_same_rows(
        update_gaps(a=1, c=10), [("a", at(7 * HOUR), None), ("b", at(7 * HOUR), None)]
    )


@pytest.mark.parametrize("partitions", [1, 2])
def test_partitioned_topic_loses_no_readings_or_alarms(
    spark, messages, logs, tmp_path, partitions
):
    record_schema = (
        "partition int, offset bigint, timestamp timestamp_ntz, value string"
    )
    readings_log = ParquetLog(
        str(tmp_path / "stored"), STORED_READINGS_SCHEMA, dated_by="received_at"
    )
    alerts, on_time, late = logs("alerts", "timely", "late")

    def make_record(index, minute, smoke):
        payload = (
            f'{{"timestamp": "{at(60 * minute)}", "device_id": "a", "smoke": {smoke}}}'
        )
        return index % partitions, index // partitions, at(HOUR + index), payload

    first_batch = [
        (0, 20, 0.9),
        (1, 21, 0.9),
        (2, 22, 0.9),
        (3, 23, 0.9),
        (4, 40, 0.1),
        (5, 0, 0.1),
    ]
    for batch in (first_batch, [(6, 41, 0.1), (7, 42, 0.1)]):
        headers = F.lit(None).cast("array<struct<key:string,value:binary>>")
        records_df = create_df(
            spark, record_schema, [make_record(*reading) for reading in batch]
        ).withColumn("headers", headers)
        messages.add(collect_rows(kafka.records_to_messages(records_df)))
        message_jobs.ingest(
            spark,
            messages.source,
            readings_log,
            *logs("valid", "refused"),
            RunOptions(f"{tmp_path}/at0"),
        )
        ordered_jobs.debounce_alarms(
            spark, readings_log, alerts, RunOptions(f"{tmp_path}/at1")
        )
        ordered_jobs.route_late_readings(
            spark, readings_log, on_time, late, RunOptions(f"{tmp_path}/at2")
        )
        load_hourly_summaries(readings_log.read(spark), f"{tmp_path}/hours")

    summaries_df = load_hourly_summaries(
        readings_log.read(spark), f"{tmp_path}/hours"
    ).read(spark)
    assert collect_rows(summaries_df.select("readings", "risk_readings")) == [(8, 4)]
    assert_same_rows(
        alerts.read(spark).select("ts", "transition"),
        [(at(22 * 60), "raised"), (at(42 * 60), "cleared")],
    )
    assert collect_rows(late.read(spark).select("ts")) == [(at(0),)]


def test_ordered_jobs_reject_source_with_files_per_batch_limit(
    spark, readings, logs, options
):
    with pytest.raises(ValueError, match="files_per_batch"):
        ordered_jobs.debounce_alarms(
            spark, replace(readings.source, files_per_batch=1), *logs("alerts"), options
        )


def test_redelivered_result_does_not_duplicate_alerts_or_model_calls(
    spark, messages, logs, flaky
):
    call_count, (alerts, quarantine) = spark.sparkContext.accumulator(0), logs(
        "alerts", "quarantine"
    )

    def confirm(request):
        call_count.add(1)
        return 200, '{"confirmed_risk": true}'

    for ids in ([1, 1, 2], [2, 3], [1]):
        messages.add(
            [
                (
                    n,
                    at(n),
                    '{"device_id": "a", "is_fire_risk": true, "alert_level": "HIGH"}',
                )
                for n in ids
            ]
        )
        message_jobs.confirm_risks(
            spark, messages.source, alerts, quarantine, FunctionModel(confirm), flaky
        )
    expected = [
        (n, at(n), kind) for n in (1, 2, 3) for kind in ("flagged", "confirmed")
    ]
    assert_same_rows(
        alerts.read(spark).select("message_id", "received_at", "kind"), expected
    )
    assert call_count.value == 3


def count_rows_written(job, folder):
    """Run `job` and count the rows in new Parquet files under `folder`, asserting existing ones are unmodified."""
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")
    }
    job()
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )
    return sum(
        pq.read_metadata(file).num_rows
        for file in folder.rglob("*.parquet")
        if file not in original_mtimes
    )


@pytest.mark.parametrize(
    "name, rows_written, rows_of_2000",
    [
        ("silences", 8, 1),
        ("sessions", 4, 1),
        ("windows", 8, 2),
        ("states", 1, 0),
        ("alarms", 1, 0),
        ("late", 3, 1),
    ],
)
def test_writes_stay_incremental_after_device_clock_reset(
    spark, readings, logs, options, tmp_path, name, rows_written, rows_of_2000
):
    device_ids = [f"d{n}" for n in range(100)]
    days = range(30)
    source = readings.source
    path = str(tmp_path / "result")
    devices_df = create_df(
        spark,
        "devices",
        [(device, f"at {device}", None, None, None) for device in device_ids],
    )
    job = {
        "silences": lambda: live_tables.maintain_reporting_gaps(
            spark, source, path, options
        ),
        "sessions": lambda: live_tables.maintain_risk_sessions(
            spark, source, devices_df, path, options
        ),
        "windows": lambda: live_tables.maintain_location_windows(
            spark, source, devices_df, path, options
        ),
        "states": lambda: live_tables.maintain_device_states(
            spark, source, path, options
        ),
        "alarms": lambda: ordered_jobs.debounce_alarms(
            spark, source, *logs("result"), options
        ),
        "late": lambda: ordered_jobs.route_late_readings(
            spark, source, *logs("timely", "result"), options
        ),
    }[name]
    ids = count()
    readings.add(
        [
            (next(ids), device, at(day * DAY), 20.0, 50.0, 0.9)
            for day in days
            for device in device_ids
        ]
    )
    job()
    readings.add(
        [
            (next(ids), "d0", ts, 20.0, 50.0, 0.9)
            for ts in (datetime(2000, 6, 1), at(days[-1] * DAY + HOUR))
        ]
    )
    assert count_rows_written(job, tmp_path) == rows_written
    assert (
        sum("(2000, " in repr(row) for row in collect_rows(read_table(spark, path)))
        == rows_of_2000
    )


@pytest.mark.parametrize("known_messages", [200, 2000])
def test_message_keyed_tables_write_only_current_batch(
    spark, messages, logs, tmp_path, known_messages
):
    replies = IncrementalSource(spark, tmp_path, "model_replies")
    payload = '{"smoke": 0.9, "is_fire_risk": true, "alert_level": "HIGH"}'

    def run_jobs():
        outputs = (f"{tmp_path}/results", *logs("errors"))
        source = messages.source
        live_tables.maintain_results(
            spark, source, source, *outputs, RunOptions(f"{tmp_path}/at0")
        )
        sources = source, replies.source
        live_tables.maintain_reply_outcomes(
            spark, *sources, f"{tmp_path}/calls", RunOptions(f"{tmp_path}/at1")
        )

    for ids in (range(known_messages), [known_messages]):
        messages.add([(n, at(0), payload) for n in ids])
        replies.add([(n, n, "score", at(1), 200, 1, "{}") for n in ids])
        assert count_rows_written(run_jobs, tmp_path) == 4 * len(ids)
