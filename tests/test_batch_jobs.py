"""Tests for batch jobs that write tables, including reruns and parameter changes."""

import json
import math
from datetime import date, datetime
from itertools import product

import pytest

from cinderwatch import dashboards
from cinderwatch.batch import history, images, metrics
from cinderwatch.batch.messages import replay_repaired
from cinderwatch.functions.clock import DAY, HOUR
from cinderwatch.models.detectors import function_detector, recorded_detector
from cinderwatch.operators import fleet
from cinderwatch.operators import history as history_operators
from cinderwatch.operators.panels import Panel, PanelMode
from cinderwatch.operators.relabel import RelabelRule
from cinderwatch.plans.common import devices, readings
from cinderwatch.sources.catalog import load
from cinderwatch.sources.folders import Folder
from cinderwatch.sources.parquet_log import file_topic
from cinderwatch.sources.published_table import PublishedTable
from cinderwatch.workspace import ScratchSpace
from tests.awkward_tables import at, create_df
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Return a function that injects a one-time failure right after a commit to the given folder."""
    original_publish = Folder.publish
    pending_failures = []

    def publish_then_fail(folder, draft, name):
        original_publish(folder, draft, name)
        if pending_failures and folder.path.endswith(pending_failures[0]):
            raise OSError(f"stopped in {pending_failures.pop()}")

    monkeypatch.setattr(Folder, "publish", publish_then_fail)
    return pending_failures.append


def test_retention_hold_handles_any_fire_duration_and_null_or_duplicate_keys(spark):
    device_sites = [
        ("a", "north"),
        ("twice", "north"),
        ("twice", "south"),
        ("b", "south"),
        ("lost", None),
        (None, "north"),
    ]
    fires = [
        (1, "south", at(HOUR), datetime(9999, 12, 31)),
        (2, "north", at(HOUR), None),
        (2, "north", at(HOUR), at(0)),
        (3, "north", at(2 * HOUR), at(3 * DAY)),
        (4, "north", at(3 * DAY), at(4 * DAY - 300)),
        (0, None, at(0), at(DAY)),
        (0, "north", None, at(DAY)),
        (None, "north", at(0), at(HOUR)),
    ]
    expected = [
        (1, "a", at(HOUR - 301), None),
        (2, "a", at(HOUR - 300), 2),
        (3, "a", at(2 * HOUR), 2),
        (4, "a", at(3 * DAY), 3),
        (5, "a", at(4 * DAY - 300), 4),
        (6, "a", at(4 * DAY - 299), None),
        (7, "b", at(0), None),
        (8, "twice", at(HOUR), 1),
        (9, "b", at(900 * DAY), 1),
        (9, "b", at(900 * DAY), 1),
        (9, "unregistered", at(0), 1),
        (10, "lost", at(HOUR), None),
        (11, None, at(HOUR), None),
        (12, "a", None, None),
        (None, "a", at(HOUR), None),
    ]
    holds_df = fleet.with_retention_hold(
        create_df(
            spark, "sensor_readings", [(*row[:3], 20.0, 50.0, 0.1) for row in expected]
        ),
        create_df(
            spark,
            "devices",
            [(*device_site, None, None, None) for device_site in device_sites],
        ),
        create_df(spark, "incident_reports", [(*fire, "fire", None) for fire in fires]),
    )
    assert_same_rows(
        holds_df.select("reading_id", "device_id", "ts", "held_by"), expected
    )


def test_retention_hold_covers_exactly_the_fire_hours(spark):
    durations = (1, 1022, 1023, 1024, 2500)
    hours = range(-2, 3000)
    device_rows = [
        (str(duration), str(duration), None, None, None) for duration in durations
    ]
    fires = [
        (duration, str(duration), at(0), at(duration * HOUR), "fire", None)
        for duration in durations
    ]
    cases = [*enumerate(product(durations, hours))]
    reading_rows = [
        (n, str(duration), at(hour * HOUR), 20.0, 50.0, 0.1)
        for n, (duration, hour) in cases
    ]
    tables = {
        "sensor_readings": reading_rows,
        "devices": device_rows,
        "incident_reports": fires,
    }
    holds_df = fleet.with_retention_hold(
        *(create_df(spark, name, rows) for name, rows in tables.items())
    )
    expected = [
        (n, duration if 0 <= hour <= duration else None)
        for n, (duration, hour) in cases
    ]
    assert_same_rows(holds_df.select("reading_id", "held_by"), expected)


@pytest.mark.parametrize(
    ("past_midnight", "copied", "archived"), [(0, 2, [1]), (1, 4, [1, 3])]
)
def test_archiving_copies_only_partitions_eligible_for_expiry(
    spark, tmp_path, monkeypatch, past_midnight, copied, archived
):
    original_save = ScratchSpace.save
    saved_row_counts = []
    midnight = 3 * HOUR

    def count_then_save(scratch, df):
        saved_row_counts.append(df.count())
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchSpace, "save", count_then_save)
    # Reading ID 2 is in both date partitions. Its second row falls within a fire, so the retention hold covers both.
    reading_offsets = [
        (1, midnight - 1),
        (2, midnight - 1),
        (3, midnight),
        (2, midnight + HOUR),
    ]
    reading_rows = [
        (reading_id, "a", at(seconds), 20.0, 50.0, 0.1)
        for reading_id, seconds in reading_offsets
    ]
    devices_df = create_df(spark, "devices", [("a", "north", None, None, None)])
    fires_df = create_df(
        spark,
        "incident_reports",
        [(1, "north", at(midnight + HOUR), None, "fire", None)],
    )
    paths = f"{tmp_path}/live", f"{tmp_path}/archive"
    history.write_partitioned_by_date(
        create_df(spark, "sensor_readings", reading_rows), paths[0]
    )
    live, archive = history.archive_expired(
        *paths, at(midnight + past_midnight), devices_df, fires_df
    )
    assert_same_rows(
        archive.read(spark).drop("reading_date"),
        [row for row in reading_rows if row[0] in archived],
    )
    assert_same_rows(
        live.read(spark).drop("reading_date"),
        [row for row in reading_rows if row[0] not in archived],
    )
    assert saved_row_counts == [copied]


def test_upsert_handles_null_keys_duplicate_ids_and_non_finite_measurements(
    spark, tmp_path
):
    def build_payload(device_id, smoke):
        return json.dumps({"device_id": device_id, "smoke": smoke})

    existing_rows = [
        (2, "a", at(0), None),
        (1, "a", at(0), 0.1),
        (3, "b", at(0), 0.1),
        (3, "b", at(0), 0.2),
        (3, "c", at(0), 0.3),
        (4, None, at(0), 0.4),
        (5, None, at(0), math.inf),
        (None, "d", at(0), 0.5),
        (6, "e", None, 0.6),
    ]
    # All payloads, including the invalid ones, are synthetic test data.
    valid_messages = [
        (2, at(0), build_payload("c", "nan")),
        (1, at(0), build_payload("c", 0.7)),
        (3, at(DAY), build_payload("", 0.8)),
        (3, at(DAY), build_payload("", 0.9)),
    ]
    rejected_rows = [
        (4, at(0), "null_device_id", build_payload(None, 0.1)),
        *[(5, at(0), "malformed_json", None)] * 2,
    ]
    table = history.upsert_messages(
        create_df(
            spark,
            "sensor_readings",
            [(*row[:3], 0.0, 0.0, row[3]) for row in existing_rows],
        ).coalesce(1),
        create_df(
            spark,
            "sensor_messages",
            valid_messages + [(*row[:2], row[3]) for row in rejected_rows],
        ).coalesce(1),
        f"{tmp_path}/table",
        f"{tmp_path}/quarantine",
    )
    assert_same_rows(
        PublishedTable(f"{tmp_path}/quarantine").read(spark), rejected_rows
    )
    assert_same_rows(
        table.read(spark).select("device_id", "ts", "smoke", "action"),
        [
            ("a", at(0), None, "kept"),
            ("b", at(0), 0.2, "kept"),
            ("c", at(0), math.nan, "updated"),
            (None, at(0), math.inf, "kept"),
            ("d", at(0), None, "kept"),
            ("e", None, 0.6, "kept"),
            ("", at(DAY), 0.9, "inserted"),
        ],
    )


def test_replay_is_idempotent_and_emits_only_repaired_messages(spark, tmp_path):
    # The single-quoted payloads are synthetic test data.
    raw_df = create_df(
        spark,
        "sensor_messages",
        [(1, at(0), "{'a': 'b'}"), (2, at(0), "{}"), (3, at(0), "{'a': 1}")],
    )
    replay_topic = file_topic(str(tmp_path / "replay"))
    for _ in range(2):
        replay_repaired(raw_df, str(tmp_path / "report"), replay_topic)
    assert collect_rows(replay_topic.read(spark)) == [(1, at(0), '{"a": "b"}')]


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    def write_and_read_metrics(values_by_day, dates=()):
        samples_df = create_df(
            spark,
            "metric_samples",
            [("m", None, at(day * DAY), value) for day, value in values_by_day.items()],
        )
        return (
            metrics.write_downsampled_metrics(samples_df, str(tmp_path), dates)
            .read(spark)
            .select("bucket_start", "end_value")
        )

    write_and_read_metrics({0: 1.0, 1: 1.0, 2: 1.0})
    backfilled_df = write_and_read_metrics(
        {0: 2.0, 1: 2.0}, [date(2025, 3, 8), date(2025, 3, 10)]
    )
    assert_same_rows(backfilled_df, [(at(0), 2.0), (at(DAY), 1.0)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(backfilled_df.columns), backfilled_df
    )


def test_dashboard_refresh_respects_end_time_range_and_step(spark, tmp_path):
    samples_df = create_df(
        spark,
        "metric_samples",
        [("m", [("job", "$1")], at(s), float(s)) for s in (0, 70, 500, 900)],
    )
    dashboard = [Panel("p", "m", "{{job}}/{{ absent }}")]
    metrics.refresh_dashboard(samples_df, dashboard, str(tmp_path))
    table = metrics.refresh_dashboard(
        samples_df,
        dashboard,
        str(tmp_path),
        at(610),
        range_seconds=490,
        step_seconds=120,
    )
    assert_same_rows(
        table.read(spark).select("step_ts", "legend", "value"),
        [
            (at(step), "$1/", value)
            for step, value in ((120, 70.0), (240, 70.0), (360, 70.0), (600, 500.0))
        ],
    )


def test_exported_counters_populate_detections_panel(spark, tmp_path):
    device_counts = {"small": 9, "medium": 10, "large": 20, "huge": 30}
    device_rows = [
        (f"{site}{n}", site, None, None, None)
        for site, count in device_counts.items()
        for n in range(count)
    ]
    reading_rows = [
        (n, row[0], at(0), 20.0, 50.0, 0.1) for n, row in enumerate(device_rows)
    ]
    inputs = create_df(spark, "sensor_readings", reading_rows), create_df(
        spark, "devices", device_rows
    )
    samples_df = history_operators.counters_to_samples(
        history_operators.compute_running_counters(*inputs)
    )
    (panel,) = (
        panel for panel in dashboards.DATABASE if panel.shows is PanelMode.COUNT
    )
    assert_same_rows(
        metrics.refresh_dashboard(samples_df, [panel], str(tmp_path))
        .read(spark)
        .select("legend", "value", "band"),
        [
            ("small", 9, "green"),
            ("medium", 10, "yellow"),
            ("large", 20, "orange"),
            ("huge", 30, "red"),
        ],
    )


def test_broker_metrics_allowlist_and_rule_order_are_configurable(spark, tmp_path):
    names = ["app.Cache<>hits", "app.Pool<>size", "other.Cache<>hits"]
    attributes_df = create_df(
        spark, "broker_attributes", [("one", at(0), name, 1.0) for name in names]
    )
    rules = [
        RelabelRule(r"\w+\.Cache<>(\w+)", "Cache--$1"),
        RelabelRule(r"\w+\.(\w+)", "fallback", {"kind": "$1"}),
    ]
    samples_df = metrics.export_broker_metrics(
        attributes_df, str(tmp_path), ["app."], rules
    ).read(spark)
    assert {row.metric: row.labels for row in samples_df.collect()} == {
        "cache_hits": {"instance": "one"},
        "fallback": {"instance": "one", "kind": "Pool"},
    }


def test_detection_reports_failed_frames_and_is_idempotent(spark, tmp_path):
    box_json = "[[[10, 20.5, 64.24, 90, 0.873, 0]]]"
    responses_df = create_df(
        spark,
        "detector_replies",
        [(1, 200, box_json), (2, 503, box_json), (3, 200, "{}"), (4, 200, "[]")],
    )
    frames_df = create_df(
        spark, "camera_frames", [(n, "cam", None, at(n), b"") for n in range(1, 6)]
    )
    classes_df = create_df(spark, "detection_classes", [("0", "fire")])
    paths = str(tmp_path / "boxes"), str(tmp_path / "problems")
    for _ in range(2):
        detections_table = images.detect(
            frames_df, recorded_detector(responses_df), classes_df, *paths
        )
    assert collect_rows(detections_table.read(spark).select("line")) == [
        ("fire: 87.3% at [10.0,20.5-64.2,90.0]",)
    ]
    assert_same_rows(
        PublishedTable(paths[1]).read(spark).select("frame_id", "problem"),
        [(2, "failed_call"), (3, "unreadable_reply"), (5, "no_reply")],
    )


def test_rerun_calls_detector_only_for_new_and_failed_frames(
    spark, tmp_path, stop_after_commit
):
    call_count = spark.sparkContext.accumulator(0)
    classes_df = create_df(spark, "detection_classes", [("0", "fire")])

    def run_detection(frame_count, failing=b"", min_score=0.25):
        def detect_boxes(content):
            call_count.add(1)
            if content in failing:
                raise TimeoutError
            return [[0, 0, 1, 1, 0.5, 0]]

        frames_df = create_df(
            spark,
            "camera_frames",
            [(n or None, "cam", None, at(n), bytes([n])) for n in range(frame_count)],
        )
        calls_before = call_count.value
        paths = (f"{tmp_path}/boxes", f"{tmp_path}/problems")
        detections_table = images.detect(
            frames_df,
            function_detector(detect_boxes),
            classes_df,
            *paths,
            min_score,
            frames_per_step=5,
        )
        return call_count.value - calls_before, detections_table.read(spark).count()

    stop_after_commit("answers")
    with pytest.raises(OSError, match="stopped"):
        run_detection(10)
    assert call_count.value == 5
    assert run_detection(10, failing=bytes([8])) == (5, 9)
    assert run_detection(12) == (3, 12)
    assert run_detection(12, min_score=0.6) == (0, 0)
    assert run_detection(12, min_score=0.1) == (12, 12)
