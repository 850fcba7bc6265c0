"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from cinderwatch import dashboards
from cinderwatch.batch.history import upsert_messages
from cinderwatch.operators import decoding, detections, fleet, panels, scoring, wire
from cinderwatch.operators.series import TimeGrid
from cinderwatch.plans import history, vision
from cinderwatch.sources.catalog import load, table
from cinderwatch.sources.parquet_log import ParquetLog
from cinderwatch.sources.published_table import PublishedTable
from cinderwatch.streaming.message_jobs import ingest
from tests.awkward_tables import at


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs_of(monkeypatch):
    """Provide a helper that spies on a method and collects the DataFrame arguments of later calls in a list."""

    def spy_on(target, method_name):
        original_method = getattr(target, method_name)
        captured_dfs = []

        def wrapper(*args):
            captured_dfs.extend(arg for arg in args if isinstance(arg, DataFrame))
            return original_method(*args)

        monkeypatch.setattr(target, method_name, wrapper)
        return captured_dfs

    return spy_on


def score_messages(messages_df):
    return wire.to_messages(
        scoring.score_by_rule(decoding.decode(messages_df)), wire.rule_result_text()
    )


def test_rule_scoring_avoids_shuffles_and_python_udfs(spark, small_data, plan_of):
    assert not re.search(
        "Exchange|Python",
        plan_of(score_messages(load(spark, small_data, "sensor_messages"))),
    )


def test_filters_do_not_reparse_json(spark, small_data, plan_of):
    validated_df = decoding.validate(load(spark, small_data, "sensor_messages"))
    plan = plan_of(
        scoring.select_risks(
            scoring.score_by_rule(decoding.filter_valid_messages(validated_df))
        )
    )
    conditions = re.findall("Condition : .*", plan)
    assert conditions and not any(
        "json" in condition.lower() for condition in conditions
    )


def test_overlap_suppression_avoids_shuffles_and_python_udfs(
    spark, small_data, plan_of
):
    result_df = detections.suppress_overlaps(
        detections.with_boxes(load(spark, small_data, "detector_replies"))
    )
    assert not re.search("Exchange|Python", plan_of(result_df))


def test_dashboard_pushes_metric_and_time_filters_into_single_scan(
    spark, small_data, plan_of
):
    points_df = panels.evaluate(
        load(spark, small_data, "metric_samples"),
        dashboards.BROKER,
        TimeGrid.trailing(at(0)),
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(points_df))
    assert all(
        predicate in pushed_filters
        for predicate in ("In(metric", "GreaterThan(ts", "LessThanOrEqual(ts")
    )


def test_camera_summary_prunes_image_content_column(spark, small_data, plan_of):
    assert "content" not in plan_of(vision.camera_detection_summary(spark, small_data))


def test_retention_hold_scans_readings_exactly_twice(spark, small_data, plan_of):
    input_dfs = (
        load(spark, small_data, name)
        for name in ("sensor_readings", "devices", "incident_reports")
    )
    assert (
        len(
            re.findall(
                "ReadSchema: .*[<,]ts:", plan_of(fleet.with_retention_hold(*input_dfs))
            )
        )
        == 2
    )


def test_retention_report_prunes_date_partitions_by_cutoff(spark, small_data, plan_of):
    plan_nodes = plan_of(history.history_retention(spark, small_data)).split("\n\n")
    ts_filtered_scans = [
        node for node in plan_nodes if re.search(r"PushedFilters: .*\(ts\b", node)
    ]
    assert ts_filtered_scans and all(
        re.search("PartitionFilters: .*reading_date", scan)
        for scan in ts_filtered_scans
    )


def test_upsert_shuffles_changes_once_and_caches_no_valid_payloads(
    spark, small_data, tmp_path, plan_of, inputs_of
):
    readings_df, messages_df = (
        load(spark, small_data, name) for name in ("sensor_readings", "sensor_messages")
    )
    cached_dfs = inputs_of(type(messages_df), "persist")
    checkpointed_dfs = inputs_of(type(messages_df), "checkpoint")
    written_dfs = inputs_of(PublishedTable, "replace")
    upsert_messages(
        readings_df, messages_df, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    upsert_plan = "".join(map(plan_of, [*checkpointed_dfs, written_dfs[-1]]))
    assert upsert_plan.count(") Exchange") == 2
    # One sort per side of the join, and one that reduces the changes before their shuffle.
    assert upsert_plan.count(") Sort\n") == 3
    assert (
        decoding.filter_valid_messages(*cached_dfs)
        .where("payload IS NOT NULL")
        .isEmpty()
    )


def test_ingest_deduplicates_raw_messages_and_decodes_once(
    spark, small_data, tmp_path, options, inputs_of
):
    topic = table(small_data, "sensor_messages")
    messages_df = topic.read(spark)
    dedup_inputs = inputs_of(type(messages_df), "dropDuplicates")
    cached_dfs = inputs_of(type(messages_df), "persist")
    sinks = (
        ParquetLog(f"{tmp_path}/{name}") for name in ("stored", "valid", "quarantine")
    )
    ingest(spark, topic, *sinks, options, drop_repeats=True)
    assert [df.columns for df in dedup_inputs] == [messages_df.columns]
    assert [df.columns for df in cached_dfs] == [decoding.validate(messages_df).columns]


@pytest.mark.parametrize(
    "query",
    [
        history.location_risk_rollup,
        vision.sensor_camera_confirmation,
    ],
)
def test_queries_require_no_cartesian_or_broadcast_joins(
    spark, small_data, no_broadcasts, plan_of, query
):
    assert not re.search("Cartesian|Broadcast", plan_of(query(spark, small_data)))
