"""Small test cases with hand-computed results, one for each error-prone rule."""

import json
import math

from cinderwatch.operators import (
    alarms,
    cameras,
    detections,
    history,
    incremental,
    proximity,
    series,
)
from cinderwatch.operators.series import TimeGrid
from cinderwatch.operators.warning_zones import compute_hops_from_risk
from tests.awkward_tables import at, create_df
from tests.compare import assert_same_rows


def create_smoke_readings(spark, *readings):
    rows = [
        (n, device_id, at(seconds), 20.0, 50.0, smoke)
        for n, (device_id, seconds, smoke) in enumerate(readings)
    ]
    return create_df(spark, "sensor_readings", rows)


def create_collinear_devices(spark, **x_positions_m):
    return create_df(
        spark,
        "devices",
        [
            (device_id, "site", float(x), 0.0, None)
            for device_id, x in x_positions_m.items()
        ],
    )


def samples(spark, metric, *points):
    return create_df(
        spark,
        "metric_samples",
        [(metric, None, at(seconds), value) for seconds, value in points],
    )


def create_frames_with_boxes(spark, *frames):
    """Build a DataFrame of frames from (seconds, boxes) tuples, where each box is (left, right, score)."""
    rows = [
        (
            n,
            "cam",
            at(seconds),
            200,
            json.dumps(
                [[[left, 0, right, 1, score, 0] for left, right, score in boxes]]
            ),
        )
        for n, (seconds, boxes) in enumerate(frames)
    ]
    schema = "frame_id bigint, camera_id string, captured_at timestamp_ntz, status int, body string"
    return detections.with_boxes(create_df(spark, schema, rows))


def test_risk_episode_continues_across_gaps_and_invalid_readings(spark):
    smoke_by_second = {0: 0.8, 60: math.nan, 90_000: 0.9, 90_060: 0.1, 90_120: 1.0}
    episodes_df = alarms.find_risk_episodes(
        create_smoke_readings(
            spark, *(("a", *reading) for reading in smoke_by_second.items())
        )
    )
    assert_same_rows(
        episodes_df.select(
            "started_at", "last_risk_at", "cleared_at", "readings", "peak_smoke"
        ),
        [
            (at(0), at(90_000), at(90_060), 2, 0.9),
            (at(90_120), at(90_120), None, 1, 1.0),
        ],
    )


def test_interpolates_gaps_up_to_one_hour(spark):
    filled_df = history.fill_gaps(
        create_smoke_readings(
            spark, ("a", -3901, 0.0), ("a", -300, 0.0), ("a", 1200, 0.5)
        )
    )
    assert_same_rows(
        filled_df.select("grid_ts", "smoke", "is_interpolated"),
        [(at(0), 0.1, True), (at(600), 0.3, True), (at(1200), 0.5, False)],
    )


def test_duplicate_message_extends_deduplication_window(spark):
    arrivals = [
        (0, "x"),
        (600, "x"),
        (1200, "x"),
        (1801, "x"),
        (1801, "x "),
        (1801, None),
        (1801, None),
    ]
    messages_df = create_df(
        spark,
        "sensor_messages",
        [(n, at(seconds), payload) for n, (seconds, payload) in enumerate(arrivals)],
    )
    assert_same_rows(
        incremental.deduplicate_messages(messages_df, 600).select("message_id"),
        [(0,), (3,), (4,), (5,), (6,)],
    )


def test_spread_clusters_transitively_link_readings_close_in_space_and_time(spark):
    readings_df = create_smoke_readings(
        spark, ("b", 300, 0.9), ("a", 0, 0.9), ("c", 600, 0.9), ("a", 601, 0.9)
    )
    clusters_df = proximity.find_spread_clusters(
        readings_df, create_collinear_devices(spark, a=0, b=25, c=50)
    )
    assert_same_rows(
        clusters_df.select("cluster_id", "origin_device", "device_count"),
        [(0, "a", 3), (3, "a", 1)],
    )


def test_colocated_and_adjacent_sources_are_both_one_hop_away(spark):
    devices_df = create_collinear_devices(
        spark, a=-25, z=0, twin=0, near=25, far=50, cut_off=76
    )
    hops_df = compute_hops_from_risk(
        create_smoke_readings(spark, ("a", 0, 0.9), ("z", 0, 0.9)), devices_df
    )
    assert_same_rows(
        hops_df.select("device_id", "hops", "nearest_source"),
        [
            ("a", 0, "a"),
            ("z", 0, "z"),
            ("twin", 1, "a"),
            ("near", 1, "z"),
            ("far", 2, "z"),
        ],
    )


def test_suppressed_box_does_not_suppress_other_boxes(spark):
    frames_df = create_frames_with_boxes(
        spark, (0, [(0, 10, 0.1), (0, 10, 0.9), (3, 13, 0.8), (6, 16, 0.7)])
    )
    assert_same_rows(
        detections.suppress_overlaps(frames_df).select("box_index", "absorbed"),
        [(1, 1), (3, 0)],
    )


def test_merging_boxes_form_one_track(spark):
    frames_df = create_frames_with_boxes(
        spark,
        (0, [(0, 4, 0.5), (5, 10, 0.5)]),
        (120, [(0, 10, 0.5)]),
        (241, [(0, 10, 0.5)]),
    )
    assert_same_rows(
        cameras.build_box_tracks(frames_df).select(
            "first_frame_id", "frames", "boxes", "area_growth"
        ),
        [(0, 2, 3, 2.0), (2, 1, 1, 1.0)],
    )


def test_resample_treats_sample_as_stale_at_five_minutes(spark):
    grid = TimeGrid(at(600), step_seconds=150)
    resampled_df = series.resample(
        series.filter_valid_samples(
            samples(spark, "m", (0, 1.0), (0, 2.0), (1, math.inf), (451, 3.0))
        ),
        grid,
    )
    assert_same_rows(
        resampled_df.select(grid.step_ts(), "value"),
        [(at(0), 2.0), (at(150), 2.0), (at(600), 3.0)],
    )


def test_rate_handles_counter_reset_and_ignores_increase_before_window(spark):
    grid = TimeGrid(at(300), step_seconds=300)
    counter_df = series.filter_valid_samples(
        samples(spark, "m", (0, 0.0), (100, 1000.0), (200, 1030.0), (300, 20.0))
    )
    assert_same_rows(
        series.compute_rates(counter_df, grid).select(
            grid.step_ts(), "samples", "rate"
        ),
        [(at(0), 1, None), (at(300), 3, 0.25)],
    )
