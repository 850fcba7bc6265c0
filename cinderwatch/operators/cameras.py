"""Time-series analysis of camera frames. `scored_frames` has the columns of `detections.with_boxes`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import boxes, clock
from cinderwatch.functions.boxes import CLASS_NAMES, FIRE, SMOKE
from cinderwatch.functions.risk import DEFAULT_RULE, RiskRule
from cinderwatch.operators.components import with_component
from cinderwatch.operators.history import with_location
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.operators.timelines import interleave, with_timeline_position
from cinderwatch.workspace import truncate_lineage

# Frames further apart than this are not treated as a continuous sequence.
MAX_FRAME_GAP_SECONDS = 2 * clock.MINUTE

_FRAME_ORDER = ["captured_at", "frame_id"]


def _is_within_frame_gap(max_gap_seconds: int) -> Column:
    return F.col("captured_at") - F.col("previous.captured_at") <= clock.duration(
        max_gap_seconds
    )


def _top_score(*classes: int) -> Column:
    return boxes.top_score(boxes.filter_by_class("boxes", *classes))


def summarise_daily_detections(scored_frames: DataFrame) -> DataFrame:
    """Aggregate frames, detector failures and detections per camera and date."""
    return scored_frames.groupBy(
        "camera_id", F.col("captured_at").cast("date").alias("capture_date")
    ).agg(
        F.count("*").alias("frames"),
        F.count("problem").alias("unanswered_frames"),
        F.count_if(F.array_contains("boxes.cls", FIRE)).alias("fire_frames"),
        F.count_if(F.array_contains("boxes.cls", SMOKE)).alias("smoke_frames"),
        F.sum(F.size("boxes")).alias("boxes"),
        F.max(boxes.top_score(F.col("boxes"))).alias("top_score"),
    )


def find_persistent_alarms(
    scored_frames: DataFrame,
    min_frames: int = 3,
    max_gap_seconds: int = MAX_FRAME_GAP_SECONDS,
) -> DataFrame:
    """Find each camera's runs of at least `min_frames` consecutive frames that all show fire, or all show smoke."""
    scores = F.map_from_arrays(
        F.lit(list(CLASS_NAMES.values())), F.array(*map(_top_score, CLASS_NAMES))
    )
    frames = truncate_lineage(
        scored_frames.select(
            "camera_id", *_FRAME_ORDER, F.explode(scores).alias("class_name", "score")
        )
    )
    order = KeyOrder(frames, ["camera_id", "class_name"], _FRAME_ORDER)
    positive_frames = order.with_previous(frames, "captured_at", "score").where(
        F.col("score").isNotNull()
    )
    numbered_frames = order.with_running_sums(positive_frames, number=F.lit(1))
    continues_run = F.col("previous.score").isNotNull() & _is_within_frame_gap(
        max_gap_seconds
    )
    raises_alarm = F.col("number") - F.col("run.number") == min_frames - 1
    return (
        order.with_run(numbered_frames, continues_run, "number")
        .groupBy(
            F.col("run.frame_id").alias("first_frame_id"), "class_name", "camera_id"
        )
        .agg(
            F.max(F.when(raises_alarm, F.col("captured_at"))).alias("alarmed_at"),
            F.max("captured_at").alias("ended_at"),
            F.count("*").alias("frames"),
            F.max("score").alias("top_score"),
        )
        .where(F.col("frames") >= min_frames)
    )


def find_frozen_frame_runs(frames: DataFrame, min_timestamps: int = 3) -> DataFrame:
    """Find each camera's runs of identical images spanning at least `min_timestamps` distinct timestamps.

    Images are compared by SHA-256 hash to avoid shuffling their bytes.
    """
    order = KeyOrder(frames, ["camera_id"], _FRAME_ORDER)
    frame_hashes = frames.select(
        "camera_id",
        *_FRAME_ORDER,
        F.sha2("content", 256).alias("digest"),
        F.length("content").cast("long").alias("byte_count"),
    ).where(F.col("byte_count") > 0)
    is_duplicate = F.col("digest") == F.col("previous.digest")
    return (
        order.with_run(
            order.with_previous(frame_hashes, "captured_at", "digest"), is_duplicate
        )
        .where(is_duplicate)
        .groupBy(
            F.col("run.frame_id").alias("first_frame_id"),
            "camera_id",
            F.col("run.captured_at").alias("started_at"),
        )
        .agg(
            F.max("captured_at").alias("ended_at"),
            (F.count("*") + 1).alias("frames"),
            F.max("byte_count").alias("byte_count"),
            (
                F.count_if(F.col("captured_at") > F.col("previous.captured_at")) + 1
            ).alias("times"),
        )
        .where(F.col("times") >= min_timestamps)
        .drop("times")
    )


def match_nearest_detections(
    readings: DataFrame,
    devices: DataFrame,
    scored_frames: DataFrame,
    tolerance_seconds: int = 5 * clock.MINUTE,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """As-of join each risk reading to the nearest fire or smoke frame at its location, within the tolerance."""
    detections = truncate_lineage(
        scored_frames.select(
            "location", *_FRAME_ORDER, _top_score(FIRE, SMOKE).alias("top_score")
        )
        .dropna()
        .groupBy("captured_at", "location")
        .agg(
            F.min("frame_id").alias("frame_id"),
            F.min_by("top_score", "frame_id").alias("top_score"),
        )
    )
    risk_readings = with_location(
        readings.where(rule.holds()).select("reading_id", "device_id", "ts"), devices
    )
    order, timeline = interleave(
        with_timeline_position(detections, "captured_at", "frame_id"),
        with_timeline_position(risk_readings, "ts", "reading_id"),
        ["location"],
    )
    detection = F.when(
        ~F.col("is_probe"), F.struct("frame_id", "captured_at", "top_score")
    )
    candidates = order.with_upcoming(
        order.with_latest(timeline, before=detection), after=detection
    )

    gap_before = F.col("ts") - F.col("before.captured_at")
    gap_after = F.col("after.captured_at") - F.col("ts")
    tolerance = clock.duration(tolerance_seconds)
    nearest = F.when(gap_before <= F.least(gap_after, tolerance), F.col("before")).when(
        gap_after <= tolerance, F.col("after")
    )
    return candidates.where("is_probe").select(
        "reading_id",
        "location",
        nearest["frame_id"].alias("frame_id"),
        clock.seconds_between("ts", nearest["captured_at"]).alias("offset_seconds"),
        nearest["top_score"].alias("top_score"),
    )


def build_box_tracks(
    scored_frames: DataFrame,
    min_iou: float = 0.3,
    max_gap_seconds: int = MAX_FRAME_GAP_SECONDS,
) -> DataFrame:
    """Return one row per track: boxes of the same class that overlap across a camera's consecutive frames.

    Each box is compared only with the boxes in the previous frame, regardless of track length.
    """
    frames = scored_frames.select(
        "camera_id", *_FRAME_ORDER, F.filter("boxes", boxes.has_area).alias("boxes")
    )
    frames = truncate_lineage(frames)
    previous_frame_id = F.when(
        _is_within_frame_gap(max_gap_seconds), F.col("previous.frame_id")
    )
    nodes = truncate_lineage(
        KeyOrder(frames, ["camera_id"], _FRAME_ORDER)
        .with_previous(frames, *_FRAME_ORDER)
        .select(
            "camera_id",
            *_FRAME_ORDER,
            previous_frame_id.alias("follows"),
            F.explode("boxes").alias("box"),
        )
        .withColumns({"cls": F.col("box.cls"), "node": F.monotonically_increasing_id()})
    )
    previous_nodes = nodes.select("frame_id", "cls", "box", "node").toDF(
        "follows", "cls", "earlier_box", "a"
    )
    edges = (
        nodes.join(previous_nodes, ["follows", "cls"])
        .where(
            boxes.intersection_over_union(F.col("box"), F.col("earlier_box")) >= min_iou
        )
        .select(
            "a",
            F.col("node").alias("b"),
            "camera_id",
            F.col("captured_at").cast("date").alias("date"),
        )
    )
    sort_key = F.struct(*_FRAME_ORDER)
    return (
        with_component(nodes, edges, ["camera_id", "date"])
        .groupBy("component", "camera_id", "cls", *_FRAME_ORDER)
        .agg(
            F.min("box.box_index").alias("box_index"),
            F.count("*").alias("boxes"),
            F.max(boxes.area(F.col("box"))).alias("area"),
        )
        .groupBy("component", "camera_id", "cls")
        .agg(
            F.min_by("frame_id", sort_key).alias("first_frame_id"),
            F.min_by("box_index", sort_key).alias("first_box_index"),
            F.count("*").alias("frames"),
            F.sum("boxes").alias("boxes"),
            F.try_divide(F.max_by("area", sort_key), F.min_by("area", sort_key)).alias(
                "area_growth"
            ),
        )
        .select(
            "first_frame_id",
            "first_box_index",
            "camera_id",
            "cls",
            "frames",
            "boxes",
            "area_growth",
        )
    )
