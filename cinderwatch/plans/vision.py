"""Queries over camera frames and object detection results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderwatch.batch import images
from cinderwatch.functions.boxes import MIN_SCORE
from cinderwatch.models import stand_ins
from cinderwatch.models.detectors import function_detector, recorded_detector
from cinderwatch.operators import cameras, detections
from cinderwatch.operators.rows import spread
from cinderwatch.plans.common import devices, readings
from cinderwatch.sources.catalog import load
from cinderwatch.workspace import new_unique_path


def _load_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "camera_frames")


def _load_detector_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "detector_replies")


def _load_reply_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.with_boxes(spread(_load_detector_replies(spark, data_dir)))


def _run_recorded_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = spread(_load_frames(spark, data_dir).drop("content"))
    return detections.with_boxes(
        recorded_detector(_load_detector_replies(spark, data_dir))(frames, MIN_SCORE)
    )


def _run_stub_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = spread(_load_frames(spark, data_dir).select("frame_id", "content"))
    return detections.with_boxes(
        function_detector(stand_ins.box_detector)(frames, MIN_SCORE).drop("content")
    )


def image_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON detector request for each frame."""
    return _load_frames(spark, data_dir).select(
        "frame_id",
        detections.image_base64().alias("image_base64"),
        detections.image_request().alias("request"),
    )


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's bounding boxes from a Python detector, using the stub detector as an example."""
    return detections.explode_boxes(_run_stub_detector(spark, data_dir))


def supplied_detector_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a Python detector's detections and failures per frame, using the stub detector as an example."""
    return detections.summarise_frames(_run_stub_detector(spark, data_dir))


def explode_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode detector responses into one row per image and box, flagging malformed boxes."""
    return detections.explode_replies(spread(_load_detector_replies(spark, data_dir)))


def filter_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounding boxes that meet the score threshold."""
    return detections.explode_boxes(_load_reply_boxes(spark, data_dir))


def label_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class names to bounding boxes that meet the score threshold."""
    classes = load(spark, data_dir, "detection_classes")
    return detections.with_class_name(filter_detections(spark, data_dir), classes)


def format_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a display string for each bounding box with a known class."""
    return (
        detections.with_display_line(label_detections(spark, data_dir))
        .select("frame_id", "box_index", "line")
        .dropna()
    )


def image_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job with recorded responses and return the labelled fire and smoke boxes."""
    detections_table = images.detect(
        spread(_load_frames(spark, data_dir).select("frame_id", "camera_id")),
        recorded_detector(_load_detector_replies(spark, data_dir)),
        load(spark, data_dir, "detection_classes"),
        new_unique_path(spark, "boxes"),
        new_unique_path(spark, "unanswered-frames"),
    )
    return detections_table.read(spark)


def box_overlap_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply non-maximum suppression to keep the highest-scoring box for each object."""
    return detections.suppress_overlaps(_load_reply_boxes(spark, data_dir))


def box_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track fire and smoke boxes across each camera's frames and compute their area growth."""
    return cameras.build_box_tracks(_run_recorded_detector(spark, data_dir))


def camera_detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames, detector failures and detections per camera and date."""
    return cameras.summarise_daily_detections(_run_recorded_detector(spark, data_dir))


def persistent_visual_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when fire or smoke was detected in at least three consecutive frames."""
    return cameras.find_persistent_alarms(_run_recorded_detector(spark, data_dir))


def sensor_camera_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fire risk reading to the fire or smoke frame nearest in time at the same location."""
    return cameras.match_nearest_detections(
        readings(spark, data_dir),
        devices(spark, data_dir),
        _run_recorded_detector(spark, data_dir),
    )


def frozen_camera_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a camera sent consecutive identical frames."""
    return cameras.find_frozen_frame_runs(_load_frames(spark, data_dir))
