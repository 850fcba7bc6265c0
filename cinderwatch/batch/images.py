"""Batch jobs for image loading and object detection."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderwatch.functions.boxes import BOX_FIELDS, MIN_SCORE
from cinderwatch.models.detectors import Detector
from cinderwatch.operators import detections
from cinderwatch.operators.rows import broadcast_if_small
from cinderwatch.sources import BatchKey
from cinderwatch.sources.images import read_images
from cinderwatch.sources.parquet_log import ParquetLog
from cinderwatch.sources.published_table import PublishedTable
from cinderwatch.workspace import ScratchSpace, truncate_lineage

FRAMES_PER_BATCH = 500_000


def load_image_folder(spark: SparkSession, folder: str, path: str) -> PublishedTable:
    """Compact a folder of small image files into a table, which is much faster for downstream jobs to read."""
    return PublishedTable(path).replace(
        read_images(spark, folder).hint("rebalance", "digest", "path")
    )


def _compute_key_ranges(keys: DataFrame, batch_size: int) -> list[tuple[int, int]]:
    """Split the 64-bit key space into inclusive ranges, each with about `batch_size` values of `frame_key`."""
    num_batches, split_points = math.ceil(keys.count() / batch_size), []
    if num_batches > 1:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        split_points = sorted(
            set(
                keys.agg(
                    F.percentile_approx("frame_key", quantiles, 100 * num_batches)
                ).first()[0]
            )
        )
    return [
        (low + 1, high)
        for low, high in pairwise([-(2**63) - 1, *split_points, 2**63 - 1])
    ]


def _detect_pending_frames(
    frames: DataFrame,
    detector: Detector,
    response_log: ParquetLog,
    min_score: float,
    batch_size: int,
) -> None:
    """Run the detector on frames that have no reusable response in the log.

    Responses produced with a higher `min_score` may be missing boxes, so they are not reused.
    """
    spark = frames.sparkSession
    with ScratchSpace(spark) as scratch:
        pending_keys = frames.select("frame_key")
        if completed_batches := len(response_log.deliveries(spark)):
            reusable = response_log.read(spark).where(
                F.col("problem").isNull() & (F.col("min_score") <= min_score)
            )
            pending_keys = scratch.save(
                pending_keys.join(reusable, "frame_key", "anti")
            )
        for batch_id, bounds in enumerate(
            _compute_key_ranges(pending_keys, batch_size), completed_batches
        ):
            in_range = F.col("frame_key").between(*bounds)
            # The `frame_id` predicate is logically redundant, but only it can be pushed down to the scan.
            batch = frames.where(
                in_range & (F.isnull("frame_id") | F.col("frame_id").between(*bounds))
            )
            if completed_batches:
                batch = batch.join(
                    broadcast_if_small(pending_keys.where(in_range)),
                    "frame_key",
                    "semi",
                )
            responses = detections.with_boxes(
                detector(batch, min_score).drop("content"), min_score
            )
            batch_metadata = {
                "min_score": F.lit(float(min_score)),
                "step": F.lit(batch_id),
            }
            response_log.append(
                responses.withColumns(batch_metadata), BatchKey("step", batch_id)
            )


def _select_best_responses(responses: DataFrame, min_score: float) -> DataFrame:
    """Return each frame's latest usable response, falling back to its latest error."""
    preference_window = Window.partitionBy("frame_key").orderBy(
        F.col("problem").isNotNull(), F.desc("step")
    )
    return (
        responses.where(F.col("min_score") <= min_score)
        .withColumn("choice", F.row_number().over(preference_window))
        .where(F.col("choice") == 1)
        .select(
            "frame_key",
            F.filter("boxes", lambda box: box["score"] >= min_score).alias("boxes"),
            "problem",
        )
    )


def detect(
    frames: DataFrame,
    detector: Detector,
    classes: DataFrame,
    boxes_path: str,
    errors_path: str,
    min_score: float = MIN_SCORE,
    frames_per_step: int = FRAMES_PER_BATCH,
) -> PublishedTable:
    """Write and return the labelled boxes for all frames, and write failed frames to `errors_path`.

    Both tables keep every column of `frames` except `content`. Responses are checkpointed under
    `boxes_path` in batches of about `frames_per_step`, so a failure loses at most one batch and a rerun
    processes only new and failed frames. A frame without an id is keyed by a hash of its metadata
    columns, such as its path. Use a new `boxes_path` when changing the detector.
    """
    metadata_columns = frames.drop("frame_id", "content").columns
    frames = frames.withColumn(
        "frame_key", F.coalesce("frame_id", F.xxhash64("frame_id", *metadata_columns))
    )
    response_log = ParquetLog(f"{boxes_path}/_progress/answers")
    is_first_run = not response_log.deliveries(frames.sparkSession)
    _detect_pending_frames(frames, detector, response_log, min_score, frames_per_step)

    results = response_log.read(frames.sparkSession)
    if not is_first_run:
        results = truncate_lineage(
            frames.drop("content").join(
                _select_best_responses(results, min_score), "frame_key"
            )
        )
    results = results.select("frame_id", *metadata_columns, "boxes", "problem")
    PublishedTable(errors_path).replace(
        results.where(F.col("problem").isNotNull()).drop("boxes")
    )

    labelled = detections.with_display_line(
        detections.with_class_name(detections.explode_boxes(results), classes)
    )
    columns = (
        "frame_id",
        "box_index",
        *metadata_columns,
        *BOX_FIELDS,
        "class_name",
        "line",
    )
    return PublishedTable(boxes_path).replace(labelled.select(*columns))
