"""Build detector requests and parse replies into labelled bounding boxes.

A frame's boxes are processed within its row, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import boxes, json_values
from cinderwatch.functions.boxes import BOX_FIELDS, MIN_SCORE
from cinderwatch.models import HTTP_OK
from cinderwatch.operators.rows import with_columns_evaluated_once, with_json

# Class name, score in percent, and the two corners.
LINE_FORMAT = "%s: %.1f%% at [%.1f,%.1f-%.1f,%.1f]"

NO_REPLY = "no_reply"
FAILED_CALL = "failed_call"
UNREADABLE_REPLY = "unreadable_reply"


def image_base64() -> Column:
    # Spark wraps base64 output at 76 characters, so strip the line breaks.
    return F.replace(F.base64("content"), F.lit("\r\n"), F.lit(""))


def image_request(min_score: float = MIN_SCORE) -> Column:
    """Build the JSON detector request for the image in the row's `content`."""
    return json_values.to_json_object(
        data=F.array(image_base64()), threshold=F.lit(min_score)
    )


def explode_replies(replies: DataFrame) -> DataFrame:
    """Explode replies to one row per image and box entry. Malformed entries are flagged, not dropped."""
    entries = (
        with_json(replies, "body", "reply")
        .select(
            "frame_id",
            F.posexplode(json_values.array_elements("reply")).alias(
                "image_index", "image"
            ),
        )
        .select(
            "*",
            F.posexplode(json_values.array_elements("image")).alias(
                "box_index", "entry"
            ),
        )
    )
    return with_columns_evaluated_once(
        entries, numbers=boxes.six_numbers(F.col("entry"))
    ).select(
        "frame_id",
        "image_index",
        "box_index",
        F.col("numbers").isNotNull().alias("well_formed"),
        *(
            F.get("numbers", position).alias(name)
            for position, name in enumerate(BOX_FIELDS)
        ),
    )


def _parse_box(numbers: Column, index: Column) -> Column:
    *fields, cls = (
        F.get(numbers, position).alias(name) for position, name in enumerate(BOX_FIELDS)
    )
    return F.struct(
        index.alias("box_index"), *fields, cls.try_cast("long").alias("cls")
    )


def with_boxes(replies: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace a detector's `status` and `body` with `boxes` and `problem`.

    `boxes` holds the well-formed boxes of the reply's first image that score at least `min_score`, with
    their class truncated to an integer. `problem` is an error code, or null if the reply is usable.
    """
    images = json_values.array_elements("_reply")
    entries = F.transform(
        json_values.array_elements(F.get(images, 0)), boxes.six_numbers
    )
    confident_boxes = F.filter(
        F.transform(entries, _parse_box), lambda box: box["score"] >= min_score
    )
    succeeded = F.col("status").eqNullSafe(HTTP_OK)
    error_code = (
        F.when(F.col("status").isNull(), NO_REPLY)
        .when(~succeeded, FAILED_CALL)
        .when(images.isNull(), UNREADABLE_REPLY)
    )
    parsed_df = with_json(replies, F.when(succeeded, F.col("body")), "_reply")
    return with_columns_evaluated_once(
        parsed_df, boxes=F.coalesce(confident_boxes, F.array()), problem=error_code
    ).drop("_reply", "status", "body")


def explode_boxes(frames: DataFrame) -> DataFrame:
    return frames.select("*", F.inline("boxes")).drop("boxes", "problem")


def with_class_name(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each box's `class_name`, which is null if its class is not in the `classes` lookup table."""
    keyed_df = detections.withColumn("class_key", F.col("cls").cast("string"))
    return keyed_df.join(
        classes.select("class_key", "class_name"), "class_key", "left"
    ).drop("class_key")


def with_display_line(labelled_boxes: DataFrame) -> DataFrame:
    """Add a human-readable `line` for each box of a known class."""
    line = F.format_string(
        LINE_FORMAT, "class_name", F.col("score") * 100, "xmin", "ymin", "xmax", "ymax"
    )
    return labelled_boxes.withColumn(
        "line", F.when(F.col("class_name").isNotNull(), line)
    )


def summarise_frames(frames: DataFrame) -> DataFrame:
    """Return each frame's detector failure flag, box counts by class, top score and largest box area."""
    return frames.select(
        "frame_id",
        F.col("problem").isNotNull().alias("failed"),
        F.size("boxes").alias("boxes"),
        F.size(boxes.filter_by_class("boxes", boxes.FIRE)).alias("fire_boxes"),
        F.size(boxes.filter_by_class("boxes", boxes.SMOKE)).alias("smoke_boxes"),
        boxes.top_score(F.col("boxes")).alias("top_score"),
        F.array_max(F.transform("boxes", boxes.area)).alias("largest_area"),
    )


def suppress_overlaps(frames: DataFrame, max_iou: float = 0.5) -> DataFrame:
    """Apply greedy non-maximum suppression per frame and class.

    Returns one row per selected box, with the number of boxes it suppressed in `absorbed`.
    """
    sortable_boxes = F.transform(
        F.filter("boxes", boxes.has_area),
        lambda box: F.struct(-box["score"], box.alias("box")),
    )

    def build_state(candidates: Column, selected: Column) -> Column:
        return F.struct(candidates.alias("waiting"), selected.alias("kept"))

    def select_best_box(state: Column, _: Column) -> Column:
        candidates = state["waiting"]
        best = F.get(candidates, 0)
        others = F.slice(candidates, 2, F.size(candidates))

        def is_retained(box: Column) -> Column:
            is_suppressed = (box["cls"] == best["cls"]) & (
                boxes.intersection_over_union(box, best) > max_iou
            )
            return ~F.coalesce(is_suppressed, F.lit(False))

        remaining = F.filter(others, is_retained)
        selected_box = F.struct(
            *(best[name].alias(name) for name in ("box_index", "cls", "score")),
            (F.size(others) - F.size(remaining)).alias("absorbed"),
        )
        next_state = build_state(remaining, F.array_append(state["kept"], selected_box))
        return F.when(F.size(candidates) > 0, next_state).otherwise(state)

    empty_boxes = F.array().cast(
        "array<struct<box_index:int,cls:bigint,score:double,absorbed:int>>"
    )
    selected_boxes = F.aggregate(
        "ranked",
        build_state(F.col("ranked"), empty_boxes),
        select_best_box,
        lambda state: state["kept"],
    )
    return with_columns_evaluated_once(
        frames, ranked=F.sort_array(sortable_boxes)["box"]
    ).select("frame_id", F.inline(selected_boxes))
