"""Column expressions for bounding boxes, which detectors return as `[xmin, ymin, xmax, ymax, score, cls]`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax", "score", "cls")

FIRE = 0
SMOKE = 1
CLASS_NAMES = {FIRE: "fire", SMOKE: "smoke"}

MIN_SCORE = 0.25


def six_numbers(entry: Column) -> Column:
    """Cast a VARIANT array of exactly six JSON numbers to an array of doubles; return null for anything else."""
    numbers = entry.try_cast("array<double>")
    # The cast alone would also accept booleans and numeric strings.
    is_numeric = F.schema_of_variant(entry).rlike("^ARRAY<(BIGINT|DECIMAL|DOUBLE)")
    is_complete = (F.size(numbers) == len(BOX_FIELDS)) & F.get(
        F.sort_array(numbers), 0
    ).isNotNull()
    return F.when(is_numeric & is_complete, numbers)


def has_area(box: Column) -> Column:
    return (box["xmax"] > box["xmin"]) & (box["ymax"] > box["ymin"])


def area(box: Column) -> Column:
    return (box["xmax"] - box["xmin"]) * (box["ymax"] - box["ymin"])


def intersection_over_union(box_a: Column, box_b: Column) -> Column:
    """Return the intersection area of two boxes divided by their union area (IoU)."""

    def overlap_length(min_field: str, max_field: str) -> Column:
        length = F.least(box_a[max_field], box_b[max_field]) - F.greatest(
            box_a[min_field], box_b[min_field]
        )
        return F.greatest(length, F.lit(0.0))

    intersection = overlap_length("xmin", "xmax") * overlap_length("ymin", "ymax")
    return F.try_divide(intersection, area(box_a) + area(box_b) - intersection)


def filter_by_class(boxes: str, *classes: int) -> Column:
    return F.filter(boxes, lambda box: box["cls"].isin(*classes))


def top_score(boxes: Column) -> Column:
    """Return the highest score in an array of boxes, or null if there is none."""
    return F.array_max(boxes["score"])
