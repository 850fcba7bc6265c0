"""Numeric expressions that are safe on NaN and infinities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderwatch.functions import ColumnOrName, to_column


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(value) < math.inf


def exceeds(value: ColumnOrName, threshold: float) -> Column:
    """Return `value > threshold`, but false for NaN, which Spark orders above every number."""
    return (to_column(value) > threshold) & ~F.isnan(value)


def count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
