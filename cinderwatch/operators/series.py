"""Time-series operators on metric samples (`metric`, `labels`, `ts`, `value`).

Null, NaN and infinite values are ignored. Duplicate timestamps within a series keep the maximum value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderwatch.functions import clock, labels
from cinderwatch.functions.numbers import is_finite
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.workspace import truncate_lineage

SERIES_KEYS = ("metric", "label_text")

STEP_SECONDS = 15
LOOKBACK_SECONDS = 5 * clock.MINUTE


@dataclass(frozen=True)
class TimeGrid:
    """Evaluation steps at multiples of `step_seconds` from `start` (or the beginning of the data) to `end`.

    A sample is in a step's lookback window if it is at or before the step and less than `lookback_seconds` old.
    """

    end: datetime
    start: datetime | None = None
    step_seconds: int = STEP_SECONDS
    lookback_seconds: int = LOOKBACK_SECONDS

    @classmethod
    def trailing(
        cls,
        now: datetime,
        duration_seconds: int = clock.HOUR,
        step_seconds: int = STEP_SECONDS,
    ) -> TimeGrid:
        return cls(now, now - timedelta(seconds=duration_seconds), step_seconds)

    def may_use(self) -> Column:
        """Return a pushdown predicate on `ts` that keeps all samples in any step's lookback window."""
        at_or_before_end = F.col("ts") <= clock.timestamp_literal(self.end)
        if self.start is None:
            return at_or_before_end
        return at_or_before_end & (
            F.col("ts")
            > clock.timestamp_literal(self.start)
            - clock.duration(self.lookback_seconds)
        )

    def first_step(self, ts_col: str) -> Column:
        """Return the first step whose lookback window contains the timestamp."""
        earliest = (
            F.greatest(ts_col, clock.timestamp_literal(self.start))
            if self.start
            else F.col(ts_col)
        )
        return clock.step_at_or_after(earliest, self.step_seconds)

    def last_step(self, ts_col: str) -> Column:
        """Return the last step whose lookback window contains the timestamp."""
        expiry_step = clock.step_at_or_after(
            F.col(ts_col) + clock.duration(self.lookback_seconds), self.step_seconds
        )
        return F.least(
            expiry_step - 1,
            clock.step_at_or_before(
                clock.timestamp_literal(self.end), self.step_seconds
            ),
        )

    def step_ts(self) -> Column:
        return clock.step_to_timestamp("step", self.step_seconds).alias("step_ts")


def get_max_timestamp(samples: DataFrame) -> datetime:
    """Return the maximum `ts`, or the epoch for empty input, where any timestamp gives the same results."""
    return samples.agg(F.max("ts")).first()[0] or datetime(1970, 1, 1)


def filter_valid_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Keep samples with a finite value, restricted to `metrics` if given, and add `label_text`."""
    if metrics:
        samples = samples.where(F.col("metric").isin(*metrics))
    return samples.where(is_finite("value")).withColumn(
        "label_text", labels.label_text()
    )


def deduplicate_samples(
    samples: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    return samples.groupBy(*keys, "ts").agg(F.max("value").alias("value"))


def order_samples(
    samples: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> tuple[KeyOrder, DataFrame]:
    """Return a `KeyOrder` for comparing consecutive samples, and the samples deduplicated by series and timestamp."""
    deduplicated = truncate_lineage(deduplicate_samples(samples, keys))
    return KeyOrder(deduplicated, keys, ["ts"]), deduplicated


def _latest() -> Column:
    return F.max(F.struct("ts", "value")).alias("latest")


def get_latest_values(samples: DataFrame) -> DataFrame:
    """Return each series' latest `ts` and `value`. Pre-aggregates to avoid building `label_text` for every sample."""
    by_raw_labels = samples.groupBy(
        "metric", F.map_entries("labels").alias("entries")
    ).agg(_latest())
    latest = filter_valid_samples(
        by_raw_labels.select(
            "metric", F.map_from_entries("entries").alias("labels"), "latest.*"
        )
    )
    return latest.groupBy(*SERIES_KEYS).agg(_latest()).select(*SERIES_KEYS, "latest.*")


def resample(
    samples: DataFrame, grid: TimeGrid, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per series and `step` with the `ts` and `value` of the latest sample in its lookback window.

    `is_last` marks each series' last row. Samples are pre-aggregated to one per step, so a window partition
    has no more rows than the grid has steps. Each is then forward-filled until the next sample or its expiry.
    """
    next_start = F.lead("first_step").over(
        Window.partitionBy(*keys).orderBy("first_step")
    )
    return (
        samples.where(grid.may_use())
        .groupBy(grid.first_step("ts").alias("first_step"), *keys)
        .agg(_latest())
        .withColumn("last_step", grid.last_step("latest.ts"))
        .where(F.col("first_step") <= F.col("last_step"))
        .withColumn("next_start", next_start)
        .withColumn(
            "step",
            F.explode(
                F.sequence("first_step", F.least("last_step", F.col("next_start") - 1))
            ),
        )
        .withColumn(
            "is_last",
            F.col("next_start").isNull() & (F.col("step") == F.col("last_step")),
        )
        .select(*keys, "step", "latest.*", "is_last")
    )


def counter_increase() -> Column:
    """Return a counter's increase since the `previous` sample, treating a decrease as a reset to zero."""
    value = F.col("value")
    previous_value = F.col("previous.value")
    return F.when(value < previous_value, value).otherwise(value - previous_value)


def compute_rates(
    samples: DataFrame, grid: TimeGrid, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Per series and `step`, compute the number of `samples` and per-second counter `rate` over the lookback window.

    Rates are not extrapolated to the window boundaries, so a single sample gives a null rate.
    """
    key_order, deduplicated = order_samples(samples.where(grid.may_use()), keys)
    pair_last_step = F.when(
        F.col("previous").isNotNull(), grid.last_step("previous.ts")
    )
    total_increase = F.sum(
        F.when(F.col("step") <= F.col("pair_counts_until"), counter_increase())
    )
    return (
        key_order.with_previous(deduplicated, "ts", "value")
        .withColumn("pair_counts_until", pair_last_step)
        .withColumn(
            "step",
            F.explode(clock.steps_between(grid.first_step("ts"), grid.last_step("ts"))),
        )
        .groupBy(*keys, "step")
        .agg(
            F.count("*").alias("samples"),
            F.try_divide(
                total_increase, clock.seconds_between(F.min("ts"), F.max("ts"))
            ).alias("rate"),
        )
    )


def count_series_by(samples: DataFrame, grid: TimeGrid, label: str) -> DataFrame:
    """Count the active series per value of `label` and step. Sample values are not summed."""
    series = samples.withColumns(
        {label: labels.label(label), "label_set": labels.label_set()}
    )
    return (
        resample(series, grid, ["metric", label, "label_set"])
        .groupBy(label, "step")
        .agg(F.count("*").alias("series_count"))
        .select(label, grid.step_ts(), "series_count")
    )


def downsample(samples: DataFrame, bucket_seconds: int = 5 * clock.MINUTE) -> DataFrame:
    """Compute each series' sample count and min, max, mean and latest value per time bucket."""
    return (
        deduplicate_samples(samples)
        .groupBy(
            *SERIES_KEYS, clock.floor_to("ts", bucket_seconds).alias("bucket_start")
        )
        .agg(
            F.count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "ts").alias("end_value"),
        )
    )
