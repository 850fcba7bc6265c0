"""Alarms that depend on a device's earlier readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import DEFAULT_RULE, RiskRule, all_finite, is_plausible
from cinderwatch.operators.ordered import SLICE, KeyOrder
from cinderwatch.operators.timelines import (
    interleave,
    with_timeline_position,
    with_trailing_sums,
)

# Floor on the standard deviation, so noise from a low-variance sensor is not flagged as an anomaly.
MIN_SMOKE_STDDEV = 0.01


def _aggregate_episodes(partial_episodes: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate partial episodes, which are either single readings or the output of a previous call."""
    max_cols = (
        "last_risk_at",
        "cleared_at",
        "peak_temperature",
        "peak_smoke",
        "at_edge",
    )
    return partial_episodes.groupBy("device_id", *group_cols).agg(
        F.min("first").alias("first"),
        F.sum("readings").alias("readings"),
        *(F.max(name).alias(name) for name in max_cols),
    )


def _with_episode_number(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `episode`. A non-risk reading belongs to the episode it clears, and the next row starts a new one."""
    return df.withColumn(
        "episode",
        F.count("cleared_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )


def find_risk_episodes(readings: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per run of a device's consecutive risk readings. Only a non-risk reading ends a run.

    The readings are sorted once. For skewed devices, episodes are computed per slice, and only the
    first and last episodes of each slice are merged with those of adjacent slices.
    """
    order = KeyOrder(readings, ["device_id"], ["ts", "reading_id"])
    slice_window = Window.partitionBy("device_id", SLICE).orderBy("ts", "reading_id")
    is_risk = F.col("is_risk")
    follows_risk = F.col("follows_risk")
    episode_readings = (
        order.with_slice(readings.where(all_finite()))
        .withColumn("is_risk", rule.holds())
        .withColumn("follows_risk", F.lag(is_risk).over(slice_window))
        .where(is_risk | F.coalesce(follows_risk, F.col(SLICE).isNotNull()))
        .withColumns(
            {
                "first": F.when(is_risk, F.struct("ts", "reading_id")),
                "readings": is_risk.cast("long"),
                "last_risk_at": F.when(is_risk, F.col("ts")),
                "cleared_at": F.when(~is_risk, F.col("ts")),
                "peak_temperature": F.when(is_risk, F.col("temperature")),
                "peak_smoke": F.when(is_risk, F.col("smoke")),
                "at_edge": follows_risk.isNull(),
            }
        )
    )
    episodes = _aggregate_episodes(
        _with_episode_number(episode_readings, slice_window), SLICE, "episode"
    )
    if order.is_sliced:
        is_complete = ~F.col("at_edge") & F.col("cleared_at").isNotNull()
        episodes = episodes.withColumn(
            "apart", F.when(is_complete, F.col("first.reading_id"))
        )
        cross_slice_window = Window.partitionBy("device_id", "apart").orderBy(
            SLICE, "episode"
        )
        episodes = _aggregate_episodes(
            _with_episode_number(episodes, cross_slice_window), "apart", "episode"
        )
    return episodes.where(F.col("readings") > 0).select(
        F.col("first.reading_id").alias("first_reading_id"),
        "device_id",
        F.col("first.ts").alias("started_at"),
        "last_risk_at",
        "cleared_at",
        "readings",
        "peak_temperature",
        "peak_smoke",
    )


def detect_rapid_temperature_rise(
    readings: DataFrame,
    degrees_per_minute: float = 8.0,
    min_age_seconds: int = 60,
    max_age_seconds: int = 300,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Return readings whose temperature rose by at least `degrees_per_minute` from a baseline.

    The baseline is the device's latest reading taken `min_age_seconds` to `max_age_seconds` earlier.
    """
    valid_readings = readings.where(is_plausible())
    baselines = with_timeline_position(valid_readings, "ts", "reading_id").select(
        "device_id",
        "_at",
        "_id",
        F.struct("reading_id", "ts", "temperature").alias("base"),
    )
    probes = with_timeline_position(
        valid_readings, F.col("ts") - clock.duration(min_age_seconds), "reading_id"
    )
    order, timeline = interleave(
        baselines, probes.withColumn("already_risk", rule.holds()), ["device_id"]
    )

    elapsed_minutes = clock.seconds_between("base.ts", "ts") / clock.MINUTE
    rise_per_minute = F.try_divide(
        F.col("temperature") - F.col("base.temperature"), elapsed_minutes
    )
    return (
        order.with_latest(timeline, base=F.col("base"))
        .where(
            F.col("is_probe")
            & (F.col("ts") - F.col("base.ts") <= clock.duration(max_age_seconds))
        )
        .where(rise_per_minute >= degrees_per_minute)
        .select(
            "reading_id",
            "device_id",
            "ts",
            F.col("base.reading_id").alias("base_reading_id"),
            rise_per_minute.alias("rise_per_minute"),
            "already_risk",
        )
    )


def detect_smoke_anomalies(
    readings: DataFrame,
    history_seconds: int = 6 * clock.HOUR,
    min_history: int = 12,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return readings whose smoke z-score over the device's trailing window exceeds `z_threshold`."""
    smoke = F.col("smoke")
    trailing_sums = with_trailing_sums(
        readings.where(is_plausible("smoke")).select(
            "reading_id", "device_id", "ts", "smoke"
        ),
        ["device_id"],
        "reading_id",
        history_seconds,
        {"history_readings": F.lit(1), "total": smoke, "squares": smoke * smoke},
    )
    mean = F.try_divide("total", "history_readings")
    variance = F.try_divide("squares", "history_readings") - mean * mean
    z_score = (smoke - mean) / F.sqrt(F.greatest(variance, F.lit(MIN_SMOKE_STDDEV**2)))
    return (
        trailing_sums.withColumns({"history_mean": mean, "z_score": z_score})
        .where(
            (F.col("history_readings") >= min_history)
            & (F.col("z_score") > z_threshold)
        )
        .drop("total", "squares")
    )
