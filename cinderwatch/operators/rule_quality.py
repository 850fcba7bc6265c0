"""Evaluate the risk rule against the model's abnormal-reading filter, inspector verdicts and the incident log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.numbers import count_true, exceeds
from cinderwatch.functions.risk import (
    DEFAULT_ABNORMAL_FILTER,
    DEFAULT_RULE,
    AbnormalReadingFilter,
    RiskRule,
)
from cinderwatch.operators.history import get_device_locations, reading_date
from cinderwatch.operators.rows import union_by_name
from cinderwatch.operators.skew import join_lookup
from cinderwatch.operators.timelines import interleave, with_timeline_position
from cinderwatch.workspace import truncate_lineage

# Incident times are entered manually: a fire may start before its report, and the end time may be missing.
REPORT_LEAD_SECONDS = 5 * clock.MINUTE
DEFAULT_INCIDENT_SECONDS = clock.HOUR

_TIME_BUCKET_SECONDS = 10 * clock.MINUTE


def compute_rule_gate_overlap(
    readings: DataFrame,
    rule: RiskRule = DEFAULT_RULE,
    abnormal_filter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER,
) -> DataFrame:
    """Count readings and distinct devices by date, risk cause and whether the reading is abnormal."""
    risk_cause = (
        F.when(rule.dry_heat() & rule.smoky(), "both")
        .when(rule.dry_heat(), "dry_heat")
        .when(rule.smoky(), "smoke")
        .otherwise("none")
    )
    daily_total = F.sum("readings").over(Window.partitionBy("reading_date"))
    return (
        readings.groupBy(
            reading_date(),
            risk_cause.alias("risk_cause"),
            abnormal_filter.holds().alias("is_abnormal"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("device_id").alias("device_count"),
        )
        .withColumn("share_of_date", F.col("readings") / daily_total)
    )


def with_verdict(readings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the readings that have an inspector verdict, labelled with `is_fire`."""
    return readings.join(verdicts.where(F.col("is_fire").isNotNull()), "reading_id")


def sweep_thresholds(
    labelled_readings: DataFrame,
    temperature_limits: Sequence[int] = (30, 35, 40, 45, 50, 60),
    humidity_limits: Sequence[int] = (30, 35, 40, 45, 50),
    smoke_tenths: Sequence[int] = (3, 4, 5, 6, 7, 8, 9),
) -> DataFrame:
    """Compute the risk rule's confusion matrix, precision and recall for every combination of thresholds.

    Readings are pre-aggregated by how many thresholds they cross for each measurement. Only those few
    hundred counts, rather than the raw readings, are expanded across the combinations.
    """
    temperature_grid = sorted(temperature_limits)
    humidity_grid = sorted(humidity_limits, reverse=True)
    smoke_grid = sorted(smoke_tenths)
    bin_counts = labelled_readings.groupBy(
        count_true([exceeds("temperature", limit) for limit in temperature_grid]).alias(
            "hot"
        ),
        count_true([F.col("humidity") < limit for limit in humidity_grid]).alias("dry"),
        count_true([exceeds("smoke", tenths / 10) for tenths in smoke_grid]).alias(
            "smoky"
        ),
        "is_fire",
    ).count()
    # A zero-count placeholder row keeps every combination in the result when there are no verdicts.
    placeholder = labelled_readings.sparkSession.sql("SELECT 0L AS count")
    is_fire = F.col("is_fire")
    is_alarm = F.expr("(hot > hot_rank AND dry > dry_rank) OR smoky > smoky_rank")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        union_by_name(bin_counts, placeholder)
        .select(
            "*",
            F.posexplode(F.lit(temperature_grid)).alias(
                "hot_rank", "temperature_limit"
            ),
        )
        .select(
            "*", F.posexplode(F.lit(humidity_grid)).alias("dry_rank", "humidity_limit")
        )
        .select(
            "*", F.posexplode(F.lit(smoke_grid)).alias("smoky_rank", "smoke_tenths")
        )
        .groupBy("temperature_limit", "humidity_limit", "smoke_tenths")
        .agg(
            count_where(is_alarm & is_fire).alias("true_alarms"),
            count_where(is_alarm & ~is_fire).alias("false_alarms"),
            count_where(~is_alarm & is_fire).alias("missed"),
            count_where(~is_alarm & ~is_fire).alias("true_quiet"),
            F.try_divide(count_where(is_alarm & is_fire), count_where(is_alarm)).alias(
                "alarm_precision"
            ),
            F.try_divide(count_where(is_alarm & is_fire), count_where(is_fire)).alias(
                "fire_recall"
            ),
        )
    )


def _incident_spans(incidents: DataFrame) -> DataFrame:
    """Return each reported fire with the interval, `span_start` to `span_end`, in which alarms are attributed to it."""
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    default_end = started_at + clock.duration(DEFAULT_INCIDENT_SECONDS)
    return incidents.where(F.col("kind") == "fire").select(
        "incident_id",
        "location",
        "started_at",
        (started_at - clock.duration(REPORT_LEAD_SECONDS)).alias("span_start"),
        F.when(ended_at >= started_at, ended_at)
        .otherwise(default_end)
        .alias("span_end"),
    )


def _risk_readings_with_location(
    readings: DataFrame, devices: DataFrame, rule: RiskRule
) -> DataFrame:
    risk_readings = readings.where(rule.holds()).select("reading_id", "device_id", "ts")
    return join_lookup(risk_readings, get_device_locations(devices), "device_id")


def compute_detection_delays(
    incidents: DataFrame,
    readings: DataFrame,
    devices: DataFrame,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """For each reported fire, count the risk readings at its site during it and compute the delay to the first.

    The range join uses site and ten-minute time bucket as join keys. A bucket fully covered by a fire
    contributes one pre-aggregated row per device; only the first and last buckets need individual readings.
    """

    def time_bucket(ts_col: str) -> Column:
        return clock.step_at_or_before(ts_col, _TIME_BUCKET_SECONDS)

    risk_readings = truncate_lineage(
        _risk_readings_with_location(readings, devices, rule)
        .groupBy("location", "device_id", "ts", time_bucket("ts").alias("block"))
        .agg(F.min("reading_id").alias("reading_id"), F.count("*").alias("readings"))
    )
    first_reading = F.min(F.struct("ts", "reading_id")).alias("first")
    bucket_summaries = (
        risk_readings.groupBy("block", "location", "device_id")
        .agg(first_reading, F.sum("readings").alias("readings"))
        .select("location", "device_id", "block", "first.*", "readings")
    )
    candidates = union_by_name(
        bucket_summaries.withColumn("at_edge", F.lit(False)),
        risk_readings.withColumn("at_edge", F.lit(True)),
    )

    # Clip spans to the time range of the site's readings so a mistyped year cannot generate millions of buckets.
    site_bounds = risk_readings.groupBy("location").agg(
        F.min("block").alias("low"), F.max("block").alias("high")
    )
    fires = _incident_spans(incidents)
    first_bucket = time_bucket("span_start")
    last_bucket = time_bucket("span_end")
    span_keys = ["location", "span_start", "span_end"]
    matches = (
        fires.select(*span_keys)
        .distinct()
        .join(site_bounds, "location")
        .withColumn(
            "block",
            F.explode(
                clock.steps_between(
                    F.greatest(first_bucket, "low"), F.least(last_bucket, "high")
                )
            ),
        )
        .withColumn("at_edge", F.col("block").isin(first_bucket, last_bucket))
        .join(candidates, ["location", "block", "at_edge"])
        .where(F.col("ts").between(F.col("span_start"), F.col("span_end")))
        .groupBy(*span_keys)
        .agg(
            F.sum("readings").alias("matches"),
            F.count_distinct("device_id").alias("devices"),
            first_reading,
        )
    )
    return fires.join(matches, span_keys, "left").select(
        "incident_id",
        "location",
        F.zeroifnull("matches").alias("risk_readings"),
        F.zeroifnull("devices").alias("alarming_devices"),
        F.col("first.reading_id").alias("first_reading_id"),
        clock.seconds_between("started_at", "first.ts").alias("delay_seconds"),
    )


def rank_devices_by_false_alarms(
    readings: DataFrame,
    devices: DataFrame,
    incidents: DataFrame,
    top_n: int = 3,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each site's `top_n` devices by false alarms: risk readings outside any reported fire."""
    key_order, timeline = interleave(
        with_timeline_position(
            _incident_spans(incidents).dropna(subset="location"),
            "span_start",
            "incident_id",
        ),
        with_timeline_position(
            _risk_readings_with_location(readings, devices, rule), "ts", "reading_id"
        ),
        ["location"],
    )
    during_fire = F.coalesce(F.col("ts") <= F.col("explained_until"), F.lit(False))
    # Spark applies the top-N limit within each task before the shuffle, so ranking a large site stays cheap.
    rank = F.row_number().over(
        Window.partitionBy("location").orderBy(F.desc("false_alarms"), "device_id")
    )
    return (
        key_order.with_max_before(timeline, explained_until=F.col("span_end"))
        .where("is_probe")
        .groupBy("location", "device_id")
        .agg(
            F.count_if(~during_fire).alias("false_alarms"), F.count("*").alias("alarms")
        )
        .where(F.col("false_alarms") > 0)
        .select("location", rank.alias("place"), "device_id", "false_alarms", "alarms")
        .where(F.col("place") <= top_n)
    )
