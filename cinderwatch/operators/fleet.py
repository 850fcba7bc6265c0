"""Reconcile readings with the device registry and the incident log."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import DEFAULT_RULE, RiskRule, is_plausible
from cinderwatch.operators.history import (
    hour_start,
    get_device_locations,
    with_location,
)
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.operators.rows import union_by_name
from cinderwatch.operators.timelines import to_instant_spans, merge_spans
from cinderwatch.workspace import truncate_lineage

# How long before a fire its retention hold starts, and the fire's assumed duration if its end is unknown.
HOLD_BEFORE_SECONDS = 5 * clock.MINUTE
ASSUMED_FIRE_SECONDS = clock.HOUR

# Hours are bucketed modulo this value, which caps the rows exploded from a fire with a mistyped year.
_HOUR_SLOTS = 1024


def _normalised_device_id() -> Column:
    return F.translate(
        F.btrim("device_id", F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase
    )


def audit_device_registry(
    readings: DataFrame, devices: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Classify every reporting or registered device id as `active`, `never_reported` or `unregistered`.

    For an unregistered id, `likely_id` is the registered id that matches it ignoring surrounding
    spaces and ASCII case, provided there is exactly one match.
    """
    device_stats = readings.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        F.count_if(rule.holds()).alias("risk_readings"),
        F.min("ts").alias("first_seen_at"),
        F.max("ts").alias("last_seen_at"),
    )
    id_lookup = devices.groupBy(_normalised_device_id().alias("loose_id")).agg(
        F.when(F.count("*") == 1, F.min("device_id")).alias("likely_id")
    )
    is_unregistered = F.col("registered").isNull()
    status = (
        F.when(is_unregistered, "unregistered")
        .when(F.isnull("readings"), "never_reported")
        .otherwise("active")
    )
    return (
        device_stats.join(
            devices.select("device_id", "location", F.lit(True).alias("registered")),
            "device_id",
            "full",
        )
        .withColumn("loose_id", _normalised_device_id())
        .join(id_lookup, "loose_id", "left")
        .select(
            "device_id",
            status.alias("status"),
            "location",
            *(F.zeroifnull(name).alias(name) for name in ("readings", "risk_readings")),
            "first_seen_at",
            "last_seen_at",
            F.when(is_unregistered, F.col("likely_id")).alias("likely_id"),
        )
    )


def find_coverage_gaps(
    readings: DataFrame, devices: DataFrame, coverage_seconds: int = clock.HOUR
) -> DataFrame:
    """Find periods in which at most half of a location's devices were active.

    A device is active for `coverage_seconds` after each plausible reading, so the audit starts that long
    after the first reading. Each device's readings are first merged into spans, so only span boundaries are sorted.
    """
    coverage_duration = clock.duration(coverage_seconds)
    ts_bounds = readings.agg(
        F.min("ts").cast("string"), F.max("ts").cast("string")
    ).first()
    first_ts, audit_end = (F.lit(ts).cast("timestamp_ntz") for ts in ts_bounds)
    audit_start = first_ts + coverage_duration
    device_locations = get_device_locations(devices)

    def build_event(ts: Column, delta: int) -> Column:
        return F.struct(
            F.greatest(ts, audit_start).alias("at"), F.lit(delta).alias("change")
        )

    spans = merge_spans(
        to_instant_spans(readings.where(is_plausible())),
        ["device_id"],
        coverage_seconds,
    )
    events = F.inline(
        F.array(
            build_event(F.col("started_at"), 1),
            build_event(F.col("ended_at") + coverage_duration, -1),
        )
    )
    registrations = device_locations.select(
        "location", audit_start.alias("at"), F.lit(1).alias("joining")
    )
    deltas = truncate_lineage(
        union_by_name(
            spans.join(device_locations, "device_id").select("location", events),
            registrations,
        )
        .where(F.col("at") < audit_end)
        .groupBy("location", "at")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in ("change", "joining")))
    )
    order = KeyOrder(deltas, ["location"], ["at"])
    deltas = order.with_next(deltas, "at")
    running_counts = order.with_running_sums(
        deltas, watching=F.col("change"), registered=F.col("joining")
    )
    active_count = F.col("watching")
    interval_end = F.coalesce("next.at", audit_end)
    continues_gap = (F.col("at") > audit_start) & (
        2 * (active_count - F.col("change")) <= F.col("registered")
    )
    uncovered_seconds = F.when(
        active_count == 0, clock.seconds_between("at", interval_end)
    ).otherwise(0.0)
    return (
        order.with_run(
            running_counts.where(2 * active_count <= F.col("registered")), continues_gap
        )
        .groupBy("location", F.col("run.at").alias("started_at"))
        .agg(
            F.max(interval_end).alias("ended_at"),
            F.max("registered").alias("registered"),
            F.min(active_count).alias("fewest_watching"),
            F.sum(uncovered_seconds).alias("blind_seconds"),
        )
    )


def _hour_slot(ts_col: str) -> Column:
    return F.pmod(
        clock.step_at_or_before(ts_col, clock.HOUR), F.lit(_HOUR_SLOTS)
    ).alias("slot")


def with_retention_hold(
    readings: DataFrame, devices: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Add `held_by`: the lowest id among fire incidents at the reading's location whose hold period covers it.

    This is a bucketed range join: join on location and hour slot, then filter on the exact timestamps.
    """
    started_at = F.col("started_at")
    reported_end = F.col("ended_at")
    fires = incidents.where(F.col("kind") == "fire").select(
        "incident_id",
        "location",
        (started_at - clock.duration(HOLD_BEFORE_SECONDS)).alias("held_from"),
        F.when(reported_end >= started_at, reported_end)
        .otherwise(started_at + clock.duration(ASSUMED_FIRE_SECONDS))
        .alias("held_until"),
    )
    first_hour = hour_start("held_from")
    one_hour = clock.duration(clock.HOUR)
    hours = F.sequence(
        first_hour,
        F.least("held_until", first_hour + one_hour * (_HOUR_SLOTS - 1)),
        one_hour,
    )
    bucketed_fires = fires.withColumn("hour", F.explode(hours)).select(
        *fires.columns, _hour_slot("hour")
    )
    bucketed_readings = with_location(readings, devices).select(
        "reading_id", "ts", "location", _hour_slot("ts")
    )
    holds = (
        bucketed_readings.join(bucketed_fires, ["location", "slot"])
        .where(F.col("ts").between(F.col("held_from"), F.col("held_until")))
        .groupBy("reading_id")
        .agg(F.min("incident_id").alias("held_by"))
    )
    return readings.join(holds, "reading_id", "left")
