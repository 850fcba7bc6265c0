"""Deduplication, aggregation and resampling of historical readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import DEFAULT_RULE, MEASUREMENTS, RiskRule, all_finite
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.operators.rows import union_by_name
from cinderwatch.operators.skew import join_lookup

PROCESSED_METRIC = "sensordata_processed_count"
DETECTION_METRIC = "sensordata_fire_detection_count"


def reading_date() -> Column:
    return F.col("ts").cast("date").alias("reading_date")


def hour_start(ts: str = "ts") -> Column:
    return clock.floor_to(ts, clock.HOUR).alias("hour_start")


def get_device_locations(devices: DataFrame) -> DataFrame:
    """Return the `device_id` to `location` lookup, excluding rows with nulls."""
    return devices.select("device_id", "location").dropna()


def with_location(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Add `location` to each reading, or null if the device has no registered location."""
    return join_lookup(readings, get_device_locations(devices), "device_id", "left")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate resent readings, keeping the lowest `reading_id` and the row count as `copies`."""
    return (
        readings.groupBy("ts", "device_id", *MEASUREMENTS)
        .agg(F.min("reading_id").alias("reading_id"), F.count("*").alias("copies"))
        .select(
            "reading_id", "device_id", "ts", *MEASUREMENTS, "copies", reading_date()
        )
    )


def get_latest_per_second(readings: DataFrame) -> DataFrame:
    """Return the reading with the highest `reading_id` for each device and timestamp.

    The grouping keys match the join key order in `apply_changes`, so both share one shuffle and one sort.
    """
    latest = F.max_by(F.struct(*MEASUREMENTS), "reading_id").alias("latest")
    return (
        readings.groupBy("ts", "device_id")
        .agg(latest)
        .select("device_id", "ts", "latest.*")
    )


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert by device and timestamp. Matched rows get the `action` `updated`; others keep their own."""
    join_keys = ["ts", "device_id"]
    old = current.select(*join_keys, F.struct(*MEASUREMENTS, "action").alias("old"))
    new = changes.select(*join_keys, F.struct(*MEASUREMENTS, "action").alias("new"))
    updated_row = F.when(
        F.col("old").isNotNull(), F.col("new").withField("action", F.lit("updated"))
    )
    merged = old.join(new, join_keys, "full").withColumn(
        "row", F.coalesce(updated_row, "new", "old")
    )
    return merged.select("device_id", "ts", "row.*", reading_date())


def rescore(
    readings: DataFrame, new_rule: RiskRule, old_rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return each reading's alert level under the old and new rules."""
    return readings.select(
        "reading_id",
        "device_id",
        "ts",
        old_rule.alert_level().alias("old_level"),
        new_rule.alert_level().alias("new_level"),
    )


def summarise_hours(readings: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Aggregate by device and hour. Counts cover all readings; statistics cover only finite ones."""
    is_valid = all_finite()
    temperature, humidity, smoke = (
        F.when(is_valid, F.col(name)) for name in MEASUREMENTS
    )
    partial_summaries = readings.select(
        "device_id",
        hour_start(),
        F.lit(1).alias("readings"),
        rule.holds().cast("int").alias("risk_readings"),
        (~is_valid).cast("int").alias("faulty_readings"),
        temperature.alias("min_temperature"),
        temperature.alias("max_temperature"),
        temperature.alias("temperature_sum"),
        humidity.alias("humidity_sum"),
        smoke.alias("max_smoke"),
    )
    return combine_hours(partial_summaries)


def combine_hours(*summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries of disjoint readings. Sums are retained so that merged means stay exact."""
    sum_columns = (
        "readings",
        "risk_readings",
        "faulty_readings",
        "temperature_sum",
        "humidity_sum",
    )
    valid_count = F.col("readings") - F.col("faulty_readings")
    return (
        union_by_name(*summaries)
        .groupBy("device_id", "hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.max("max_smoke").alias("max_smoke"),
        )
        .withColumns(
            {
                "mean_temperature": F.try_divide("temperature_sum", valid_count),
                "mean_humidity": F.try_divide("humidity_sum", valid_count),
                "reading_date": F.col("hour_start").cast("date"),
            }
        )
    )


def risk_by_location(
    readings: DataFrame, devices: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Roll up risk counts at three grains: `location_date`, `location` and `total`."""
    daily_counts = readings.groupBy("device_id", reading_date()).agg(
        F.count("*").alias("readings"), F.count_if(rule.holds()).alias("risk_readings")
    )
    # A rollup of empty input has no grand total, so always include a zero-count row.
    zero_row = readings.sparkSession.sql("SELECT 0L AS readings, 0L AS risk_readings")
    grain = F.get(
        F.lit(["location_date", "location", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        union_by_name(
            daily_counts.join(get_device_locations(devices), "device_id", "left"),
            zero_row,
        )
        .rollup("location", "reading_date")
        .agg(
            grain.alias("grain"),
            F.sum("readings").alias("readings"),
            F.sum("risk_readings").alias("risk_readings"),
            F.try_divide(F.sum("risk_readings"), F.sum("readings")).alias("risk_share"),
            F.count_distinct(
                F.when(F.col("risk_readings") > 0, F.col("device_id"))
            ).alias("devices_at_risk"),
        )
        .where((F.col("readings") > 0) | (F.col("grain") == "total"))
        .select(
            "grain",
            "location",
            "reading_date",
            "readings",
            "risk_readings",
            "risk_share",
            "devices_at_risk",
        )
    )


def fill_gaps(
    readings: DataFrame,
    step_seconds: int = 10 * clock.MINUTE,
    max_gap_seconds: int = clock.HOUR,
) -> DataFrame:
    """Resample each device's finite readings to a regular grid, interpolating linearly across short gaps."""
    valid_readings = readings.where(all_finite())
    order = KeyOrder(readings, ["device_id"], ["ts", "reading_id"])
    deduplicated = order.with_next(valid_readings, "ts").where(
        ~F.col("next.ts").eqNullSafe(F.col("ts"))
    )
    pairs = order.with_next(deduplicated, "ts", *MEASUREMENTS)

    is_short_gap = F.col("next.ts") - F.col("ts") <= clock.duration(max_gap_seconds)
    last_step = F.when(
        is_short_gap, clock.step_at_or_after("next.ts", step_seconds) - 1
    ).otherwise(clock.step_at_or_before("ts", step_seconds))
    steps = clock.steps_between(clock.step_at_or_after("ts", step_seconds), last_step)
    is_interpolated = F.col("grid_ts") > F.col("ts")
    gap_fraction = clock.seconds_between("ts", "grid_ts") / clock.seconds_between(
        "ts", "next.ts"
    )

    def interpolate(name: str) -> Column:
        interpolated = F.col(name) + (F.col("next")[name] - F.col(name)) * F.col(
            "progress"
        )
        return F.coalesce(interpolated, F.col(name)).alias(name)

    return (
        pairs.withColumn("step", F.explode(steps))
        .withColumn("grid_ts", clock.step_to_timestamp("step", step_seconds))
        .withColumn("progress", F.when(is_interpolated, gap_fraction))
        .select(
            "device_id",
            "grid_ts",
            *map(interpolate, MEASUREMENTS),
            is_interpolated.alias("is_interpolated"),
        )
    )


def compute_running_counters(
    readings: DataFrame,
    devices: DataFrame,
    step_seconds: int = 15,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each device's cumulative reading and risk counts at the end of every step it reported in."""
    bucketed = readings.withColumn(
        "step", clock.step_at_or_before("ts", step_seconds) + 1
    )
    counts = (
        with_location(bucketed, devices)
        .groupBy("device_id", "location", "step")
        .agg(
            F.count("*").alias("processed"),
            F.count_if(rule.holds()).alias("detections"),
        )
    )
    totals = KeyOrder(bucketed, ["device_id"], ["step"]).with_running_sums(
        counts, processed_total=F.col("processed"), detection_total=F.col("detections")
    )
    sample_ts = clock.step_to_timestamp("step", step_seconds).alias("sample_ts")
    return totals.select(
        "device_id", sample_ts, "location", "processed_total", "detection_total"
    )


def counters_to_samples(counters: DataFrame) -> DataFrame:
    """Unpivot `compute_running_counters` output into metric samples labelled by device and location."""
    values = F.create_map(
        F.lit(PROCESSED_METRIC),
        F.col("processed_total").cast("double"),
        F.lit(DETECTION_METRIC),
        F.col("detection_total").cast("double"),
    )
    labels = F.create_map(
        F.lit("device_id"), "device_id", F.lit("location"), "location"
    )
    return counters.select(
        F.explode(values).alias("metric", "value"),
        labels.alias("labels"),
        F.col("sample_ts").alias("ts"),
    ).select("metric", "labels", "ts", "value")
