"""Health checks for sensors and hardware types: stuck values, temperature drift and distribution shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.numbers import count_true
from cinderwatch.functions.risk import MEASUREMENTS, all_finite, is_plausible
from cinderwatch.operators.history import hour_start, get_device_locations, reading_date
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.operators.quantiles import compute_exact_medians
from cinderwatch.operators.skew import join_lookup
from cinderwatch.workspace import truncate_lineage

# Each measurement has ten bins. A value on a bin edge belongs to the upper bin.
BIN_CUTS = {
    "temperature": [10.0 * i for i in range(1, 10)],
    "humidity": [10.0 * i for i in range(1, 10)],
    "smoke": [i / 10 for i in range(1, 10)],
}
_NUM_BINS = 10


def find_stuck_runs(
    readings: DataFrame, min_timestamps: int = 5, min_seconds: int = clock.HOUR
) -> DataFrame:
    """Find each device's runs of identical measurements spanning at least `min_timestamps` times and `min_seconds`."""
    key_order = KeyOrder(readings, ["device_id"], ["ts", "reading_id"])
    is_unchanged = F.expr(
        " AND ".join(f"{name} = previous.{name}" for name in MEASUREMENTS)
    )
    lagged = key_order.with_previous(readings, "ts", *MEASUREMENTS)
    # Nearly all runs are a single reading. Filtering out each run's first row drops them before the aggregation.
    return (
        key_order.with_run(lagged, is_unchanged)
        .where(is_unchanged)
        .groupBy(
            F.col("run.reading_id").alias("first_reading_id"),
            "device_id",
            F.col("run.ts").alias("started_at"),
        )
        .agg(
            F.max("ts").alias("ended_at"),
            (F.count("*") + 1).alias("readings"),
            *(F.max(name).alias(name) for name in MEASUREMENTS),
            (F.count_if(F.col("ts") > F.col("previous.ts")) + 1).alias("times"),
        )
        .where(F.col("times") >= min_timestamps)
        .where(F.col("ended_at") - F.col("started_at") >= clock.duration(min_seconds))
        .drop("times")
    )


def compute_hourly_median_temperature(readings: DataFrame) -> DataFrame:
    """Compute the exact median of plausible temperatures per device and clock hour, as `level`."""
    valid_readings = readings.where(is_plausible("temperature")).select(
        "*", hour_start()
    )
    medians = compute_exact_medians(
        valid_readings, ["hour_start", "device_id"], "temperature", "reading_id"
    )
    return medians.select("device_id", "hour_start", F.col("median").alias("level"))


def compute_temperature_drift(
    readings: DataFrame,
    devices: DataFrame,
    min_devices: int = 3,
    max_drift_degrees: float = 2.0,
) -> DataFrame:
    """Compare each device's daily temperature with its site's median over the same hours, and flag drift."""
    device_medians = truncate_lineage(
        compute_hourly_median_temperature(readings).join(
            get_device_locations(devices), "device_id"
        )
    )
    site_medians = compute_exact_medians(
        device_medians, ["hour_start", "location"], "level", "device_id"
    )
    return (
        device_medians.join(
            truncate_lineage(site_medians.where(F.col("group_size") >= min_devices)),
            ["hour_start", "location"],
        )
        .groupBy(
            "device_id",
            F.col("hour_start").cast("date").alias("reading_date"),
            "location",
        )
        .agg(
            F.count("*").cast("int").alias("hours_compared"),
            F.avg("level").alias("device_level"),
            F.avg("median").alias("site_level"),
        )
        .withColumn(
            "is_drifting",
            F.abs(F.col("device_level") - F.col("site_level")) > max_drift_degrees,
        )
    )


def compute_distribution_shift(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the day-over-day population stability index (PSI) per hardware type and measurement."""
    binned = readings.where(all_finite()).select(
        "device_id",
        reading_date(),
        *(
            count_true([F.col(name) >= edge for edge in edges]).alias(name)
            for name, edges in BIN_CUTS.items()
        ),
    )
    # Laplace (add-one) smoothing keeps the logarithm finite when a bin is empty.
    bin_shares = [
        (F.sum(F.when(F.col("bin") == bin_index, F.col("count")).otherwise(0)) + 1)
        / (F.sum("count") + _NUM_BINS)
        for bin_index in range(_NUM_BINS)
    ]
    daily_histograms = (
        join_lookup(
            binned, devices.select("device_id", "hardware"), "device_id", "left"
        )
        .groupBy("hardware", "reading_date", *MEASUREMENTS)
        .count()
        .unpivot(
            ["hardware", "reading_date", "count"],
            list(MEASUREMENTS),
            "measurement",
            "bin",
        )
        .groupBy("hardware", "measurement", "reading_date")
        .agg(F.sum("count").alias("readings"), F.array(*bin_shares).alias("shares"))
    )
    date_window = Window.partitionBy("hardware", "measurement").orderBy("reading_date")
    psi_terms = F.zip_with(
        "shares", "previous.shares", lambda p, q: (p - q) * F.log(p / q)
    )
    return (
        daily_histograms.withColumn(
            "previous",
            F.lag(F.struct("reading_date", "readings", "shares")).over(date_window),
        )
        .where(F.datediff("reading_date", "previous.reading_date") == 1)
        .select(
            "hardware",
            "measurement",
            "reading_date",
            "readings",
            F.col("previous.readings").alias("previous_readings"),
            F.aggregate(psi_terms, F.lit(0.0), lambda total, term: total + term).alias(
                "stability_index"
            ),
        )
    )
