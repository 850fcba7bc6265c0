"""Corroboration and clustering of risk readings from nearby devices.

Rows are joined to a few pre-aggregated neighbouring regions from a `RegionIndex` rather than to
individual devices, which avoids pairwise comparisons on large or dense sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import ColumnOrName, clock
from cinderwatch.functions.numbers import is_finite
from cinderwatch.functions.risk import DEFAULT_RULE, RiskRule
from cinderwatch.operators.components import with_component
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.operators.regions import REGION_KEYS, POINT_KEYS, RegionIndex
from cinderwatch.operators.rows import union_by_name
from cinderwatch.operators.skew import join_lookup
from cinderwatch.operators.timelines import (
    to_instant_spans,
    merge_spans,
    with_merged_span_bounds,
)
from cinderwatch.workspace import truncate_lineage

NEIGHBOUR_METRES = 25.0
SAME_TIME_SECONDS = 5 * clock.MINUTE

_BLOCK_SECONDS = 30 * clock.MINUTE


def filter_positioned_devices(devices: DataFrame) -> DataFrame:
    """Return devices with a non-null location and finite coordinates."""
    has_position = F.col("location").isNotNull() & is_finite("x_m") & is_finite("y_m")
    return devices.where(has_position).select("device_id", *POINT_KEYS)


def _time_bucket(ts: ColumnOrName) -> Column:
    return clock.step_at_or_before(ts, _BLOCK_SECONDS)


def _build_span_edges(
    spans: DataFrame, regions: RegionIndex, seconds: int
) -> DataFrame:
    """Build one edge from each span to each risk period within `seconds` in a neighbouring region.

    All points in a region are neighbours, so a period's spans are connected and one node represents them.
    """
    margin = clock.duration(seconds)
    periods = regions.holding(spans)
    if regions.has_cells:
        periods = truncate_lineage(
            merge_spans(periods, REGION_KEYS, seconds, node=F.min)
        )
    periods = periods.select(
        *REGION_KEYS,
        F.col("node").alias("b"),
        (F.col("started_at") - margin).alias("felt_from"),
        (F.col("ended_at") + margin).alias("felt_until"),
    )

    def explode_buckets(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.withColumn(
            "block", F.explode(F.sequence(_time_bucket(start), _time_bucket(end)))
        )

    bounds = ("felt_from", "felt_until")
    overlap_start = F.greatest("started_at", "felt_from")
    return (
        regions.meet(
            explode_buckets(spans, "started_at", "ended_at"),
            explode_buckets(periods, *bounds),
            ["block"],
        )
        .where(
            (overlap_start <= F.least("ended_at", "felt_until"))
            & (_time_bucket(overlap_start) == F.col("block"))
        )
        .where(F.col("node") != F.col("b"))
        .select(F.col("node").alias("a"), "b", "location", "block")
    )


def corroborate(
    readings: DataFrame,
    devices: DataFrame,
    metres: float = NEIGHBOUR_METRES,
    seconds: int = SAME_TIME_SECONDS,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """For each risk reading, count the device's neighbours and those reporting risk within `seconds`.

    To avoid a self-join on readings, each device's risk periods increment a running count in the regions
    containing it. Each point then looks up the counts of its neighbouring regions at its risk timestamps.
    """
    positions = filter_positioned_devices(devices)
    regions = RegionIndex(positions, metres)
    risk_readings = readings.where(rule.holds()).select("reading_id", "device_id", "ts")
    risk_readings = truncate_lineage(join_lookup(risk_readings, positions, "device_id"))
    # Merge readings up to two margins apart so that a device's padded periods never overlap.
    periods = merge_spans(
        to_instant_spans(risk_readings), ["device_id", *POINT_KEYS], 2 * seconds
    )
    margin = clock.duration(seconds)

    def build_event(ts: Column, tiebreaker: int, delta: int) -> Column:
        return F.struct(
            ts.alias("ts"),
            F.lit(tiebreaker).alias("turn"),
            F.lit(delta).alias("change"),
        )

    events = F.array(
        build_event(F.col("started_at") - margin, 0, 1),
        build_event(F.col("ended_at") + margin, 2, -1),
    )
    deltas = regions.holding(periods).select(*REGION_KEYS, F.inline(events))
    deltas = deltas.groupBy(*REGION_KEYS, "ts", "turn").agg(
        F.sum("change").alias("change")
    )
    # Device count rows get a null timestamp, so they sort first within each region.
    device_counts = (
        regions.holding(positions).groupBy(*REGION_KEYS).agg(F.count("*").alias("size"))
    )
    lookups = regions.around(
        risk_readings.select(*POINT_KEYS, "ts").distinct()
    ).withColumn("turn", F.lit(1))
    timeline = truncate_lineage(union_by_name(lookups, deltas, device_counts))
    order = KeyOrder(timeline, REGION_KEYS, ["ts", "turn", "x_m", "y_m"])
    neighbour_counts = (
        order.with_running_sums(
            timeline, present=F.zeroifnull("size"), agreeing=F.zeroifnull("change")
        )
        .where(F.col("turn") == 1)
        .groupBy(*POINT_KEYS, "ts")
        # Subtract one because both sums include the reading's own device.
        .agg(
            (F.sum("present") - 1).alias("neighbours"),
            (F.sum("agreeing") - 1).alias("agreeing_neighbours"),
        )
    )
    return risk_readings.join(neighbour_counts, [*POINT_KEYS, "ts"]).select(
        "reading_id", "device_id", "location", "ts", "neighbours", "agreeing_neighbours"
    )


def find_spread_clusters(
    readings: DataFrame,
    devices: DataFrame,
    metres: float = NEIGHBOUR_METRES,
    seconds: int = SAME_TIME_SECONDS,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row per connected component of risk readings, linking those within `metres` and `seconds`.

    Readings at each point are first merged into spans, and only the spans become graph nodes.
    Two spans within `seconds` of each other always contain a pair of readings that are also that close.
    """
    risk_spans = truncate_lineage(
        readings.where(rule.holds())
        .groupBy(clock.step_at_or_before("ts", seconds).alias("step"), "device_id")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.min("reading_id").alias("lowest_id"),
            F.min(F.struct("ts", "reading_id")).alias("first"),
            F.count("*").alias("readings"),
        )
        .join(filter_positioned_devices(devices), "device_id")
    )
    members = truncate_lineage(with_merged_span_bounds(risk_spans, POINT_KEYS, seconds))
    span_keys = [*POINT_KEYS, "started_at", "ended_at"]
    nodes = members.groupBy(*span_keys).agg(F.min("lowest_id").alias("node"))
    edges = _build_span_edges(nodes, RegionIndex(risk_spans, metres), seconds)
    return (
        members.join(with_component(nodes, edges, ["location", "block"]), span_keys)
        .groupBy("component", "location")
        .agg(
            F.min("lowest_id").alias("cluster_id"),
            F.min_by("device_id", "first").alias("origin_device"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.count_distinct("device_id").alias("device_count"),
        )
        .select(
            "cluster_id",
            "location",
            "origin_device",
            "started_at",
            "ended_at",
            "readings",
            "device_count",
        )
    )
