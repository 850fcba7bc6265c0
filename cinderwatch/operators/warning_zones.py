"""Hourly hop distance from each device to the nearest at-risk device.

The graph has edges of cost 1 from each point to the few `RegionIndex` regions around it, and edges of
cost 0 from a region to its subregions. A join-based search would need one shuffle per hop. Instead the
edges are grouped into spatial patches, which are hash-partitioned into blocks of bounded size. Each
iteration searches every block to convergence within a task and propagates only the labels that cross
into another block. Sites that fit in one patch finish in one iteration.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import DEFAULT_RULE, RiskRule
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.operators.proximity import NEIGHBOUR_METRES, filter_positioned_devices
from cinderwatch.operators.regions import (
    REGION_KEYS,
    POINT_KEYS,
    RegionIndex,
    grid_cell,
    point_region,
)
from cinderwatch.operators.rows import (
    broadcast_if_small,
    get_shuffle_partitions,
    union_by_name,
)
from cinderwatch.operators.skew import join_lookup
from cinderwatch.workspace import ScratchSpace, truncate_lineage

EDGES_PER_PATCH = 100_000

_SQUARE_RADII = 40
_PATCHES_PER_BLOCK = 5
_HOURS_PER_TASK = 12
_TASK_KEYS = ("block", "period")
_UNREACHED = 2**62


def _search_block(seeds: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Return each node's best label over one block's edges: fewest hops, then smallest source id."""
    nodes, endpoint_idx = np.unique(
        links[["node", "target"]].to_numpy(), return_inverse=True
    )
    from_idx, to_idx = endpoint_idx.reshape(-1, 2).T
    node_blocks = np.empty_like(nodes)
    node_blocks[to_idx] = links["target_block"]
    hours, seed_hour_idx = np.unique(seeds["hour"], return_inverse=True)
    sources, seed_source_idx = np.unique(
        seeds["source"].to_numpy(), return_inverse=True
    )

    # Encode each label as hops * len(sources) + the source's rank, so the smallest label is the best.
    edge_costs = links["cost"].to_numpy(np.int64) * len(sources)
    best_labels, received_labels = np.full((2, len(hours), len(nodes)), _UNREACHED)
    best_labels[seed_hour_idx, np.searchsorted(nodes, seeds["node"])] = (
        seeds["hops"] * len(sources) + seed_source_idx
    )
    for best, received in zip(best_labels, received_labels):
        improved = best < _UNREACHED
        while improved.any():
            active_edges = improved[from_idx]
            np.minimum.at(
                received,
                to_idx[active_edges],
                best[from_idx[active_edges]] + edge_costs[active_edges],
            )
            improved = received < best
            best[improved] = received[improved]

    hour_idx, node_idx = np.nonzero(received_labels < _UNREACHED)
    hops, source_idx = np.divmod(received_labels[hour_idx, node_idx], len(sources))
    reached = {
        "hour": hours[hour_idx],
        "node": nodes[node_idx],
        "hops": hops,
        "source": sources[source_idx],
    }
    in_other_block = node_blocks[node_idx] != links["block"].iat[0]
    return pd.DataFrame(reached).assign(
        period=links["period"].iat[0],
        block=node_blocks[node_idx],
        pending=in_other_block,
    )


def _build_graph(
    points: DataFrame, radius_metres: float, links_per_patch: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (one per region) and edges by `block`, packing each site's edges into patches in grid cell order."""
    region_index = RegionIndex(points, radius_metres)
    neighbour_edges = region_index.around(points).select(
        *REGION_KEYS, point_region().alias("origin"), F.lit(1).alias("cost")
    )
    subregion_edges = region_index.nesting().select(
        *REGION_KEYS, F.col("parent").alias("origin"), F.lit(0).alias("cost")
    )
    links = truncate_lineage(union_by_name(neighbour_edges, subregion_edges))

    cell_coords = (
        grid_cell(axis, radius_metres * _SQUARE_RADII) for axis in ("x_m", "y_m")
    )
    region_positions = (
        region_index.holding(points)
        .groupBy(*REGION_KEYS)
        .agg(F.min(F.struct(*cell_coords, "x_m", "y_m")).alias("place"))
    )
    out_degrees = truncate_lineage(
        links.groupBy("location", F.col("origin").alias("region"))
        .count()
        .join(region_positions, REGION_KEYS)
    )
    running_edge_counts = KeyOrder(
        out_degrees, ["location"], ["place", "region"]
    ).with_running_sums(out_degrees, filled=F.col("count"))
    patch_hash = F.xxhash64("location", F.ceil(F.col("filled") / links_per_patch))
    num_blocks = max(
        get_shuffle_partitions(links),
        math.ceil(links.count() / links_per_patch / _PATCHES_PER_BLOCK),
    )
    block = F.pmod(patch_hash, F.lit(num_blocks)).alias("block")
    nodes = truncate_lineage(
        running_edge_counts.select(
            *REGION_KEYS, F.monotonically_increasing_id().alias("node"), block
        )
    )
    indexed_edges = links.join(
        nodes.toDF("location", "origin", "node", "block"), ["location", "origin"]
    ).join(nodes.toDF(*REGION_KEYS, "target", "target_block"), REGION_KEYS)
    return nodes, indexed_edges.select(
        "block", "node", "cost", "target", "target_block"
    )


def _select_best_labels(labels: DataFrame) -> DataFrame:
    """Keep the best label per node and hour. Settled labels win ties, so only strict improvements are searched again."""
    best_label = F.min(F.struct("hops", "source", "pending")).alias("best")
    return (
        labels.groupBy("node", "hour", *_TASK_KEYS)
        .agg(best_label)
        .select("node", "hour", *_TASK_KEYS, "best.*")
    )


def _find_shortest_paths(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return `hops` and `source` per hour and reachable node, valid only for the node's non-source devices.

    Each iteration writes only the labels it found, and reads back only those it might improve.
    """
    period = F.floor(F.col("hour") / _HOURS_PER_TASK).alias("period")
    initial_seeds = sources.groupBy("node", "hour", "block", period).agg(
        F.lit(0).cast("long").alias("hops"),
        F.min("device_id").alias("source"),
        F.lit(True).alias("pending"),
    )
    with ScratchSpace(sources.sparkSession) as scratch:
        links, seeds, settled_labels = (
            scratch.save(links),
            scratch.save(initial_seeds),
            scratch.save(initial_seeds.limit(0)),
        )
        while not seeds.isEmpty():
            active_edges = links.join(
                seeds.select(*_TASK_KEYS).distinct().toDF(*_TASK_KEYS), "block"
            )
            new_labels = scratch.save(
                seeds.groupBy(*_TASK_KEYS)
                .cogroup(active_edges.groupBy(*_TASK_KEYS))
                .applyInPandas(_search_block, seeds.schema)
            )
            cross_block_labels = new_labels.where("pending")
            existing_labels = settled_labels.join(
                broadcast_if_small(cross_block_labels.select("node", "hour")),
                ["node", "hour"],
                "semi",
            )
            scratch.discard(seeds)
            seeds = scratch.save(
                _select_best_labels(
                    union_by_name(cross_block_labels, existing_labels)
                ).where("pending")
            )
            settled_labels = scratch.extend(
                settled_labels, new_labels.withColumn("pending", F.lit(False))
            )
            scratch.discard(new_labels)
        return truncate_lineage(_select_best_labels(settled_labels))


def compute_hops_from_risk(
    readings: DataFrame,
    devices: DataFrame,
    radius_metres: float = NEIGHBOUR_METRES,
    rule: RiskRule = DEFAULT_RULE,
    links_per_patch: int = EDGES_PER_PATCH,
) -> DataFrame:
    """Return `hops` and `nearest_source` per hour for every device connected to an at-risk device."""
    hour = clock.step_at_or_before("ts", clock.HOUR).alias("hour")
    at_risk_df = truncate_lineage(
        readings.where(rule.holds()).select("device_id", hour).distinct()
    )
    positioned_df = filter_positioned_devices(devices)
    positioned_df = truncate_lineage(
        join_lookup(
            positioned_df,
            positioned_df.join(at_risk_df, "device_id").select("location").distinct(),
            "location",
        )
    )
    nodes, links = _build_graph(
        positioned_df.select(*POINT_KEYS).distinct(), radius_metres, links_per_patch
    )
    device_nodes = positioned_df.select(
        "device_id", "location", point_region().alias("region")
    ).join(nodes, REGION_KEYS)
    is_source = F.col("is_source").isNotNull()
    return (
        _find_shortest_paths(at_risk_df.join(device_nodes, "device_id"), links)
        .join(device_nodes, "node")
        .join(
            at_risk_df.withColumn("is_source", F.lit(True)),
            ["device_id", "hour"],
            "left",
        )
        .select(
            clock.step_to_timestamp("hour", clock.HOUR).alias("hour_start"),
            "device_id",
            "location",
            F.when(is_source, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
            F.when(is_source, F.col("device_id"))
            .otherwise(F.col("source"))
            .alias("nearest_source"),
        )
    )
