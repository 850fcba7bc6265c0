"""Connected components of a graph given as `edges` between integer nodes `a` and `b`.

Co-located edges are first merged with union-find within each task, in chunks of bounded size, which
resolves most components in one pass. The remaining edges between chunks are reduced by randomised
contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), which
takes a logarithmic number of passes for any graph. No component has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.operators.skew import join_lookup
from cinderwatch.workspace import ScratchSpace, truncate_lineage

EDGES_PER_CHUNK = 2_000_000


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list (one edge per row) and the smallest node in each one's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root]


def _label_chunk_components(chunk: list[pd.DataFrame]) -> pd.DataFrame:
    nodes, components = find_local_components(pd.concat(chunk).to_numpy())
    return pd.DataFrame({"node": nodes, "component": components})


def _label_components_in_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _label_chunk_components(chunk)
                chunk = []
        if chunk:
            yield _label_chunk_components(chunk)

    return edges.select("a", "b").mapInPandas(
        label_partition, "node long, component long"
    )


def _resolve_labels(
    labels: DataFrame, edges: DataFrame, edges_per_chunk: int, depth: int
) -> DataFrame:
    """Resolve provisional `labels` to final ones using the remaining `edges` between their components."""
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.save(edges.where(F.col("a") != F.col("b")).distinct())
        edge_count = edges.count()
        if edge_count == 0:
            return labels
        if edge_count <= edges_per_chunk:
            merged_labels = truncate_lineage(
                _label_components_in_chunks(edges.coalesce(1), edges_per_chunk)
            )
        else:
            merged_labels = truncate_lineage(
                _contract_graph(edges, edges_per_chunk, depth + 1)
            )
    return join_lookup(
        labels, merged_labels.toDF("component", "merged"), "component", "left"
    ).select("node", F.coalesce("merged", "component").alias("component"))


def _contract_graph(edges: DataFrame, edges_per_chunk: int, depth: int) -> DataFrame:
    """Merge each node into the node with the smallest hash among itself and its neighbours."""
    endpoints = F.explode(F.array("a", "b"))
    labels = truncate_lineage(
        edges.withColumn("node", endpoints)
        .withColumn("candidate", endpoints)
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64("candidate", F.lit(depth))).alias(
                "component"
            )
        )
    )
    contracted_edges = (
        edges.join(labels.toDF("a", "component_a"), "a")
        .join(labels.toDF("b", "component_b"), "b")
        .select(
            F.least("component_a", "component_b"),
            F.greatest("component_a", "component_b"),
        )
    )
    return _resolve_labels(
        labels, contracted_edges.toDF("a", "b"), edges_per_chunk, depth
    )


def connected_components(
    edges: DataFrame,
    partition_cols: Sequence[str],
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Return one row per `node` in `edges` with its `component`, identified by one of the component's nodes.

    `partition_cols` are columns whose values adjacent edges tend to share. They only affect performance.
    """
    partitioned_edges = edges.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols
    )
    chunk_labels = truncate_lineage(
        _label_components_in_chunks(partitioned_edges, edges_per_chunk)
    )
    labels = chunk_labels.groupBy("node").agg(F.min("component").alias("component"))
    cross_chunk_edges = (
        chunk_labels.toDF("node", "a")
        .join(labels.toDF("node", "b"), "node")
        .select("a", "b")
    )
    return _resolve_labels(labels, cross_chunk_edges, edges_per_chunk, 0)


def with_component(
    nodes: DataFrame, edges: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add `component` to rows with a `node` column. An isolated node is its own component."""
    labelled_nodes = nodes.join(
        connected_components(edges, partition_cols), "node", "left"
    )
    return labelled_nodes.withColumn("component", F.coalesce("component", "node"))
