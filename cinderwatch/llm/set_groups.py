"""Verify candidates by exact Jaccard similarity and find connected components of the verified edges.

Candidates are grouped into cells: buckets of nodes in which every pair is a candidate. Pairs are never
materialized. Each task compares a tile (two bounded blocks of a cell) and emits at most one edge per node.

1. Compare each block of a cell with the cell's first block. This fully resolves small cells and
   connects large clusters of near-duplicates in linear time.
2. In cells that still have multiple components, prune nodes that share too few shingles with other
   components. This eliminates texts that only share a passage, also in linear time.
3. Compare the remaining nodes outside a cell's largest component with all other remaining nodes, tile
   by tile. Only this step is quadratic, and only in the near matches that are not yet connected.

The first two steps are optimizations: the result equals an all-pairs comparison within each cell.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.operators.components import connected_components, find_local_components
from cinderwatch.operators.rows import union_by_name
from cinderwatch.operators.skew import join_lookup
from cinderwatch.workspace import ScratchSpace

BLOCK_SHINGLES = 2**16

_MIN_NODES_PER_BLOCK = 8
_MAX_NODES_PER_BLOCK = 256
_SHINGLES_PER_BATCH = 4096


def _intersection_sizes(sets: pa.Array, components: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection size matrix. Only entries for sets in different components are valid."""
    set_ids = pc.list_parent_indices(sets).to_numpy()
    shingles = sets.flatten().dictionary_encode().indices.to_numpy()
    any_component = np.empty(shingles.max() + 1, components.dtype)
    any_component[shingles] = components[set_ids]
    is_shared = np.zeros(len(any_component), bool)
    is_shared[shingles[any_component[shingles] != components[set_ids]]] = True

    set_ids = set_ids[is_shared[shingles]]
    columns = is_shared.cumsum()[shingles[is_shared[shingles]]] - 1
    overlaps = np.zeros((len(sets), len(sets)))
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _SHINGLES_PER_BATCH):
        in_batch = (start <= columns) & (columns < start + _SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps.astype(np.int64)


def _find_edges_in_tiles(
    tiled: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges between components, given each node's `cell`, `component` and `tiles` array."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        components = tile["component"].to_numpy()
        sizes = shingles.value_lengths().to_numpy()
        overlaps = _intersection_sizes(shingles, components)
        similar = (
            overlaps * threshold.denominator
            >= (sizes[:, None] - overlaps + sizes) * threshold.numerator
        )
        members, roots = find_local_components(
            components[np.argwhere(similar & (components[:, None] < components))]
        )
        return pa.table({"a": roots[members != roots], "b": members[members != roots]})

    rows = tiled.join(sets, "node").select(
        "cell", F.explode("tiles").alias("tile"), "component", "shingles"
    )
    return rows.groupBy("cell", "tile").applyInArrow(find_edges, "a bigint, b bigint")


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.greatest(F.col(n_blocks_col), F.lit(1)))


@dataclass(frozen=True)
class SetGrouper:
    """Connects nodes with Jaccard similarity >= `threshold`. `sets` holds the non-empty `shingles` of each `node`."""

    sets: DataFrame
    threshold: Fraction
    scratch: ScratchSpace
    block_shingles: int = BLOCK_SHINGLES

    def components(self, members: DataFrame) -> DataFrame:
        """Return the `component` of every `node` that has an edge.

        `members` has one row per `cell` and `node`, with its `n_shingles`. Only rows flagged
        `promising` are used in step 1, which bounds how often a set is shuffled in that step.
        """
        sizes = members.groupBy("cell").agg(
            self._blocks(F.col("promising")).alias("blocks"),
            F.bool_and("promising").alias("whole"),
        )
        members = self.scratch.save(
            join_lookup(members, self.scratch.save(sizes), "cell")
        )
        edges = self._meet_first_blocks(members.where("promising"))
        components = self.scratch.save(connected_components(edges, ["a"]))

        unresolved = members.where(~F.col("whole") | (F.col("blocks") > 2))
        if (
            unresolved.isEmpty()
            or (
                remaining := self._that_can_still_link(unresolved, components)
            ).isEmpty()
        ):
            return components
        return self.scratch.save(
            connected_components(union_by_name(edges, self._meet_all(remaining)), ["a"])
        )

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed to hold the nodes matching `condition`."""
        min_weight, max_weight = (
            F.lit(1 / n_nodes)
            for n_nodes in (_MAX_NODES_PER_BLOCK, _MIN_NODES_PER_BLOCK)
        )
        weight = F.least(
            F.greatest(F.col("n_shingles") / self.block_shingles, min_weight),
            max_weight,
        )
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)))

    def _meet_first_blocks(self, members: DataFrame) -> DataFrame:
        all_tiles = F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1)))
        tiles = F.when(_block_id("blocks") == 0, all_tiles).otherwise(
            F.array(_block_id("blocks"))
        )
        tiled = members.select(
            "cell", "node", F.col("node").alias("component"), tiles.alias("tiles")
        )
        return self.scratch.save(_find_edges_in_tiles(tiled, self.sets, self.threshold))

    def _that_can_still_link(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Keep members that may match another component. Cells are merged and rekeyed by their largest component."""
        component = F.coalesce("component", "node").alias("component")
        members = members.join(components, "node", "left").select(
            "cell", "node", "n_shingles", component
        )
        members = self.scratch.save(members)
        largest = F.max_by("component", F.struct("count", "component")).alias("largest")
        stats = (
            members.groupBy("cell", "component")
            .count()
            .groupBy("cell")
            .agg(largest, F.count("*").alias("parts"))
        )
        members = self.scratch.save(
            join_lookup(
                members, self.scratch.save(stats.where(F.col("parts") > 1)), "cell"
            )
            .select(F.col("largest").alias("cell"), "node", "n_shingles", "component")
            .distinct()
        )
        can_match = (
            F.col("contested") * self.threshold.denominator
            >= F.col("n_shingles") * self.threshold.numerator
        )
        return self.scratch.save(
            join_lookup(members, self._contested(members), "component").where(can_match)
        )

    def _contested(self, members: DataFrame) -> DataFrame:
        """Count the distinct shingles each `component` shares with others: its total minus those exclusive to it."""
        nodes = members.select("node", "component").distinct().join(self.sets, "node")
        shingles = nodes.select(
            "component", F.explode("shingles").alias("shingle")
        ).distinct()
        counts = shingles.groupBy("shingle").agg(
            F.min("component").alias("component"), F.count("*").alias("holders")
        )
        exclusive = counts.where(F.col("holders") == 1).select(
            "component", F.lit(-1).alias("sign")
        )
        signed_counts = union_by_name(
            shingles.select("component", F.lit(1).alias("sign")), exclusive
        )
        return self.scratch.save(
            signed_counts.groupBy("component").agg(F.sum("sign").alias("contested"))
        )

    def _meet_all(self, members: DataFrame) -> DataFrame:
        """Compare all block pairs except those within the largest component, whose blocks are numbered last."""
        is_outer = F.col("component") != F.col("cell")
        sizes = members.groupBy("cell").agg(
            self._blocks(is_outer).alias("outer"),
            self._blocks(~is_outer).alias("inner"),
        )
        block = F.when(is_outer, _block_id("outer")).otherwise(
            F.col("outer") + _block_id("inner")
        )
        paired_blocks = F.sequence(
            F.lit(0), F.col("outer") + F.when(is_outer, F.col("inner")).otherwise(0) - 1
        )
        tiles = F.transform(
            paired_blocks,
            lambda other: F.array(F.least(block, other), F.greatest(block, other)),
        )
        with_sizes = join_lookup(
            members, self.scratch.save(sizes.where(F.col("outer") > 0)), "cell"
        )
        tiled = with_sizes.select("cell", "node", "component", tiles.alias("tiles"))
        return self.scratch.save(_find_edges_in_tiles(tiled, self.sets, self.threshold))
