"""A spatial index for radius queries that returns a few regions instead of one row per neighbour.

A point is a position at a site; devices with identical coordinates, such as an unset (0, 0), share
one. A region is a single point or a grid cell. Top-level cells are as wide as the radius, and dense
ones are subdivided recursively, as in a quadtree. A cell fully within the radius is matched as a unit,
so only boundary cells are expanded. All points in a matched region are neighbours of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions.numbers import clamp
from cinderwatch.operators.rows import union_by_name
from cinderwatch.workspace import truncate_lineage

POINT_KEYS = ["location", "x_m", "y_m"]
REGION_KEYS = ["location", "region"]

_POINT_LEVEL = -1
_MAX_DENSE_LEVELS = 9
_MAX_SPARSE_CELL_POINTS = 64
# This many levels below the deepest dense level, a cell contains only a few points.
_LEVELS_BELOW_DENSE = 3
_MAX_CELL_INDEX = 1e12


def grid_cell(coordinate_col: str, cell_size_m: float, level: int = 0) -> Column:
    # Pad the cell size slightly so that rounding never puts neighbours two cells apart.
    return F.floor(
        clamp(
            F.col(coordinate_col) / (cell_size_m * 1.001),
            -_MAX_CELL_INDEX,
            _MAX_CELL_INDEX,
        )
        * 2**level
    )


def _region(level: int, x: Column, y: Column) -> Column:
    return F.struct(
        F.lit(level).alias("level"), (x + 0.0).alias("x"), (y + 0.0).alias("y")
    )


def point_region() -> Column:
    """Return the single-point region for the row's coordinates."""
    return _region(_POINT_LEVEL, F.col("x_m"), F.col("y_m"))


class RegionIndex:
    """A spatial index over the distinct points in `df`. If no cell is dense, all regions are single points."""

    def __init__(self, df: DataFrame, radius_m: float):
        self._metres = radius_m
        self._spots = df.select(*POINT_KEYS).distinct()
        self._depth = 0
        if self._deepest_crowded(1) is not None:
            self._spots = truncate_lineage(self._spots)
            self._depth = (
                self._deepest_crowded(_MAX_DENSE_LEVELS) + 1 + _LEVELS_BELOW_DENSE
            )

    @property
    def has_cells(self) -> bool:
        return self._depth > 0

    def holding(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `region` that contains its point."""
        return df.withColumn(
            "region",
            F.explode(F.array(point_region(), *map(self._cell, range(self._depth)))),
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Return each row once per nearby `region`. The regions cover every point within its radius exactly once."""
        return self.meet(df, self.holding(self._spots).select(*REGION_KEYS).distinct())

    def meet(
        self, df: DataFrame, region_data: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join each row to the `region_data` of its nearby regions (see `around`), also matching on `extra_keys`."""
        x, y = F.col("x_m"), F.col("y_m")
        cell_x = grid_cell("x_m", self._metres)
        cell_y = grid_cell("y_m", self._metres)
        adjacent_cells = (
            _region(0, cell_x + dx, cell_y + dy)
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
        )
        frontier = df.withColumn("parent", F.explode(F.array(*adjacent_cells)))
        contained_cells = []
        for level in range(self._depth):
            matches = truncate_lineage(self._cells_in_reach(frontier, level))
            contained_cells.append(matches.where("whole").select(*df.columns, "region"))
            frontier = matches.where(~F.col("whole")).select(
                *df.columns, F.col("region").alias("parent")
            )

        parent = self._cell(max(self._depth - 1, 0), "region.x", "region.y")
        point_data = region_data.where(
            F.col("region.level") == _POINT_LEVEL
        ).withColumn("parent", parent)
        within_radius = self._within(F.col("region.x") - x, F.col("region.y") - y)
        matches = (
            frontier.join(point_data, ["location", "parent", *extra_keys])
            .where(within_radius)
            .drop("parent")
        )
        return (
            union_by_name(
                matches,
                union_by_name(*contained_cells).join(
                    region_data, [*REGION_KEYS, *extra_keys]
                ),
            )
            if contained_cells
            else matches
        )

    def nesting(self) -> DataFrame:
        """Return the edges of the region hierarchy: each `region` with its direct `parent`."""
        path = [*map(self._cell, range(self._depth)), point_region()]
        edges = F.arrays_zip(
            F.array(F.lit(None), *path[:-1]).alias("parent"),
            F.array(*path).alias("region"),
        )
        return (
            self._spots.select("location", F.inline(edges))
            .where(F.col("parent").isNotNull())
            .distinct()
        )

    def _cells_in_reach(self, frontier: DataFrame, level: int) -> DataFrame:
        """Find the cells in each row's `parent` whose bounding box is in range. `whole` marks those matched as a unit."""
        bounds = {
            "west": F.min("x_m"),
            "east": F.max("x_m"),
            "south": F.min("y_m"),
            "north": F.max("y_m"),
        }
        parent = self._cell(max(level - 1, 0)).alias("parent")
        cell = self._cell(level).alias("region")
        bboxes = self._spots.groupBy("location", parent, cell).agg(
            *(bound.alias(name) for name, bound in bounds.items())
        )
        x, y, west, east, south, north = map(F.col, ("x_m", "y_m", *bounds))
        intersects = self._within(
            F.greatest(west - x, x - east, F.lit(0)),
            F.greatest(south - y, y - north, F.lit(0)),
        )
        is_contained = self._within(
            F.greatest(x - west, east - x), F.greatest(y - south, north - y)
        )
        is_full_match = is_contained & self._within(east - west, north - south)
        return (
            frontier.join(bboxes, ["location", "parent"])
            .where(intersects)
            .withColumn("whole", is_full_match)
        )

    def _deepest_crowded(self, num_levels: int) -> int | None:
        cells = self._spots.select(
            "location",
            F.explode(F.array(*map(self._cell, range(num_levels)))).alias("region"),
        )
        dense_cells = (
            cells.groupBy(*REGION_KEYS)
            .count()
            .where(F.col("count") > _MAX_SPARSE_CELL_POINTS)
        )
        return dense_cells.agg(F.max("region.level")).first()[0]

    def _cell(self, level: int, x_col: str = "x_m", y_col: str = "y_m") -> Column:
        return _region(
            level,
            grid_cell(x_col, self._metres, level),
            grid_cell(y_col, self._metres, level),
        )

    def _within(self, dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= self._metres * self._metres
