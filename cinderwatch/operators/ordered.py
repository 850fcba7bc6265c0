"""Window functions over each key's ordered rows that stay parallel when a key is hot.

`Window.partitionBy(key)` hands all rows of a key to one task, and a shared factory id can hold a
third of a table. `KeyOrder` first counts rows to find such keys. Ordinary keys get the plain
window. A hot key is cut into slices of consecutive rows; each slice is windowed by itself, and a
table with one summary row per slice carries values across the cuts. Only the hot rows take that path,
and they are saved before each step, so a chain of steps repeats nothing. Results are exact either way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinderwatch.operators.rows import union_by_name, with_columns_evaluated_once
from cinderwatch.operators.skew import HotKeys, find_hot_keys
from cinderwatch.workspace import truncate_lineage

SLICE = "_slice"

_SAMPLES_PER_SLICE = 10


class _HotKeySlicer:
    """Cut points along `order` that divide the hot keys into slices of similar size.

    They come from a sample of about ten rows per slice, which affects only the balance, never results.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str], hot: HotKeys):
        self.applies = hot.holds()
        self._position = F.struct(hot.bucket.alias("_bucket"), *order)
        fraction = min(1.0, _SAMPLES_PER_SLICE / hot.rows_per_piece)
        sampled = F.sort_array(F.collect_list(self._position))
        cuts = F.filter(sampled, lambda _, index: index % _SAMPLES_PER_SLICE == 0)
        self._cuts = truncate_lineage(
            rows.where(self.applies).sample(fraction, seed=0).agg(cuts.alias("cuts"))
        ).scalar()
        # The search reaches this many cuts, a generous margin over the expected number.
        self._count = 3 * sum(hot.sizes.values()) // hot.rows_per_piece // 2

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Count the cut points up to each hot row by a binary search, one projection per step.

        The slice is a literal null for ordinary rows and never null for hot ones, so that a later
        filter on it drops one side of the union from the plan.
        """
        passed = F.col("_passed")
        hot = rows.where(self.applies).withColumns(
            {"_passed": F.lit(0), "_position": self._position}
        )
        for bit in reversed(range(self._count.bit_length())):
            further = passed + (1 << bit)
            reaches = F.get(self._cuts, further - 1) <= F.col("_position")
            hot = hot.withColumn("_passed", F.when(reaches, further).otherwise(passed))
        # Copied into a filter, the steps would nest into an expression of exponential size.
        hot = with_columns_evaluated_once(hot, **{SLICE: passed}).drop(
            "_passed", "_position"
        )
        ordinary = rows.where(~self.applies).withColumn(SLICE, F.lit(None).cast("int"))
        return union_by_name(
            ordinary, hot.withColumn(SLICE, F.coalesce(SLICE, F.lit(0)))
        )


_WindowAggregate = Callable[[Column, WindowSpec], Column]


def _running_aggregate(
    aggregate: Callable[[Column], Column], last_row: int
) -> _WindowAggregate:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, last_row)
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


class KeyOrder:
    """The rows of each key in ascending `order`.

    Building one runs a counting job over `rows`. Its methods then accept any DataFrame with the
    same key and order columns, usually `rows` or something derived from it. `order` must tell the
    rows of a key apart. Rows with a null key are kept, but what is added to them means nothing.
    Results may hold an extra `_slice` column, which spares the next call the search for it.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        hot = find_hot_keys(rows, keys)
        self._slicing = None if hot is None else _HotKeySlicer(rows, order, hot)

    @property
    def is_sliced(self) -> bool:
        return self._slicing is not None

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, for custom ordered work: null for an ordinary key, rising within a hot one."""
        if SLICE in rows.columns:
            return rows
        if self.is_sliced:
            return self._slicing.with_slice(rows)
        return rows.withColumn(SLICE, F.lit(None).cast("int"))

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`, a struct of `columns` from the key's row before; null on its first row."""

        def lag(value: Column, window: WindowSpec) -> Column:
            return F.lag(value).over(window)

        return self._scan(
            rows, {"previous": F.struct(*columns)}, lag, self._last, lag, F.coalesce
        )

    def with_next(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add `next`, a struct of `columns` from the key's row after; null on its last row."""

        def lead(value: Column, window: WindowSpec) -> Column:
            return F.lead(value).over(window)

        return self._scan(
            rows, {"next": F.struct(*columns)}, lead, self._first, lead, F.coalesce
        )

    def with_latest(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each value's last non-null occurrence up to and including the row."""
        within = _running_aggregate(_last_non_null, 0)
        across = _running_aggregate(_last_non_null, -1)
        return self._scan(rows, values, within, self._last, across, F.coalesce)

    def with_upcoming(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each value's first non-null occurrence from the row on."""
        within = _running_aggregate(_last_non_null, 0)
        across = _running_aggregate(_last_non_null, -1)
        return self._scan(
            rows, values, within, self._first, across, F.coalesce, direction=F.desc
        )

    def with_max_before(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each value's maximum over the key's earlier rows; null if there is none."""
        earlier = _running_aggregate(F.max, -1)
        return self._scan(rows, values, earlier, F.max, earlier, F.greatest)

    def with_running_sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each non-null value's sum up to and including the row."""

        def add(own: Column, carried: Column) -> Column:
            return own + F.coalesce(carried, F.lit(0))

        return self._scan(
            rows,
            values,
            _running_aggregate(F.sum, 0),
            F.sum,
            _running_aggregate(F.sum, -1),
            add,
        )

    def with_totals(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each value's sum over all rows of the key."""
        whole = _running_aggregate(F.sum, Window.unboundedFollowing)
        return self._scan(
            rows, values, whole, F.sum, whole, lambda own, total: F.coalesce(total, own)
        )

    def with_run(self, rows: DataFrame, continues: Column, *columns: str) -> DataFrame:
        """Add `run`, a struct of the order columns and `columns` from the first row of the row's run.

        A row starts a new run unless `continues` is true for it.
        """
        start = F.when(
            ~F.coalesce(continues, F.lit(False)), F.struct(*self.order, *columns)
        )
        return self.with_latest(rows, run=start)

    def _first(self, value: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

    def _last(self, value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

    def _scan(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        within_slice: _WindowAggregate,
        summarise_slice: Callable[[Column], Column],
        across_slices: _WindowAggregate,
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = F.asc,
    ) -> DataFrame:
        def windowed(part: DataFrame, *groups: str) -> DataFrame:
            window = Window.partitionBy(*groups).orderBy(*map(direction, self.order))
            return part.withColumns(
                {name: within_slice(value, window) for name, value in values.items()}
            )

        if not self.is_sliced:
            return windowed(rows, *self.keys)

        rows = self.with_slice(rows)
        groups = [*self.keys, SLICE]
        hot = truncate_lineage(rows.where(F.col(SLICE).isNotNull()))
        carried = {name: f"_carried_{name}" for name in values}
        slices = Window.partitionBy(*self.keys).orderBy(direction(SLICE))
        carries = (
            hot.groupBy(*groups)
            .agg(
                *(
                    summarise_slice(value).alias(carried[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {name: across_slices(F.col(name), slices) for name in carried.values()}
            )
        )
        scanned = (
            windowed(hot, *groups)
            .join(carries, groups, "left")
            .withColumns(
                {name: combine(F.col(name), F.col(carried[name])) for name in values}
            )
            .withColumn(SLICE, F.coalesce(SLICE, F.lit(0)))
            .drop(*carried.values())
        )
        ordinary = windowed(rows.where(F.col(SLICE).isNull()), *self.keys)
        return union_by_name(
            ordinary.withColumn(SLICE, F.lit(None).cast("int")), scanned
        )
