"""Time-based joins and aggregations that avoid pairwise joins of the rows within a key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderwatch.functions import ColumnOrName, clock, to_column
from cinderwatch.operators.ordered import KeyOrder
from cinderwatch.operators.rows import join_null_safe, union_by_name
from cinderwatch.operators.skew import find_hot_keys
from cinderwatch.workspace import truncate_lineage


def with_timeline_position(
    df: DataFrame, time: ColumnOrName, row_id: ColumnOrName
) -> DataFrame:
    """Add the `_at` and `_id` sort columns that `interleave` requires."""
    return df.withColumns({"_at": to_column(time), "_id": to_column(row_id)})


def interleave(
    facts: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> tuple[KeyOrder, DataFrame]:
    """Return the per-key ordering and the union of facts and probes, flagged with `is_probe`.

    Both inputs must come from `with_timeline_position`. Forward-filling the facts in this order is an
    as-of join that costs one sort. At equal times facts sort before probes, then rows sort by id.
    """
    timeline = union_by_name(
        facts.withColumn("is_probe", F.lit(False)),
        probes.withColumn("is_probe", F.lit(True)),
    )
    return KeyOrder(timeline, keys, ["_at", "is_probe", "_id"]), timeline


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    window_seconds: int,
    terms: Mapping[str, Column],
    include_now: bool = False,
    wanted: Column | None = None,
) -> DataFrame:
    """Add the per-key sum of each term over a trailing window of `window_seconds` ending at `ts`.

    The window is [ts - window_seconds, ts), or (ts - window_seconds, ts] with `include_now`. Every
    row contributes to the sums, but only those that match the `wanted` predicate are returned.

    A sliding window frame would re-aggregate the whole window for each row. Taking the difference
    of two running sums instead costs only one sort.
    """
    min_age_micros = 0 if include_now else 1
    expiry_age_micros = window_seconds * clock.MICROS_PER_SECOND + min_age_micros
    wanted = F.lit(True) if wanted is None else wanted
    timed_df = df.withColumn("_micros", clock.to_micros("ts"))

    def sum_with_frames(subset_df: DataFrame) -> DataFrame:
        def sum_up_to(term: Column, age_micros: int) -> Column:
            window = (
                Window.partitionBy(*keys)
                .orderBy("_micros")
                .rangeBetween(Window.unboundedPreceding, -age_micros)
            )
            return F.zeroifnull(F.sum(term).over(window))

        sums = {
            name: sum_up_to(term, min_age_micros) - sum_up_to(term, expiry_age_micros)
            for name, term in terms.items()
        }
        return subset_df.withColumns(sums).where(wanted)

    def sum_with_deltas(subset_df: DataFrame) -> DataFrame:
        """Take a running sum of signed delta rows, since a window frame cannot span a hot key's slices."""
        sign_by_age = F.create_map(
            F.lit(min_age_micros), F.lit(1), F.lit(expiry_age_micros), F.lit(-1)
        )
        deltas = (
            subset_df.groupBy(*keys, "_micros")
            .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
            .select("*", F.explode(sign_by_age).alias("_age", "_sign"))
        )
        order, timeline = interleave(
            with_timeline_position(
                truncate_lineage(deltas), F.col("_micros") + F.col("_age"), F.lit(None)
            ),
            with_timeline_position(subset_df.where(wanted), "_micros", row_id),
            keys,
        )
        signed_terms = {
            name: F.zeroifnull(F.col(name) * F.col("_sign")) for name in terms
        }
        return order.with_running_sums(timeline, **signed_terms).where("is_probe")

    if hot_keys := find_hot_keys(df, keys):
        summed_df = union_by_name(
            sum_with_frames(timed_df.where(~hot_keys.holds())),
            sum_with_deltas(truncate_lineage(timed_df.where(hot_keys.holds()))),
        )
    else:
        summed_df = sum_with_frames(timed_df)
    return summed_df.select(*df.columns, *terms)


def _bucket(gap_seconds: int) -> Column:
    return clock.step_at_or_before("started_at", gap_seconds).alias("_bucket")


def _chain_span_buckets(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row per key and `gap_seconds` bucket, with the `span_start` of its merged span.

    Spans that start in the same bucket always merge, so they are pre-aggregated before the
    shuffle. The window then processes one row per bucket, however many rows a key has.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_max_end = F.max("ended_at").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_span = F.coalesce(
        F.col("started_at") <= previous_max_end + clock.duration(gap_seconds),
        F.lit(False),
    )
    return (
        spans.groupBy(*keys, _bucket(gap_seconds))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggregates,
        )
        .withColumn("span_start", F.when(~continues_span, F.col("started_at")))
        .withColumn("span_start", F.max("span_start").over(running_window))
    )


def to_instant_spans(df: DataFrame) -> DataFrame:
    """Convert each row to a zero-length span by setting `started_at` and `ended_at` to its `ts`."""
    return df.withColumns({"started_at": F.col("ts"), "ended_at": F.col("ts")})


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Merge each key's [started_at, ended_at] spans that are at most `gap_seconds` apart.

    `agg_funcs` maps additional columns to the aggregate function (sum, min or max) that merges each.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return (
        _chain_span_buckets(spans, keys, gap_seconds, aggregates)
        .groupBy(*keys, F.col("span_start").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"), *aggregates)
    )


def with_merged_span_bounds(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Replace each row's start and end with those of its span from `merge_spans`, keeping every row."""
    merged_bounds = _chain_span_buckets(spans, keys, gap_seconds, []).select(
        *keys,
        "_bucket",
        F.col("span_start").alias("started_at"),
        F.max("ended_at")
        .over(Window.partitionBy(*keys, "span_start"))
        .alias("ended_at"),
    )
    bucketed_spans = spans.select("*", _bucket(gap_seconds)).drop(
        "started_at", "ended_at"
    )
    return join_null_safe(bucketed_spans, merged_bounds, [*keys, "_bucket"]).drop(
        "_bucket"
    )
