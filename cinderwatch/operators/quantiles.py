"""Exact order statistics. Ranking uses a skew-aware sort that can spill, so groups need not fit in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.operators.ordered import KeyOrder


def with_ranks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add `first_rank`, `last_rank` and `group_size`, counting each row as `weight` values."""
    key_order = KeyOrder(df, keys, order)
    ranked = key_order.with_totals(
        key_order.with_running_sums(df, last_rank=weight), group_size=weight
    )
    return ranked.withColumn("first_rank", F.col("last_rank") - weight + 1)


def is_percentile_row(percent: int) -> Column:
    """Check whether the row's rank range contains the nearest rank, ceil(percent * group_size / 100)."""
    scaled_rank = F.col("group_size") * percent
    return ((F.col("first_rank") - 1) * 100 < scaled_rank) & (
        scaled_rank <= F.col("last_rank") * 100
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return `median` and `group_size` per key, averaging the two middle values for even-sized groups."""
    ranked = with_ranks(
        df.select(*keys, value_col, id_col), keys, [value_col, id_col], F.lit(1)
    )
    is_middle = F.abs(2 * F.col("last_rank") - F.col("group_size") - 1) <= 1
    return (
        ranked.where(is_middle)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"), F.max("group_size").alias("group_size"))
    )
