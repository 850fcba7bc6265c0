"""DataFrame helpers for expression evaluation, partitioning, joins and scan pruning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import ColumnOrName, json_values

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Session setting: the maximum number of key rows to broadcast to avoid shuffling a large table.
BROADCAST_KEYS_SETTING = "spark.cinderwatch.maxBroadcastKeys"
_DEFAULT_BROADCAST_KEYS = 1_000_000

# A topic message id packs the offset into this many low bits and the topic partition into the high bits.
OFFSET_BITS = 48
_MAX_RANGES = 1024


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often they are referenced downstream.

    Catalyst inlines a column's expression into every filter that references it, which would parse a
    message once per predicate. It never pushes a filter below the generator that produced its input.
    """
    record = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumn("_record", record).select(
        *passthrough_cols, F.inline(F.array("_record"))
    )


def with_json(df: DataFrame, json_col: ColumnOrName, output_col: str) -> DataFrame:
    """Parse `json_col` into the VARIANT column `output_col`: null unless the input is exactly one JSON value.

    Duplicate keys keep their last value. Spark offers this only as a session setting, which `build_session`
    enables. Other sessions have it enabled on first use if it is unset.
    """
    conf = df.sparkSession.conf
    if (allow_duplicates := conf.get(DUPLICATE_KEYS_SETTING, None)) is None:
        conf.set(DUPLICATE_KEYS_SETTING, "true")
    elif allow_duplicates.lower() != "true":
        raise ValueError(
            f"Decoding JSON needs {DUPLICATE_KEYS_SETTING}=true, but this session turns it off."
        )
    return with_columns_evaluated_once(
        df, **{output_col: json_values.parse_strict(json_col)}
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a freshly read input across all cores, unless it already has enough partitions to use most.

    Rows are hash-partitioned by `keys`, defaulting to the first column, which should have high cardinality.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *(keys or df.columns[:1]))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal. The key columns come from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within the row limit. Otherwise joins shuffle."""
    max_rows = int(
        keys_df.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, str(_DEFAULT_BROADCAST_KEYS)
        )
    )
    return F.broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def collect_value_ranges(
    df: DataFrame, min_col: str, max_col: str
) -> list[tuple[str, str]]:
    """Collect up to 1,024 ranges, as strings, covering every row's [min_col, max_col]: one per day or topic partition."""
    is_id = dict(df.dtypes)[min_col] == "bigint"
    group_key = (
        F.shiftright(min_col, OFFSET_BITS)
        if is_id
        else F.unix_date(F.col(min_col).cast("date"))
    )
    bounds = F.min(min_col).cast("string"), F.max(max_col).cast("string")
    return [
        (start, end)
        for _, start, end in df.groupBy(F.pmod(group_key, F.lit(_MAX_RANGES)))
        .agg(*bounds)
        .collect()
    ]


def filter_overlapping_ranges(
    df: DataFrame, min_col: str, max_col: str, ranges: Sequence[tuple[str, str]]
) -> DataFrame:
    """Keep rows whose [min_col, max_col] overlaps any of `ranges`; null is unbounded. Supports predicate pushdown."""
    data_type = df.schema[min_col].dataType

    def overlaps_any(subset: Sequence[tuple[str, str]]) -> Column:
        if len(subset) > 1:
            return overlaps_any(subset[: len(subset) // 2]) | overlaps_any(
                subset[len(subset) // 2 :]
            )
        start, end = (F.lit(value).cast(data_type) for value in subset[0])
        return (F.isnull(min_col) | (F.col(min_col) <= end)) & (
            F.isnull(max_col) | (F.col(max_col) >= start)
        )

    return df.where(overlaps_any(ranges)) if ranges else df.limit(0)


def matching(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large `table` on all columns of `keys_df` (null-safe). Id and timestamp ranges prune the scan."""
    for name, data_type in keys_df.dtypes:
        if data_type in ("bigint", "timestamp_ntz"):
            table = filter_overlapping_ranges(
                table, name, name, collect_value_ranges(keys_df, name, name)
            )
    return join_null_safe(
        table, broadcast_if_small(keys_df.distinct()), keys_df.columns, "semi"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
