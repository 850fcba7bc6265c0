"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.operators.rows import get_shuffle_partitions

# Session setting: keys with at most this many rows are never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.cinderwatch.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 100_000

# A key with more rows than this is split, regardless of table size.
MAX_UNSPLIT_ROWS = 5_000_000

_MAX_BUCKETS = _MAX_PIECES = 65_536
_BUCKETS_PER_TASK = 16
_PIECES_PER_LIMIT = 8


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets that contain a hot key: one with more than approximately `limit` rows."""

    bucket: Column
    sizes: Mapping[int, int]
    limit: int

    def holds(self) -> Column:
        """Return whether a row is in a hot bucket. All rows with the same key get the same result."""
        return self.bucket.isin(list(self.sizes))

    @property
    def rows_per_piece(self) -> int:
        """Target row count for each split of a hot key, small enough for one task to process several."""
        return max(
            self.limit // _PIECES_PER_LIMIT, sum(self.sizes.values()) // _MAX_PIECES, 1
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find keys with more rows than an average shuffle partition or `MAX_UNSPLIT_ROWS`; None if there are none.

    Keys are counted by hash bucket, which keeps the shuffle small and collects at most 65,536 rows.
    A hot key is detected by how far its bucket's row count exceeds the median.
    """
    num_partitions = get_shuffle_partitions(df)
    num_buckets = min(_BUCKETS_PER_TASK * num_partitions, _MAX_BUCKETS)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = statistics.median_low(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(num_buckets)
    )
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    )
    threshold = max(
        min(sum(bucket_sizes.values()) // num_partitions, MAX_UNSPLIT_ROWS),
        min_hot_rows,
        1,
    )
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size - median_size > threshold
    }
    return HotKeys(bucket, hot_buckets, threshold) if hot_buckets else None


def _will_be_broadcast(table: DataFrame) -> bool:
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `df` to a lookup `table` that has one row per `key`.

    Spark broadcasts a small table automatically. Above the broadcast threshold, hot keys are salted
    and their lookup rows are replicated for every salt value.
    """
    if _will_be_broadcast(table) or not (hot_keys := find_hot_keys(df, [key])):
        return df.join(table, key, how)
    num_salts = max(max(hot_keys.sizes.values()) // hot_keys.rows_per_piece, 1)
    salted = df.withColumn(
        "_salt",
        F.when(hot_keys.holds(), F.spark_partition_id() % num_salts).otherwise(0),
    )
    replicated = table.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(hot_keys.holds(), num_salts - 1).otherwise(0))
        ),
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
