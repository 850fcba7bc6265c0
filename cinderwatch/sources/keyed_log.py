"""A keyed table that a streaming job updates by appending to a changelog, so write cost scales with batch size."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinderwatch.operators.rows import matching, union_by_name
from cinderwatch.sources import BatchKey
from cinderwatch.sources.folders import Folder

_KEYS_FILE = "_keys.json"
_CHANGES_PREFIX = "changes="
_FOLD_EVERY = 8

# The write version, whether the change inserted the key, and whether it deleted the key.
_CHANGE_METADATA_COLUMNS = ("_version", "_added", "_removed")


def _get_compaction_span(version: int) -> int:
    """Return how many versions a write covers: 8 for every 8th, 64 for every 64th, and so on; otherwise 1."""
    return (
        1
        if version % _FOLD_EVERY
        else _FOLD_EVERY * _get_compaction_span(version // _FOLD_EVERY)
    )


class KeyedLog:
    """A single-writer changelog with one Parquet directory per batch. Reads return the latest row per key.

    Directories are compacted periodically, so their count and the write amplification grow only
    logarithmically with the number of batches. An instance deletes only the superseded directories
    that it wrote itself, and waits until the next compaction so that active readers can finish.
    """

    def __init__(self, path: str, keys: Sequence[str] = ()):
        """`keys` is needed only for writing."""
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._written: set[str] = set()

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).is_marked(_KEYS_FILE) and bool(
            self._current_folders(spark)
        )

    def has_applied(self, spark: SparkSession, batch_key: BatchKey) -> bool:
        """Return whether `batch_key` is the last committed batch, the only one a stream can replay."""
        return max(self._current_folders(spark).values(), default="").endswith(
            batch_key.name
        )

    def read(
        self,
        spark: SparkSession,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current snapshot. `key_filter` can filter on key columns before the shuffle."""
        active_dirs = self._current_folders(spark)
        if not active_dirs:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        keys, changes = self._changes(spark, [*active_dirs.values()])
        latest_df = (
            _get_latest_changes(key_filter(changes), keys)
            if len(active_dirs) > 1
            else key_filter(changes)
        )
        return latest_df.where(~F.col("_removed")).select(
            *changes.drop(*_CHANGE_METADATA_COLUMNS).columns
        )

    def rows_for(self, batch_df: DataFrame, *keys: str) -> DataFrame:
        """Return the current rows matching `batch_df` on `keys` (default: all keys). Empty before the first write."""
        spark = batch_df.sparkSession
        if not self.exists(spark):
            return batch_df.limit(0)
        return self.read(
            spark, lambda df: matching(df, batch_df.select(*(keys or self.keys)))
        )

    def upsert(self, df: DataFrame, batch_key: BatchKey) -> None:
        """Insert the rows of `df`, replacing any existing rows with the same key."""
        self._append(
            df.withColumns({"_added": F.lit(False), "_removed": F.lit(False)}),
            batch_key,
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_key: BatchKey) -> None:
        """Replace the current rows in `old_df` with `new_df`, writing only the differences."""
        if not self.exists(new_df.sparkSession):
            self.upsert(new_df, batch_key)
            return
        row = F.struct(*new_df.columns)
        old = F.col("_old")
        new = F.col("_new")
        diff_df = (
            union_by_name(
                old_df.select(*self.keys, row.alias("_old")),
                new_df.select(*self.keys, row.alias("_new")),
            )
            .groupBy(*self.keys)
            .agg(F.max(old).alias("_old"), F.max(new).alias("_new"))
            .where(~old.eqNullSafe(new))
            .withColumn("_row", F.coalesce(new, old))
        )
        self._append(
            diff_df.select(
                "_row.*", old.isNull().alias("_added"), new.isNull().alias("_removed")
            ),
            batch_key,
        )

    def _current_folders(self, spark: SparkSession) -> dict[int, str]:
        names = (
            name
            for name in Folder(spark, self.path).names_in("")
            if name.startswith(_CHANGES_PREFIX)
        )
        dirs_by_version = {
            int(name.removeprefix(_CHANGES_PREFIX).partition("-")[0]): name
            for name in names
        }
        active_dirs = {}
        version = max(dirs_by_version, default=0)
        while version:
            active_dirs[version] = dirs_by_version[version]
            version -= _get_compaction_span(version)
        return active_dirs

    def _changes(
        self, spark: SparkSession, dir_names: Sequence[str]
    ) -> tuple[list[str], DataFrame]:
        metadata = json.loads(Folder(spark, self.path).read_text(_KEYS_FILE))
        paths = (f"{self.path}/{name}" for name in dir_names)
        return metadata["keys"], spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(*paths)

    def _append(self, changes: DataFrame, batch_key: BatchKey) -> None:
        spark = changes.sparkSession
        if self.has_applied(spark, batch_key):
            return
        root = Folder(spark, self.path)
        active_dirs = self._current_folders(spark)
        version = max(active_dirs, default=0) + 1
        staging_name = f"_draft-{uuid.uuid4().hex}"
        changes = changes.withColumn("_version", F.lit(version).cast("long"))
        if not root.exists(_KEYS_FILE):
            root.write_text(
                staging_name,
                json.dumps({"keys": self.keys, "schema": changes.schema.jsonValue()}),
            )
            root.publish(staging_name, _KEYS_FILE)
        if dirs_to_compact := [
            name
            for dir_version, name in active_dirs.items()
            if dir_version > version - _get_compaction_span(version)
        ]:
            # Sort by key so that lookups can skip most of the data in a large directory.
            changes = _get_latest_changes(
                union_by_name(self._changes(spark, dirs_to_compact)[1], changes),
                self.keys,
            ).sort(*self.keys)
            for name in self._written.difference(active_dirs.values()):
                root.remove(name)
                self._written.remove(name)

        name = f"{_CHANGES_PREFIX}{version:012d}-{batch_key.name}"
        changes.write.parquet(f"{self.path}/{staging_name}")
        root.publish(staging_name, name)
        self._written.add(name)


def _get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, dropping keys that were inserted and then deleted within `changes`."""
    latest_change = F.max_by(F.struct(*changes.columns), "_version").alias("_last")
    return (
        changes.groupBy(*keys)
        .agg(latest_change, F.min_by("_added", "_version").alias("_came"))
        .where(~(F.col("_came") & F.col("_last._removed")))
        .select(F.col("_last").withField("_added", F.col("_came")).alias("_last"))
        .select("_last.*")
    )
