"""A plain Parquet table that a batch job can overwrite, in full or by date partition, without risking data loss.

Spark's `overwrite` mode deletes the old data before the write completes, and cannot read from the table
it overwrites. This module writes to a hidden staging directory first, then swaps the data in with renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinderwatch.operators.rows import get_shuffle_partitions
from cinderwatch.sources import BatchKey
from cinderwatch.sources.folders import Folder
from cinderwatch.workspace import truncate_lineage

# Takes a table's current rows and the incoming changes, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_SCHEMA_FILE = "_schema.json"
_SWAP_DIR = "_swap"
_REPLACED_DIR = "_replaced"

# Each task writes a file to every partition it has rows for. Above this many tasks, a rebalance
# shuffle that coalesces small partitions and splits large ones is cheaper than the extra small files.
_MAX_UNBALANCED_TASKS = 64


def _list_data_entries(root: Folder, name: str) -> list[str]:
    return [entry for entry in root.names_in(name) if not entry.startswith(("_", "."))]


@dataclass(frozen=True)
class PublishedTable:
    """A Parquet table at `path`, optionally partitioned by the non-null date column `partition_by`.

    Any Parquet reader can read it, but only one job may write at a time. Writes never delete data:
    replaced files move to `_replaced`, which readers skip, until the deployment's retention job removes them.
    """

    path: str
    partition_by: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).is_marked(_SCHEMA_FILE, _SWAP_DIR)

    def read(self, spark: SparkSession) -> DataFrame:
        root = Folder(spark, self.path)
        if root.exists(_SWAP_DIR):
            raise OSError(
                f"{self.path} is half replaced. If its job has stopped, run it again or call recover()."
            )
        if not root.exists(_SCHEMA_FILE):
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        schema = StructType.fromJson(json.loads(root.read_text(_SCHEMA_FILE)))
        return spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        delivery: BatchKey | None = None,
    ) -> PublishedTable:
        """Overwrite the table with `df`. Given `partitions`, overwrite only those and the partitions in `df`.

        The write is skipped if `delivery` matches the batch key of the previous write.
        """
        spark = df.sparkSession
        root = Folder(spark, self.path)
        write_id = uuid.uuid4().hex
        if self.recover(spark)._has_applied(spark, delivery):
            return self
        if (existing_entries := _list_data_entries(root, "")) and not root.exists(
            _SCHEMA_FILE
        ):
            raise FileExistsError(
                f"{self.path} holds files that no job of this library has written."
            )

        staging_dir = f"_draft-{write_id}"
        if self.partition_by and get_shuffle_partitions(df) > _MAX_UNBALANCED_TASKS:
            df = df.hint("rebalance", self.partition_by)
        df.write.parquet(
            f"{root.path}/{staging_dir}/new", partitionBy=self.partition_by
        )
        if partitions is not None:
            partition_dirs = {f"{self.partition_by}={value}" for value in partitions}
            existing_entries = partition_dirs.union(
                _list_data_entries(root, f"{staging_dir}/new")
            ).intersection(existing_entries)
        metadata = df.schema.jsonValue() | {"delivery": delivery and delivery.name}
        root.write_text(f"{staging_dir}/new/{_SCHEMA_FILE}", json.dumps(metadata))
        entries_to_replace = (
            [*existing_entries, _SCHEMA_FILE] if root.exists(_SCHEMA_FILE) else []
        )
        root.write_text(
            f"{staging_dir}/plan.json",
            json.dumps({"name": write_id, "outgoing": entries_to_replace}),
        )
        root.publish(staging_dir, _SWAP_DIR)
        return self.recover(spark)

    def upsert(
        self, changes: DataFrame, merge: MergeFunction, delivery: BatchKey | None = None
    ) -> PublishedTable:
        """Rewrite the partitions affected by `changes` using `merge`, or create the table if it does not exist."""
        spark = changes.sparkSession
        if not self.recover(spark).exists(spark):
            return self.replace(changes, delivery=delivery)
        if self._has_applied(spark, delivery):
            return self
        changes = truncate_lineage(changes)
        current_df = self.read(spark)
        affected_partitions = None
        if self.partition_by:
            affected_partitions = self.partitions_of(changes)
            current_df = current_df.where(
                F.col(self.partition_by).cast("string").isin(affected_partitions)
            )
        return self.replace(merge(current_df, changes), affected_partitions, delivery)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        return [
            value
            for (value,) in df.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def recover(self, spark: SparkSession) -> PublishedTable:
        """Complete the pending swap of a fully staged write, if any. Each step is safe to retry after a crash."""
        root = Folder(spark, self.path)
        if root.exists(_SWAP_DIR):
            plan = json.loads(root.read_text(f"{_SWAP_DIR}/plan.json"))
            entries_to_replace = set(plan["outgoing"])
            for entry in sorted(
                entries_to_replace.union(
                    _list_data_entries(root, f"{_SWAP_DIR}/new"), [_SCHEMA_FILE]
                )
            ):
                if entry in entries_to_replace and not root.exists(
                    f"{_SWAP_DIR}/old/{entry}"
                ):
                    root.publish(entry, f"{_SWAP_DIR}/old/{entry}")
                if root.exists(f"{_SWAP_DIR}/new/{entry}"):
                    root.publish(f"{_SWAP_DIR}/new/{entry}", entry)
            root.publish(_SWAP_DIR, f"{_REPLACED_DIR}/{plan['name']}")
        return self

    def _has_applied(self, spark: SparkSession, delivery: BatchKey | None) -> bool:
        root = Folder(spark, self.path)
        if delivery is None or not root.exists(_SCHEMA_FILE):
            return False
        return json.loads(root.read_text(_SCHEMA_FILE))["delivery"] == delivery.name
