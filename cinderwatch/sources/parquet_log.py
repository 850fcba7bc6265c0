"""An append-only Parquet table that serves as a topic, a results table or an alert log."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.sources import MESSAGE_SCHEMA, BatchKey
from cinderwatch.sources.folders import Folder

_DELIVERY_PREFIX = "delivery="
_DATE_PREFIX = "delivery_date="
# Partition date used for empty batches.
_DEFAULT_PARTITION_DATE = "1970-01-01"


@dataclass(frozen=True)
class ParquetLog:
    """A Parquet log with one directory per batch. Appends are atomic and idempotent.

    This class can read any Parquet file or directory. `schema` is required for streaming, and
    `files_per_batch` limits the number of files per micro-batch. That limit can split an appended
    batch across micro-batches, so jobs that depend on arrival order reject it.

    With `dated_by`, batches are partitioned by `delivery_date`, the date of each batch's maximum
    value in that column. Readers can then prune by date, and deployments can archive whole days.
    """

    path: str
    schema: str | None = None
    files_per_batch: int | None = None
    dated_by: str | None = None

    def append(self, df: DataFrame, batch_key: BatchKey) -> None:
        root = Folder(df.sparkSession, self.path)
        batch_dir = f"{_DELIVERY_PREFIX}{batch_key.name}"
        if self.dated_by:
            partition_date = df.agg(
                F.max(self.dated_by).cast("date").cast("string")
            ).first()[0]
            batch_dir = (
                f"{_DATE_PREFIX}{partition_date or _DEFAULT_PARTITION_DATE}/{batch_dir}"
            )
        if root.exists(batch_dir):
            return
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        df.write.parquet(f"{root.path}/{staging_dir}")
        root.publish(staging_dir, batch_dir)

    def deliveries(self, spark: SparkSession) -> list[ParquetLog]:
        """Return each batch as a separate table, sorted by name. Only applies to logs without date partitions."""
        names = sorted(
            name
            for name in Folder(spark, self.path).names_in("")
            if name.startswith(_DELIVERY_PREFIX)
        )
        return [ParquetLog(f"{self.path}/{name}", self.schema) for name in names]

    def read(self, spark: SparkSession, since: date | None = None) -> DataFrame:
        """Read all rows, or only the date partitions on or after `since`. Files in other partitions are not listed."""
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        paths = [self.path]
        if since:
            partition_dirs = (
                name
                for name in Folder(spark, self.path).names_in("")
                if name.startswith(_DATE_PREFIX)
            )
            paths = [
                f"{self.path}/{name}"
                for name in partition_dirs
                if name >= f"{_DATE_PREFIX}{since}"
            ]
        return reader.parquet(*paths, recursiveFileLookup=True)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.schema is None:
            raise ValueError(f"Streaming from {self.path} needs a declared schema.")
        reader = spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path, recursiveFileLookup=True)


def file_topic(path: str, files_per_batch: int | None = None) -> ParquetLog:
    """Return a file-backed topic of raw messages, for deployments without a broker."""
    return ParquetLog(path, MESSAGE_SCHEMA, files_per_batch)
