"""Scratch space on the cluster's shared storage, so that intermediate data survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinderwatch.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinderwatch-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    logging.getLogger(__name__).info("Using %s", path)
    return path


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so that later steps can reuse the result."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def _materialize_at(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save(rows: DataFrame) -> DataFrame:
    """Like `truncate_lineage`, but write compressed Parquet, which gives the planner accurate size statistics."""
    return _materialize_at(
        rows.sparkSession, rows, new_unique_path(rows.sparkSession, "table")
    )


class ScratchSpace:
    """Context manager for a computation's intermediate tables, all of which are deleted on exit.

    Iterative algorithms need these rather than checkpoints. A checkpoint inherits its plan's size estimate,
    and joins multiply estimates until planning stalls. Writing a table resets the estimate to its actual size.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, new_unique_path(spark, "scratch"))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove("")

    def save(self, rows: DataFrame) -> DataFrame:
        name = uuid.uuid4().hex
        saved = _materialize_at(self._spark, rows, f"{self._folder.path}/{name}")
        self._names[saved] = name
        return saved

    def extend(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Append `rows` to a table returned by `save`, without rewriting it, and return the full table."""
        name = self._names.pop(table)
        rows.select(*table.columns).write.parquet(
            f"{self._folder.path}/{name}", "append"
        )
        extended = self._spark.read.schema(table.schema).parquet(
            f"{self._folder.path}/{name}"
        )
        self._names[extended] = name
        return extended

    def discard(self, table: DataFrame) -> None:
        """Delete a table returned by `save`. Call this once nothing will read it again."""
        self._folder.remove(self._names.pop(table))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block, for reuse across several outputs. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
