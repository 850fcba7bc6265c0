"""Read camera images from directories."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.operators.rows import union_by_name
from cinderwatch.sources.folders import Folder
from cinderwatch.workspace import save

# JPEG start-of-image (SOI) and end-of-image (EOI) markers.
JPEG_START = b"\xff\xd8"
JPEG_END = b"\xff\xd9"

_PATHS_PER_TASK = 4_000
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 2**20


def is_whole_jpeg(content_col: str) -> Column:
    return (F.substring(content_col, 1, 2) == JPEG_START) & (
        F.substring(content_col, -2, 2) == JPEG_END
    )


def _is_hidden(name: bytes) -> bool:
    """Return whether Spark's file sources would skip a file or directory with this name."""
    return (
        name.startswith(b".")
        or (name.startswith(b"_") and b"=" not in name)
        or name.endswith(b"._COPYING_")
    )


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_images_and_subdirs() -> Iterator[dict]:
        for directory in _iter_paths(batches):
            with os.scandir(directory) as entries:
                for entry in entries:
                    if _is_hidden(entry.name):
                        continue
                    if entry.is_dir() or (
                        entry.name.endswith(b".jpg") and entry.is_file()
                    ):
                        yield {"path": entry.path, "is_folder": entry.is_dir()}

    listing = iter_images_and_subdirs()
    while rows := [*islice(listing, _NAMES_PER_BATCH)]:
        yield pa.RecordBatch.from_pylist(rows)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path in _iter_paths(batches):
        with open(path, "rb", buffering=0) as file:
            content = file.readall()
        rows.append({"path": path, "length": len(content), "content": content})
        batch_bytes += len(content)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _partition_paths(entries: DataFrame, num_paths: int) -> DataFrame:
    """Range-partition and sort the paths, with at least one partition per core if there are enough paths."""
    num_cores = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_cores, num_paths), math.ceil(num_paths / _PATHS_PER_TASK)
    )
    return (
        entries.select("path")
        .repartitionByRange(num_partitions, "path")
        .sortWithinPartitions("path")
    )


def _read_mounted_images(spark: SparkSession, root: str) -> DataFrame:
    """List directories breadth-first and read the images on the executors. Only counts reach the driver."""

    def list_entries(dirs_df: DataFrame) -> DataFrame:
        return save(dirs_df.mapInArrow(_list_folders, "path binary, is_folder boolean"))

    levels = [
        list_entries(
            spark.range(1, numPartitions=1).select(F.lit(root.encode()).alias("path"))
        )
    ]
    while num_dirs := (dirs_df := levels[-1].where("is_folder")).count():
        levels.append(list_entries(_partition_paths(dirs_df, num_dirs)))
    paths_df = union_by_name(*levels).where(~F.col("is_folder"))
    files_df = _partition_paths(paths_df, paths_df.count()).mapInArrow(
        _read_files, "path binary, length bigint, content binary"
    )
    return files_df.withColumn(
        "path", F.concat(F.lit("file:"), F.col("path").cast("string"))
    )


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read one row per non-empty `.jpg` file under `path`, without decoding the images.

    `frame_id` is the file name without its extension, or null if that is not an integer.

    Spark's `binaryFile` source lists every file on the driver and starts a task per 32 small files,
    so it is only used when `path` is not a mounted directory: other file systems, globs and single files.
    """
    if root := Folder(spark, path).mounted_path():
        files_df = _read_mounted_images(spark, root)
    else:
        files_df = spark.read.format("binaryFile").load(
            path, pathGlobFilter="*.jpg", recursiveFileLookup=True
        )
    return files_df.where(F.col("length") > 0).select(
        F.regexp_extract("path", r"/(-?[0-9]+)\.jpg$", 1)
        .try_cast("long")
        .alias("frame_id"),
        "path",
        F.col("length").alias("byte_count"),
        F.sha2("content", 256).alias("digest"),
        is_whole_jpeg("content").alias("is_whole_jpeg"),
        "content",
    )
