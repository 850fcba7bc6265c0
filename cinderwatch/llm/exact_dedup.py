"""Exact deduplication as a stateful stream over an append-only directory of Parquet files.

Each new text is hashed once. Keyed state in RocksDB, with no TTL, maps each digest to its first
occurrence: the document id and a locator (file and row) for its text. A later document with the
same digest is a hash match, and is compared byte for byte with the text at that locator. This keeps
the state small, shuffles only matched texts, and prevents hash collisions from merging distinct texts.

The state is a streaming aggregate with partial aggregation before the shuffle, so even a hot key
that makes up a third of the corpus reaches the state store only once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.llm.columns import lower_ascii, or_empty, named_struct
from cinderwatch.operators.rows import broadcast_if_small, union_by_name
from cinderwatch.operators.skew import join_lookup
from cinderwatch.sources import BatchKey
from cinderwatch.sources.parquet_log import ParquetLog
from cinderwatch.streaming.runner import RunOptions, run_stream
from cinderwatch.workspace import ScratchSpace, new_unique_path, save

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Files are identified by a hash of their path to keep state and shuffle rows small.
_LOCATOR_TYPE = "struct<file:bigint,row:bigint>"
_ARRIVAL_SCHEMA = f"doc_id bigint, digest binary, locator {_LOCATOR_TYPE}, batch bigint"
# `clash` holds the text on a hash collision (its bytes differ from the first occurrence), and is otherwise null.
_MATCH_SCHEMA = f"doc_id bigint, digest binary, locator {_LOCATOR_TYPE}, first_id bigint, first_locator {_LOCATOR_TYPE}, clash binary"

_MAX_LISTED_FILES = 10_000
_UNLIMITED_FILE_AGE = "36500d"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's store preallocates megabytes of disk, regardless of its size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB config to the session, which is where Spark reads state store settings."""
    previous_config = {key: spark.conf.get(key, None) for key in _ROCKSDB_STATE_CONFIG}
    try:
        for key, value in _ROCKSDB_STATE_CONFIG.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_config.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return named_struct(
        file=F.xxhash64(metadata["file_path"]), row=metadata["row_index"]
    ).alias("locator")


def _normalised_content() -> Column:
    return lower_ascii(or_empty(F.col("text"))).cast("binary")


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally finds exact duplicate texts across all documents in `source`.

    `source` is a Parquet file or directory with `doc_id` and `text`; files may be added but not modified.
    `folder` stores the state and results, and must be accessible to all executors. Texts are duplicates
    if they are identical after lower-casing A-Z. Null is treated as an empty string.
    """

    source: str
    folder: str
    files_per_batch: int = 10_000
    digest: Callable[[Column], Column] = sha256

    @property
    def _arrivals(self) -> ParquetLog:
        return ParquetLog(f"{self.folder}/arrivals", _ARRIVAL_SCHEMA)

    @property
    def _hits(self) -> ParquetLog:
        return ParquetLog(f"{self.folder}/hits", _MATCH_SCHEMA)

    def catch_up(self, spark: SparkSession) -> None:
        """Process the files added since the last call. Safe to retry after a failure."""
        hash_options, match_options = (
            RunOptions(f"{self.folder}/{step}", attempts=1)
            for step in ("hashing", "matching")
        )
        run_stream(partial(self._digests, spark), self._log_arrivals, hash_options)
        with _use_rocksdb_state_store(spark):
            run_stream(
                partial(self._arrivals_and_state, spark),
                partial(self._check_hits, spark),
                match_options,
                "update",
            )

    def _digests(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(_DOCUMENT_SCHEMA)
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        docs = reader.parquet(self.source, recursiveFileLookup=True)
        return docs.select(
            "doc_id",
            self.digest(_normalised_content()).alias("digest"),
            _row_locator(docs),
        )

    def _log_arrivals(self, batch_df: DataFrame, batch_key: BatchKey) -> None:
        self._arrivals.append(
            batch_df.withColumn("batch", F.lit(batch_key.number).cast("long")),
            batch_key,
        )

    def _arrivals_and_state(self, spark: SparkSession) -> DataFrame:
        """Stream each batch's new rows, plus a row with the `first` occurrence of each repeated digest among them."""
        new_docs = self._arrivals.read_stream(spark)
        first_doc = F.min(F.struct("batch", "locator", "doc_id")).alias("first")
        state = new_docs.groupBy("digest").agg(first_doc, F.count("*").alias("seen"))
        return union_by_name(new_docs, state.where(F.col("seen") > 1))

    def _check_hits(
        self, spark: SparkSession, batch_df: DataFrame, batch_key: BatchKey
    ) -> None:
        with ScratchSpace(spark) as scratch:
            batch_df = scratch.save(batch_df)
            first_docs = batch_df.where(F.col("first").isNotNull()).select(
                "digest",
                F.col("first.doc_id").alias("first_id"),
                F.col("first.locator").alias("first_locator"),
            )
            new_docs = batch_df.where(F.col("first").isNull()).select(
                "doc_id", "digest", "locator"
            )
            is_first = F.col("locator") == F.col("first_locator")
            matches = join_lookup(new_docs, first_docs, "digest").where(~is_first)

            locators = scratch.save(
                union_by_name(
                    matches, first_docs.withColumn("locator", F.col("first_locator"))
                )
            )
            texts = self._with_content(locators, scratch)
            originals = texts.where(is_first).select(
                "first_locator", F.col("content").alias("original")
            )
            text_pairs = join_lookup(texts.where(~is_first), originals, "first_locator")
            collision_content = F.when(
                F.col("content") != F.col("original"), F.col("content")
            ).alias("clash")
            self._hits.append(
                text_pairs.select(*matches.columns, collision_content), batch_key
            )

    def _with_content(self, locators: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Add the `content` at each `locator`, reading only the referenced files unless there are too many to list."""
        source_df = ParquetLog(self.source, _DOCUMENT_SCHEMA).read(
            locators.sparkSession
        )
        docs = source_df.select(_row_locator(source_df), "text")
        file_ids = [
            row.file
            for row in locators.select("locator.file")
            .distinct()
            .limit(_MAX_LISTED_FILES + 1)
            .collect()
        ]
        if len(file_ids) <= _MAX_LISTED_FILES:
            docs = docs.where(F.col("locator.file").isin(file_ids))
        joined = docs.join(broadcast_if_small(locators), "locator").select(
            *locators.columns, _normalised_content().alias("content")
        )
        if (joined := scratch.save(joined)).count() != locators.count():
            raise OSError(
                f"Files under {self.source} were moved or changed after they had been read."
            )
        return joined

    def _groups(self, spark: SparkSession) -> DataFrame:
        """Return the canonical document (`keeper`) and `group_size` for each `locator` with a repeated digest."""
        matches = self._hits.read(spark)
        first_docs = matches.select(
            "digest",
            F.col("first_id").alias("doc_id"),
            F.col("first_locator").alias("locator"),
        )
        members = union_by_name(matches, first_docs.distinct()).select(
            "doc_id", "locator", F.struct("digest", "clash").alias("text")
        )
        with ScratchSpace(spark) as scratch:
            canonical_doc = F.max(F.struct("doc_id", "locator")).alias("keeper")
            groups = scratch.save(
                members.groupBy("text").agg(
                    canonical_doc, F.count("*").alias("group_size")
                )
            )
            return save(
                join_lookup(members, groups, "text").select(
                    "locator", "keeper", "group_size"
                )
            )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per processed document: `doc_id`, `keep_id`, `group_size`, `kept` and hex `digest`.

        Each duplicate group keeps exactly one row, the one with the largest `doc_id`. Null ids sort
        lowest, and ties go to the row with the largest locator.
        """
        docs = self._arrivals.read(spark).join(self._groups(spark), "locator", "left")
        canonical_doc = F.coalesce("keeper", F.struct("doc_id", "locator"))
        return docs.select(
            "doc_id",
            canonical_doc["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical_doc["locator"] == F.col("locator")).alias("kept"),
            F.lower(F.hex("digest")).alias("digest"),
        )

    def survivors(self, spark: SparkSession) -> DataFrame:
        """Return `source` with all its columns, excluding the rows that `report` marks as not kept."""
        duplicates = (
            self._groups(spark)
            .where(F.col("keeper.locator") != F.col("locator"))
            .select("locator")
        )
        docs = ParquetLog(self.source).read(spark)
        rows = docs.select(_row_locator(docs), F.struct("*").alias("row"))
        return rows.join(broadcast_if_small(duplicates), "locator", "anti").select(
            "row.*"
        )


def deduplicate(docs: DataFrame) -> ExactDeduplicator:
    """Write `docs` to shared storage, run a new deduplicator on that copy, and return the deduplicator.

    Empty input gives an empty `report` and `survivors`. Extra columns may have any name.
    """
    work_dir = new_unique_path(docs.sparkSession, "exact-dedup")
    deduplicator = ExactDeduplicator(f"{work_dir}/documents", work_dir)
    docs.write.parquet(deduplicator.source)
    deduplicator.catch_up(docs.sparkSession)
    return deduplicator
