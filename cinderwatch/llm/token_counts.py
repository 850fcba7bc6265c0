"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

An update only processes the documents that changed. Their signed counts are partially aggregated in
each task before the shuffle, so a source that dominates the corpus does not cause skew.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.llm.columns import or_empty, named_struct, with_struct_fields
from cinderwatch.llm.tokenizing import ID_TYPE, Tokenizer
from cinderwatch.operators.rows import union_by_name
from cinderwatch.sources.folders import Folder

KEY_COLUMNS = ("source", "lang", "tokenizer")
TOTAL_COLUMNS = ("n_docs", "n_bytes", "n_tokens")

_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in KEY_COLUMNS),
        *(f"{total} bigint" for total in TOTAL_COLUMNS),
    ]
)
_BATCH_PREFIX = "batch="


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the `tokenizer` version and the `n_bytes` and `n_tokens` of the full `text`. Null text counts as 0."""
    text = or_empty(F.col("text"))
    n_tokens = (F.octet_length(tokenizer.ids(text)) / ID_TYPE.itemsize).cast("long")
    counts = named_struct(
        tokenizer=F.lit(tokenizer.version),
        n_bytes=F.octet_length(text).cast("long"),
        n_tokens=n_tokens,
    )
    return with_struct_fields(docs, counts)


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = {
        "n_docs": F.lit(1),
        "n_bytes": F.zeroifnull("n_bytes"),
        "n_tokens": F.zeroifnull("n_tokens"),
    }
    return counts.select(
        *(F.col(key).cast("string").alias(key) for key in KEY_COLUMNS),
        *((sign * metric.cast("long")).alias(name) for name, metric in metrics.items()),
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for the output of `count_tokens`. Rows are not deduplicated."""
    return _to_signed_deltas(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def compute_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose counts, source, language or tokenizer have changed."""
    return union_by_name(deleted(before), inserted(after))


@dataclass(frozen=True)
class TokenRollup:
    """Stores a snapshot of the totals after each batch in `<path>/batch=<number>`. Assumes a single writer.

    A null source or language is a valid grouping key. Keys whose totals are all zero are dropped.
    """

    path: str

    def batches(self, spark: SparkSession) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = Folder(spark, self.path).names_in("")
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def totals(self, spark: SparkSession) -> DataFrame:
        """Return the latest `n_docs`, `n_bytes` and `n_tokens` per key. Empty before the first commit."""
        if batch_ids := self.batches(spark):
            return spark.read.schema(_SCHEMA).parquet(
                f"{self.path}/{_BATCH_PREFIX}{batch_ids[-1]}"
            )
        return spark.createDataFrame([], _SCHEMA)

    def commit(self, batch_id: int, deltas: DataFrame, *more_deltas: DataFrame) -> bool:
        """Apply the deltas atomically as one batch. Return False if the batch was already committed.

        Batch ids must be increasing, as with `foreachBatch`. Deltas that would make a total
        negative raise an error and leave the totals unchanged.
        """
        spark = deltas.sparkSession
        committed = self.batches(spark)
        if batch_id in committed:
            return False
        if committed and batch_id < committed[-1]:
            raise ValueError(
                f"Batch {batch_id} comes too late: {self.path} is at batch {committed[-1]}."
            )

        grouped = union_by_name(self.totals(spark), deltas, *more_deltas).groupBy(
            *KEY_COLUMNS
        )
        error = F.raise_error(
            F.concat_ws(" ", F.lit("More was deleted than inserted for"), *KEY_COLUMNS)
        )
        is_nonzero = F.when(F.least(*TOTAL_COLUMNS) < 0, error).otherwise(
            F.greatest(*TOTAL_COLUMNS) > 0
        )
        folder = Folder(spark, self.path)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        totals = grouped.agg(
            *(F.sum(total).alias(total) for total in TOTAL_COLUMNS)
        ).where(is_nonzero)
        totals.write.parquet(f"{folder.path}/{staging_dir}")
        folder.publish(staging_dir, f"{_BATCH_PREFIX}{batch_id}")
        return True
