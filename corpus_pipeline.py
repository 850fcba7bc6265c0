"""Build a training sequence plan from raw documents: two filters, exact and near deduplication, and packing.

Each stage is a function of `(spark, docs, sf_dir)` and processes the full output of the previous stage.
No stage reads other tables from the data directory `sf_dir`. All but the last return rows of `docs`
unchanged, including any extra columns, and all return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.llm import exact_dedup, language, near_dedup, quality, queries
from cinderwatch.workspace import save


def _pack_text_and_row(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct, so that an operator's output columns cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on `lang`, and drop documents with no letters or no confident match."""
    identified = language.identify_language(
        _pack_text_and_row(docs), language.train_language_model(docs)
    )
    return identified.where(~F.col("rejected")).select("row.*")


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return (
        quality.evaluate_quality(_pack_text_and_row(docs)).where("kept").select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.deduplicate(docs).survivors(spark)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 2,048 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified),
    ("quality_rules", keep_well_formed),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared folder."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
