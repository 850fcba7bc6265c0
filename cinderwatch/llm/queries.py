"""Queries that run each corpus operator on a full table, all with the signature `(spark, data_dir)`.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source), `pages.parquet` (page_id, url) and
`labels.parquet` (doc_id, toxic). Vocabularies are loaded from the directory set by `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.llm import (
    bpe,
    language,
    licenses,
    packing,
    quality,
    token_counts,
    toxicity,
    urls,
)
from cinderwatch.llm.exact_dedup import ExactDeduplicator
from cinderwatch.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from cinderwatch.llm.tokenizing import ID_TYPE, Tokenizer, resolve_tokenizer_path
from cinderwatch.operators.rows import spread
from cinderwatch.workspace import new_unique_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)

# License signatures whose matches are always reported, even when suppressed by a longer match.
BASE_LICENSE_PHRASES = ("cc by", "general public license", "all rights reserved")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is in the fold held out from training. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new rollup and return document, byte and token counts per source, language and tokenizer version."""
    tokenizer = Tokenizer.load(resolve_tokenizer_path(TOKENIZER_FILE))
    counts = token_counts.count_tokens(spread(documents(spark, data_dir)), tokenizer)
    rollup = token_counts.TokenRollup(new_unique_path(spark, "token-totals"))
    rollup.commit(0, token_counts.inserted(counts))
    return rollup.totals(spark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = language.identify_language(
        spread(docs), language.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_path(RANK_FILE))
    return bpe.round_trip(spread(documents(spark, data_dir)), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES`, and verdict."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    verdicts = urls.apply_url_rules(pages, urls.build_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and verdict; `base_failed` flags those too short or too repetitive."""
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return quality.evaluate_quality(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "failed_rules",
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of `docs` a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    pieces = packing.split_into_pieces(
        docs, Tokenizer.load(resolve_tokenizer_path(TOKENIZER_FILE))
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(spread(documents(spark, data_dir)))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact duplicate is retained for each document. The stream reads the table's files in place."""
    deduplicator = ExactDeduplicator(
        table_path(data_dir, "documents"), new_unique_path(spark, "exact-dedup")
    )
    deduplicator.catch_up(spark)
    return deduplicator.report(spark).withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` split."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = toxicity.train_toxicity_model(
        docs, spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    )
    return toxicity.score_toxicity(spread(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "worst_window_start",
        "worst_window_score",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and positions of its `BASE_LICENSE_PHRASES` matches."""
    base_matches = F.filter(
        "matches", lambda match: match["pattern"].isin(*BASE_LICENSE_PHRASES)
    )
    return licenses.scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_matches["first_word"]).cast("long").alias("last_word"),
        licenses.join_labels(base_matches).alias("base_labels"),
        licenses.join_labels(F.concat(base_matches, "detections")).alias("labels"),
        "score",
    )
