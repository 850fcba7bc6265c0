from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cinderwatch.llm import queries, queries_sql
from cinderwatch.llm.exact_dedup import ExactDeduplicator, deduplicate
from cinderwatch.sources.folders import Folder
from tests.compare import assert_same_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends a `{doc_id: text}` mapping to the `in` directory as one Parquet file."""

    def append_batch(texts_by_id):
        rows = [(doc_id, text, "en", "a") for doc_id, text in texts_by_id.items()]
        documents(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/in", "append")

    return append_batch


def test_sample_duplicates_match_reference_sql(spark, medium_data, run_sql):
    expected = run_sql(
        queries_sql.EXACT_DUPLICATES, documents=queries.documents(spark, medium_data)
    )
    assert_same_rows(queries.exact_duplicates(spark, medium_data), expected)


def test_deduplicates_edge_case_rows_and_hot_key(spark, run_sql, as_if_large):
    docs_df = documents(
        spark,
        ["é", "É", LONG_TEXT.upper(), LONG_TEXT + " ", *["hot"] * 300, *EDGE_CASE_ROWS],
    )
    deduplicator = deduplicate(docs_df)
    expected = run_sql(queries_sql.EXACT_DUPLICATES, documents=docs_df)
    assert_same_rows(deduplicator.report(spark), expected)
    deduplicated_df = deduplicator.survivors(spark)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id, _, _, kept, _ in expected if kept],
    )


def test_recovers_state_after_restarts_and_crashes(
    spark, arrive, tmp_path, monkeypatch
):
    original_publish = Folder.publish
    original_conf = spark.conf.getAll

    def publish_then_crash(folder, staging_path, name):
        original_publish(folder, staging_path, name)
        if name.endswith("-000000000001"):
            raise OSError("crash")

    monkeypatch.setattr(Folder, "publish", publish_then_crash)
    deduplicator = ExactDeduplicator(f"{tmp_path}/in", f"{tmp_path}/work")
    arrive({5: "old", 1: "rare"})
    deduplicator.catch_up(spark)
    arrive({9: "OLD", 2: "old", 3: "new"})
    for _ in ("after hashing", "after matching"):
        with pytest.raises(StreamingQueryException, match="crash"):
            deduplicator.catch_up(spark)
    deduplicator.catch_up(spark)
    expected = [
        (5, 9, 3, False),
        (1, 1, 1, True),
        (9, 9, 3, True),
        (2, 9, 3, False),
        (3, 3, 1, True),
    ]
    assert_same_rows(deduplicator.report(spark).drop("digest"), expected)
    assert any(Path(deduplicator.folder).glob("matching/state/0/*/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_hash_collisions_do_not_merge_distinct_texts(spark, arrive, tmp_path, run_sql):
    deduplicator = ExactDeduplicator(
        f"{tmp_path}/in",
        f"{tmp_path}/work",
        digest=lambda text: F.substring(text, 1, 1),
    )
    for texts_by_id in (
        {1: "aa", 2: "ab", 3: "AA", 4: ""},
        {5: "ab", 6: "ac", 7: None},
    ):
        arrive(texts_by_id)
        deduplicator.catch_up(spark)
    expected = run_sql(
        queries_sql.EXACT_DUPLICATES, documents=spark.read.parquet(deduplicator.source)
    )
    assert_same_rows(
        deduplicator.report(spark).drop("digest"), [row[:-1] for row in expected]
    )


def test_digest_match_raises_when_original_is_unreadable(spark, arrive, tmp_path):
    documents(spark, ["text"]).write.parquet(f"{tmp_path}/elsewhere")
    ExactDeduplicator(f"{tmp_path}/elsewhere", f"{tmp_path}/work").catch_up(spark)
    arrive({1: "text"})
    with pytest.raises(StreamingQueryException, match="moved or changed"):
        ExactDeduplicator(f"{tmp_path}/in", f"{tmp_path}/work").catch_up(spark)
