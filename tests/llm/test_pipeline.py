from random import Random

import corpus_pipeline
from cinderwatch.workspace import save
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, prose

PLAN_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def test_each_stage_removes_only_expected_documents(spark):
    rng = Random(1)
    clean_rows = [
        (n, prose(rng, 120, lang), lang, "a")
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    # Synthetic bad records: an unknown script, a low-quality text, an exact duplicate and a near duplicate.
    bad_texts = [
        "лес горит " * 30,
        prose(rng, 60).replace(" ", "### "),
        clean_rows[0][1].title(),
        clean_rows[3][1] + " indeed",
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *((100 + n, text, None, None) for n, text in enumerate(bad_texts)),
            *EDGE_CASE_ROWS[:4],
        ],
    )

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs_df = set(docs_df.collect()), save(stage(spark, docs_df, ""))
        assert set(docs_df.collect()) <= input_rows
        removed_ids[name] = {row.doc_id for row in input_rows - set(docs_df.collect())}
    assert removed_ids == {
        "language_id": {100, 900, 901, 902, 903},
        "quality_rules": {101},
        "exact_dedup": {0},
        "near_dedup": {103},
    }
    plan_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert plan_df.columns == PLAN_COLUMNS and sorted(
        row.doc_id for row in plan_df.collect()
    ) == [*range(1, 45), 102]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert plan_df.columns == PLAN_COLUMNS and plan_df.isEmpty()


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    duplicate_row = (None, prose(Random(2), 3000), "en", None)
    documents(spark, [*EDGE_CASE_ROWS, duplicate_row, duplicate_row]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plan_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(plan_rows) > 1 and sorted(
        (row.piece, row.doc_id) for row in plan_rows
    ) == [(n, None) for n in range(len(plan_rows))]
