from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinderwatch.llm import language, queries
from cinderwatch.llm.sampling import balanced_sample
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, prose


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (n, prose(rng, 80, lang), lang, "a") for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    return language.train_language_model(documents(spark, rows + EDGE_CASE_ROWS))


def predict(model, *texts):
    return model.predict(pa.array(texts)).to_pylist()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = queries.documents(spark, medium_data)
    result_df = queries.document_languages(spark, medium_data)
    outcomes = collect_rows(
        result_df.where("held_out")
        .join(docs_df, "doc_id")
        .selectExpr("lang = lang_pred", "rejected")
    )
    accuracy, rejection_rate = np.mean(outcomes, axis=0)
    assert len(outcomes) > 200 and accuracy >= 0.99 and rejection_rate <= 0.01

    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(F.col("lang"))
    docs_df.withColumns({"lang": masked_lang, "source": F.lit("")}).repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), result_df)


def test_unknown_scripts_are_rejected(model):
    predictions = predict(
        model,
        "Сегодня в лесу очень сухо и ветрено",
        "今天森林里非常干燥",
        prose(Random(2), 12, "fr"),
    )
    assert [prediction["rejected"] for prediction in predictions] == [True, True, False]
    assert {prediction["lang_pred"] for prediction in predictions} <= {*SYLLABLES}


def test_confidence_scores_are_calibrated():
    rng = Random(3)
    true_langs = rng.choices(["en", "de"], k=1600)
    labels = np.array(
        [
            lang if rng.random() < 0.8 else {"en": "de", "de": "en"}[lang]
            for lang in true_langs
        ]
    )
    texts = pa.array([prose(rng, 10, lang) for lang in true_langs])
    predictions = language.fit(
        texts[:1200], labels[:1200], language.LanguageTraining()
    ).predict(texts[1200:])
    accuracy = np.mean(np.array(predictions.field("lang_pred")) == labels[1200:])
    assert np.mean(predictions.field("score")) == pytest.approx(accuracy, abs=0.06)
    assert np.mean(predictions.field("rejected")) < 0.1


def test_long_text_is_not_truncated(model):
    rng = Random(4)
    assert (
        predict(model, f"{prose(rng, 5000, 'en')} {prose(rng, 15_000, 'de')}")[0][
            "lang_pred"
        ]
        == "de"
    )


def test_handles_edge_case_rows(spark, model):
    predictions = language.identify_language(
        documents(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in EDGE_CASE_ROWS]
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:4]] == [
        ("und", 0.0, True)
    ] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:]
    )
    assert predictions[7] == predictions[8]


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = language.train_language_model(documents(spark, []))
    predictions_df = language.identify_language(
        documents(spark, ["words", "123"]), untrained_model
    )
    assert collect_rows(predictions_df.select("lang_pred", "rejected")) == [
        ("und", False),
        ("und", True),
    ]
    assert (
        language.identify_language(documents(spark, []), untrained_model).collect()
        == []
    )


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id % 9 > 0 THEN 'common' END label"
    )
    counts = Counter(row.label for row in balanced_sample(df, 200).collect())
    assert (
        counts.keys() == {"rare", "common"}
        and counts["rare"] == 5
        and 70 <= counts["common"] <= 130
    )
