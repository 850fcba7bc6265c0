from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cinderwatch.llm import queries, recurrent, toxicity
from cinderwatch.llm.batches import lengths_to_offsets
from cinderwatch.llm.words import Bags
from tests.awkward_tables import create_df
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic placeholders for toxic words.
INSULTS = ["grobnik", "splurgle", "mudwump"]


def insulting(rng, words):
    parts = prose(rng, words).split()
    for _ in range(2 + words // 40):
        parts.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(parts)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        (insulting if n % 5 == 0 else prose)(rng, rng.randint(5, 150))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
        (906, 0),
        (999, 1),
    ]
    training_config = toxicity.ToxicityTraining(buckets=2**16, steps=150)
    return toxicity.train_toxicity_model(
        documents(spark, texts + EDGE_CASE_ROWS),
        create_df(spark, LABELS_SCHEMA, labels),
        training_config,
    )


def predict(model, *texts):
    return model.predict(pa.array(texts)).to_pylist()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_parameters = recurrent.init_parameters(3, 2, rng)
    parameters = {
        name: rng.normal(size=value.shape) for name, value in initial_parameters.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    weights = rng.normal(size=4)
    gradients, input_gradients = recurrent.window_logits(parameters, inputs, mask)[1](
        weights
    )

    for values, gradient in [
        *((parameters[name], gradients[name]) for name in parameters),
        (inputs, input_gradients),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.window_logits(parameters, inputs, mask)[0] @ weights
                )
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    sizes = [0, 1, 47, 48, 49, 0, 80, 81, 1000]
    windows = toxicity.Windows.over(
        Bags(np.arange(sum(sizes)), lengths_to_offsets(sizes))
    )
    ids, mask = windows.words(slice(None))
    assert np.diff(windows.offsets).tolist() == [0, 1, 1, 1, 2, 0, 2, 3, 31]
    assert np.unique(ids[mask]).tolist() == [*range(sum(sizes))]
    assert (np.repeat(np.arange(len(sizes)), sizes)[ids] == windows.owners).all()


def test_generalizes_to_unseen_texts_and_spellings(model):
    rng = Random(2)
    toxic_texts = [
        *(insulting(rng, 60) for _ in range(30)),
        f"{prose(rng, 20)} GROBNIKS, splurgled {prose(rng, 20)}",
    ]
    assert all(prediction["predicted"] for prediction in predict(model, *toxic_texts))
    assert not any(
        prediction["predicted"]
        for prediction in predict(model, *(prose(rng, 60) for _ in range(30)))
    )


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_text = prose(Random(3), 30_000)
    clean_prediction, toxic_prediction = predict(
        model, clean_text, f"{clean_text} you grobnik and mudwump of a splurgle"
    )
    assert (clean_prediction["predicted"], toxic_prediction["predicted"]) == (0, 1)
    assert toxic_prediction["worst_window_start"] >= 30_000 - toxicity.WINDOW_WORDS


def test_handles_edge_case_rows(spark, model):
    predictions = toxicity.score_toxicity(
        documents(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in EDGE_CASE_ROWS]
    assert [
        (row.score, row.n_windows, row.worst_window_start) for row in predictions[:3]
    ] == [(0.0, 0, None)] * 3
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in predictions)
    assert predictions[7].score == pytest.approx(predictions[8].score)


def test_untrained_model_predicts_non_toxic(spark):
    untrained_model = toxicity.train_toxicity_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert [
        prediction["predicted"]
        for prediction in predict(untrained_model, "grobnik", "")
    ] == [0, 0]
    assert (
        toxicity.score_toxicity(documents(spark, []), untrained_model).collect() == []
    )


def test_held_out_sample_meets_auc_and_accuracy_thresholds(spark, medium_data):
    labels_df = spark.read.parquet(queries.table_path(medium_data, "labels"))
    scored_df = (
        queries.toxicity_scores(spark, medium_data)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    score, predicted, toxic = np.array(
        collect_rows(scored_df.select("score", "predicted", "toxic"))
    ).T
    assert (score[toxic == 1][:, None] > score[toxic == 0]).mean() >= 0.8
    assert (predicted == toxic).mean() >= 0.9
