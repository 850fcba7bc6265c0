"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The classifier follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained with stochastic gradient descent on a bounded sample, then scores each full text in a single
pass without a shuffle. Subwords unseen in training keep a zero vector, so text in an unknown
script gets uniform probabilities and is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.llm.batches import make_batch_udf, struct_array
from cinderwatch.llm.columns import with_struct_fields
from cinderwatch.llm.sampling import balanced_sample
from cinderwatch.llm.words import LETTERS, Bags, lower_case, split_words, hash_subwords

UNDETERMINED = "und"

_LONGEST_SUBWORD = 4
_LONGEST_SPAN = 64
_SPANS_PER_STEP = 32
_CALIBRATION_SPANS = 2000
_CALIBRATION_EVERY = 8


@dataclass(frozen=True)
class LanguageTraining:
    """Training and calibration hyperparameters.

    The sample contains up to `sample_size` passages of up to `passage_chars` characters, each taken at
    a random offset in its text. One eighth of each language is held out for calibration. The rejection
    threshold is the lowest at which accepted spans reach the target `precision`. It is capped to
    reject at most a `max_rejected` fraction of correct predictions, but is never below `min_score`.
    """

    sample_size: int = 6000
    passage_chars: int = 1500
    buckets: int = 2**17
    dimensions: int = 16
    spans_per_language: int = 4000
    embedding_rate: float = 20.0
    weight_rate: float = 0.02
    precision: float = 0.99
    max_rejected: float = 0.02
    min_score: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `embeddings` has one column per subword bucket; `weights` has one row per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, mean_embeddings: np.ndarray) -> np.ndarray:
        """Return a column of language probabilities for each column of `mean_embeddings`."""
        logits = (self.weights @ mean_embeddings).astype(np.float64) / self.temperature
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    def predict(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        language = np.full(len(texts), UNDETERMINED)
        score = np.zeros(len(texts))
        if self.languages:
            words, subwords = _extract_words_and_subwords(
                texts, self.embeddings.shape[1]
            )
            counts = words.sums(subwords.sizes[None])
            probabilities = self.probabilities(
                words.sums(subwords.sums(self.embeddings)) / np.maximum(counts, 1)
            )
            language = np.where(
                has_letter,
                np.array(self.languages)[probabilities.argmax(axis=0)],
                language,
            )
            score = np.where(has_letter, probabilities.max(axis=0), score)
        return struct_array(
            lang_pred=language,
            score=score,
            rejected=~has_letter | (score < self.threshold),
        )


def _extract_words_and_subwords(texts: pa.Array, n_buckets: int) -> tuple[Bags, Bags]:
    words, vocabulary = split_words(texts, LETTERS)
    return words, hash_subwords(lower_case(vocabulary), _LONGEST_SUBWORD, n_buckets)


def _sample_spans(
    words: Bags,
    rows_by_language: list[np.ndarray],
    n_spans: int,
    rng: np.random.Generator,
):
    """Sample word spans from random languages, favouring short spans, and return them with their labels."""
    labels = rng.integers(len(rows_by_language), size=n_spans)
    rows = np.array(
        [
            rows_by_language[label][rng.integers(len(rows_by_language[label]))]
            for label in labels
        ]
    )
    sizes = words.sizes[rows]
    lengths = np.minimum(
        np.ceil(_LONGEST_SPAN ** rng.random(n_spans)).astype(int), sizes
    )
    return words.spans(rows, rng.integers(sizes - lengths + 1), lengths), labels


def _apply_gradient_step(
    model: LanguageModel,
    spans: Bags,
    labels: np.ndarray,
    lr_scale: float,
    config: LanguageTraining,
) -> None:
    """Update `model` in place with one SGD step on the cross-entropy loss of `spans` (bags of subwords)."""
    mean_embeddings = spans.sums(model.embeddings) / spans.sizes
    errors = model.probabilities(mean_embeddings)
    errors[labels, np.arange(len(labels))] -= 1
    spans.add_to(
        model.embeddings,
        -lr_scale * config.embedding_rate * (model.weights.T @ errors) / spans.sizes,
    )
    model.weights[:] -= (
        lr_scale * config.weight_rate * (errors @ mean_embeddings.T) / len(labels)
    )


def _calibrate(
    model: LanguageModel, spans: Bags, labels: np.ndarray, config: LanguageTraining
) -> LanguageModel:
    """Choose the temperature that minimises log loss on held-out spans, then set the rejection threshold."""
    mean_embeddings = spans.sums(model.embeddings) / spans.sizes

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(mean_embeddings)[labels, np.arange(len(labels))]
            + 1e-12
        ).mean()

    model = min(
        (
            replace(model, temperature=float(value))
            for value in np.geomspace(0.5, 8, 25)
        ),
        key=log_loss,
    )
    probabilities = model.probabilities(mean_embeddings)
    descending_order = np.argsort(-probabilities.max(axis=0))
    scores = probabilities.max(axis=0)[descending_order]
    is_correct = (probabilities.argmax(axis=0) == labels)[descending_order]
    meets_precision = np.cumsum(is_correct) >= config.precision * np.arange(
        1, len(is_correct) + 1
    )
    max_threshold = (
        np.quantile(scores[is_correct], config.max_rejected)
        if is_correct.any()
        else 1.0
    )
    return replace(
        model,
        threshold=float(
            max(scores[meets_precision].min(initial=max_threshold), config.min_score)
        ),
    )


def fit(texts: pa.Array, labels: np.ndarray, config: LanguageTraining) -> LanguageModel:
    """Fit and calibrate a model on in-memory labelled passages."""
    rng = np.random.default_rng(config.seed)
    words, subwords = _extract_words_and_subwords(texts, config.buckets)
    languages = tuple(sorted(set(labels[words.sizes > 0])))
    weights = rng.normal(
        0, config.dimensions**-0.5, (len(languages), config.dimensions)
    )
    model = LanguageModel(
        languages, np.zeros((config.dimensions, config.buckets), np.float32), weights
    )
    if not languages:
        return model

    rows_by_language = [
        np.flatnonzero((labels == language) & (words.sizes > 0))
        for language in languages
    ]
    holdout_rows = [rows[::_CALIBRATION_EVERY] for rows in rows_by_language]
    train_rows = [
        np.setdiff1d(rows, holdout) if len(rows) > 1 else rows
        for rows, holdout in zip(rows_by_language, holdout_rows)
    ]
    n_steps = len(languages) * config.spans_per_language // _SPANS_PER_STEP
    for step in range(n_steps):
        spans, span_labels = _sample_spans(words, train_rows, _SPANS_PER_STEP, rng)
        _apply_gradient_step(
            model, spans.expand(subwords), span_labels, 1 - step / n_steps, config
        )
    spans, span_labels = _sample_spans(words, holdout_rows, _CALIBRATION_SPANS, rng)
    return _calibrate(model, spans.expand(subwords), span_labels, config)


def train_language_model(
    docs: DataFrame, config: LanguageTraining = LanguageTraining()
) -> LanguageModel:
    """Train a model on the `text` and `lang` of a bounded sample of `docs`; `doc_id` is only used for sampling.

    Rows with a null `lang` or no letters are ignored, and duplicate rows count once.
    """
    sample = balanced_sample(
        docs.select("doc_id", "text", F.col("lang").alias("label")), config.sample_size
    )
    n_offsets = F.greatest(F.length("text") - config.passage_chars + 1, F.lit(1))
    passage = F.substring(
        "text", F.pmod(F.hash("text"), n_offsets) + 1, config.passage_chars
    )
    table = sample.select(passage.alias("passage"), "label").toArrow()
    return fit(
        table["passage"].combine_chunks().fill_null(""),
        table["label"].to_numpy(),
        config,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag for scores below the threshold.

    Each row is classified independently, using only its full `text`. Text that is null or has no
    letters gets `und` with score 0 and is rejected. Ties between languages are broken alphabetically.
    A model with no usable training data always predicts `und`, but never rejects text containing a letter.
    """
    predict_udf = make_batch_udf(
        lambda: model.predict, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(docs, predict_udf(F.col("text")))
