"""Toxicity scoring with a bidirectional recurrent network over all sliding windows of a text.

The input at each step is a word embedding plus a character n-gram embedding, so the model generalizes
to unseen spellings of known insults. Attention pools each window into one logit. A text's odds are
the mean odds of its windows, which allows training on document-level labels. Dilution is capped, so
no amount of non-toxic text can push a score far below that of the most toxic window.

The network is trained on a bounded sample. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.llm import recurrent
from cinderwatch.llm.batches import (
    make_batch_udf,
    chain_hash,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    struct_array,
)
from cinderwatch.llm.columns import with_struct_fields
from cinderwatch.llm.sampling import balanced_sample
from cinderwatch.llm.words import (
    LETTERS_AND_DIGITS,
    Bags,
    lower_case,
    split_words,
    hash_subwords,
    word_hashes,
)

WINDOW_WORDS = 48
WINDOW_STRIDE = 32

_LONGEST_SUBWORD = 6
_WINDOWS_PER_BATCH = 256
# Maximum amount by which a text's logit can fall below its highest window logit.
_MAX_DILUTION = 4.5
# Toxic to non-toxic frequency ratio that a feature must exceed to get a nonzero initial weight.
_INFORMATIVE_COUNT_RATIO = 3


@dataclass(frozen=True)
class ToxicityTraining:
    """Training configuration for the toxicity model.

    The sample has at most `sample_size` labelled texts, balanced by class where there are enough.
    Labels apply to whole documents, so texts over `max_text_bytes` are excluded rather than truncated.
    """

    sample_size: int = 4000
    max_text_bytes: int = 16_000
    buckets: int = 2**19
    dimensions: int = 4
    hidden: int = 16
    steps: int = 200
    texts_per_step: int = 16
    network_rate: float = 0.02
    embedding_rate: float = 3.0
    word_dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Windows:
    """Sliding windows covering every word in a batch of texts. A text's last window ends at its last word."""

    texts: Bags
    offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def over(cls, texts: Bags) -> Windows:
        last_start = np.maximum(texts.sizes - WINDOW_WORDS, 0)
        counts = np.where(texts.sizes > 0, -(-last_start // WINDOW_STRIDE) + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE,
            last_start[text_indices],
        )
        return cls(texts, lengths_to_offsets(counts), text_indices, starts)

    def words(self, batch: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids of a batch of windows, shaped (step, window), and a mask that is False for padding."""
        text_indices = self.owners[batch]
        positions = (
            self.texts.offsets[text_indices]
            + self.starts[batch]
            + np.arange(WINDOW_WORDS)[:, None]
        )
        mask = positions < self.texts.offsets[text_indices + 1]
        return self.texts.ids[np.where(mask, positions, positions[0])], mask

    def pool(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-mean-exp of each text's window logits, and each window's softmax weight within its text."""
        total = reduce_rows(np.logaddexp, logits, self.offsets, empty=-np.inf)
        return total - np.log(np.maximum(np.diff(self.offsets), 1)), np.exp(
            logits - total[self.owners]
        )


@dataclass(frozen=True)
class WordFeatures:
    """Hashed features of each distinct word: its whole-word bucket and its character n-gram buckets."""

    whole: Bags
    characters: Bags

    def take(self, word_ids: np.ndarray) -> WordFeatures:
        return WordFeatures(self.whole.take(word_ids), self.characters.take(word_ids))


def _split(texts: pa.Array, n_buckets: int) -> tuple[Bags, WordFeatures]:
    words, vocabulary = split_words(texts, LETTERS_AND_DIGITS)
    vocabulary = lower_case(vocabulary)
    ids = word_hashes([word.encode() for word in vocabulary]) % np.uint64(n_buckets)
    return words, WordFeatures(
        Bags(ids.astype(np.intp), np.arange(len(ids) + 1)),
        hash_subwords(vocabulary, _LONGEST_SUBWORD, n_buckets),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Both embedding tables have one column per hash bucket."""

    word_embeddings: np.ndarray
    character_embeddings: np.ndarray
    network: recurrent.Parameters

    def embed(self, features: WordFeatures) -> np.ndarray:
        """Return the concatenated word and character embeddings, shaped (feature, word)."""
        char_vectors = features.characters.sums(self.character_embeddings) / np.sqrt(
            features.characters.sizes
        )
        return np.concatenate(
            [features.whole.sums(self.word_embeddings), char_vectors], dtype=np.float32
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        words, features = _split(texts, self.word_embeddings.shape[1])
        embeddings = self.embed(features)
        windows = Windows.over(words)
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            ids, mask = windows.words(batch)
            inputs = embeddings.take(ids, axis=1).swapaxes(0, 1)
            logits[batch] = recurrent.window_logits(self.network, inputs, mask)[0]

        max_logits = reduce_rows(np.maximum, logits, windows.offsets, empty=-np.inf)
        worst_starts = np.where(
            logits == max_logits[windows.owners], windows.starts, len(words.ids)
        )
        score = recurrent.sigmoid(
            np.maximum(windows.pool(logits)[0], max_logits - _MAX_DILUTION)
        )
        return struct_array(
            score=score,
            predicted=(score >= 0.5).astype(np.int32),
            n_windows=np.diff(windows.offsets),
            worst_window_start=pa.array(
                reduce_rows(np.minimum, worst_starts, windows.offsets),
                mask=words.sizes == 0,
            ),
            worst_window_score=recurrent.sigmoid(max_logits),
        )


def _select_deduplicated_rows(words: Bags) -> np.ndarray:
    """Return non-empty row indices, deduplicated by a MinHash of word 4-grams that near-duplicates tend to share."""
    hashes = np.zeros(len(words.ids), np.uint64)
    last = np.repeat(words.offsets[1:] - 1, words.sizes)
    for shift in range(4):
        hashes = chain_hash(
            hashes,
            words.ids[np.minimum(np.arange(len(last)) + shift, last)].astype(np.uint64),
        )
    rows = np.unique(reduce_rows(np.minimum, hashes, words.offsets), return_index=True)[
        1
    ]
    return rows[words.sizes[rows] > 0]


def _compute_count_ratio_scores(
    words: Bags, features: Bags, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Score each bucket from 0 to about 1 by how overrepresented its feature is in toxic texts.

    Initializing from count ratios (Wang and Manning, "Baselines and Bigrams", 2012) keeps the network
    from overfitting when labels are scarce. Words are counted once per text, and the ratio uses the
    lower bound of its confidence interval, so rare features start at zero.
    """
    counts = np.zeros((2, n_buckets))
    n_words = np.zeros(2)
    toxic_doc_freq = np.zeros(n_buckets)
    for label, (start, end) in zip(labels.astype(int), pairwise(words.offsets)):
        doc_features = features.take(np.unique(words.ids[start:end]))
        np.add.at(counts[label], doc_features.ids, 1.0)
        n_words[label] += len(doc_features.sizes)
        toxic_doc_freq[doc_features.ids] += label
    toxic_lower = np.maximum(np.sqrt(counts[1]) - 1, 0) ** 2 / n_words[1]
    clean_upper = (np.sqrt(counts[0]) + 1) ** 2 / n_words[0]
    return np.tanh(
        np.log(np.maximum(toxic_lower / clean_upper / _INFORMATIVE_COUNT_RATIO, 1))
    ) * (toxic_doc_freq > 1)


def _update_embeddings(
    table: np.ndarray, features: Bags, updates: np.ndarray, word_counts: np.ndarray
) -> None:
    """Apply each embedding's mean update over its occurrences. A sum would let frequent characters dominate."""
    sizes = features.sizes
    weights = 1 / np.bincount(features.ids, np.repeat(word_counts, sizes))[features.ids]
    for dimension, update in zip(table, updates):
        np.add.at(
            dimension,
            features.ids,
            (np.repeat(update, sizes) * weights).astype(table.dtype),
        )


def _backpropagate(
    model: ToxicityModel,
    texts: Bags,
    features: WordFeatures,
    labels: np.ndarray,
    drop_mask: np.ndarray,
    lr: float,
) -> recurrent.Parameters:
    """Update the embeddings by gradient descent on the cross-entropy loss and return the network's gradients.

    Words in `drop_mask` have their word embedding zeroed, so only their character features are used.
    """
    unique_ids, ids, word_counts = np.unique(
        texts.ids, return_inverse=True, return_counts=True
    )
    features = features.take(unique_ids)
    windows = Windows.over(Bags(ids, texts.offsets))
    dimensions = len(model.word_embeddings)
    keep_mask = ~drop_mask[unique_ids]
    embeddings = model.embed(features)
    embeddings[:dimensions] *= keep_mask

    ids, mask = windows.words(slice(None))
    logits, backward = recurrent.window_logits(
        model.network, embeddings.take(ids, axis=1).swapaxes(0, 1), mask
    )
    pooled, weights = windows.pool(logits)
    errors = (recurrent.sigmoid(pooled) - labels) / len(labels)
    gradients, d_inputs = backward(errors[windows.owners] * weights)

    d_words = np.stack(
        [
            np.bincount(ids.ravel(), grad.ravel(), len(unique_ids))
            for grad in d_inputs.swapaxes(0, 1)
        ]
    )
    _update_embeddings(
        model.word_embeddings,
        features.whole,
        -lr * d_words[:dimensions] * keep_mask,
        word_counts,
    )
    d_chars = d_words[dimensions:] / np.sqrt(features.characters.sizes)
    _update_embeddings(
        model.character_embeddings, features.characters, -lr * d_chars, word_counts
    )
    return gradients


def fit(texts: pa.Array, labels: np.ndarray, config: ToxicityTraining) -> ToxicityModel:
    """Fit a model on in-memory texts and boolean labels, using class-balanced batches."""
    rng = np.random.default_rng(config.seed)
    words, features = _split(texts, config.buckets)
    deduplicated_rows = _select_deduplicated_rows(words)
    words = words.take(deduplicated_rows)
    labels = labels[deduplicated_rows]
    tables = np.zeros((2, config.dimensions, config.buckets), np.float32)
    model = ToxicityModel(
        *tables, recurrent.init_parameters(2 * config.dimensions, config.hidden, rng)
    )
    class_indices = [np.flatnonzero(~labels), np.flatnonzero(labels)]
    if not all(map(len, class_indices)):
        model.network["output_bias"][:] = np.log(
            (len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1)
        )
        return model

    model.word_embeddings[0] = 2 * _compute_count_ratio_scores(
        words, features.whole, labels, config.buckets
    )
    model.character_embeddings[0] = 2 * _compute_count_ratio_scores(
        words, features.characters, labels, config.buckets
    )
    recurrent.bias_toward_features(model.network, [0, config.dimensions])
    optimiser = recurrent.Adam(model.network)
    for step in range(config.steps):
        decay = 1 - step / config.steps
        rows = np.concatenate(
            [
                rng.choice(indices, config.texts_per_step // 2)
                for indices in class_indices
            ]
        )
        drop_mask = rng.random(len(features.whole.ids)) < config.word_dropout
        gradients = _backpropagate(
            model,
            words.take(rows),
            features,
            labels[rows],
            drop_mask,
            decay * config.embedding_rate,
        )
        optimiser.step(gradients, decay * config.network_rate)
    return model


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: ToxicityTraining = ToxicityTraining()
) -> ToxicityModel:
    """Train on a bounded sample of the `docs` that appear in `labels` (`doc_id`, `toxic` as 0 or 1).

    Null ids, null labels and texts without words are ignored. An id with multiple labels is toxic if
    any label is. If either class has no examples, the model gives all texts with words the same score.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    # Broadcast the sampled ids (at most `sample_size`) to avoid shuffling the texts.
    sampled_labels = F.broadcast(balanced_sample(doc_labels, config.sample_size))
    examples = docs.select("doc_id", "text").where(
        F.octet_length("text") <= config.max_text_bytes
    )
    sample = examples.join(sampled_labels, "doc_id").select("text", "label").distinct()
    table = (
        sample.orderBy(F.xxhash64("text"), "label").limit(config.sample_size).toArrow()
    )
    return fit(table["text"].combine_chunks(), table["label"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= 0.5), `n_windows` and the most toxic window's start and score.

    `worst_window_start` is a zero-based word offset, with ties going to the first window. Each row is
    scored independently, using only its full `text`. Null texts and texts without words have no
    windows and score 0.
    """
    schema = "score double, predicted int, n_windows bigint, worst_window_start bigint, worst_window_score double"
    return with_struct_fields(
        docs, make_batch_udf(lambda: model.predict, schema)(F.col("text"))
    )
