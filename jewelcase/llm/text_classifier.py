"""A logistic regression text classifier using character, word length and repetition features."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.llm import arrays, frames

LONG_WORD_LENGTH = 12
# Relative frequencies of each ASCII character, non-ASCII bytes and each word length, plus three
# repetition features and the inverse word count.
N_FEATURES = 129 + LONG_WORD_LENGTH + 4
CHUNK_BYTES = 1 << 20
L2_PENALTY = 1.0
# Prevents a feature with near-zero variance in training from dominating predictions.
MIN_FEATURE_STD = 0.05


@dataclass(frozen=True)
class Classifier:
    """Model weights for :func:`features`, and the positive class rate of the training data."""

    weights: np.ndarray
    bias: float
    base_rate: float

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the log odds that each text is high quality, or null if it has no words."""
        feature_matrix = features(texts)
        return pa.array(
            feature_matrix @ self.weights + self.bias, mask=~feature_matrix.any(axis=1)
        )


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Classifier:
    """Train a classifier on ``doc_id, text`` rows with 0/1 labels from ``doc_id, quality``.

    Samples at most ``max_examples`` labelled ids by hash, with one text per id. Null ids, null
    labels and texts without words are excluded. Conflicting labels are averaged. With no training
    examples, the classifier predicts a probability of 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    train_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    train_labels = train_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = (
        docs.select("doc_id", frames.text_or_empty().alias("text"))
        .join(F.broadcast(train_labels), "doc_id")
        .select(F.xxhash64("doc_id").alias("id"), "label", "text")
    )
    featurized = frames.map_texts(
        texts, _featurize_examples, "id bigint, example array<float>"
    )
    examples = featurized.groupBy("id").agg(F.max("example").alias("example"))
    values = pc.list_flatten(examples.toArrow().sort_by("id")["example"]).to_numpy()
    train_data = values.reshape(-1, 1 + N_FEATURES)
    classifier = _fit_logistic_regression(
        train_data[:, 1:], train_data[:, 0].astype(np.float64)
    )
    arrays.release_memory()
    return classifier


def features(texts: pa.Array) -> np.ndarray:
    """Compute one feature vector per full text; all zeros for a text without words."""
    words = arrays.split_words(texts)
    word_lengths = np.minimum(
        pc.utf8_length(words.distinct).to_numpy(), LONG_WORD_LENGTH
    )[words.codes]
    trigram_hashes = arrays.hash_rows(
        np.roll(words.codes, -shift) for shift in range(3)
    )
    offsets = arrays.lengths_to_offsets(words.per_text).tolist()

    feature_matrix = np.zeros((len(texts), N_FEATURES))
    for row, text, start, end in zip(feature_matrix, texts, offsets, offsets[1:]):
        if n_words := end - start:
            text_bytes = np.frombuffer(text.as_buffer(), np.uint8)
            row[:129] = np.bincount(np.minimum(text_bytes, 128), minlength=129) / len(
                text_bytes
            )
            row[129:-4] = (
                np.bincount(word_lengths[start:end], minlength=LONG_WORD_LENGTH + 1)[1:]
                / n_words
            )
            run_starts = arrays.run_starts(np.sort(words.codes[start:end]))
            sorted_trigrams = np.sort(trigram_hashes[start : max(start, end - 2)])
            row[-4:] = (
                1 - len(run_starts) / n_words,
                (np.diff(run_starts, append=n_words).max() - 1) / n_words,
                np.count_nonzero(sorted_trigrams[1:] == sorted_trigrams[:-1]) / n_words,
                1 / n_words,
            )
    return np.sqrt(feature_matrix)


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, CHUNK_BYTES):
        feature_matrix = features(chunk["text"])
        rows = np.column_stack([chunk["label"].to_numpy(), feature_matrix]).astype(
            np.float32
        )
        examples = arrays.list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))
        yield pa.record_batch({"id": chunk["id"], "example": examples}).filter(
            feature_matrix.any(axis=1)
        )


def _fit_logistic_regression(
    feature_matrix: np.ndarray, labels: np.ndarray
) -> Classifier:
    """Minimize L2-regularized log loss with Newton's method, halving any step that increases it."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    if not len(labels):
        return Classifier(np.zeros(N_FEATURES), 0.0, base_rate)
    mean = feature_matrix.mean(axis=0)
    scale = feature_matrix.std(axis=0) + MIN_FEATURE_STD
    design = np.column_stack([(feature_matrix - mean) / scale, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + L2_PENALTY * weights @ weights / 2

    weights = np.zeros(N_FEATURES + 1)
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + L2_PENALTY * weights
        hessian = design.T * (probs * (1 - probs)) @ design + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    unscaled_weights = weights[:-1] / scale
    return Classifier(
        unscaled_weights, float(weights[-1] - mean @ unscaled_weights), float(base_rate)
    )
