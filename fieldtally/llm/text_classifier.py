"""A logistic regression classifier for text quality, based on text statistics and hashed tokens."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from fieldtally.llm.batches import apply_text_kernel
from fieldtally.llm.text_statistics import PUNCTUATION, TextBatch
from fieldtally.operators.grouping import first_rows

_TOKEN_BUCKETS = 128
_CHARACTER_CLASSES = (
    list(string.ascii_uppercase.encode()),
    list(string.digits.encode()),
    PUNCTUATION,
)
# Scale up the ratio features so that the L2 penalty affects them less than the token features.
_SHARE_SCALE = 10.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TextClassifier:
    """A text quality classifier. Without ``weights``, its scores favour neither class."""

    weights: np.ndarray | None = None
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        l2_penalty: float = 1.0,
    ) -> TextClassifier:
        """Fit on at most ``max_examples`` labelled documents, sampled by a hash of their id.

        ``labels`` has ``doc_id`` and ``good``, from 0 to 1; see `average_labels_by_document`. Documents
        are deduplicated by id. With fewer than two distinct label values, the model has no weights.
        """
        matched_labels = average_labels_by_document(labels).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        with_features = texts.select(
            "doc_id",
            "good",
            apply_text_kernel(
                _extract_feature_lists, "array<float>", col("text")
            ).alias("features"),
        )
        examples = (
            first_rows(with_features, ["doc_id"], ["xxhash64(features)"])
            .toArrow()
            .sort_by("doc_id")
        )
        targets = examples["good"].to_numpy()
        if len(np.unique(targets)) < 2:
            return cls()
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(targets), -1)
        )
        weights, intercept = _fit_logistic_regression(features, targets, l2_penalty)
        return cls(weights, intercept - np.log(targets.mean() / (1 - targets.mean())))

    def evidence(self, text: Column) -> Column:
        """Return the text's log-likelihood ratio of good to bad, or null if it has no words.

        The training set's class prior is removed so that callers can apply their own.
        """
        return apply_text_kernel(self._evidence, "double", text)

    def _evidence(self, texts: pa.Array) -> pa.Array:
        features = _features(texts)
        weights = 0.0 if self.weights is None else self.weights
        return pa.array(
            (features * weights).sum(axis=1) + self.offset, mask=features[:, 0] == 0
        )


def average_labels_by_document(labels: DataFrame) -> DataFrame:
    """Return the mean of ``good`` for each ``doc_id``, ignoring rows where either is null."""
    return (
        labels.select("doc_id", "good")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("good").alias("good"))
    )


def _features(texts: pa.Array) -> np.ndarray:
    """Build a feature matrix with one row per text. The first column is 0 only for texts without words."""
    batch = TextBatch(texts)
    stats = batch.measures()
    n_words = np.maximum(stats["n_words"], 1)
    n_chars = np.maximum(stats["word_chars"], 1)
    ratios = [
        stats["n_symbols"] / n_chars,
        stats["n_repeat_words"] / n_words,
        stats["n_dup_lines"] / n_words,
        *(batch.count_bytes(char_class) / n_chars for char_class in _CHARACTER_CLASSES),
    ]
    text_indices, buckets = batch.hashed_ngrams(_TOKEN_BUCKETS, longest=1)
    token_counts = np.bincount(
        text_indices * _TOKEN_BUCKETS + buckets, minlength=batch.size * _TOKEN_BUCKETS
    )
    frequencies = (
        token_counts.reshape(batch.size, -1)
        / np.maximum(batch.total(text_indices), 1)[:, None]
    )
    length_features = [np.log1p(stats["n_words"]), np.log(n_chars / n_words)]
    return np.column_stack(
        [*length_features, _SHARE_SCALE * np.column_stack(ratios), np.sqrt(frequencies)]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(_features(texts).astype(np.float32)), pa.list_(pa.float32()))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression by Newton's method and return the weights and intercept."""
    feature_means = features.mean(axis=0, dtype=np.float64)
    design = np.column_stack([features - feature_means, np.ones(len(targets))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (targets - predicted) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1] - feature_means @ weights[:-1])
