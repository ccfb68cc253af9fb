"""Quality filters based on count heuristics and the likelihood ratio of trusted text to the raw corpus.

Both datasets are modeled as multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection
for Language Models via Importance Resampling", 2023). A document's score is its log-likelihood
ratio divided by its n-gram count, so a single threshold works for all document lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit

from fieldtally.llm.batches import parts, apply_text_kernel
from fieldtally.llm.text_statistics import MEASURES, TextBatch

_MAX_NGRAM_LENGTH = 2
_RESULT_SCHEMA = {
    **dict.fromkeys(MEASURES, "bigint"),
    "base_failed": "boolean",
    "kept": "boolean",
    "log_ratio": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. Otherwise it is kept if the mean of
    ``log_ratios`` (one per hash bucket) over its n-grams is at least ``min_log_ratio``.
    Text similar to the trusted text scores about 0 or above.
    """

    log_ratios: np.ndarray
    min_log_ratio: float = -0.4
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the `MEASURES`, ``base_failed``, ``kept`` and ``log_ratio`` columns without a shuffle.

        All metrics are 0 for null and empty texts, and long texts are not truncated. Identical texts
        get identical results, and the score threshold is inclusive. Empty input returns no rows.
        Existing columns with the same names are replaced.
        """
        return docs.select("*", inline(array(self._verdict()))).drop(
            *(docs[name] for name in docs.columns if name.lower() in _RESULT_SCHEMA)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that `judge` marks as ``kept``, leaving the columns unchanged."""
        return docs.filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        fields = ", ".join(
            f"{name}: {sql_type}" for name, sql_type in _RESULT_SCHEMA.items()
        )
        return apply_text_kernel(self._judge_texts, f"struct<{fields}>", col("text"))

    def _judge_texts(self, texts: pa.Array) -> pa.Array:
        batch = TextBatch(texts)
        metrics = batch.measures()
        doc_indices, buckets = batch.hashed_ngrams(
            len(self.log_ratios), _MAX_NGRAM_LENGTH
        )
        score = batch.total(doc_indices, self.log_ratios[buckets]) / np.maximum(
            batch.total(doc_indices), 1
        )
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        base_failed = is_repetitive | (metrics["n_words"] < self.min_words)
        passed = ~base_failed & (score >= self.min_log_ratio)
        return pa.StructArray.from_arrays(
            [*metrics.values(), base_failed, passed, score], list(_RESULT_SCHEMA)
        )


def fit_log_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 14,
    smoothing: float = 1.0,
) -> np.ndarray:
    """Compute the log ratio of each hash bucket's probability in ``trusted`` to that in ``corpus``.

    All n-grams in both DataFrames are counted. Each task shuffles one count per bucket regardless of
    its row count, and only the totals are collected. ``smoothing`` is added to each trusted count, and
    the corpus is smoothed proportionally. If either DataFrame has no words, all log ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in batches:
            for chunk in parts(batch["text"]):
                doc_indices, buckets = TextBatch(batch["text"][chunk]).hashed_ngrams(
                    n_buckets, _MAX_NGRAM_LENGTH
                )
                cells = buckets + batch["first_cell"][chunk].to_numpy()[doc_indices]
                counts += np.bincount(cells, minlength=len(counts))
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    texts = corpus.selectExpr("text", "0 AS first_cell").union(
        trusted.select("text", lit(n_buckets))
    )
    totals = (
        texts.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(2 * n_buckets)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    raw_counts, trusted_counts = counts.reshape(2, n_buckets)
    if not (raw_counts.any() and trusted_counts.any()):
        return np.zeros(n_buckets)
    return np.log(
        (trusted_counts + smoothing)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing)
    )
