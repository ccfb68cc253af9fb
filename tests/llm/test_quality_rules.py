"""Tests for text statistics against a reference implementation, and for likelihood ratios on unseen texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fieldtally.llm.quality_rules import QualityRules, fit_log_ratios
from fieldtally.llm.text_statistics import MEASURES, TextBatch
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    junk,
    splitmix64_finalize,
    make_documents_df,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import values

NEUTRAL_RULES = QualityRules(np.zeros(8))


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference():
    rng = random.Random(1)
    fragments = [
        "a",
        "a ",
        "a ",
        "b ",
        "é😀 ",
        "\n",
        "\n",
        "\r\n",
        "\t\v\f",
        "#|",
        "\xa0",
        "\x1c",
        "\x85",
        "\0",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)),
    ]
    actual = TextBatch(pa.array(texts)[1:]).measures()
    assert list(zip(*(actual[name] for name in MEASURES))) == list(
        map(plain_measures, texts[1:])
    )


def test_ngrams_respect_text_boundaries_and_are_independent_of_batch():
    text_indices, buckets = TextBatch(pa.array(["a b", None, "c, a b"])).hashed_ngrams(
        1 << 30, longest=2
    )
    single_text_buckets = TextBatch(pa.array(["a b"])).hashed_ngrams(
        1 << 30, longest=2
    )[1]
    assert Counter(text_indices.tolist()) == {0: 3, 2: 7}
    assert (
        set(single_text_buckets)
        == set(buckets[text_indices == 0])
        < set(buckets[text_indices == 2])
    )


def test_base_rule_thresholds_are_inclusive(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    texts = [
        distinct_words[:49],
        distinct_words,
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    result_df = NEUTRAL_RULES.judge(make_documents_df(spark, map(" ".join, texts)))
    assert values(result_df, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_log_ratios_use_counts_from_all_partitions(spark):
    corpus_df = make_documents_df(spark, ["good"] * 2 + ["bad"] * 6)
    trusted_df = make_documents_df(spark, ["good"] * 4)
    rules = QualityRules(
        fit_log_ratios(corpus_df.repartition(3), trusted_df), min_words=0
    )
    scores = values(
        rules.judge(make_documents_df(spark, ["good", "bad", "unseen"])),
        "doc_id",
        "log_ratio",
    )
    assert [score for _, score in scores] == pytest.approx(
        [np.log(5 / 2), np.log(1 / 4), 0]
    )


def test_scores_match_unigram_and_bigram_reference(spark):
    def hash_ngrams(text: str) -> list[int]:
        unigrams = [
            xxhash.xxh3_64_intdigest(token.encode())
            for token in re.findall(r"[.!$]+|[^ .!$]+", text)
        ]
        bigrams = [
            (splitmix64_finalize(first) + second) % 2**64
            for first, second in zip(unigrams, unigrams[1:])
        ]
        return [digest % 509 for digest in unigrams + bigrams]

    texts = [prose(n, 60) for n in range(40)] + [junk(n) for n in range(10)]
    ngrams = list(map(hash_ngrams, texts))
    corpus_counts = Counter(sum(ngrams, []))
    trusted_counts = Counter(sum(ngrams[:15], []))
    scale = trusted_counts.total() / corpus_counts.total()
    expected = [
        np.mean(
            [
                np.log((trusted_counts[n] + 1) / (corpus_counts[n] * scale + 1))
                for n in buckets
            ]
        )
        for buckets in ngrams
    ]
    docs = make_documents_df(spark, texts).repartition(3)
    result_df = QualityRules(
        fit_log_ratios(docs, docs.filter("doc_id < 15"), n_buckets=509)
    ).judge(docs)
    assert [
        score for _, score in values(result_df, "doc_id", "log_ratio")
    ] == pytest.approx(expected)


def test_rules_drop_junk_and_keep_prose_outside_trusted_set(spark):
    texts = [prose(n, 60 + 7 * n) for n in range(150)] + [junk(n) for n in range(30)]
    docs = make_documents_df(spark, texts)
    rules = QualityRules(
        fit_log_ratios(docs, docs.filter("doc_id < 150 AND doc_id % 3 = 0"))
    )
    assert values(rules.keep(docs), "doc_id") == [(n,) for n in range(150)]


def test_rules_evaluate_edge_case_rows_in_full_and_preserve_other_columns(
    odd_documents,
):
    docs = with_clashing_columns(odd_documents, "kept", "N_WORDS")
    result_df = NEUTRAL_RULES.judge(docs)
    assert values(result_df, *MEASURES) == sorted(
        plain_measures(text) for _, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert dict(result_df.dtypes)["kept"] == "boolean"

    at_threshold_df = QualityRules(np.zeros(8), min_log_ratio=0.0).keep(docs)
    assert at_threshold_df.columns == docs.columns
    assert values(at_threshold_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, -7, 5, 5, 6, 6)
    ]


def test_only_base_rules_apply_when_corpus_or_trusted_set_is_empty(
    odd_documents, no_documents
):
    assert not fit_log_ratios(odd_documents, no_documents).any()
    assert (
        QualityRules(fit_log_ratios(no_documents, no_documents))
        .judge(no_documents)
        .collect()
        == []
    )
