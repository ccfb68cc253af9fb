"""Tests for the language model against a reference GRU, finite differences and unigram counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, expr, lit

from fieldtally.llm import language_model, queries, recurrent_network
from fieldtally.llm.language_model import LanguageModel, Training, train_and_score
from fieldtally.llm.recurrent_network import END, Trainer, RecurrentNetwork
from fieldtally.llm.vocabulary import SYMBOL_TYPE, split_tokens
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    run_corpus_sql,
    table,
    with_clashing_columns,
    split_words,
)

SMALL_TRAINING_CONFIG = Training(
    own_symbols=24,
    n_classes=6,
    max_common=60,
    updates=24,
    min_rounds=2,
    replica_tokens=4000,
)


@pytest.fixture(scope="module")
def network() -> RecurrentNetwork:
    untrained = RecurrentNetwork.untrained(
        1 / np.arange(1, 12), n_classes=4, width=3, seed=0
    )
    return replace(
        untrained,
        weights=np.random.default_rng(0).normal(0, 0.7, len(untrained.weights)),
    )


def tokens_of(text: str | None) -> list[str]:
    return [*split_words((text or "").encode().lower().decode()), ""]


def reference_log_probs(network: RecurrentNetwork, symbols) -> list[float]:
    """Compute each symbol's log-probability from the GRU equations, without batching or windowing."""
    layers = network._layers(network.weights.astype(float))
    log_probs = []

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    for previous, symbol in zip([END, *symbols], symbols):
        if previous == END:
            state = np.zeros(network.width)
        x = np.split(layers.from_input @ layers.embedding[:, previous], 3)
        h = np.split(layers.from_state @ state, 3)
        reset_gate, update_gate = (
            1 / (1 + np.exp(-2 * (x[gate] + h[gate]))) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            x[2] + reset_gate * h[2]
        )
        class_id = np.searchsorted(network.class_bounds, symbol, "right") - 1
        start, stop = network.class_bounds[class_id : class_id + 2]
        in_class_log_prob = log_softmax(layers.to_symbol[start:stop] @ [*state, 1])[
            symbol - start
        ]
        log_probs.append(
            log_softmax(layers.to_class @ [*state, 1])[class_id] + in_class_log_prob
        )
    return log_probs


def assert_matches_reference(rows: list, texts: list, held_out: list[bool]) -> None:
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens_of(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for is_held_out, tokens in zip(held_out, map(tokens_of, texts))
    ]
    np.testing.assert_allclose(
        sorted(row[1:6] for row in rows), sorted(expected), rtol=1e-9, atol=1e-9
    )


def test_lowercasing_and_whitespace_splitting_are_ascii_only():
    texts = [None, "", " \t", "ÄB c\x0b\x0cD\r\n", " a\x1cb\x85 \0"]
    assert split_tokens(pa.array(texts)).to_pylist() == list(map(tokens_of, texts))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs, targets, state = *rng.integers(0, 11, (2, 6, 4)), rng.normal(size=(3, 4))
    assert END in inputs

    def compute_loss(delta: np.ndarray) -> float:
        return replace(network, weights=network.weights + delta).backpropagate(
            inputs, targets, state
        )[0]

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    np.testing.assert_allclose(
        network.backpropagate(inputs, targets, state)[1], expected, atol=1e-7
    )


@pytest.mark.parametrize("lengths", [[0], [700], [0, 3, 900, 0, 0, 40, *range(30)]])
def test_batching_and_windowing_preserve_log_probabilities(
    network, monkeypatch, lengths
):
    monkeypatch.setattr(recurrent_network, "_SCORING_LANES", 8)
    monkeypatch.setattr(recurrent_network, "_SCORED_AT_ONCE", 50)
    rng = np.random.default_rng(2)
    symbols = np.concatenate(
        [[*rng.integers(1, 11, length), END] for length in lengths]
    )
    np.testing.assert_allclose(
        network.log_probabilities(symbols), reference_log_probs(network, symbols)
    )


def test_next_symbol_probabilities_sum_to_one(network):
    texts = np.array([[3, 7, 1, symbol, END] for symbol in range(11)])
    assert np.exp(
        network.log_probabilities(texts.ravel())[3::5]
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("offset", [-500, -55, 55, 500])
def test_log_probabilities_and_gradients_are_invariant_to_logit_offset_in_float32(
    network, offset
):
    shifted = replace(network, weights=network.weights.astype(np.float32))
    for layer in shifted._layers(shifted.weights)[-2:]:
        layer[:, -1] += offset
    symbols = np.array([3, 7, 1, 10, 10, 2, END])
    np.testing.assert_allclose(
        shifted.log_probabilities(symbols),
        reference_log_probs(network, symbols),
        atol=1e-3,
    )
    window = symbols[:-1, None], symbols[1:, None]
    gradients = (
        net.backpropagate(*window, net.blank_state(1))[1] for net in (shifted, network)
    )
    np.testing.assert_allclose(*gradients, atol=1e-3)


def test_network_learns_to_match_brackets_several_symbols_apart():
    rng = np.random.default_rng(3)
    bracket_types = rng.integers(0, 2, 9000)
    fillers = rng.integers(5, 9, (9000, 4))
    texts = np.column_stack(
        [1 + bracket_types, fillers, 3 + bracket_types, np.full(9000, END)]
    )
    trainer = Trainer(
        RecurrentNetwork.untrained(np.bincount(texts.ravel()), 3, width=12, seed=0),
        window=16,
    )
    trainer.learn(texts[200:].ravel(), np.linspace(0.05, 0.01, 200))
    assert (
        np.exp(trainer.network.log_probabilities(texts[:200].ravel())[5::7]).min() > 0.9
    )


def test_symbol_batches_are_independent_of_input_batch_size(monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_AT_ONCE", 10)
    texts = pa.table(
        {"symbols": [bytes(2 * length) for length in (4, 5, 3, 25, 10, 1, 2)]}
    )
    for batch_size in (1, 3, 7):
        batches = language_model._iter_symbol_batches(
            iter(texts.to_batches(batch_size))
        )
        assert [offsets.tolist() for _, _, offsets in batches] == [
            [0, 4, 9],
            [0],
            [0],
            [0, 1],
        ]


def test_scores_match_reference_and_training_is_independent_of_partitioning(spark):
    texts = [prose(seed, 80).title() for seed in range(300)]
    docs = make_documents_df(spark, texts)
    held_out = expr("doc_id % 7 = 0")
    model, scores_df = train_and_score(docs, held_out, SMALL_TRAINING_CONFIG)
    rows = sorted(scores_df.collect())
    assert (
        SMALL_TRAINING_CONFIG.schedule(rows[0].train_tokens) == (2, 3)
        and model.vocabulary.rare.count() > 500
    )
    assert_matches_reference(rows, texts, [doc_id % 7 == 0 for doc_id in range(300)])

    counts = Counter(
        token
        for row, text in zip(rows, texts)
        if not row.held_out
        for token in tokens_of(text)
    )
    top_tokens = [
        "",
        *sorted(counts.keys() - {""}, key=lambda word: (-counts[word], word.encode()))[
            :23
        ],
    ]

    def to_symbol(token: str) -> int:
        *_, second_last, last = b"\0\0" + token.encode()
        return (
            top_tokens.index(token)
            if token in top_tokens
            else 24 + (31 * second_last + last) % 512
        )

    symbol_totals = Counter(dict.fromkeys(range(24, 24 + 512), 0.1))
    for token, count in counts.items():
        symbol_totals[to_symbol(token)] += count + 0.1
    for row, tokens in zip(rows[:22], map(tokens_of, texts)):
        symbol_log_prob = sum(
            reference_log_probs(
                model.network, np.array(list(map(to_symbol, tokens)), SYMBOL_TYPE)
            )
        )
        emission_log_prob = sum(
            math.log((counts[token] + 0.1) / symbol_totals[to_symbol(token)])
            for token in tokens
        )
        assert row.score == pytest.approx(
            (symbol_log_prob + emission_log_prob) / math.log(10), rel=1e-5
        )

    retrained, _ = train_and_score(
        docs.orderBy(desc("text")).repartition(4), held_out, SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained.network.weights, model.network.weights)


def test_reloaded_model_prefers_learned_word_order_on_unseen_texts(spark, tmp_path):
    rng = random.Random(4)
    lines = [
        " ".join(f"{prefix}{rng.randrange(5)}" for prefix in "abcd" * 10)
        for _ in range(120)
    ]
    model, _ = train_and_score(
        make_documents_df(spark, [*lines[20:], "x" * 65]),
        lit(None),
        SMALL_TRAINING_CONFIG,
    )
    shuffled_lines = [" ".join(rng.sample(line.split(), 40)) for line in lines[:20]]
    model.save(str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert np.array_equal(loaded.network.weights, model.network.weights)
    assert loaded.vocabulary.rare.collect() == [("x" * 65, 1)]
    rows = sorted(
        loaded.score(make_documents_df(spark, lines[:20] + shuffled_lines)).collect()
    )
    for ordered, shuffled in zip(rows[:20], rows[20:]):
        assert ordered.score > ordered.base_score == pytest.approx(shuffled.base_score)
        assert shuffled.score < shuffled.base_score and ordered.perplexity < 8


@pytest.mark.parametrize(
    "odd", [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[5:7]], ids=["all", "only held out"]
)
def test_edge_case_rows_are_scored_without_truncation(spark, odd):
    docs = with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, odd),
        "held_out",
        "symbols",
        "round",
        "lot",
        "score",
    )
    rows = train_and_score(docs, expr("doc_id = 5"), Training(min_rounds=2, updates=8))[
        1
    ].collect()
    assert_matches_reference(
        rows, [text for _, text, _ in odd], [doc_id == 5 for doc_id, *_ in odd]
    )
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, *_ in odd)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_empty_input_returns_no_rows(no_documents):
    assert (
        train_and_score(no_documents, lit(False), Training(min_rounds=1))[1].collect()
        == []
    )


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample
):
    scores = queries.language_model_scores(spark, sample).toArrow().sort_by("doc_id")
    expected = run_corpus_sql(sample, "documents", queries.UNIGRAM_SCORES_SQL).sort_by(
        "doc_id"
    )
    assert scores.column_names == [*expected.column_names, "score", "perplexity"]
    for name in expected.column_names:
        assert scores[name].type == expected[name].type
        np.testing.assert_allclose(
            scores[name].cast("double"), expected[name].cast("double"), rtol=1e-9
        )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25
    assert (held_out.score > held_out.base_score).mean() > 0.9
