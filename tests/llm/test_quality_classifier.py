"""Tests for the text classifier on held-out texts, and for host and path priors."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from fieldtally.llm.quality_classifier import filter_by_quality, score_documents
from fieldtally.llm.text_classifier import TextClassifier
from tests.llm.support import (
    junk,
    make_documents_df,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import values

LABELS = "doc_id bigint, good int"
SITES = "doc_id bigint, host string, path string"


def rate_by_site(spark, rows: list[tuple[str, str, int | None]]) -> list:
    """Score one document per (host, path, label) row using an untrained, neutral classifier."""
    sites_df = table(
        spark, SITES, [(n, host, path) for n, (host, path, _) in enumerate(rows)]
    )
    labels_df = table(
        spark, LABELS, [(n, label) for n, (_, _, label) in enumerate(rows)]
    )
    return sorted(
        score_documents(
            make_documents_df(spark, ["text"] * len(rows)),
            TextClassifier(),
            sites_df,
            labels_df,
        ).collect()
    )


def test_classifier_fitted_on_bounded_sample_predicts_unlabelled_texts(spark):
    labels = [n % 5 != 0 for n in range(400)]
    docs = make_documents_df(
        spark,
        [(prose if is_good else junk)(n, 20 + n) for n, is_good in enumerate(labels)],
    )
    labels_df = table(
        spark, LABELS, [(n, int(is_good)) for n, is_good in enumerate(labels[:200])]
    )
    classifier = TextClassifier.fit(docs, labels_df, max_examples=80)
    scores_df = score_documents(docs, classifier, table(spark, SITES, []), labels_df)
    assert values(scores_df, "doc_id", "kept") == list(enumerate(labels))
    retrained = TextClassifier.fit(docs.repartition(5), labels_df, max_examples=80)
    assert (retrained.weights == classifier.weights).all()


def test_ambiguous_text_falls_back_to_available_path_and_host_priors(spark):
    unlabelled = [
        ("farm", "a"),
        ("farm", "new"),
        ("sparse", "a"),
        ("unseen", "a"),
        ("news0", "a"),
        ("news0", "ads"),
    ]
    labelled = [("farm", path, int(n < 2)) for path in "ab" for n in range(40)] + [
        ("sparse", "a", 0)
    ]
    labelled += [
        (f"news{host}", path, int(n > 1))
        for host in range(6)
        for path in "abc"
        for n in range(30)
    ]
    labelled += [("news0", "ads", int(n < 2)) for n in range(30)]
    scored_rows = rate_by_site(spark, [(*site, None) for site in unlabelled] + labelled)
    farm, farm_new_path, sparse, unseen, news, ads = scored_rows[: len(unlabelled)]
    assert farm.quality < sparse.quality < unseen.quality < news.quality
    assert unseen.quality == pytest.approx(
        sum(label for *_, label in labelled) / len(labelled), abs=0.01
    )
    assert [row.kept for row in (farm, farm_new_path, unseen, news, ads)] == [
        False,
        False,
        True,
        True,
        False,
    ]
    # Leave-one-out: a host's only labelled document must not be rejected because of its own label.
    assert next(
        row for row in scored_rows[len(unlabelled) :] if row.host == "sparse"
    ).kept


def test_shrinkage_has_lower_error_than_raw_and_global_rates(spark):
    rng = random.Random(3)
    true_rates = {f"host{n}": rng.betavariate(4, 2) for n in range(300)}
    labels = {
        host: [int(rng.random() < rate) for _ in range(6)]
        for host, rate in true_rates.items()
    }
    rows = [(host, "", None) for host in true_rates] + [
        (host, "", label) for host in true_rates for label in labels[host]
    ]
    shrunk_rates = {
        row.host: row.host_rate for row in rate_by_site(spark, rows)[: len(true_rates)]
    }

    def squared_error(estimator) -> float:
        return sum((estimator(host) - rate) ** 2 for host, rate in true_rates.items())

    assert squared_error(shrunk_rates.get) < 0.7 * min(
        squared_error(lambda host: sum(labels[host]) / 6),
        squared_error(lambda _: 2 / 3),
    )


def test_posteriors_match_leave_one_out_reference(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(400):
        host = f"h{int(rng.expovariate(0.3))}"
        path = rng.choice("abc")
        is_good = (
            rng.random()
            < (random.Random(host).random() + random.Random(host + path).random()) / 2
        )
        rows.append(
            (
                doc_id,
                host,
                path,
                int(is_good) if doc_id % 3 else None,
                rng.gauss(is_good - 0.5, 1),
            )
        )
    input_df = table(spark, f"{SITES}, good int, text double", rows)
    # Stub the classifier to return the numeric text column as its evidence.
    classifier = SimpleNamespace(evidence=lambda text: text)
    actual = values(
        score_documents(input_df, classifier, input_df, input_df), "doc_id", "quality"
    )

    docs = pd.DataFrame(rows, columns=["doc_id", "host", "path", "good", "evidence"])

    def compute_posterior(prior, evidence):
        odds = prior / (1 - prior) * np.exp(evidence)
        return odds / (1 + odds)

    def estimate_prior_strength(groups: pd.Series, parents: pd.Series) -> float:
        """Return the ratio of within-group variance to the variance between groups of the same parent."""
        by_group, by_parent = (docs.own.groupby(keys) for keys in (groups, parents))
        within_var = ((docs.own - by_group.transform("mean")) ** 2).sum() / (
            len(docs) - by_group.ngroups
        )
        between_sum_sq = (
            (by_group.transform("mean") - by_parent.transform("mean")) ** 2
        ).sum()
        effective_size = (
            len(docs) - (by_group.transform("size") / by_parent.transform("size")).sum()
        )
        return (
            within_var
            * effective_size
            / (between_sum_sq - (by_group.ngroups - by_parent.ngroups) * within_var)
        )

    docs["own"] = docs.good.fillna(
        compute_posterior(
            (docs.good.sum() + 1) / (docs.good.count() + 2), docs.evidence
        )
    )
    levels = [docs.doc_id * 0, docs.host, docs.host + docs.path]
    prior_strengths = list(map(estimate_prior_strength, levels[1:], levels))
    for doc_id, quality in actual:
        rate = (docs.own.sum() + 1) / (len(docs) + 2)
        for level, weight in zip(levels[1:], prior_strengths):
            other_labels = docs.own[(level == level[doc_id]) & (docs.doc_id != doc_id)]
            rate = (other_labels.sum() + weight * rate) / (len(other_labels) + weight)
        assert quality == pytest.approx(
            compute_posterior(rate, docs.evidence[doc_id]), abs=1e-6
        )


def test_edge_case_documents_labels_and_sites_yield_one_score_per_row(
    spark, odd_documents
):
    docs = with_clashing_columns(
        odd_documents, "good", "host", "kept", "evidence", "features"
    )
    labels_df = table(
        spark, LABELS, [(5, 1), (5, 1), (6, 1), (6, None), (None, 0), (99, 0)]
    )
    sites_df = table(spark, SITES, [(5, "b", "x"), (5, "a", None), (6, None, None)])
    scores_df = score_documents(
        docs, TextClassifier.fit(docs, labels_df), sites_df, labels_df
    )
    assert values(scores_df, "doc_id", "host", "kept") == [
        (None, "", False),
        (None, "", True),
        (-7, "", True),
        *[(n, "", False) for n in (1, 2, 3)],
        *[(5, "a", True)] * 2,
        *[(6, "", True)] * 2,
    ]
    filtered_df = filter_by_quality(docs, scores_df)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, -7, 5, 5, 6, 6)
    ]


def test_text_scores_at_threshold_and_is_kept_when_no_labels_exist(spark):
    assert [
        (row.quality, row.kept) for row in rate_by_site(spark, [("a", "", None)])
    ] == [(0.5, True)]


def test_empty_input_returns_no_rows(spark, no_documents):
    labels_df = table(spark, LABELS, [(1, 1), (2, 0)])
    classifier = TextClassifier.fit(no_documents, labels_df)
    assert (
        score_documents(
            no_documents, classifier, table(spark, SITES, []), labels_df
        ).collect()
        == []
    )
