"""Score document quality from text and site using hierarchical empirical Bayes.

Each path's rate of good documents is distributed around its host's rate, and each host's around the
corpus rate, with variances estimated from the corpus. Sites with few documents are shrunk toward
their parent level, and the site has no effect when sites do not differ. A document's prior is the
leave-one-out posterior of its path, which is updated with the text evidence to give its quality score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from fieldtally.llm.documents import row_key, drop_rejected_rows
from fieldtally.llm.text_classifier import TextClassifier, average_labels_by_document
from fieldtally.operators.joins import skew_safe_join
from fieldtally.workspace import materialize_as_table

# Bounds on the strength of the parent-level prior, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9


def score_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    sites: DataFrame,
    labels: DataFrame,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``quality``, ``kept``, the score inputs and ``row_key``.

    ``sites`` maps each ``doc_id`` to a ``host`` and ``path``; if it has several, the first in sort order
    is used. Unmatched documents share an empty host and path. A document contributes its label to its
    site's rate, or the classifier's prediction if unlabeled. Its own label is left out when scoring it.

    Null and empty texts have quality 0 and do not contribute to site rates; long texts are not
    truncated. Duplicate rows are all counted and get identical results. ``min_quality`` is inclusive.
    Empty input returns no rows. Only ``doc_id`` and ``text`` are read, and the text is never shuffled.
    """
    doc_sites = sites.groupBy("doc_id").agg(F.min(struct("host", "path")).alias("site"))
    evidence_df = docs.select(
        "doc_id",
        row_key(docs).alias("row_key"),
        classifier.evidence(docs["text"]).alias("evidence"),
    )
    observations = materialize_as_table(
        skew_safe_join(
            skew_safe_join(evidence_df, doc_sites, ["doc_id"]),
            average_labels_by_document(labels),
            ["doc_id"],
        ).selectExpr(
            *evidence_df.columns,
            "good",
            "coalesce(site.host, '') AS host",
            "coalesce(site.path, '') AS path",
        )
    )
    base_rate = observations.selectExpr(
        "(coalesce(sum(good), 0) + 1) / (count(good) + 2)"
    ).first()[0]
    prediction = _update(lit(base_rate), col("evidence"))
    observations = observations.withColumn(
        "own", when(isnotnull("evidence"), coalesce("good", prediction))
    )

    site_totals = _aggregate_site_totals(observations.filter("own IS NOT NULL"))
    priors = _Priors.estimate(site_totals)
    host_rate = _leave_one_out_posterior_mean(
        "host", lit(priors.rate), priors.host_strength
    )
    path_rate = _leave_one_out_posterior_mean("path", host_rate, priors.path_strength)
    quality = coalesce(F.round(_update(path_rate, col("evidence")), 6), lit(0.0))
    return skew_safe_join(observations, site_totals, ["host", "path"]).select(
        "doc_id",
        quality.alias("quality"),
        (quality >= min_quality).alias("kept"),
        F.round("evidence", 6).alias("evidence"),
        "host",
        "path",
        F.round(host_rate, 6).alias("host_rate"),
        F.round(path_rate, 6).alias("path_rate"),
        "row_key",
    )


def filter_by_quality(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the documents rejected by `score_documents`, leaving the columns unchanged."""
    return drop_rejected_rows(docs, scores.filter("NOT kept"))


@dataclass(frozen=True)
class _Priors:
    """The corpus-wide rate and the host and path prior strengths, as pseudo-counts of documents."""

    rate: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, site_totals: DataFrame) -> _Priors:
        """Estimate the priors by the method of moments, using ANOVA with paths nested in hosts."""
        stats = site_totals.selectExpr(
            "count(*) AS paths",
            "round(sum(path_n / host_n)) AS hosts",
            "sum(path_n) AS n",
            "sum(path_sum) AS total",
            "sum(squares) AS squares",
            "sum(path_sum * path_sum / path_n) AS by_path",
            "sum(path_sum * host_sum / host_n) AS by_host",
            "sum(path_n * path_n / host_n) AS path_sizes",
            "sum(path_n * host_n) AS host_sizes",
        ).first()
        if not stats.paths:
            return cls(0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR)
        within_host_var = (stats.squares - stats.by_host) / max(
            stats.n - stats.hosts, 1
        )
        within_path_var = (stats.squares - stats.by_path) / max(
            stats.n - stats.paths, 1
        )
        host_excess_ss = (
            stats.by_host
            - stats.total**2 / stats.n
            - (stats.hosts - 1) * within_host_var
        )
        path_excess_ss = (
            stats.by_path
            - stats.by_host
            - (stats.paths - stats.hosts) * within_path_var
        )
        return cls(
            rate=(stats.total + 1) / (stats.n + 2),
            host_strength=_estimate_prior_strength(
                within_host_var, host_excess_ss, stats.n - stats.host_sizes / stats.n
            ),
            path_strength=_estimate_prior_strength(
                within_path_var, path_excess_ss, stats.n - stats.path_sizes
            ),
        )


def _estimate_prior_strength(
    within_var: float, excess_sum_squares: float, effective_n: float
) -> float:
    """Estimate a beta prior's concentration as the ratio of within-group to between-group variance."""
    if min(excess_sum_squares, effective_n) < 1e-9:
        return _STRONGEST_PRIOR
    return min(
        max(within_var * effective_n / excess_sum_squares, _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def _aggregate_site_totals(observations: DataFrame) -> DataFrame:
    """Aggregate the count, sum and sum of squares of document values per path, and join the host totals."""
    path_totals = observations.groupBy("host", "path").agg(
        count("*").cast("double").alias("path_n"),
        F.sum("own").alias("path_sum"),
        expr("sum(own * own) AS squares"),
    )
    host_totals = path_totals.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")
    )
    return materialize_as_table(skew_safe_join(path_totals, host_totals, ["host"]))


def _leave_one_out_posterior_mean(
    level: str, parent_rate: Column, prior_strength: float
) -> Column:
    """Return the posterior mean of the host or path rate, excluding the current row's document."""
    leave_one_out_sum = greatest(col(f"{level}_sum") - col("own"), col("own") * 0)
    return (leave_one_out_sum + prior_strength * parent_rate) / (
        col(f"{level}_n") - 1 + prior_strength
    )


def _update(prior: Column, evidence: Column) -> Column:
    return prior / (prior + (1 - prior) * exp(-evidence))
