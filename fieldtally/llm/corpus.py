"""Access to a folder of corpus tables, and the production settings for the operators that run on it."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract, struct

from fieldtally.llm.documents import filter_by_ids
from fieldtally.llm.mixing import SourceMix, cycling_weights
from fieldtally.llm.pieces import PieceTokenizer
from fieldtally.llm.quality_classifier import score_documents
from fieldtally.llm.quality_rules import QualityRules, fit_log_ratios
from fieldtally.llm.text_classifier import TextClassifier
from fieldtally.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter
from fieldtally.llm.urls import top_folder, url_host, url_path
from fieldtally.operators.joins import skew_safe_join

MIX = SourceMix(cycling_weights(3, 1, 2), volume=1.5, max_copies=2)
SIMHASH = {"shingle_words": 3, "max_bits": 2}
URL_FILTER = UrlFilter(
    rules=(
        Rule(ALLOW, "org", "/"),
        Rule(BLOCK, "example.org", "/es/"),
        Rule(BLOCK, "example.org", "/en/1"),
        Rule(ALLOW, "com", "/fr/"),
        Rule(BLOCK, "com", "/de/"),
    )
)
TOKENIZER_FILE = "piece_bpe_32k.model"

# The JVM and Python each hold several copies of a batch, and retain that memory for later tasks.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"


def load_tokenizer(path: str | Path | None = None) -> PieceTokenizer:
    """Load the tokenizer model from ``path``, defaulting to `TOKENIZER_FILE` in ``$TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return PieceTokenizer.load(
        path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@dataclass(frozen=True)
class Corpus:
    """The Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings`` in one folder.

    Sets the session's Arrow batch size limit in bytes, unless it is already configured.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if self.spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
            self.spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def quality_rules(self, docs: DataFrame) -> QualityRules:
        """Fit quality rules on ``docs``, using those labelled good and not toxic as the reference set."""
        good_labels = self.table("labels").filter(
            "quality = 1 AND toxic IS DISTINCT FROM 1"
        )
        return QualityRules(fit_log_ratios(docs, filter_by_ids(docs, good_labels)))

    def quality_ratings(self, docs: DataFrame) -> DataFrame:
        """Score the quality of ``docs`` with `score_documents`.

        The classifier is trained on the whole corpus, as ``docs`` may have no negative examples left.
        """
        labels = self.table("labels").selectExpr("doc_id", "quality AS good")
        classifier = TextClassifier.fit(self.table("documents"), labels)
        return score_documents(docs, classifier, self.sites(docs), labels)

    def sites(self, docs: DataFrame) -> DataFrame:
        """Return each document's page host and top-level folder, falling back to its source and language."""
        url = col("url")
        crawled_pages = self._pages().filter("doc_id IS NOT NULL")
        candidates = docs.selectExpr(
            "doc_id", "true AS is_stand_in", "source AS host", "lang AS path"
        ).union(
            crawled_pages.select("doc_id", lit(False), url_host(url), top_folder(url))
        )
        preferred_site = F.min(struct("is_stand_in", "host", "path")).alias("site")
        return (
            candidates.groupBy("doc_id")
            .agg(preferred_site)
            .select("doc_id", "site.host", "site.path")
        )

    def labelled_pages(self) -> DataFrame:
        """Return pages with a ``bad`` flag: whether the document is labelled poor or toxic, or null if unlabelled."""
        labels_by_doc = (
            self.table("labels").filter("doc_id IS NOT NULL").groupBy("doc_id")
        )
        doc_flags = labels_by_doc.agg(
            expr("bool_or(greatest(quality = 0, toxic = 1)) AS bad")
        )
        return skew_safe_join(self._pages(), doc_flags, ["doc_id"])

    def _pages(self) -> DataFrame:
        """Return pages with ``doc_id`` parsed from the end of the URL path (``/en/17.html``), or null if absent."""
        pages = self.table("pages")
        raw_doc_id = regexp_extract(
            url_path(pages["url"]), r"/([0-9]+)(\.html?|/)?\z", 1
        )
        return pages.select(
            "page_id", "url", raw_doc_id.try_cast("long").alias("doc_id")
        )
