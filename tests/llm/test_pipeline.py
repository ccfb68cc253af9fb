"""End-to-end tests for the queries and the pipeline on corpus directories."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from fieldtally.llm import queries
from fieldtally.llm.corpus import Corpus
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    junk,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

CLEAN_DOCS = {n: prose(n, 200) for n in range(100, 190)}
JUNK_DOCS = {n: junk(n) for n in range(200, 230)}
# Each inserted number is too rare to affect the likelihood ratio, so only the classifier rejects these documents.
DOCS_WITH_NUMBERS = {
    n: " ".join(
        word + f" {n}{pos}" * (pos % 4 == 0)
        for pos, word in enumerate(prose(n).split())
    )
    for n in range(300, 330)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[100],
    401: CLEAN_DOCS[100].replace(" ", "\n"),
    402: CLEAN_DOCS[101].replace("ko", "KO"),
}


def write_corpus(spark, corpus_dir, documents: list[tuple]) -> str:
    """Write a Parquet corpus. Of the documents with ids >= 100, half get a label and every third gets a page."""
    ids = [doc_id for doc_id, *_ in documents if doc_id and doc_id >= 100]
    labels = [
        (n, int(n not in JUNK_DOCS | DOCS_WITH_NUMBERS), None) for n in ids if n % 4 < 2
    ]
    tables = {
        "documents": with_clashing_columns(
            table(spark, f"{DOCUMENT_SCHEMA}, lang string", documents), "kept", "host"
        ),
        "labels": table(spark, "doc_id bigint, quality int, toxic int", labels),
        "pages": table(
            spark,
            "page_id bigint, url string",
            [(n, f"http://a.test/en/{n}") for n in ids[::3]],
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = CLEAN_DOCS | JUNK_DOCS | DOCS_WITH_NUMBERS | DUPLICATE_DOCS
    edge_cases = [row for row in EDGE_CASE_DOCUMENTS if row[0] != -7]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [(n, text, "abc"[n % 3]) for n, text in texts.items()] + edge_cases,
    )
    encoded_rows = corpus_pipeline.run(
        spark, corpus_dir, str(tmp_path / "out")
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == Corpus(spark, corpus_dir).table("documents").dtypes
        for df in stage_dfs
    )
    after_rules, after_classifier, after_dedup, after_mix = (
        Counter(n for (n,) in values(df, "doc_id")) for df in stage_dfs
    )
    assert after_rules == Counter(
        [*CLEAN_DOCS, *DOCS_WITH_NUMBERS, *DUPLICATE_DOCS, None, 5, 5, 6, 6]
    )
    assert after_rules - after_classifier == Counter(list(DOCS_WITH_NUMBERS))
    assert after_classifier - after_dedup == Counter([*DUPLICATE_DOCS, 6])
    assert set(after_mix) <= set(after_dedup) and after_mix.total() == pytest.approx(
        1.5 * after_dedup.total(), rel=0.05
    )
    assert Counter(row.doc_id for row in encoded_rows) == after_mix
    assert all(
        row.round_trip and len(row.token_ids) == row.n_tokens > 0
        for row in encoded_rows
    )


def test_pipeline_does_not_truncate_very_long_text(spark, tmp_path, tokenizer):
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_DOCUMENTS)
    )
    ids = encoded_df.filter("doc_id = -7").toArrow()["token_ids"].combine_chunks()
    assert set(tokenizer.decode(ids).to_pylist()) == {EDGE_CASE_DOCUMENTS[-1][1]}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_stage(divisor: int):
        return lambda spark, docs, corpus_dir: docs.filter(f"doc_id DIV {divisor} = 1")

    corpus_dir = write_corpus(spark, tmp_path, [(1, "text")])
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", make_stage(1)), ("second", make_stage(0))]
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", make_stage(0)), ("second", make_stage(1))]
    )
    assert values(corpus_pipeline.run(spark, corpus_dir, output_dir), "text") == [
        ("text",)
    ]
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, corpus_dir)


@pytest.mark.parametrize(
    "query", [queries.quality_rule_verdicts, queries.document_quality]
)
def test_quality_filters_agree_with_held_out_labels(spark, sample, tmp_path, query):
    corpus = Corpus(spark, sample)
    for name in ("documents", "pages"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")
    corpus.table("labels").filter("doc_id % 2 = 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    long_docs_df = (
        corpus.table("documents").filter("length(text) > 600").select("doc_id")
    )
    held_out_df = (
        corpus.table("labels")
        .filter("doc_id % 2 = 1")
        .selectExpr("doc_id", "quality = 1 AS good")
    )
    outcomes = values(
        query(spark, str(tmp_path))
        .join(held_out_df, "doc_id")
        .join(long_docs_df, "doc_id"),
        "kept",
        "good",
    )
    assert len(outcomes) > 100 and sum(
        prediction == label for prediction, label in outcomes
    ) >= 0.98 * len(outcomes)


def test_warc_round_trip_matches_reference_sql(spark, sample, tmp_path):
    pages_df = Corpus(spark, sample).table("pages")
    duplicates_df = pages_df.selectExpr(
        "page_id + 10000", "url", "IF(page_id % 5 = 0, NULL, html)"
    ).filter("page_id % 2 = 0")
    pages_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(tmp_path / "pages.parquet" / "*.parquet")
        ).create_view("pages")
        expected = pa.table(connection.sql(queries.WARC_RECORDS_SQL))
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)
