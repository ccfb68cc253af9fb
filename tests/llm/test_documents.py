"""Tests that filtering documents by id is exact and shuffles few non-matching texts."""

from __future__ import annotations

import pytest

from fieldtally.llm.documents import _apply_bloom_filter, filter_by_ids
from fieldtally.session import changed_settings
from tests.llm.support import table, with_clashing_columns
from tests.support import values

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("max_broadcast_rows", [1, 399, 400])
def test_filter_by_ids_is_exact_for_any_broadcast_limit(spark, max_broadcast_rows):
    docs = spark.range(-500, 500).toDF("doc_id")
    ids_df = spark.range(-300, 900, 3).selectExpr("int(id) AS doc_id")
    with changed_settings(spark, NO_BROADCAST):
        assert values(filter_by_ids(docs, ids_df, max_broadcast_rows)) == [
            (n,) for n in range(-300, 500, 3)
        ]


def test_bloom_filter_false_positive_rate_is_low_at_ten_ids_per_word(spark):
    unmatched_df = spark.range(10_000, 50_000).toDF("doc_id")
    ids_df = spark.range(10_000).toDF("doc_id")
    assert _apply_bloom_filter(unmatched_df, ids_df, 1024).count() < 0.07 * 40_000


def test_bloom_filter_is_applied_before_shuffle(spark, odd_documents, capsys):
    with changed_settings(spark, NO_BROADCAST):
        filter_by_ids(
            odd_documents, spark.range(5).toDF("doc_id"), max_broadcast_rows=4
        ).explain()
    plan = capsys.readouterr().out
    shuffle_pos, bloom_filter_pos, scan_pos = map(
        plan.index, ["hashpartitioning(doc_id", "BroadcastHashJoin", "text#"]
    )
    assert shuffle_pos < bloom_filter_pos < scan_pos


@pytest.mark.parametrize("max_broadcast_rows", [2, 100])
def test_filter_by_ids_handles_edge_cases_and_column_collisions(
    spark, odd_documents, no_documents, max_broadcast_rows
):
    docs = with_clashing_columns(odd_documents, "word", "bits")
    ids_df = table(spark, "doc_id bigint", [(None,), (1,), (6,), (6,), (99,)])
    filtered_df = filter_by_ids(docs, ids_df, max_broadcast_rows)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "bits") == [
        (1, "mine"),
        (6, "mine"),
        (6, "mine"),
    ]
    assert filter_by_ids(docs, no_documents, max_broadcast_rows).isEmpty()
    assert filter_by_ids(no_documents, ids_df, max_broadcast_rows).isEmpty()
