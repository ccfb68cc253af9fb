"""Tests for each query's leading columns and for shard balance on the sample documents."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fieldtally.llm import queries
from tests.support import sample_folder, values

EXPECTED_SCHEMAS = {
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.document_quality: "doc_id bigint, quality double, kept boolean",
    queries.training_shards: "slot bigint",
    queries.embedding_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.simhash_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_rule_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.warc_round_trip: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    ),
    queries.piece_encoding: "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean",
    queries.url_verdicts: "page_id bigint, url string, host string, path string, rule string, verdict string",
    queries.balanced_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
}


def test_queries_return_rows_with_expected_leading_columns(spark):
    data_dir = sample_folder("sf0.001")

    def get_schema_prefix(query) -> str:
        df = query(spark, data_dir)
        assert df.count() > 0
        return ", ".join(map(" ".join, df.dtypes))[: len(EXPECTED_SCHEMAS[query])]

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(get_schema_prefix, EXPECTED_SCHEMAS)) == list(
            EXPECTED_SCHEMAS.values()
        )


def test_sample_shards_balance_bytes_tokens_and_rows_within_one_percent(spark):
    shards = queries.balanced_shards(spark, sample_folder("sf0.1")).groupBy("shard")
    loads = np.array(
        values(shards.agg(F.sum("size"), F.sum("n_tokens"), count("*")).drop("shard"))
    )
    assert len(loads) == 24 and np.abs(loads / loads.mean(axis=0) - 1).max() < 0.01
