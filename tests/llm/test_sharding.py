"""Tests for shard balance, co-location of duplicate texts and contiguous slot numbering."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq

from fieldtally.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import values


def get_shard_loads(rows: list) -> np.ndarray:
    """Return bytes, tokens and rows per shard, asserting contiguous slots and co-located duplicates."""
    rows_by_shard = defaultdict(list)
    shards_by_digest = defaultdict(set)
    for row in rows:
        rows_by_shard[row.shard].append(row)
        shards_by_digest[bytes(row.text_digest)].add(row.shard)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_digest.values())
    return np.array(
        [
            np.sum([(row.size, row.n_tokens, 1) for row in shard], axis=0)
            for shard in rows_by_shard.values()
        ]
    )


def make_varied_texts(count: int) -> list[str]:
    """Generate texts with widely varying ratios of bytes to words."""
    rng = random.Random(1)
    return [
        f"{n} " + ("x" * rng.choice([1, 30]) + " ") * int(rng.lognormvariate(3, 1))
        for n in range(count)
    ]


def test_pack_bins_matches_demand_to_remaining_capacity():
    capacity = np.array([[5.0, 9, 1], [5.0, 1, 9], [0.5, 9, 9]])
    assert pack_bins(np.array([[1.0, 1, 3], [1.0, 3, 1]]), capacity).tolist() == [1, 0]


def test_assignment_is_balanced_and_deterministic(spark):
    texts = make_varied_texts(5000)
    docs = make_documents_df(spark, texts + texts[:300] + texts[:5] * 20)
    rows = sorted(assign_shards(docs, 6, lane_groups_per_shard=200).collect())
    loads = get_shard_loads(rows)
    assert (
        len(loads) == 6
        and (np.abs(loads / loads.mean(axis=0) - 1) < [0.001, 0.01, 0.01]).all()
    )
    assert (
        sorted(
            assign_shards(docs.repartition(5), 6, lane_groups_per_shard=200).collect()
        )
        == rows
    )


def test_single_lane_matches_sequential_bin_packing(spark):
    texts = [
        f"{doc_id} " + "word " * (doc_id * 37 % 50) + "x" * (doc_id * 91 % 400)
        for doc_id in range(300)
    ]
    texts += texts[:40]
    groups = sorted(
        Counter(texts).items(), key=lambda group: sha256(group[0].encode()).digest()
    )
    demands = np.array(
        [(n * (len(text) + 8), n * len(text.split()), n) for text, n in groups]
    )
    demands = demands / (demands.sum(axis=0) / 5)
    queue = sorted(range(300), key=lambda n: -demands[n].sum())
    capacity = np.ones((5, 3))
    shard_by_text = {}
    for position, group in enumerate(queue):
        gram_matrix = demands[queue[position:]].T @ demands[queue[position:]]
        whitening = np.linalg.inv(
            np.linalg.cholesky(gram_matrix * (1 + np.diag([0, 10, 10])))
        )
        scores = [
            (whitening @ remaining) @ (whitening @ demands[group])
            for remaining in capacity
        ]
        shard_by_text[groups[group][0]] = shard = scores.index(max(scores))
        capacity[shard] -= demands[group]
    actual = values(
        assign_shards(make_documents_df(spark, texts), 5), "doc_id", "shard"
    )
    assert actual == [
        (doc_id, shard_by_text[text]) for doc_id, text in enumerate(texts)
    ]


def test_bytes_stay_balanced_with_heavily_duplicated_short_text(spark):
    sizes = get_shard_loads(
        assign_shards(
            make_documents_df(spark, make_varied_texts(3000) + ["x"] * 1500), 8
        ).collect()
    )[:, 0]
    assert np.abs(sizes / sizes.mean() - 1).max() < 0.02


def test_oversized_group_gets_dedicated_shard(spark):
    loads = get_shard_loads(
        assign_shards(
            make_documents_df(spark, make_varied_texts(2000) + ["copy " * 120] * 1000),
            8,
        ).collect()
    )
    *others, largest = sorted(loads.tolist())
    assert largest[2] == 1000 and others[-1][0] < 1.02 * others[0][0]


def test_edge_case_rows_are_assigned_and_written_in_slot_order(odd_documents, tmp_path):
    docs = with_clashing_columns(odd_documents, "shard", "size", "text_digest")
    assignment = assign_shards(docs, 3)
    rows = assignment.collect()
    get_shard_loads(rows)
    encoded_texts = [(text or "").encode() for _, text, _ in EDGE_CASE_DOCUMENTS]
    assert values(assignment, "size", "text_crc32") == sorted(
        (len(encoded) + 8, zlib.crc32(encoded)) for encoded in encoded_texts
    )

    write_shards(docs, assignment, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert written_ids == [
            row.doc_id
            for row in sorted(rows, key=lambda row: row.slot)
            if row.shard == shard
        ]


def test_empty_input_writes_no_shards(no_documents, tmp_path):
    assignment = assign_shards(no_documents, 4)
    write_shards(no_documents, assignment, str(tmp_path / "shards"))
    assert assignment.collect() == [] == list(tmp_path.rglob("*.parquet"))
