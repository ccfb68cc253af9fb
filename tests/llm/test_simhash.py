"""Tests for SimHash fingerprints and grouping against reference and brute-force implementations."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from fieldtally.llm import components
from fieldtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_grid_masks,
    group_fingerprints,
    group_by_simhash,
)
from fieldtally.llm.tiles import assign_tiles, with_bucket_sizes
from tests.llm.support import (
    make_documents_df,
    prose,
    connected_components,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import values


def signed(bits: int) -> int:
    return int(np.uint64(bits).view(np.int64))


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[n : n + 3] for n in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "ÄÖ İ a\xa0b c\x1cd",
        "x y z " * 9,
        prose(1, 700),
    ]
    docs = make_documents_df(spark, texts)
    assert values(docs.select("doc_id", fingerprint(docs.text))) == [
        (n, signed(reference_simhash(text))) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("max_bits", "links_per_task"), [(0, 10_000), (2, 150), (3, 10_000)]
)
def test_groups_match_all_pairs_comparison(
    spark, monkeypatch, max_bits, links_per_task
):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", links_per_task)
    rng = random.Random(max_bits)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    # Create a skewed grid cell: these permute bits without changing any segment's popcount.
    fingerprints += [
        int("01" * 32, 2) ^ int(f"{n:b}".replace("0", "00").replace("1", "11"), 2)
        for n in range(60)
    ]
    rng.shuffle(fingerprints)

    df = table(
        spark, "doc_id bigint, fingerprint bigint", enumerate(map(signed, fingerprints))
    )
    bits = np.array(fingerprints, np.uint64)
    expected = connected_components(np.bitwise_count(bits[:, None] ^ bits) <= max_bits)
    actual_df = group_fingerprints(df, max_bits, block_size=16)
    assert values(actual_df, "doc_id", "component_id") == list(enumerate(expected))


@pytest.mark.parametrize("n_points", [10, 10**7, 10**11])
def test_every_boundary_pair_is_absent_from_some_grid(n_points):
    masks = build_grid_masks(n_points, 2)
    for bit_a, bit_b in itertools.combinations(range(64), 2):
        assert any(not mask & (1 << bit_a | 1 << bit_b) for mask in masks)
    assert len(build_grid_masks(10, 2)) <= len(masks) <= 256


def test_skewed_bucket_is_split_and_each_pair_compared_once(spark):
    members = spark.range(301).selectExpr("id AS node", "id DIV 300 AS bucket")
    tiles = {}
    for row in assign_tiles(
        with_bucket_sizes(members, ["bucket"]), block_size=30
    ).collect():
        tiles.setdefault(row.tile, []).append(row)
    pairs = [
        (a.node, b.node)
        for rows in tiles.values()
        for a in rows
        for b in rows
        if a.node < b.node and a.side == -b.side
    ]
    assert sorted(pairs) == list(itertools.combinations(range(300), 2))
    assert max(map(len, tiles.values())) < 90


def test_removes_exact_and_near_duplicates(spark):
    original = prose(1, 5000)
    texts = [
        prose(2),
        original + " postscript",
        original,
        original.replace("ba", "BA"),
        prose(3),
    ]
    assert values(drop_near_duplicates(make_documents_df(spark, texts)), "doc_id") == [
        (0,),
        (1,),
        (4,),
    ]


def test_edge_case_rows_are_grouped_and_deduplicated(odd_documents):
    docs = with_clashing_columns(odd_documents, "fingerprint", "component_id")
    assert values(group_by_simhash(docs), "doc_id", "component_id") == [
        *[(None, None), (None, 1), (-7, -7), (1, 1), (2, 1), (3, 1)],
        *[(5, 5), (5, 5), (6, 6), (6, 6)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "fingerprint") == [
        (n, "mine") for n in (None, -7, 1, 5, 5, 6)
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
