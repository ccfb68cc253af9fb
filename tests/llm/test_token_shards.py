"""Tests for the Feistel permutation and for round-tripping documents through token shards."""

from __future__ import annotations

import hashlib
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from fieldtally.llm.feistel import FeistelPermutation
from fieldtally.llm.token_shards import TokenShards, write_token_shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    splitmix64_finalize,
    make_documents_df,
    prose,
    with_clashing_columns,
)

TEXTS = [prose(n, 1 + n * n % 150) for n in range(60)]
SMALL_SHARD_OPTIONS = {"key": "first", "sequence_length": 32, "sequences_per_shard": 50}


def read_shard_files(shards: TokenShards) -> list[bytes]:
    return [
        path.read_bytes()
        for path in sorted(Path(shards.folder.removeprefix("file:")).glob("*.bin"))
    ]


def read_shard_documents(spark, shards: TokenShards, tokenizer) -> list[tuple]:
    """Decode the raw shard files into ``(doc_id, text)`` pairs in token stream order."""
    layout = shards.layout
    sequences_by_slot = np.frombuffer(
        b"".join(read_shard_files(shards)), "<u2"
    ).reshape(-1, layout.sequence_length)
    stream = sequences_by_slot[
        layout.permutation.forward(np.arange(layout.n_sequences))
    ].ravel()
    assert len(sequences_by_slot) == layout.n_sequences and set(
        stream[layout.n_tokens - 1 :]
    ) == {tokenizer.end_id}
    doc_spans = shards.documents(spark).orderBy("first_token").collect()
    token_ids = [
        stream[row.first_token :][: row.n_tokens].tolist() for row in doc_spans
    ]
    assert sum(map(len, token_ids)) == layout.n_tokens and all(
        ids[-1] == tokenizer.end_id for ids in token_ids
    )
    return list(
        zip(
            (row.doc_id for row in doc_spans),
            tokenizer.decode(pa.array(token_ids)).to_pylist(),
        )
    )


@pytest.fixture(scope="module")
def shards(spark, tokenizer, tmp_path_factory) -> TokenShards:
    output_dir = str(tmp_path_factory.mktemp("tokens") / "the shards")
    write_token_shards(
        make_documents_df(spark, TEXTS), tokenizer, output_dir, **SMALL_SHARD_OPTIONS
    )
    return TokenShards.open(spark, output_dir)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 255, 256, 257, 10_000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert (np.sort(slots) == indices).all() and (
        permutation.backward(slots) == indices
    ).all()


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(5000)
    slots_a, slots_b = (
        FeistelPermutation(10**13, key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, np.roll(slots_a, 1), slots_b]) - np.eye(4)
        ).max()
        < 0.05
    )
    with pytest.raises(ValueError, match="from 0 to 4"):
        FeistelPermutation(5, "a").forward(np.array([5]))


def test_shard_files_store_all_documents_in_fixed_length_sequences(
    spark, shards, tokenizer
):
    assert read_shard_documents(spark, shards, tokenizer) == list(enumerate(TEXTS))
    *full_sizes, last_size = map(len, read_shard_files(shards))
    assert (
        len(full_sizes) > 2
        and set(full_sizes) == {50 * 32 * 2}
        and last_size % (32 * 2) == 0
    )


def test_shard_files_match_reference_sequence_shuffle(shards, model_file):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    stream = [
        token
        for text in TEXTS
        for token in (*processor.encode(text), processor.eos_id())
    ]
    sequences = np.array(
        stream + [processor.eos_id()] * (-len(stream) % 32), "<u2"
    ).reshape(-1, 32)
    radix = next(2**bits for bits in range(1, 32) if 4**bits >= len(sequences))

    def compute_slot(index: int) -> int:
        left, right = divmod(index, radix)
        for round_key in struct.unpack("<8Q", hashlib.sha512(b"first").digest()):
            left, right = right, left ^ splitmix64_finalize(right ^ round_key) % radix
        candidate = right * radix + left
        return candidate if candidate < len(sequences) else compute_slot(candidate)

    assert (
        b"".join(read_shard_files(shards))
        == sequences[sorted(range(len(sequences)), key=compute_slot)].tobytes()
    )


def test_reading_resumes_at_any_slot(spark, shards):
    sequences = np.vstack(list(shards.batches(7)))
    assert sequences.tobytes() == b"".join(read_shard_files(shards))
    assert (np.vstack(list(shards.batches(64, start=73))) == sequences[73:]).all()
    rows = sorted(shards.read(spark, start=73).collect())
    assert [row.token_ids for row in rows] == sequences[73:].tolist()
    assert (rows[0].slot, rows[0].shard, rows[0].byte_offset) == (73, 1, 23 * 64)


def test_shard_files_are_independent_of_partitioning_and_wave_count(
    spark, shards, tokenizer, tmp_path
):
    docs = make_documents_df(spark, TEXTS).repartition(3)
    rewritten_shards = write_token_shards(
        docs, tokenizer, str(tmp_path), **SMALL_SHARD_OPTIONS, waves=1
    )
    assert read_shard_files(rewritten_shards) == read_shard_files(shards)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, tokenizer, str(tmp_path), **SMALL_SHARD_OPTIONS)


def test_writes_all_edge_case_rows(spark, odd_documents, tokenizer, tmp_path):
    docs = with_clashing_columns(odd_documents, "tokens", "n_tokens", "position")
    actual = read_shard_documents(
        spark, write_token_shards(docs, tokenizer, str(tmp_path), "key"), tokenizer
    )
    assert [doc_id for doc_id, _ in actual] == [None, None, -7, 1, 2, 3, 5, 5, 6, 6]
    assert sorted(map(repr, actual)) == sorted(
        repr((doc_id, text or "")) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_writes_no_shards(spark, no_documents, tokenizer, tmp_path):
    shards = write_token_shards(no_documents, tokenizer, str(tmp_path), "key")
    assert read_shard_files(shards) == [] == shards.read(spark).collect()
