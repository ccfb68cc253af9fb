"""Tests for encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from fieldtally.llm.pieces import PieceTokenizer, decode_texts, encode_texts
from tests.llm.support import EDGE_CASE_DOCUMENTS, prose, table, with_clashing_columns
from tests.support import values


def field(number: int, value: int | bytes) -> bytes:
    """Serialize one short field of a Protocol Buffers message."""
    tag = number << 3 | (0 if isinstance(value, int) else 2)
    tag_bytes = bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7])
    return tag_bytes + (
        bytes([value]) if isinstance(value, int) else bytes([len(value)]) + value
    )


def build_model_proto(
    scores: dict[str, float], model_type: int, default_piece_type: int = 1
) -> bytes:
    special_pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    pieces = [
        field(
            1,
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + field(3, piece_type),
        )
        for piece, score, piece_type in special_pieces
        + [(*item, default_piece_type) for item in scores.items()]
    ]
    return (
        b"".join(pieces)
        + field(2, field(3, model_type))
        + field(3, field(1, b"identity"))
    )


def test_encode_and_decode_match_sentencepiece(tokenizer, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    rng = random.Random(1)
    pieces = [
        reference.id_to_piece(n).replace("▁", " ")
        for n in range(259, reference.vocab_size())
    ]
    edge_cases = [
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "▁",
        "\0",
        "😀",
        "𐍈",
        "aa",
        "==",
        "<s>",
        "<0x41>",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([pieces, pieces[:500], edge_cases]))
            for _ in range(rng.randrange(30))
        )
        for _ in range(3000)
    ]
    texts += [character * n for character in " a=-" for n in range(70)] + [
        prose(n) for n in range(20)
    ]
    for _ in range(2):
        ids = tokenizer.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_very_long_words_are_encoded_without_truncation(tokenizer, model_file):
    texts = [
        "a" * 300_001,
        "ha" * 50_000 + "t",
        " " * 9_000,
        "".join(random.Random(2).choices("ACGT", k=3000)),
    ]
    reference = SentencePieceProcessor(model_proto=model_file)
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(5))
def test_small_models_with_tied_and_unsorted_scores_match_sentencepiece(
    model_type, seed
):
    rng = random.Random(seed)
    words = sorted(
        {"".join(rng.choices("ab▁c", k=rng.randint(2, 5))) for _ in range(150)}
    )
    model = build_model_proto(
        {piece: -rng.randint(1, 40) for piece in [*"abc▁", *words]}, model_type
    )
    texts = [
        "".join(rng.choices("aaabbbcc  é", k=rng.randrange(40))) for _ in range(500)
    ]
    texts += ["a" * 1100, "abc" * 400, "".join(rng.choices("abc", k=1000))]
    reference = SentencePieceProcessor(model_proto=model)
    tokenizer = PieceTokenizer(model)
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


@pytest.mark.parametrize(
    ("model_type", "kind"), [(3, 1), (1, 4)], ids=["word model", "user-defined"]
)
def test_rejects_unsupported_models(model_type, kind):
    with pytest.raises(ValueError, match="supported"):
        PieceTokenizer(build_model_proto({"a": -1}, model_type, kind))


@pytest.mark.parametrize("bad_id", [-1, 32_000, None])
def test_decode_rejects_out_of_vocabulary_ids(tokenizer, bad_id):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        tokenizer.decode(pa.array([[5, bad_id]], pa.list_(pa.int32())))


def test_round_trip_preserves_edge_case_rows_and_other_columns(
    tokenizer, odd_documents
):
    encoded_df = encode_texts(
        with_clashing_columns(odd_documents, "token_ids"), tokenizer, verify=True
    )
    rows = decode_texts(encoded_df, tokenizer).collect()
    assert sorted(repr((row.doc_id, row.text, row.source)) for row in rows) == sorted(
        repr((doc_id, text or "", source))
        for doc_id, text, source in EDGE_CASE_DOCUMENTS
    )
    assert all(
        row.round_trip and row["a.b"] == "mine" and bool(row.n_tokens) == bool(row.text)
        for row in rows
    )


def test_decode_handles_control_tokens_nulls_and_invalid_utf8(spark, tokenizer):
    lone_lead_byte = 3 + 0xC3
    rows = [(1, None), (2, []), (3, [1, 272, 2]), (4, [lone_lead_byte])]
    decoded_df = decode_texts(
        table(spark, "n int, token_ids array<int>", rows), tokenizer
    )
    assert values(decoded_df) == [(1, None), (2, ""), (3, "the"), (4, "\ufffd")]


def test_empty_input_returns_no_rows(tokenizer, no_documents):
    assert encode_texts(no_documents, tokenizer).collect() == []
