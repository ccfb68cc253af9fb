"""Parse SentencePiece model files, which are serialized Protocol Buffers messages."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Enum values and field numbers from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_END_ID = 42
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4

# The marker SentencePiece uses to represent a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Encoding settings and vocabulary pieces indexed by id, with space markers replaced by spaces."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    byte_fallback: bool
    dummy_prefix: bool
    rewrites_text: bool
    end_id: int

    @property
    def unknown_id(self) -> int:
        return int(np.flatnonzero(self.kinds == UNKNOWN)[0])

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a serialized model. Raises ValueError for models whose token ids cannot be reproduced."""
        fields = list(_iter_protobuf_fields(model_bytes))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_types = np.array([entry.get(_KIND, NORMAL) for entry in entries], np.int8)
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that put spaces before words are supported"
            )
        if np.isin(piece_types, (USER_DEFINED, UNUSED)).any():
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=np.array(
                [
                    struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0]
                    for entry in entries
                ]
            ),
            kinds=piece_types,
            is_bpe=model_type == _BPE,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            rewrites_text=bool(
                normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, True)
            ),
            end_id=trainer.get(_END_ID, 2),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
