"""SentencePiece encoding and decoding of DataFrames, in a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from fieldtally.llm.batches import (
    buffer_to_texts,
    texts_to_buffer,
    lengths_to_offsets,
    get_offsets,
    parts,
)
from fieldtally.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from fieldtally.llm.viterbi import NO_PIECE, Segmenter

_CHUNK_BYTES = 2 << 20
# Each task caches token ids by word and clears the cache once the words exceed this many bytes.
_CACHE_BYTES = 8 << 20
# The text SentencePiece outputs when decoding the unknown piece.
_UNKNOWN_TEXT = " ⁇ "


class PieceTokenizer:
    """Converts between Arrow arrays of text and SentencePiece-compatible token ids."""

    def __init__(self, model_bytes: bytes):
        self._model = model = PieceModel.parse(model_bytes)
        self._normalizing_model = model_bytes if model.rewrites_text else None
        self._segmenter = Segmenter(model)
        self.vocabulary_size = len(model.pieces)
        self.end_id = model.end_id

        piece_bytes = [
            _piece_to_bytes(piece, piece_type)
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._opens_word = (model.kinds == NORMAL) & [
            piece.startswith(" ") for piece in model.pieces
        ]
        self._byte_ids = np.full(256, model.unknown_id, np.int32)
        for piece_id in np.flatnonzero(model.kinds == BYTE):
            self._byte_ids[piece_bytes[piece_id][0]] = piece_id
        self._cuts = _build_word_boundary_table(
            self._spellings.filter(model.kinds == NORMAL)
        )
        self._forget()

    @classmethod
    def load(cls, path: str | Path) -> PieceTokenizer:
        """Load a model file. The model is serialized with the tasks, so executors do not need the file."""
        return cls(Path(path).read_bytes())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens. Null and empty texts yield empty lists."""
        data, offsets = texts_to_buffer(self._normalize(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffer_to_texts(data, word_offsets).dictionary_encode()
        word_tokens = self._recall(words.dictionary).take(words.indices)
        ids = word_tokens.values.to_numpy()
        id_offsets = get_offsets(word_tokens)[np.searchsorted(word_offsets, offsets)]
        if not self._model.byte_fallback:
            ids, id_offsets = _collapse_runs(ids, id_offsets, self._model.unknown_id)
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Raises ValueError for null or out-of-range ids."""
        flat_ids = token_ids.flatten()
        ids = flat_ids.fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.vocabulary_size:
            raise ValueError(
                f"token ids must lie between 0 and {self.vocabulary_size - 1}"
            )
        id_offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        data, offsets = texts_to_buffer(self._spellings.take(flat_ids))
        starts = offsets[id_offsets[:-1]]
        ends = offsets[id_offsets[1:]]
        if self._model.dummy_prefix:
            non_empty = np.flatnonzero(starts < ends)
            starts[non_empty] += self._opens_word[
                ids[np.searchsorted(offsets, starts[non_empty], "right") - 1]
            ]
        texts = [
            str(data[start:end], "utf-8", "replace") for start, end in zip(starts, ends)
        ]
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        if self._normalizing_model:
            normalizer = sentencepiece.SentencePieceProcessor(
                model_proto=self._normalizing_model
            )
            texts = pa.array(map(normalizer.normalize, texts.to_pylist()), pa.string())
        elif self._model.dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        has_space_marker = SPACE_MARK.encode() in texts_to_buffer(texts)[0].tobytes()
        return (
            pc.replace_substring(texts, SPACE_MARK, " ") if has_space_marker else texts
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for an array of distinct words, segmenting only the cache misses."""
        if self._known_words.nbytes > _CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, self._segment(new_words)])
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _segment(self, words: pa.Array) -> pa.ListArray:
        data, offsets = texts_to_buffer(words)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_char_start)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        piece_ends = self._segmenter.piece_ends(code_points, char_offsets[offsets])
        ids_by_byte = piece_ends[char_offsets[1:] - 1]
        ids = np.where(is_char_start, ids_by_byte, NO_PIECE)
        if self._model.byte_fallback:
            ids = np.where(
                ids_by_byte == self._model.unknown_id, self._byte_ids[data], ids
            )
        id_offsets = lengths_to_offsets(ids != NO_PIECE)[offsets]
        return pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), ids[ids != NO_PIECE]
        )


def encode_texts(
    docs: DataFrame, tokenizer: PieceTokenizer, verify: bool = False
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids`` and ``n_tokens``.

    ``verify`` adds a ``round_trip`` column indicating whether the ids decode to the original text.
    They do unless the model normalizes text or the text contains the model's space marker.

    Null and empty texts yield empty lists. Texts are never truncated, and invalid UTF-8 bytes are
    encoded as U+FFFD. Identical texts get identical ids, even when two segmentations tie, and
    duplicate rows are preserved. Empty input returns no rows. Other columns pass through unless
    an output column has the same name.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        checks = (
            [pc.equal(tokenizer.decode(ids), texts.fill_null(""))] if verify else []
        )
        return [ids, pc.list_value_length(ids).cast(pa.int64()), *checks]

    output_ddl = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return _convert_column(
        docs, "text", make_valid_utf8("text"), encode_batch, output_ddl
    )


def decode_texts(encoded_df: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode each row, replacing ``token_ids`` with ``text``.

    Nulls are preserved, BOS and EOS tokens are dropped, and byte pieces that form invalid UTF-8
    become U+FFFD. An id outside the vocabulary fails the job. Other columns pass through.
    """
    return _convert_column(
        encoded_df,
        "token_ids",
        col("token_ids"),
        lambda ids: [tokenizer.decode(ids)],
        "text string",
    )


def _convert_column(
    df: DataFrame,
    col_name: str,
    value: Column,
    convert: Callable[[pa.Array], list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace a column with the columns ``convert`` derives from it, streaming the results in chunks."""
    added_schema = StructType.fromDDL(output_ddl)
    input_df = df.withColumn(col_name, value).drop(*added_schema.names)
    col_index = input_df.columns.index(col_name)
    # Use positional column names, because Arrow functions do not support arbitrary names.
    positional_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    schema = StructType([*positional_df.drop(f"_{col_index}").schema, *added_schema])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in parts(batch[col_index], _CHUNK_BYTES):
                columns = batch[chunk].columns
                converted = convert(columns.pop(col_index))
                yield pa.record_batch([*columns, *converted], schema.names)

    return positional_df.mapInArrow(convert_batches, schema).toDF(
        *input_df.drop(col_name).columns, *added_schema.names
    )


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes.fromhex(piece[3:5])
    return {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}.get(piece_type, piece).encode()


def _build_word_boundary_table(pieces: pa.Array) -> np.ndarray:
    """Build a lookup table that marks a byte pair as a word boundary if no character or piece contains it."""
    data, offsets = texts_to_buffer(pieces)
    inner_offsets = np.setdiff1d(np.arange(len(data)), offsets)
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    is_boundary[data[inner_offsets - 1], data[inner_offsets]] = False
    return is_boundary.ravel()


def _collapse_runs(
    ids: np.ndarray, id_offsets: np.ndarray, token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``token_id`` within each text into one."""
    keep = np.ones(len(ids) + 1, bool)
    keep[1:-1] = (ids[1:] != token_id) | (ids[:-1] != token_id)
    keep[id_offsets] = True
    return ids[keep[:-1]], lengths_to_offsets(keep[:-1])[id_offsets]
