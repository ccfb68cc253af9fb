"""Read and write binary shards of token ids, stored in training order.

Documents are terminated with the EOS token, concatenated in id order and split into fixed-length
sequences. A keyed Feistel permutation assigns each sequence a slot, its index in training order.
A shard stores a range of slots as raw little-endian ids. The fixed stride determines each slot's
byte offset, so a reader can resume at any slot without an index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, concat, expr, lit, sort_array, struct

from fieldtally.filesystem import qualify_path
from fieldtally.llm.batches import (
    buffer_to_texts,
    texts_to_buffer,
    lengths_to_offsets,
    get_offsets,
    parts,
)
from fieldtally.llm.feistel import FeistelPermutation
from fieldtally.llm.files import create_file, open_file, require_empty_folder
from fieldtally.llm.pieces import PieceTokenizer
from fieldtally.operators.grouping import DistributedGroupOperations
from fieldtally.session import changed_settings
from fieldtally.workspace import materialize_as_table, new_temp_path

# Bound task memory when reading a staged file: one row group of ids, plus one offset per row.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "maxRecordsPerFile": "1000000",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot. The stream's last sequence is padded with ``pad_id``."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    pad_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        """The mapping from a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


@dataclass(frozen=True)
class TokenShards:
    folder: str
    layout: ShardLayout

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenShards:
        """Open a shard folder. Fails on an incomplete write, because the layout is written last."""
        layout = ShardLayout(**spark.read.json(f"{folder}/layout").first().asDict())
        return cls(qualify_path(spark, folder), layout)

    def path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}.bin"

    def batches(
        self, batch_size: int, start: int = 0, stop: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield a slot range's sequences in order, up to ``batch_size`` at a time. Does not need Spark."""
        layout = self.layout
        stop = layout.n_sequences if stop is None else min(stop, layout.n_sequences)
        while start < stop:
            shard, row = divmod(start, layout.sequences_per_shard)
            shard_stop = min(stop, (shard + 1) * layout.sequences_per_shard)
            with open_file(self.path(shard)) as file:
                file.seek(row * layout.stride)
                for batch_start in range(start, shard_stop, batch_size):
                    count = min(batch_size, shard_stop - batch_start)
                    ids = np.frombuffer(
                        file.read(count * layout.stride), f"<u{layout.token_bytes}"
                    )
                    yield ids.reshape(count, layout.sequence_length)
            start = shard_stop

    def read(self, spark: SparkSession, start: int = 0) -> DataFrame:
        """Return one row per ``slot`` from ``start``, with its location, ``sequence_no`` and ``token_ids``."""
        layout = self.layout
        slots_per_shard = layout.sequences_per_shard
        length = layout.sequence_length
        batch_size = math.ceil(_CHUNK_BYTES / layout.stride)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                slot = max(start, shard * slots_per_shard)
                for ids in self.batches(
                    batch_size, slot, (shard + 1) * slots_per_shard
                ):
                    slots = slot + np.arange(len(ids))
                    offsets = np.arange(0, ids.size + 1, length, np.int32)
                    token_ids = pa.ListArray.from_arrays(
                        offsets, ids.ravel().astype(np.int32)
                    )
                    sequence_indices = layout.permutation.backward(slots)
                    yield pa.record_batch(
                        {
                            "slot": slots,
                            "sequence_no": sequence_indices,
                            "token_ids": token_ids,
                        }
                    )
                    slot += len(ids)

        first_shard = min(start // slots_per_shard, layout.n_shards)
        shards_df = spark.range(
            first_shard,
            layout.n_shards,
            numPartitions=max(1, layout.n_shards - first_shard),
        )
        sequences_df = shards_df.mapInArrow(
            read_shards, "slot bigint, sequence_no bigint, token_ids array<int>"
        )
        return sequences_df.selectExpr(
            "slot",
            f"int(slot DIV {slots_per_shard}) AS shard",
            f"slot % {slots_per_shard} * {layout.stride} AS byte_offset",
            "sequence_no",
            f"least({length}, {layout.n_tokens}L - sequence_no * {length}) AS n_tokens",
            "token_ids",
        )

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return each ``doc_id`` with its stream offset (``first_token``) and length (``n_tokens``)."""
        return spark.read.parquet(f"{self.folder}/documents")


def write_token_shards(
    docs_df: DataFrame,
    tokenizer: PieceTokenizer,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 2,
) -> TokenShards:
    """Tokenize the documents and write them to a new ``folder`` in the order determined by ``key``.

    Texts are tokenized once and staged. Only their length records are sorted to compute stream offsets,
    so token ids are shuffled once, directly to their shard, which is streamed to its file. Shards
    are written in ``waves``, and each wave cleans up its shuffle files before the next starts.
    The output depends only on the rows and the arguments, not on the input partitioning.

    A null or empty text yields only the EOS token, and a long text spans as many sequences as needed.
    Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows are
    preserved. An empty input produces no shards. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs_df.sparkSession
    folder = require_empty_folder(spark, folder)
    token_bytes = 2 if tokenizer.vocabulary_size <= 1 << 16 else 4
    staging_path = qualify_path(spark, new_temp_path(spark, "tokens"))
    _encode_documents(docs_df, tokenizer, token_bytes).write.options(
        **_STAGING_WRITE_OPTIONS
    ).parquet(staging_path)

    offsets_df = materialize_as_table(
        _compute_stream_offsets(spark.read.parquet(staging_path))
    )
    n_tokens = offsets_df.agg(F.sum("n_tokens")).first()[0] or 0
    layout = ShardLayout(
        n_tokens,
        sequence_length,
        sequences_per_shard,
        token_bytes,
        tokenizer.end_id,
        key,
    )
    shards = TokenShards(folder, layout)
    # Group offsets by staged file so one task has both, which avoids joining the token ids.
    grouped_by_file = offsets_df.groupBy(
        concat(lit(f"{staging_path}/"), "file_name").alias("path")
    )
    row_offsets = sort_array(collect_list(struct("row_index", "first_token")))
    manifest_df = materialize_as_table(grouped_by_file.agg(row_offsets.alias("rows")))

    shards_per_wave = max(1, math.ceil(layout.n_shards / waves))
    for first_shard in range(0, layout.n_shards, shards_per_wave):
        with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
            _write_wave(
                manifest_df,
                shards,
                range(first_shard, min(first_shard + shards_per_wave, layout.n_shards)),
            )
    offsets_df.select("doc_id", "first_token", "n_tokens").write.parquet(
        f"{folder}/documents"
    )
    layout_columns = (lit(value).alias(name) for name, value in asdict(layout).items())
    spark.range(1, numPartitions=1).select(*layout_columns).write.json(
        f"{folder}/layout"
    )
    return shards


def _encode_documents(
    docs_df: DataFrame, tokenizer: PieceTokenizer, token_bytes: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[part] for part in parts(batch["text"], _CHUNK_BYTES)):
                ids = tokenizer.encode(chunk["text"])
                values = ids.values.to_numpy().astype(f"<u{token_bytes}")
                offsets = get_offsets(ids)
                ids_with_eos = np.insert(values, offsets[1:], tokenizer.end_id)
                offsets += np.arange(len(offsets))
                tokens = buffer_to_texts(
                    ids_with_eos.view(np.uint8), offsets * token_bytes
                ).cast(pa.binary())
                with_counts = chunk.drop_columns("text").append_column(
                    "n_tokens", np.diff(offsets)
                )
                yield with_counts.append_column("tokens", tokens)

    texts_df = docs_df.selectExpr(
        "bigint(doc_id)", "xxhash64(text) AS text_hash", "make_valid_utf8(text) AS text"
    )
    return texts_df.mapInArrow(
        encode_batches,
        "doc_id bigint, text_hash bigint, n_tokens bigint, tokens binary",
    )


def _compute_stream_offsets(staged_df: DataFrame) -> DataFrame:
    sort_keys = ["doc_id", "text_hash", "file_name", "row_index"]
    lengths_df = staged_df.selectExpr(
        "doc_id",
        "text_hash",
        "_metadata.file_name",
        "_metadata.row_index",
        "n_tokens",
        "0 AS stream",
    )
    cumulative_df = DistributedGroupOperations().accumulate(
        lengths_df, ["stream"], sort_keys, "n_tokens", "end_token"
    )
    first_token_expr = "end_token - n_tokens AS first_token"
    return cumulative_df.selectExpr(
        "doc_id", "file_name", "row_index", "n_tokens", first_token_expr
    )


def _write_wave(manifest_df: DataFrame, shards: TokenShards, wave: range) -> None:
    layout = shards.layout
    tokens_per_shard = layout.sequences_per_shard * layout.sequence_length

    def read_fragments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, rows in (
            file
            for batch in files
            for file in zip(batch["path"].to_pylist(), batch["rows"])
        ):
            doc_offsets = rows.values.field("first_token").to_numpy()
            with open_file(path) as file:
                for batch in ParquetFile(file).iter_batches(
                    1024, columns=["tokens"], use_threads=False
                ):
                    positions, tokens = _split_at_sequence_boundaries(
                        batch["tokens"], doc_offsets[: len(batch)], layout
                    )
                    shard_ids = positions // tokens_per_shard
                    in_wave = (wave.start <= shard_ids) & (shard_ids < wave.stop)
                    yield pa.record_batch(
                        {"position": positions, "tokens": tokens}
                    ).filter(in_wave)
                    doc_offsets = doc_offsets[len(batch) :]

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches)
        shard = batch["position"][0].as_py() // tokens_per_shard
        stop = min(
            (shard + 1) * tokens_per_shard, layout.n_sequences * layout.sequence_length
        )
        with create_file(shards.path(shard)) as file:
            while batch is not None:
                file.write(texts_to_buffer(batch["tokens"])[0])
                batch = next(batches, None)
            if file.tell() != (stop - shard * tokens_per_shard) * layout.token_bytes:
                raise RuntimeError(f"shard {shard} did not get exactly its own tokens")
        yield pa.record_batch({"shard": [shard]})

    fragments_df = manifest_df.repartition(manifest_df.count()).mapInArrow(
        read_fragments, "position bigint, tokens binary"
    )
    shard = expr(f"int(position DIV {tokens_per_shard})")
    padding_df = _build_padding_fragment(manifest_df.sparkSession, layout).filter(
        shard.between(wave.start, wave.stop - 1)
    )
    # Range boundaries are known, so no sampling is needed: partition n holds the wave's n-th shard.
    partitioned_df = fragments_df.union(padding_df).repartitionById(
        len(wave), shard - wave.start
    )
    partitioned_df.sortWithinPartitions("position").mapInArrow(
        write_shard, "shard bigint"
    ).count()


def _split_at_sequence_boundaries(
    tokens: pa.Array, doc_offsets: np.ndarray, layout: ShardLayout
) -> tuple[np.ndarray, pa.Array]:
    """Split documents at sequence boundaries and return the training-order positions and fragments."""
    length = layout.sequence_length
    data, byte_offsets = texts_to_buffer(tokens)
    last_token_offsets = doc_offsets + np.diff(byte_offsets) // layout.token_bytes - 1
    n_fragments = last_token_offsets // length - doc_offsets // length + 1
    doc_idx = np.repeat(np.arange(len(tokens)), n_fragments)
    sequence_idx = (
        doc_offsets[doc_idx] // length
        + np.arange(len(doc_idx))
        - lengths_to_offsets(n_fragments)[doc_idx]
    )
    starts = np.maximum(sequence_idx * length, doc_offsets[doc_idx])
    boundaries = np.append(
        byte_offsets[doc_idx] + (starts - doc_offsets[doc_idx]) * layout.token_bytes,
        len(data),
    )
    positions = layout.permutation.forward(sequence_idx) * length + starts % length
    return positions, buffer_to_texts(data, boundaries).cast(pa.binary())


def _build_padding_fragment(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Return the fragment that pads the stream's last sequence, or no rows if it is already full."""
    n_padding = -layout.n_tokens % layout.sequence_length
    slot = int(layout.permutation.forward(np.array([layout.n_sequences - 1]))[0])
    return spark.range(min(n_padding, 1), numPartitions=1).select(
        lit((slot + 1) * layout.sequence_length - n_padding)
        .cast("long")
        .alias("position"),
        lit(layout.pad_id.to_bytes(layout.token_bytes, "little") * n_padding).alias(
            "tokens"
        ),
    )
