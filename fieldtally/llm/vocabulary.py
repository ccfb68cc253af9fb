"""Corpus token counts and the mapping from tokens to neural network symbol IDs.

A text is tokenized into ASCII-lowercased words followed by an end token. The end token and the most
frequent words get dedicated symbols. All other words are hashed by suffix into shared symbols, and
each receives a count-based share of its symbol's probability. This keeps the network size fixed
while still assigning a probability to every word in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length
from pyspark.sql.types import StructType

from fieldtally.llm.batches import (
    buffer_to_texts,
    texts_to_buffer,
    get_offsets,
    parts,
    apply_text_kernel,
)
from fieldtally.workspace import materialize_as_table

SYMBOL_TYPE = np.dtype("<u2")

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_SUFFIX_BUCKETS = 512
# Log-scale buckets, four per power of two, so there are at most 256.
_FREQUENCY_BUCKET = "floor(4 * log2(count))"
# Longer words are always treated as rare, which bounds the size of the lookup sent to each task.
_MAX_COMMON_TOKEN_LENGTH = 64
_CHUNK_BYTES = 4 << 20
# A task flushes its partial counts once it has buffered more than this many.
_MAX_BUFFERED_COUNTS = 1 << 20
_ENCODED_SCHEMA = "symbols binary, n_tokens bigint, common_log_weight double, rare_tokens array<string>"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Token counts and symbol weights. A token's *weight* is its count plus ``smoothing``.

    Attributes:
        common: The end token, then the most frequent words by descending count. Looked up within each task.
        common_counts: Counts of the common tokens.
        rare: The ``token`` and ``count`` of all other words. Unbounded in size, so looked up with a join.
        symbol_weights: Total token weight per symbol. Each suffix bucket includes one unseen word.
        n_tokens: Total number of tokens.
        n_distinct: Number of distinct tokens.
    """

    common: pa.Array
    common_counts: np.ndarray
    rare: DataFrame
    symbol_weights: np.ndarray
    n_tokens: int
    n_distinct: int
    smoothing: float

    @classmethod
    def of(
        cls, docs: DataFrame, n_dedicated: int, max_common: int, smoothing: float
    ) -> Vocabulary:
        """Build a vocabulary from the ``text`` column, pre-aggregating counts before the shuffle."""
        if (
            not 0
            < n_dedicated
            <= min(max_common, np.iinfo(SYMBOL_TYPE).max - _SUFFIX_BUCKETS)
        ):
            raise ValueError(f"{n_dedicated} tokens cannot have symbols of their own")
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token string, count bigint"
        )
        counts = materialize_as_table(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )

        suffix_bucket = apply_text_kernel(
            lambda tokens: pa.array(_suffix_buckets(tokens)), "int", col("token")
        )
        bucketed = counts.select(
            suffix_bucket.alias("ending"),
            expr(_FREQUENCY_BUCKET).alias("band"),
            "count",
        )
        histogram = (
            bucketed.groupBy("ending", "band").agg(count("*"), F.sum("count")).toArrow()
        )
        suffix_ids, frequency_buckets, n_distinct, n_tokens = (
            column.to_numpy() for column in histogram.columns
        )

        n_at_or_above = np.bincount(frequency_buckets, n_distinct)[::-1].cumsum()[::-1]
        min_common_bucket = np.count_nonzero(n_at_or_above > max_common)
        is_frequent = expr(
            f"{_FREQUENCY_BUCKET} >= {min_common_bucket} OR token = '{_END_TOKEN}'"
        )
        is_common = is_frequent & (octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
        common, common_counts = _rank_by_frequency(counts.filter(is_common).toArrow())

        top_tokens = common[:n_dedicated]
        top_counts = common_counts[:n_dedicated]
        bucket_counts, bucket_distinct = (
            np.bincount(suffix_ids, total, _SUFFIX_BUCKETS)
            - np.bincount(_suffix_buckets(top_tokens), top, _SUFFIX_BUCKETS)
            for total, top in ((n_tokens, top_counts), (n_distinct, top_counts > 0))
        )
        weights = (
            np.concatenate([top_counts, bucket_counts + smoothing * bucket_distinct])
            + smoothing
        )
        totals = int(n_tokens.sum()), int(n_distinct.sum())
        return cls(
            common,
            common_counts,
            counts.filter(~is_common),
            weights,
            *totals,
            smoothing,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its binary-encoded ``symbols`` and the token count ``n_tokens``.

        ``common_log_weight`` is the sum of the common tokens' log10 weights; ``rare_tokens`` lists the rest.
        """
        common = self.common
        n_dedicated = len(self.symbol_weights) - _SUFFIX_BUCKETS
        log_weights = np.append(np.log10(self.common_counts + self.smoothing), 0)

        def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            token_lists = split_tokens(chunk["text"])
            tokens = token_lists.values
            offsets = get_offsets(token_lists)
            ranks = pc.index_in(tokens, common).fill_null(len(common)).to_numpy()
            symbols = np.where(
                ranks < n_dedicated, ranks, n_dedicated + _suffix_buckets(tokens)
            ).astype(SYMBOL_TYPE)
            rare_indices = np.flatnonzero(ranks == len(common))
            encoded_columns = {
                "symbols": buffer_to_texts(
                    symbols, offsets * SYMBOL_TYPE.itemsize
                ).cast(pa.binary()),
                "n_tokens": np.diff(offsets),
                "common_log_weight": np.add.reduceat(
                    log_weights.take(ranks), offsets[:-1]
                ),
                "rare_tokens": pa.ListArray.from_arrays(
                    np.searchsorted(rare_indices, offsets), tokens.take(rare_indices)
                ),
            }
            passthrough_columns = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            return pa.record_batch(passthrough_columns | encoded_columns)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(encode_chunk, _split_batches(batches))

        schema = StructType(
            [*docs.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
        )
        return docs.mapInArrow(encode_partition, schema)


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. A trailing space is appended so that the split emits the empty end token."""
    lowered = pc.ascii_lower(texts.fill_null("").cast(pa.string()))
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(lowered, "", " "))
    )


def _suffix_buckets(tokens: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each token to a bucket index below `_SUFFIX_BUCKETS`."""
    data, offsets = texts_to_buffer(tokens)
    padded = np.pad(data, (2, 0))
    ends = offsets[1:]
    lengths = np.diff(offsets)
    last = padded[1:].take(ends) * (lengths > 0)
    second_last = padded.take(ends) * (lengths > 1)
    return (31 * second_last.astype(np.int32) + last) & (_SUFFIX_BUCKETS - 1)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows] for batch in batches for rows in parts(batch["text"], _CHUNK_BYTES)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts = []
    for chunk in _split_batches(batches):
        buffered_counts.append(pc.value_counts(split_tokens(chunk["text"]).values))
        if sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS:
            yield from _merge_token_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield from _merge_token_counts(buffered_counts)


def _merge_token_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
    tokens, counts = pa.concat_arrays(partial_counts).flatten()
    tokens = tokens.dictionary_encode()
    totals = np.bincount(tokens.indices, counts).astype(np.int64)
    return pa.table({"token": tokens.dictionary, "count": totals}).to_batches(1 << 16)


def _rank_by_frequency(counts: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return tokens and counts: the end token first, even if unseen, then words by descending count."""
    is_end = pc.equal(counts["token"], _END_TOKEN)
    words = counts.filter(pc.invert(is_end)).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = pa.concat_arrays(
        [pa.array([_END_TOKEN]), *words["token"].cast(pa.string()).chunks]
    )
    return tokens, np.append(
        counts["count"].filter(is_end).to_numpy().sum(), words["count"].to_numpy()
    )
