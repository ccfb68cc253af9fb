"""Shared helpers for document tables, which have ``doc_id`` and ``text`` columns.

Operators compute their results on narrow rows without the text, then join them back to the documents
on `row_key`, so ids may be null or duplicated, and other columns may have any name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    concat_ws,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

from fieldtally.workspace import materialize_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of bits that each id sets in its Bloom filter word.
_BITS_PER_ID = 3


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def row_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build a non-null join key from ``doc_id`` and hashes of ``text`` and ``extra_cols``."""
    hashes = (F.hex(xxhash64(docs[name])) for name in ("text", *extra_cols))
    return concat_ws(":", docs["doc_id"].cast("string"), *hashes)


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose key is in the ``row_key`` column of ``rejected``.

    The keys are materialized first, so Spark knows their size and avoids shuffling text if they are few.
    """
    rejected_keys = materialize_as_table(rejected.select("row_key").distinct())
    return docs.join(
        rejected_keys, row_key(docs) == rejected_keys["row_key"], "left_anti"
    )


def filter_by_ids(
    docs: DataFrame, selected: DataFrame, max_broadcast_rows: int = 1 << 20
) -> DataFrame:
    """Return the documents whose non-null ``doc_id`` occurs in ``selected``, with their columns unchanged.

    Up to ``max_broadcast_rows`` ids are broadcast, so no text is shuffled. Above that, a Bloom filter
    of that many 64-bit words is broadcast instead, and only the documents that pass it are shuffled
    for the exact join. With ten million ids, the false positive rate is about 5%.
    """
    ids = materialize_as_table(selected.select("doc_id").dropna().distinct())
    join_condition = docs["doc_id"] == ids["doc_id"]
    if ids.count() <= max_broadcast_rows:
        return docs.join(broadcast(ids), join_condition, "left_semi")
    return _apply_bloom_filter(docs, ids, max_broadcast_rows).join(
        ids, join_condition, "left_semi"
    )


def _apply_bloom_filter(docs: DataFrame, ids: DataFrame, n_words: int) -> DataFrame:
    def get_word_and_mask(df: DataFrame) -> tuple[Column, Column]:
        digest = xxhash64(df["doc_id"].cast("long"))
        one = lit(1).cast("long")
        # Only the lowest six bits of a shift amount are used.
        shifts = (
            shiftrightunsigned(digest, 58 - 6 * n).cast("int")
            for n in range(_BITS_PER_ID)
        )
        bits = (call_function("shiftleft", one, shift) for shift in shifts)
        return pmod(digest, lit(n_words)), reduce(lambda a, b: a.bitwiseOR(b), bits)

    word_idx, mask = get_word_and_mask(ids)
    bloom_filter = ids.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
    word_idx, mask = get_word_and_mask(docs)
    might_contain = (bloom_filter["word"] == word_idx) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return docs.join(broadcast(bloom_filter), might_contain, "left_semi")
