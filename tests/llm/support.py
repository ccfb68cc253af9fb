"""Small test corpora. All texts, sites and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"

_SYLLABLES = "ba ko ri mu te lä so ni ve dra".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES[:4]]
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def run_corpus_sql(folder: str, table_name: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one table in a corpus folder."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(sql))


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with those that operators use internally."""
    default_names = (
        "row_key",
        "document",
        "count",
        "node",
        "key",
        "rows",
        "_place",
        "a.b",
    )
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*default_names, *extra_names))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def splitmix64_finalize(value: int) -> int:
    """Apply the SplitMix64 finalizer to a Python integer."""
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def prose(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    words = rng.choices(
        _VOCABULARY, [1 / rank for rank in range(1, len(_VOCABULARY) + 1)], k=n_words
    )
    return " ".join(word + ("." if rng.random() < 0.08 else "") for word in words)


def junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text by corrupting the output of `prose`."""
    corrupt_word = [lambda word: word.upper() + "!!", lambda word: word + "$$$"][
        seed % 2
    ]
    return " ".join(map(corrupt_word, prose(seed, n_words).split()))


# Covers nulls in every column, empty and very long texts, a duplicate id and duplicate rows.
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (None, prose(1), "a"),
    (None, None, None),
    (5, prose(2), "b"),
    (5, prose(3), "b"),
    (6, prose(4), "b"),
    (6, prose(4), "b"),
    (-7, " ".join(f"wörd{n}" for n in range(200_000)), None),
]
