"""From raw documents to a filtered, deduplicated, mixed and tokenised training corpus.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
processes untruncated text, accepts nulls in any column, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fieldtally.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_subfolders,
    subfolders,
)
from fieldtally.llm.corpus import MIX, SIMHASH, Corpus, load_tokenizer
from fieldtally.llm.pieces import encode_texts
from fieldtally.llm.quality_classifier import filter_by_quality
from fieldtally.llm.simhash import drop_near_duplicates
from fieldtally.session import build_session
from fieldtally.workspace import new_temp_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to the trusted reference texts.

    Duplicates are either all kept or all dropped.
    """
    return Corpus(spark, sf_dir).quality_rules(docs).keep(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, empty or classified as more likely low quality than high quality.

    Duplicates are either all kept or all dropped.
    """
    return filter_by_quality(docs, Corpus(spark, sf_dir).quality_ratings(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id in each near-duplicate group.

    Texts with no words form a single group.
    """
    return drop_near_duplicates(docs, **SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, dropping those with no words."""
    return MIX.apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and verify the round trip. Null texts yield no tokens."""
    return encode_texts(docs, load_tokenizer(), verify=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage under ``output``.

    A rerun with the same ``output`` skips completed stages. Partial output from an interrupted
    stage is left in place, and retries write to ``<stage>-2``, ``<stage>-3`` and so on.
    """
    # Fail fast if the tokenizer is missing, even though only the last stage needs it.
    load_tokenizer()
    output = output or new_temp_path(spark, "corpus")
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        attempts = [
            subdir
            for subdir in subfolders(spark, output)
            if subdir.partition("-")[0] == name
        ]
        stage_dir = next(
            (
                subdir
                for subdir in list_committed_subfolders(spark, output)
                if subdir in attempts
            ),
            None,
        )
        if not stage_dir:
            stage_dir = f"{name}-{len(attempts) + 1}" if attempts else name
            stage(spark, docs, sf_dir).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                f"{output}/{stage_dir}"
            )
        docs = spark.read.parquet(f"{output}/{stage_dir}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet, labels.parquet and pages.parquet"
    )
    parser.add_argument(
        "output", help="folder for the result of each stage; a rerun goes on from there"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
