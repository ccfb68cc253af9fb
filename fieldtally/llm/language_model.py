"""Score whole documents with a recurrent language model trained on the corpus itself.

The texts are read twice: to count their tokens, and to encode them as symbols. Training runs for one
epoch, split into rounds. In each round, replicas of the network train on separate shards of the
documents, and their weights are then averaged (McDonald, Hall and Mann, 2010). A failed task recomputes
only its own shard of one round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import DoubleType, StructType

from fieldtally.llm.batches import texts_to_buffer
from fieldtally.llm.recurrent_network import Trainer, RecurrentNetwork
from fieldtally.llm.vocabulary import SYMBOL_TYPE, Vocabulary
from fieldtally.workspace import new_temp_path

Batches = Iterator[pa.RecordBatch]

# Approximate number of tokens that a task buffers before running them through the network.
_TOKENS_AT_ONCE = 1 << 22
# Weights are shuffled in chunks of this length, to distribute the averaging across tasks.
_WEIGHT_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters. Every token is used, whatever the settings.

    Attributes:
        width: Size of the hidden state and embeddings. Runtime grows roughly linearly with it.
        own_symbols: Number of most frequent tokens that get a dedicated symbol.
        n_classes: Number of classes in the factored output layer.
        window: Number of steps of truncated backpropagation through time.
        rate: Initial learning rate, which decays linearly to zero.
        replica_tokens: Target tokens per replica per round, as long as ``max_replicas`` suffice.
        updates: Number of weight updates per ``replica_tokens`` tokens, or fewer.
        max_replica_tokens: Rounds are added beyond ``min_rounds`` to keep a replica's shard below this.
        max_common: Maximum number of token counts sent to every task. The rest are joined.
        smoothing: Additive smoothing constant for the token counts.
    """

    width: int = 16
    own_symbols: int = 4096
    n_classes: int = 32
    window: int = 16
    rate: float = 0.04
    replica_tokens: int = 1_500_000
    updates: int = 96
    min_rounds: int = 4
    max_replicas: int = 4096
    max_replica_tokens: int = 100_000_000
    max_common: int = 1 << 18
    smoothing: float = 0.1
    seed: int = 0

    def schedule(self, n_tokens: int) -> tuple[int, int]:
        """Return the number of rounds and the number of replicas per round."""
        n_rounds = max(
            self.min_rounds,
            math.ceil(n_tokens / self.max_replicas / self.max_replica_tokens),
        )
        return n_rounds, min(
            max(round(n_tokens / n_rounds / self.replica_tokens), 1), self.max_replicas
        )


@dataclass(frozen=True)
class LanguageModel:
    """A network that predicts each token's symbol, with counts that split its probability among the symbol's words."""

    vocabulary: Vocabulary
    network: RecurrentNetwork

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by `save`."""
        saved = spark.read.parquet(f"{folder}/model").first()
        common = pa.array(saved.common, pa.binary()).view(pa.string()), np.array(
            saved.common_counts
        )
        totals = (
            np.array(saved.symbol_weights),
            saved.n_tokens,
            saved.n_distinct,
            saved.smoothing,
        )
        return cls(
            Vocabulary(*common, spark.read.parquet(f"{folder}/rare_words"), *totals),
            RecurrentNetwork(
                np.array(saved.class_bounds),
                saved.width,
                np.array(saved.weights, np.float32),
            ),
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder: the rare words as a table, and everything else as a single row."""
        common = self.vocabulary.common.view(pa.binary()).to_pylist()
        fields = {**vars(self.vocabulary), **vars(self.network), "common": common}
        rare_words = fields.pop("rare")
        rare_words.write.parquet(f"{folder}/rare_words")
        row = pa.table({name: [value] for name, value in fields.items()})
        rare_words.sparkSession.createDataFrame(row).write.parquet(f"{folder}/model")

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents that were not seen in training, with the same schema as `train_and_score`."""
        encoded = self.vocabulary.encode(
            docs.select("doc_id", lit(True).alias("held_out"), "text")
        )
        return self._scores(_materialize_with_row_numbers(encoded))

    def _scores(self, encoded: DataFrame) -> DataFrame:
        vocabulary = self.vocabulary
        rare_stats = (
            encoded.select("row_no", explode("rare_tokens").alias("token"))
            .join(vocabulary.rare, "token")
            .groupBy("row_no")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + vocabulary.smoothing)).alias(
                    "rare_log_weight"
                ),
            )
        )
        with_rare_count = encoded.withColumn("n_rare", size("rare_tokens")).drop(
            "rare_tokens"
        )
        joined = (
            self._with_lift(with_rare_count)
            .join(rare_stats, "row_no", "left")
            .fillna(0, rare_stats.columns[1:])
        )

        # With no training data, even the end-of-text token is out of vocabulary.
        n_unknown = expr("n_rare - rare_known" if vocabulary.n_tokens else "n_tokens")
        unknown_log_weight = expr("n_rare - rare_known") * math.log10(
            vocabulary.smoothing
        )
        log_weight = expr("common_log_weight + rare_log_weight") + unknown_log_weight
        total_weight = vocabulary.n_tokens + vocabulary.smoothing * (
            vocabulary.n_distinct + 1
        )
        return joined.select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_tokens") - n_unknown).alias("n_known"),
            lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            (log_weight - col("n_tokens") * math.log10(total_weight)).alias(
                "base_score"
            ),
            (log_weight + col("lift")).alias("score"),
        ).withColumn("perplexity", expr("pow(10, -score / n_tokens)"))

    def _with_lift(self, encoded: DataFrame) -> DataFrame:
        """Replace ``symbols`` with ``lift``, the sum of log10(probability / weight) over a document's symbols."""
        network = self.network
        log_weights = np.log(self.vocabulary.symbol_weights)

        def add_lift(batches: Batches) -> Batches:
            for batch, symbols, starts in _iter_symbol_batches(batches):
                token_lifts = network.log_probabilities(symbols) - log_weights.take(
                    symbols
                )
                doc_lifts = pa.array(
                    np.add.reduceat(token_lifts, starts) / math.log(10)
                )
                yield batch.drop_columns("symbols").append_column("lift", doc_lifts)

        schema = StructType(list(encoded.drop("symbols").schema)).add(
            "lift", DoubleType()
        )
        return encoded.mapInArrow(add_lift, schema)


def train_and_score(
    docs: DataFrame, held_out: Column, config: Training = Training()
) -> tuple[LanguageModel, DataFrame]:
    """Train on all documents that are not ``held_out``; return the model and one row of scores per document.

    Each row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``train_tokens``. ``score`` is the log10 probability of the whole text, including the end-of-text
    token, and ``perplexity`` is per token. ``base_score`` uses only the smoothed unigram counts.

    A null or blank text has only the end-of-text token. Long texts are never truncated. Duplicate rows
    count as often as they occur, and identical texts score the same to single precision. Ids may be null
    or duplicated, and a null ``held_out`` is treated as false. Ties in word frequency are broken by byte
    order. Empty input returns no rows, and other columns are not read. The model depends only on the
    rows, not on their order or partitioning.
    """
    flagged = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    vocabulary = Vocabulary.of(
        flagged.filter("NOT held_out"),
        config.own_symbols,
        config.max_common,
        config.smoothing,
    )
    n_rounds, n_replicas = config.schedule(vocabulary.n_tokens)
    with_rounds = vocabulary.encode(flagged).selectExpr(
        "*",
        f"xxhash64({config.seed:d}, doc_id, symbols) AS lot",
        f"int(IF(held_out, -1, pmod(lot, {n_rounds}))) AS round",
    )
    encoded = _materialize_with_row_numbers(with_rounds, "round")

    network = RecurrentNetwork.untrained(
        vocabulary.symbol_weights, config.n_classes, config.width, config.seed
    )
    rates = np.linspace(config.rate, 0, n_rounds + 1)
    for i in range(n_rounds):
        round_docs = encoded.filter(col("round") == i)
        network = _average_replicas(
            network,
            _train_replicas(network, round_docs, n_replicas, config, rates[i:][:2]),
        )
    model = LanguageModel(vocabulary, network)
    return model, model._scores(encoded.drop("lot", "round"))


def _materialize_with_row_numbers(
    encoded: DataFrame, *partition_cols: str
) -> DataFrame:
    """Add ``row_no`` and materialize the rows as Parquet, so that it is stable across reads."""
    spark = encoded.sparkSession
    numbered = encoded.withColumn("row_no", monotonically_increasing_id())
    path = new_temp_path(spark, "symbols")
    numbered.write.parquet(path, partitionBy=list(partition_cols))
    return spark.read.schema(numbered.schema).parquet(path)


def _train_replicas(
    network: RecurrentNetwork,
    docs: DataFrame,
    n_replicas: int,
    config: Training,
    rates: np.ndarray,
) -> DataFrame:
    """Train each replica on its shard of the documents and return its ``weights`` in chunks."""

    def train_partition(batches: Batches) -> Batches:
        trainer = Trainer(network, config.window)
        n_tokens = 0
        for batch, symbols, _ in _iter_symbol_batches(batches):
            replica = batch["replica"][0].as_py()
            n_tokens = n_tokens + len(symbols)
            n_updates = round(
                config.updates * max(len(symbols) / config.replica_tokens, 1)
            )
            trainer.learn(symbols, np.linspace(*rates, n_updates, endpoint=False))
        if n_tokens:
            weights = trainer.network.weights
            replica_fields = {"replica": replica, "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "piece": start,
                        **replica_fields,
                        "weights": weights[start:][:_WEIGHT_CHUNK_SIZE].tobytes(),
                    }
                    for start in range(0, len(weights), _WEIGHT_CHUNK_SIZE)
                ]
            )

    return (
        docs.selectExpr(
            f"int(pmod(xxhash64(lot), {n_replicas})) AS replica", "lot", "symbols"
        )
        .repartitionById(n_replicas, "replica")
        .sortWithinPartitions("lot")
        .mapInArrow(
            train_partition,
            "piece bigint, replica bigint, n_tokens bigint, weights binary",
        )
    )


def _average_replicas(
    network: RecurrentNetwork, replicas: DataFrame
) -> RecurrentNetwork:
    """Return the network with the average of the replicas' weights, weighted by their token counts."""

    def average_chunk(group):
        group = group.sort_by("replica")
        weights = np.stack(
            [np.frombuffer(data, np.float32) for data in group["weights"].to_pylist()]
        )
        mean = np.average(weights, axis=0, weights=group["n_tokens"].to_numpy())
        return pa.table(
            {
                "piece": group["piece"][:1],
                "weights": [mean.astype(np.float32).tobytes()],
            }
        )

    chunks = sorted(
        replicas.groupBy("piece")
        .applyInArrow(average_chunk, "piece bigint, weights binary")
        .collect()
    )
    if not chunks:
        return network
    return replace(
        network,
        weights=np.concatenate([np.frombuffer(data, np.float32) for _, data in chunks]),
    )


def _iter_symbol_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of whole documents, each with its concatenated symbols and document start offsets."""

    def merge_batches(
        buffered: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        merged = pa.concat_batches(buffered)
        data, offsets = texts_to_buffer(merged["symbols"])
        return merged, data.view(SYMBOL_TYPE), offsets[:-1] // SYMBOL_TYPE.itemsize

    buffered, token_budget = [], _TOKENS_AT_ONCE
    for batch in batches:
        while len(batch):
            ends = texts_to_buffer(batch["symbols"])[1][1:] // SYMBOL_TYPE.itemsize
            n_rows = min(int(np.searchsorted(ends, token_budget)) + 1, len(batch))
            buffered, batch, token_budget = (
                [*buffered, batch[:n_rows]],
                batch[n_rows:],
                token_budget - ends[n_rows - 1],
            )
            if token_budget <= 0:
                yield merge_batches(buffered)
                buffered, token_budget = [], _TOKENS_AT_ONCE
    if buffered:
        yield merge_batches(buffered)
