"""Mixing the sources of a corpus to target weights, counted in words, in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from fieldtally.llm.documents import row_key, word_count
from fieldtally.llm.rounding import sample_by_dependent_rounding
from fieldtally.operators.grouping import GroupOperations, apply_per_key
from fieldtally.operators.joins import skew_safe_join
from fieldtally.workspace import materialize_as_table

# Adds a ``weight`` to a table with one row per ``source``. All of them form the group `_ALL`.
WeightFunction = Callable[[DataFrame, GroupOperations], DataFrame]
_CORPUS_KEYS = ["corpus"]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weights by the source's name. A source with weight 0 is left out of the mix."""

    def weigh(sources: DataFrame, groups: GroupOperations) -> DataFrame:
        named = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*named, lit(float(default))))

    return weigh


def cycling_weights(*weights: float) -> WeightFunction:
    """These weights in turn, for the sources in the order of their code points, with null last."""

    def weigh(sources: DataFrame, groups: GroupOperations) -> DataFrame:
        numbered = groups.number(
            sources, _CORPUS_KEYS, ["isnull(source)", "source"], "place"
        )
        turn = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit([float(weight) for weight in weights])[turn]
        )

    return weigh


@dataclass(frozen=True)
class SourceMix:
    """The sources share ``volume`` times the corpus's words by their ``weights``.

    No document is taken more than ``max_copies`` times. What a source cannot supply for that
    reason is shared among the others by weight, until none is above its limit.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_copies: int = 1
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """One row per document: its ``size`` in words, its source's ``target``, and its ``copies``.

        All documents of a source expect the same number of copies. Pivotal rounding settles the
        fractions, so a source misses its target by at most half a document. Reruns agree.

        Null is a source like any other. Null and empty texts have size 0 and no copies; long ones
        are counted whole. Rows that agree in id, text and source are rounded as one document, and
        each keeps its row. Sources that tie in size or weight are treated alike. An empty table gives
        no rows. No other column is read, and the text is never shuffled.
        """
        sized = docs.select(
            "doc_id", "source", row_key(docs, "source"), word_count("text")
        )
        columns = ["doc_id", "source", "row_key", "size"]
        units = materialize_as_table(
            sized.toDF(*columns).groupBy(*columns).agg(count("*").alias("rows"))
        )
        rated = skew_safe_join(units, self._targets(units), ["source"]).withColumn(
            "expected", expr("IF(size > 0, target / source_size, 0)")
        )
        fractions = rated.filter("expected % 1 > 0").selectExpr(
            "source AS pool",
            "row_key AS key",
            "size * rows AS weight",
            "expected % 1 AS probability",
        )
        extra = sample_by_dependent_rounding(fractions, self.seed).selectExpr(
            "key AS row_key", "1 AS extra"
        )
        planned = skew_safe_join(rated, extra, ["row_key"]).selectExpr(
            *columns,
            "source_size",
            "target",
            "int(floor(expected)) + coalesce(extra, 0) AS copies",
            "rows",
        )
        return _repeat_rows(planned, "rows")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Each row as often as `plan` says, with its columns unchanged."""
        taken = (
            self.plan(docs).filter("copies > 0").select("row_key", "copies").distinct()
        )
        packed = docs.select(
            row_key(docs, "source").alias("row_key"), struct("*").alias("document")
        )
        return _repeat_rows(
            packed.join(materialize_as_table(taken), "row_key"), "copies"
        ).select("document.*")

    def _targets(self, units: DataFrame) -> DataFrame:
        sources = units.groupBy("source").agg(expr("sum(size * rows) AS source_size"))
        sources = materialize_as_table(sources.withColumn("corpus", lit(0)))
        targets = apply_per_key(sources, _CORPUS_KEYS, self.weights, self._share_out)
        return materialize_as_table(targets.select("source", "source_size", "target"))

    def _share_out(self, sources: DataFrame, groups: GroupOperations) -> DataFrame:
        """Resharing in closed form.

        Suppose that the sources with the most room for their weight, down to some one, stay below
        their limits and all others reach them. That fixes the words per weight, and the true value
        is the largest of these.
        """
        sources = sources.withColumn(
            "room", expr(f"IF(weight > 0, source_size * {self.max_copies:d}, 0)")
        )
        roomiest_first = ["coalesce(-try_divide(room, weight), 0)", "source"]
        sources = groups.accumulate(
            sources, _CORPUS_KEYS, roomiest_first, "room", "open_room"
        )
        sources = groups.accumulate(
            sources, _CORPUS_KEYS, roomiest_first, "weight", "open_weight"
        )
        sources = groups.aggregate(
            sources, _CORPUS_KEYS, all_room="sum(room)", all_words="sum(source_size)"
        )
        left_over = f"double({self.volume}) * all_words - (all_room - open_room)"
        sources = groups.aggregate(
            sources,
            _CORPUS_KEYS,
            per_weight=f"max(try_divide({left_over}, open_weight))",
        )
        return sources.withColumn(
            "target", expr("least(double(room), per_weight * weight)")
        )


def _repeat_rows(rows: DataFrame, times: str, at_once: int = 10_000) -> DataFrame:
    """Each row a positive number of ``times``. Two steps keep the arrays short for any number."""
    runs = rows.selectExpr(
        "*", f"explode(sequence(bigint({times}), 1, -{at_once:d})) AS _left"
    )
    copies = runs.selectExpr(
        "*", f"explode(array_repeat(0, int(least(_left, {at_once:d})))) AS _copy"
    )
    return copies.drop(times, "_left", "_copy")
