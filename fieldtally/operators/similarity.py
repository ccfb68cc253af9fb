"""An exact edit-distance join that uses signature blocking to limit comparisons.

Two strings within edit distance 2 become equal after deleting at most two characters from each,
so the deletion variants serve as selective signatures. Their number is quadratic in the string
length, so long strings are split into short segments instead. Two edits leave at least one of any
three segments intact, so each long string is indexed by its three rarest segments. This keeps
common substrings, such as a title or address, from generating candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein, xxhash64

from fieldtally.operators.grouping import first_rows
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.workspace import get_shuffle_partitions

MAX_EDITS = 2

_MAX_SHORT_TEXT_LENGTH = 32
_SEGMENT_LENGTH = 4


def find_fuzzy_matches(
    queries: DataFrame, targets: DataFrame, scope_keys: list[str]
) -> DataFrame:
    """Join each query ``text`` to every target ``match`` in the same scope within `MAX_EDITS` edits.

    Both inputs must be unique on ``scope_keys`` and ``text``, and both are read more than once.
    The result adds ``distance``. Signatures are shuffled with a hash instead of the full text; a
    collision can only add a candidate pair.
    """
    queries = _with_hashes(queries, scope_keys)
    targets = _with_hashes(targets, scope_keys)
    return (
        generate_candidate_pairs(queries, targets, scope_keys)
        .join(queries, "text_hash")
        .join(
            targets.selectExpr(*scope_keys, "text AS match", "text_hash AS match_hash"),
            [*scope_keys, "match_hash"],
        )
        .select(
            *scope_keys,
            "text",
            "match",
            levenshtein("text", "match", MAX_EDITS).alias("distance"),
        )
        .filter("distance >= 0")
    )


def generate_candidate_pairs(
    queries: DataFrame, targets: DataFrame, scope_keys: list[str]
) -> DataFrame:
    """Return the (``text_hash``, ``match_hash``) pairs for `find_fuzzy_matches` to compare."""
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    queries, targets = (
        _with_hashes(df, scope_keys).repartition(num_partitions, "text_hash")
        for df in (queries, targets)
    )
    index = union_by_name(
        _deletion_signatures(
            targets.filter(f"length(text) <= {_MAX_SHORT_TEXT_LENGTH}")
        ),
        _select_rarest_signatures(
            _segment_signatures(
                targets.filter(f"length(text) > {_MAX_SHORT_TEXT_LENGTH}"), slack=0
            )
        ),
    )
    probes = union_by_name(
        _deletion_signatures(
            queries.filter(f"length(text) <= {_MAX_SHORT_TEXT_LENGTH + MAX_EDITS}")
        ),
        _segment_signatures(
            queries.filter(f"length(text) > {_MAX_SHORT_TEXT_LENGTH - MAX_EDITS}"),
            slack=MAX_EDITS,
        ),
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so a broadcast is unsafe.
    pairs = probes.join(
        index.withColumnRenamed("text_hash", "match_hash").hint("merge"), "signature"
    )
    return pairs.select("text_hash", "match_hash").distinct()


def _with_hashes(texts: DataFrame, scope_keys: list[str]) -> DataFrame:
    hashes = {
        "scope_hash": xxhash64(*scope_keys),
        "text_hash": xxhash64(*scope_keys, "text"),
    }
    return texts.select(*scope_keys, "text").withColumns(hashes)


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash every variant of each text with up to two characters deleted.

    A position past the end deletes nothing, which yields single deletions and the original text.
    """

    def is_run_start(position: str) -> str:
        # Deleting any other character in a run of equal characters would yield a duplicate variant.
        return f"substr(text, {position}, 1) != substr(text, {position} - 1, 1)"

    variant_expr = "left(text, one - 1) || substr(text, one + 1, other - one - 1) || substr(text, other + 1)"
    return (
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS one")
        .filter(f"one = 1 OR {is_run_start('one')}")
        .selectExpr(
            "*", "explode(sequence(one + 1, greatest(length(text), one) + 1)) AS other"
        )
        .filter(f"other = one + 1 OR {is_run_start('other')}")
        .selectExpr("text_hash", f"xxhash64(scope_hash, {variant_expr}) AS signature")
    )


def _segment_signatures(texts: DataFrame, slack: int) -> DataFrame:
    """Hash each segment with its position, including shifts of up to ``slack`` characters either way."""
    segment_expr = (
        f"rpad(substr(text, start + shift, {_SEGMENT_LENGTH}), {_SEGMENT_LENGTH})"
    )
    return (
        texts.selectExpr(
            "*",
            f"explode(sequence(1, length(text) + {slack}, {_SEGMENT_LENGTH})) AS start",
        )
        .selectExpr(
            "*", f"explode(sequence(greatest(-{slack}, 1 - start), {slack})) AS shift"
        )
        .selectExpr(
            "text_hash", f"xxhash64(scope_hash, start, {segment_expr}) AS signature"
        )
    )


def _select_rarest_signatures(signatures: DataFrame) -> DataFrame:
    with_counts = skew_safe_join(
        signatures, signatures.groupBy("signature").count().hint("merge"), ["signature"]
    )
    return first_rows(
        with_counts, ["text_hash"], ["count", "signature"], MAX_EDITS + 1
    ).drop("count")
