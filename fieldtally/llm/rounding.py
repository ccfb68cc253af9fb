"""Pivotal dependent rounding, in SQL functions only.

Two items with fractional probabilities trade mass at random until one of them is 0 or 1. Each keeps
its expectation and together they keep their weighted sum (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", 1998). A node of a reduction tree does
that along its items and hands the one that is left to its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.workspace import materialize_as_table


def sample_by_dependent_rounding(
    items: DataFrame, seed: int, fan_in: int = 256
) -> DataFrame:
    """The ``key`` of each item whose ``probability`` is rounded to 1.

    ``items`` has a unique string ``key``, a positive ``weight`` and a ``pool``. In each pool the
    chosen weight differs from the expected one by at most half an item, as the last fraction goes
    to the nearer end. No node holds much more than ``fan_in`` items however large its pool, and
    the result depends only on the items and the seed.
    """
    pools = materialize_as_table(items.groupBy("pool").count())
    largest = pools.agg(F.max("count")).first()[0] or 1
    weight = col("weight").cast("double")
    rest = skew_safe_join(items, pools, ["pool"]).select(
        "pool",
        pmod(xxhash64("key", lit(seed)), col("count")).alias("node"),
        _make_item(weight, col("key"), weight * col("probability")).alias("held"),
    )
    chosen = []
    while not chosen or fan_in ** len(chosen) < largest:
        # The heaviest go first, so that what is left in the end tends to be light.
        members = sort_array(collect_list("held"), asc=False)
        nodes = rest.groupBy("pool", expr(f"node DIV {fan_in:d} AS node"))
        folded = nodes.agg(_round_pairwise(members, seed).alias("outcome"))
        rest = materialize_as_table(folded.select("pool", "node", "outcome.*"))
        chosen.append(rest.select(explode("chosen").alias("key")))
    return union_by_name(
        *chosen, rest.filter("2 * held.mass >= held.weight").select("held.key")
    )


def _make_item(weight: Column, key: Column, mass: Column) -> Column:
    return struct(weight.alias("weight"), key.alias("key"), mass.alias("mass"))


def _make_outcome(held: Column, chosen: Column) -> Column:
    return struct(held.alias("held"), chosen.alias("chosen"))


def _round_pairwise(members: Column, seed: int) -> Column:
    def trade(outcome: Column, new: Column) -> Column:
        held, chosen = outcome["held"], outcome["chosen"]
        mass = held["mass"] + new["mass"]

        def pour(into: Column, out_of: Column) -> Column:
            overflow = _make_item(
                out_of["weight"], out_of["key"], mass - into["weight"]
            )
            filled = _make_outcome(overflow, array_append(chosen, into["key"]))
            emptied = _make_outcome(
                _make_item(into["weight"], into["key"], mass), chosen
            )
            return when(mass >= into["weight"], filled).otherwise(emptied)

        most = F.least(held["weight"], mass)
        least = mass - F.least(new["weight"], mass)
        draw = (
            shiftrightunsigned(xxhash64(held["key"], new["key"], lit(seed)), 11)
            / 2.0**53
        )
        held_gains = draw * (most - least) < held["mass"] - least
        return when(held_gains, pour(held, new)).otherwise(pour(new, held))

    nothing = _make_outcome(
        _make_item(lit(0.0), lit(""), lit(0.0)), array().cast("array<string>")
    )
    return aggregate(members, nothing, trade)
