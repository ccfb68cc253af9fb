"""Express distinct counts as sums so they can be updated incrementally with each load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, negative

from fieldtally.functions.measures import sums
from fieldtally.schemas import VISIT, count_columns, text_columns

_VISIT_SCHEMA = {**text_columns(*VISIT), "has_product": "boolean"}
OBSERVATION_SCHEMA = {**_VISIT_SCHEMA, "test_id": "string", "camp_day": "date"}
INCREMENT_SCHEMA = {**_VISIT_SCHEMA, **count_columns("total_tests", "total_camps")}


def distinct_observations(counted_records: DataFrame) -> DataFrame:
    """Return one row per distinct test id and one per distinct camp day for each visit.

    For streaming input, Spark's state store deduplicates across all batches.
    """
    unpivot_expr = (
        "stack(2, test_id, NULL, NULL, to_date(camp_ts)) AS (test_id, camp_day)"
    )
    return (
        counted_records.selectExpr(*_VISIT_SCHEMA, unpivot_expr)
        .filter("test_id IS NOT NULL OR camp_day IS NOT NULL")
        .dropDuplicates()
    )


def count_observations(new_observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute per-visit count increments from previously unseen `distinct_observations` rows."""
    return new_observations.groupBy(*_VISIT_SCHEMA).agg(
        count("test_id").alias("total_tests"),
        count("camp_day").alias("total_camps"),
        *extra_aggs,
    )


def add_up_visits(increments: DataFrame) -> DataFrame:
    """Sum the increments into current totals per visit."""
    return increments.groupBy(*_VISIT_SCHEMA).agg(*sums(*_measure_columns(increments)))


def revert_load(increments: DataFrame, load_increments: DataFrame) -> DataFrame:
    """Append negated ``load_increments`` so the result sums to the totals before that load."""
    return increments.unionByName(
        load_increments.withColumns(
            {name: negative(name) for name in _measure_columns(load_increments)}
        )
    )


def _measure_columns(increments: DataFrame) -> list[str]:
    return [name for name in increments.columns if name not in _VISIT_SCHEMA]
