"""Skew-tolerant group operations, for data where one tenant can hold a third of all rows.

Most hierarchy rules add a group-level value to each row. Window functions do this cheaply: once a
tenant's rows are in one partition, further windows need no shuffle. However, the whole tenant must
then fit in one task. Rules are therefore written once against `GroupOperations`, and
`apply_per_key` picks an implementation by row count: window functions for regular tenants, and
distributed aggregations, joins and range sorts for oversized ones.

Keys, sort orders and aggregations are Spark SQL expressions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.workspace import materialize_as_table, get_shuffle_partitions

# A key with more rows than this is never processed by a single task.
MAX_ROWS_PER_KEY_SETTING = "spark.fieldtally.maxRowsPerKey"
DEFAULT_MAX_ROWS_PER_KEY = 100_000
# Target number of rows per task when repartitioning the remaining keys.
ROWS_PER_TASK = 100_000

Keys = Sequence[str]


class GroupOperations(ABC):
    """Group-level operations available to a step. Null is treated as a regular key value."""

    @abstractmethod
    def aggregate(self, rows: DataFrame, keys: Keys, **agg_exprs: str) -> DataFrame:
        """Add one column per keyword argument, evaluating its aggregate over the row's group."""

    @abstractmethod
    def number(
        self, rows: DataFrame, keys: Keys, order_by: Keys, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the consecutive, 1-based row number within each group."""

    @abstractmethod
    def accumulate(
        self, rows: DataFrame, keys: Keys, order_by: Keys, value: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the group's inclusive running total of a non-null ``value``."""

    def run(self, rows: DataFrame, steps: Sequence[Step]) -> DataFrame:
        for step in steps:
            rows = step(rows, self)
        return rows


Step = Callable[[DataFrame, GroupOperations], DataFrame]


def get_max_rows_per_key(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROWS_PER_KEY_SETTING, str(DEFAULT_MAX_ROWS_PER_KEY)))


def apply_per_key(
    rows: DataFrame, keys: Keys, *steps: Step, sized_by: DataFrame | None = None
) -> DataFrame:
    """Apply steps whose groups each fall within a single value of the ``keys`` columns.

    Rows are counted per key first to detect skew. Pass ``sized_by`` to count a cheaper DataFrame
    instead; it must have roughly as many rows per key, or more.
    """
    key_counts = (rows if sized_by is None else sized_by).groupBy(*keys).count()
    is_oversized = col("count") > get_max_rows_per_key(rows.sparkSession)
    n_oversized_keys, n_regular_rows = key_counts.agg(
        count_if(is_oversized),
        coalesce(F.sum(when(~is_oversized, col("count"))), lit(0)),
    ).first()
    if not n_oversized_keys:
        return _WindowGroupOperations().run(
            repartition_by_key(rows, keys, n_regular_rows), steps
        )

    oversized_keys = materialize_as_table(key_counts.filter(is_oversized))
    rows = materialize_as_table(rows)
    return union_by_name(
        _WindowGroupOperations().run(
            repartition_by_key(
                skew_safe_join(rows, oversized_keys, keys, "left_anti"),
                keys,
                n_regular_rows,
            ),
            steps,
        ),
        DistributedGroupOperations().run(
            skew_safe_join(rows, oversized_keys, keys, "left_semi"), steps
        ),
    )


def apply_per_tenant(
    rows: DataFrame, *steps: Step, sized_by: DataFrame | None = None
) -> DataFrame:
    """Run `apply_per_key` on ``tenant_id``, for steps whose groups never span tenants."""
    return apply_per_key(rows, ["tenant_id"], *steps, sized_by=sized_by)


def repartition_by_key(rows: DataFrame, keys: Keys, n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the row count.

    Adaptive query execution sizes tasks by compressed bytes and never adds tasks, while each
    chained window or aggregation holds its own copy of the rows.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(
        max(ceil(n_rows / ROWS_PER_TASK), get_shuffle_partitions(rows.sparkSession)),
        *keys,
    )


def first_rows(
    rows: DataFrame, keys: Keys, order_by: Keys, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group.

    This does not need `apply_per_key`. Spark also applies the row number limit before the shuffle,
    so each task emits at most ``limit`` rows for a hot key.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({_window(keys, order_by)}) AS _place"
    )
    return ranked.filter(f"_place <= {limit:d}").drop("_place")


class _WindowGroupOperations(GroupOperations):
    """Window-based implementation for rows that are already partitioned by key."""

    def aggregate(self, rows: DataFrame, keys: Keys, **agg_exprs: str) -> DataFrame:
        columns = (
            f"{expr} OVER ({_window(keys)}) AS {name}"
            for name, expr in agg_exprs.items()
        )
        return rows.selectExpr("*", *columns)

    def number(
        self, rows: DataFrame, keys: Keys, order_by: Keys, output_col: str
    ) -> DataFrame:
        return rows.selectExpr(
            "*",
            f"bigint(row_number() OVER ({_window(keys, order_by)})) AS {output_col}",
        )

    def accumulate(
        self, rows: DataFrame, keys: Keys, order_by: Keys, value: str, output_col: str
    ) -> DataFrame:
        running_window = f"{_window(keys, order_by)} ROWS UNBOUNDED PRECEDING"
        return rows.selectExpr(
            "*", f"sum({value}) OVER ({running_window}) AS {output_col}"
        )


class DistributedGroupOperations(GroupOperations):
    """Equivalent implementation that never needs a whole group in one partition.

    Aggregates are combined map-side and joined back. Ordered operations range-partition the rows
    evenly, then compute each partition's offset from one summary row per group and partition.
    """

    def aggregate(self, rows: DataFrame, keys: Keys, **agg_exprs: str) -> DataFrame:
        keyed = materialize_as_table(_with_group_key(rows, keys))
        aggregates = keyed.groupBy("_group").agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
        )
        return skew_safe_join(keyed, aggregates, ["_group"]).drop("_group")

    def number(
        self, rows: DataFrame, keys: Keys, order_by: Keys, output_col: str
    ) -> DataFrame:
        offset_expr = (
            "sum(count(*)) OVER (PARTITION BY _group ORDER BY _slice) - max(_position)"
        )
        return self._in_slices(
            rows, keys, order_by, offset_expr, f"_position + _shift AS {output_col}"
        )

    def accumulate(
        self, rows: DataFrame, keys: Keys, order_by: Keys, value: str, output_col: str
    ) -> DataFrame:
        offset_expr = f"sum(sum({value})) OVER (PARTITION BY _group ORDER BY _slice) - sum({value})"
        local_sum = (
            f"sum({value}) OVER (PARTITION BY _group, _slice ORDER BY _position)"
        )
        return self._in_slices(
            rows, keys, order_by, offset_expr, f"{local_sum} + _shift AS {output_col}"
        )

    @staticmethod
    def _in_slices(
        rows: DataFrame, keys: Keys, order_by: Keys, offset_expr: str, result_expr: str
    ) -> DataFrame:
        ordered = _with_group_key(rows, keys).orderBy("_group", *map(F.expr, order_by))
        # Range boundaries are sampled, so materialize to give both reads the same partitions.
        partitioned = materialize_as_table(
            ordered.selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _position",
            )
        )
        offsets = partitioned.groupBy("_group", "_slice").agg(
            F.expr(f"{offset_expr} AS _shift")
        )
        return skew_safe_join(partitioned, offsets, ["_group", "_slice"]).selectExpr(
            *rows.columns, result_expr
        )


def _window(keys: Keys, order_by: Keys = ()) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    return (
        f"{partition_clause} ORDER BY {', '.join(order_by)}"
        if order_by
        else partition_clause
    )


def _with_group_key(rows: DataFrame, keys: Keys) -> DataFrame:
    return rows.selectExpr("*", f"struct({', '.join(keys)}) AS _group")
