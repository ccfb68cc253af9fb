"""Exact daily counts of uploads, tests, employees and camps per tenant, updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.dates import camp_day
from fieldtally.functions.measures import sums
from fieldtally.operators.activity import is_live, is_successful
from fieldtally.operators.grouping import repartition_by_key
from fieldtally.schemas import count_columns, text_columns
from fieldtally.sinks.tables import KeyedTable, StoredTable
from fieldtally.streaming.queries import TableUpdater

_DAY_SCHEMA = {"tenant_id": "string", "camp_day": "date"}
_DAY_KEY = tuple(_DAY_SCHEMA)
_ID_COLUMNS = ("test_id", "emp_id", "doctor_id", "o_id")
_UPLOAD_SCHEMA = {**_DAY_SCHEMA, "is_accepted": "boolean", **text_columns(*_ID_COLUMNS)}
_ACTIVITY_SCHEMA = {
    **_DAY_SCHEMA,
    **count_columns("uploads", "rejected", "tests", "employees", "camps"),
}


class DailyActivity(TableUpdater):
    """Maintains the daily activity table.

    The uploads' ids are stored by tenant and day, and only the days affected by a batch are
    recomputed. This takes one scan and aggregation, whereas a state store would need a lookup per id.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._uploads = StoredTable(
            spark, f"{root}/uploads", _UPLOAD_SCHEMA, cluster_by=_DAY_KEY
        )
        self._days = KeyedTable(spark, f"{root}/days", _ACTIVITY_SCHEMA, _DAY_KEY)

    def start(self, tests: DataFrame, interval: str | None = None) -> StreamingQuery:
        is_accepted = coalesce(is_successful() & is_live(), lit(False))
        accepted_ids = (
            when(is_accepted, col(name)).alias(name) for name in _ID_COLUMNS
        )
        dated_tests = tests.filter("camp_ts IS NOT NULL")
        uploads = dated_tests.select(
            "tenant_id", camp_day(), is_accepted.alias("is_accepted"), *accepted_ids
        )
        return self._start(uploads, interval)

    def read(self) -> DataFrame:
        return self._days.read()

    def _has_begun(self, load_id: str) -> bool:
        return self._uploads.has_load(load_id)

    def _take_in(self, load_id: str, batch_df: DataFrame) -> None:
        if self._days.exists() and not self._uploads.exists():
            raise ValueError(
                f"{self.root} has daily counts without their uploads; start in a new folder"
            )
        self._uploads.append(batch_df, load_id)

    def _follow_up(self, load_id: str) -> None:
        if not self._days.has_load(load_id):
            self._days.merge(
                _aggregate_daily_counts(
                    self._uploads.read(self._uploads.read_load(load_id))
                ),
                load=load_id,
            )


def _aggregate_daily_counts(uploads: DataFrame) -> DataFrame:
    """Compute counts per tenant and day, grouping by entity first to spread a skewed day over all tasks."""
    stack_expr = "stack(2, true, NULL, test_id, NULL, false, emp_id, o_id, doctor_id)"
    entity_key = ("is_accepted", "is_test", "emp_id", "id", "doctor_id")
    entities = uploads.selectExpr(
        *_DAY_KEY, "is_accepted", f"{stack_expr} AS ({', '.join(entity_key[1:])})"
    )
    repartitioned_df = repartition_by_key(
        entities, [*_DAY_KEY, *entity_key], uploads.count()
    )
    by_employee = (
        repartitioned_df.groupBy(*_DAY_KEY, *entity_key)
        .count()
        .groupBy(*_DAY_KEY, "emp_id")
        .agg(
            expr("sum(IF(is_test, count, 0)) AS uploads"),
            expr("sum(IF(is_test AND NOT is_accepted, count, 0)) AS rejected"),
            expr("count_if(is_test AND id IS NOT NULL) AS tests"),
            expr("count_if(is_accepted AND NOT is_test) AS camps"),
        )
    )
    totals = sums("uploads", "rejected", "tests", "camps")
    return by_employee.groupBy(*_DAY_KEY).agg(
        *totals, count("emp_id").alias("employees")
    )
