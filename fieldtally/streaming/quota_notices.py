"""Notices that an employee has reached the monthly quota, corrected when late data changes the date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.dates import report_month
from fieldtally.operators.activity import distinct_camps
from fieldtally.operators.joins import skew_safe_join
from fieldtally.policy import PER_REP
from fieldtally.schemas import EMPLOYEE, text_columns
from fieldtally.sinks.tables import StoredTable
from fieldtally.streaming.queries import TableUpdater
from fieldtally.workspace import materialize_as_table

_EMPLOYEE_MONTH_KEY = (*EMPLOYEE, "report_month")
_NOTICE_SCHEMA = {
    **text_columns(*EMPLOYEE),
    "report_month": "date",
    "reached_day": "date",
    **text_columns("kind", "load"),
}
_DAYS_OF_MONTH = range(1, 32)


class QuotaNotices(TableUpdater):
    """Maintains an append-only log of quota notices.

    The aggregation state for each employee and month is one cumulative camp count per day, so its
    size does not depend on the number of camps.
    """

    def __init__(self, spark: SparkSession, root: str, quota: int = PER_REP.quota):
        self.root = root
        self.quota = quota
        self._notices = StoredTable(
            spark, f"{root}/notices", _NOTICE_SCHEMA, cluster_by=EMPLOYEE
        )

    def start(self, tests: DataFrame, interval: str | None = None) -> StreamingQuery:
        quota_met_by_day = ", ".join(
            f"count_if(day_no <= {day}) >= {self.quota:d}" for day in _DAYS_OF_MONTH
        )
        employee_months = (
            distinct_camps(tests.filter("emp_id IS NOT NULL"))
            .select(
                *EMPLOYEE,
                report_month("camp_day"),
                dayofmonth("camp_day").alias("day_no"),
            )
            .groupBy(*_EMPLOYEE_MONTH_KEY)
            .agg(
                expr(
                    f"int(array_position(array({quota_met_by_day}), true)) AS first_day_met"
                )
            )
        )
        quota_reached_df = employee_months.filter("first_day_met > 0").selectExpr(
            *_EMPLOYEE_MONTH_KEY,
            "date_add(report_month, first_day_met - 1) AS reached_day",
        )
        return self._start(quota_reached_df, interval)

    def notices(self) -> DataFrame:
        """Return every notice with its ``kind`` (``reached`` or ``corrected``) and its batch as ``load``."""
        return self._notices.read()

    def read(self) -> DataFrame:
        """Return the date each quota was reached. Corrections can only move it earlier."""
        return _get_first_reached_day(self.notices(), "reached_day")

    def _has_begun(self, load_id: str) -> bool:
        return self._notices.has_load(load_id)

    def _take_in(self, load_id: str, batch_df: DataFrame) -> None:
        batch_df = materialize_as_table(batch_df)
        announced = _get_first_reached_day(
            self._notices.read(batch_df), "announced_day"
        )
        changes = skew_safe_join(batch_df, announced, _EMPLOYEE_MONTH_KEY).filter(
            "NOT reached_day <=> announced_day"
        )
        kind_expr = "IF(announced_day IS NULL, 'reached', 'corrected') AS kind"
        self._notices.append(
            changes.selectExpr("*", kind_expr, f"'{load_id}' AS load"), load_id
        )


def _get_first_reached_day(notices: DataFrame, output_column: str) -> DataFrame:
    return notices.groupBy(*_EMPLOYEE_MONTH_KEY).agg(
        F.min("reached_day").alias(output_column)
    )
