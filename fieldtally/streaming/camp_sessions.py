"""Sessionization of each employee's tests into working sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.dates import report_month
from fieldtally.operators.activity import valid_tests
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.schemas import EMPLOYEE, text_columns
from fieldtally.sinks.tables import KeyedTable, StoredTable
from fieldtally.streaming.queries import TableUpdater
from fieldtally.workspace import materialize_as_table

# A longer gap ends a session. Since this is a full hour, rows in one clock hour always share a session.
_SESSION_GAP = "INTERVAL 60 MINUTES"

_SESSION_KEY = (*EMPLOYEE, "session_start")
_SESSION_SCHEMA = {
    **text_columns(*EMPLOYEE),
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "tests": "bigint",
}
_READING_SCHEMA = {
    **text_columns(*EMPLOYEE, "test_id"),
    "camp_ts": "timestamp_ntz",
    "hour_no": "int",
    "report_month": "date",
}


class CampSessions(TableUpdater):
    """Maintains the sessions table, including open sessions. A late row can extend one or merge two.

    Rows are pre-aggregated to one time span per employee and clock hour, which keeps window partitions
    small even for a widely shared login. Only the sessions affected by a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._readings = StoredTable(
            spark,
            f"{root}/readings",
            _READING_SCHEMA,
            partition_by=["report_month"],
            cluster_by=EMPLOYEE,
        )
        self._sessions = KeyedTable(
            spark,
            f"{root}/sessions",
            _SESSION_SCHEMA,
            _SESSION_KEY,
            cluster_by=EMPLOYEE,
        )

    def start(self, tests: DataFrame, interval: str | None = None) -> StreamingQuery:
        has_time_of_day = "camp_ts != CAST(to_date(camp_ts) AS timestamp_ntz)"
        timestamped_tests = valid_tests(tests).filter(
            f"emp_id IS NOT NULL AND {has_time_of_day}"
        )
        readings = timestamped_tests.select(
            "*", _epoch_hour("camp_ts").alias("hour_no"), report_month()
        )
        return self._start(readings.select(*_READING_SCHEMA), interval)

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _has_begun(self, load_id: str) -> bool:
        return self._readings.has_load(load_id)

    def _take_in(self, load_id: str, batch_df: DataFrame) -> None:
        self._readings.append(batch_df, load_id)

    def _follow_up(self, load_id: str) -> None:
        if self._sessions.has_load(load_id):
            return
        readings = self._readings.read_load(load_id)
        new_spans = readings.groupBy(*EMPLOYEE, "hour_no").agg(
            F.min("camp_ts").alias("start"), F.max("camp_ts").alias("end")
        )
        existing_spans = self._sessions.read(readings).selectExpr(
            *EMPLOYEE, "session_start AS start", "session_end AS end"
        )
        spans = _sessionize(union_by_name(new_spans, existing_spans))
        # A new span is only needed if it is the first in its session and so represents that session.
        required_spans = spans.filter("is_touched AND (is_first OR hour_no IS NULL)")
        affected_spans = materialize_as_table(
            required_spans.selectExpr(
                *_SESSION_KEY,
                "session_end",
                "is_first",
                "IF(hour_no IS NULL, start, NULL) AS was",
            )
        )
        self._sessions.merge(
            self._with_tests(
                affected_spans.filter("is_first").select(*_SESSION_KEY, "session_end")
            ),
            deletes=affected_spans.filter("was != session_start").selectExpr(
                *EMPLOYEE, "was AS session_start"
            ),
            load=load_id,
        )

    def _with_tests(self, sessions: DataFrame) -> DataFrame:
        """Count distinct tests per session, reading only the relevant months and employees."""
        months = sequence(
            report_month("session_start"),
            report_month("session_end"),
            expr("INTERVAL 1 MONTH"),
        )
        months_df = sessions.select(explode(months).alias("month")).agg(
            collect_set("month")
        )
        readings = self._readings.read_near(sessions).filter(
            col("report_month").isin(months_df.first()[0])
        )
        session_hours = sessions.withColumn(
            "hour_no",
            explode(sequence(_epoch_hour("session_start"), _epoch_hour("session_end"))),
        )
        return (
            skew_safe_join(readings, session_hours, [*EMPLOYEE, "hour_no"], "inner")
            .groupBy(*_SESSION_KEY, "session_end")
            .agg(count_distinct("test_id").alias("tests"))
        )


def _epoch_hour(time_column: str) -> Column:
    return expr(f"unix_date(to_date({time_column})) * 24 + hour({time_column})")


def _sessionize(spans: DataFrame) -> DataFrame:
    """Add session bounds to each span, flagging each session's first span and sessions with a new span."""
    employee_window = Window.partitionBy(*EMPLOYEE).orderBy("start")
    max_previous_end = F.max("end").over(
        employee_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("start") <= max_previous_end + expr(_SESSION_GAP)
    flagged_spans = spans.withColumn(
        "opens_at", when(is_within_gap, None).otherwise(col("start"))
    )
    session_window = Window.partitionBy(*_SESSION_KEY)
    return flagged_spans.withColumn(
        "session_start", F.max("opens_at").over(employee_window)
    ).withColumns(
        {
            "session_end": F.max("end").over(session_window),
            "is_first": isnotnull("opens_at"),
            "is_touched": count("hour_no").over(session_window) > 0,
        }
    )
