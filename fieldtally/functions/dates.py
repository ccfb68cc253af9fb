"""Date and time expressions for timezone-naive timestamps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, to_date, trunc


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a literal independent of the session and system time zones."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def camp_day(timestamp: Column | str = "camp_ts") -> Column:
    return to_date(timestamp).alias("camp_day")


def report_month(timestamp: Column | str = "camp_ts") -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month").alias("report_month")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock difference in fractional hours, ignoring daylight-saving transitions."""
    seconds = (col(end_col) - col(start_col)).cast("decimal(18, 6)")
    return seconds.cast("double") / 3600
