"""Default reporting dates and shared helpers for the named queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtally.field_data import FieldData
from fieldtally.period import Period
from fieldtally.sources.inputs import Inputs

AS_OF = date(2025, 6, 24)
# Lookback window for historical queries, in full months ending with the as-of month.
HISTORY_MONTHS = 4
# Incremental queries run a load on each of these days of the month, followed by one final load.
LOAD_DAYS = (8, 16, 24)


def month_to_date(spark: SparkSession, folder: str, as_of: date = AS_OF) -> FieldData:
    return FieldData(Inputs.from_folder(spark, folder), Period.month_to_date(as_of))


def history_period(as_of: date, months: int = HISTORY_MONTHS) -> Period:
    year, month_index = divmod(as_of.year * 12 + as_of.month - months, 12)
    return Period.whole_months(date(year, month_index + 1, 1), as_of)


def load_days(as_of: date) -> list[date]:
    return [date(as_of.year, as_of.month, day) for day in LOAD_DAYS]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Inputs.from_folder(spark, folder).read(name)
