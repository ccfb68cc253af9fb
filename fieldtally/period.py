"""The time range covered by a report."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, sequence

from fieldtally.functions.dates import timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A timezone-naive time range from ``start`` through ``end``, inclusive."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def month_to_date(cls, as_of: date | None = None) -> Period:
        """Return the period from the first of the month through ``as_of``, which defaults to today.

        A date is treated as midnight at the start of that day, so tests later in the day are
        excluded until the next report. Pass a datetime to include them.
        """
        as_of = as_of or date.today()
        end = (
            as_of if isinstance(as_of, datetime) else datetime.combine(as_of, time.min)
        )
        return cls(datetime(end.year, end.month, 1), end)

    @classmethod
    def whole_months(cls, start_date: date, end_date: date | None = None) -> Period:
        """Return the period from ``start_date`` through ``end_date``, expanded to full calendar months."""
        end_date = end_date or start_date
        last_day = date(
            end_date.year,
            end_date.month,
            calendar.monthrange(end_date.year, end_date.month)[1],
        )
        return cls(
            datetime(start_date.year, start_date.month, 1),
            datetime.combine(last_day, time.max),
        )

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return self.end.date()

    @property
    def within_one_month(self) -> bool:
        return (self.start.year, self.start.month) == (self.end.year, self.end.month)

    def contains(self, column: str = "camp_ts") -> Column:
        """Return a range predicate on the raw column, allowing pushdown to file and database scans."""
        return col(column).between(
            timestamp_ntz_literal(self.start), timestamp_ntz_literal(self.end)
        )

    def touches(self, day_column: Column | str = "camp_day") -> Column:
        """Return a predicate that checks whether a calendar day overlaps the period."""
        day = col(day_column) if isinstance(day_column, str) else day_column
        return day.between(self.first_day, self.last_day)

    def days(self) -> Column:
        """Return an array of the calendar days that overlap the period."""
        return sequence(lit(self.first_day), lit(self.last_day))

    def months(self) -> Column:
        """Return an array with the first day of each month that overlaps the period."""
        month_start = lit(self.first_day.replace(day=1))
        return sequence(month_start, lit(self.last_day), expr("INTERVAL 1 MONTH"))
