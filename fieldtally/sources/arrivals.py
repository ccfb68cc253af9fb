"""Split historical data into incremental loads by arrival time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, percentile_approx, to_date

from fieldtally.functions.dates import timestamp_ntz_literal, report_month

# Start (inclusive) and end (exclusive) of a load. None means unbounded.
DateRange = tuple[date | None, date | None]


def split_date_ranges(boundaries: Sequence[date]) -> list[DateRange]:
    """Return contiguous date ranges split at the boundaries. The first and last are open-ended."""
    return list(pairwise([None, *sorted(set(boundaries)), None]))


def format_date_range(date_range: DateRange) -> str:
    """Return the ID that a stored table uses to record this load."""
    start, _ = date_range
    return f"from-{start:%Y%m%dT%H%M%S}" if start else "initial"


def arrived_between(column: str, start: date | None, end: date | None) -> Column:
    """Return a predicate for arrival in ``[start, end)``. Null arrival times belong to the initial load."""
    arrival_ts = col(column)
    at_or_after_start = (
        arrival_ts >= timestamp_ntz_literal(start) if start else lit(True)
    )
    before_end = (
        arrival_ts.isNull() | (arrival_ts < timestamp_ntz_literal(end))
        if end
        else lit(True)
    )
    return at_or_after_start & before_end


def month_boundaries(df: DataFrame, column: str) -> list[date]:
    """Return the first day of every month in which rows arrived."""
    return sorted(df.agg(collect_set(report_month(column))).first()[0])


def quantile_boundaries(df: DataFrame, column: str, num_loads: int) -> list[date]:
    """Return dates that split the rows into loads of roughly equal size."""
    quantiles = [i / num_loads for i in range(1, num_loads)]
    return df.agg(percentile_approx(to_date(column), quantiles, 100)).first()[0] or []
