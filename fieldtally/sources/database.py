"""Partition predicates for parallel JDBC reads.

Every row matches exactly one predicate in a list. Literals use the JDBC escape syntax, so they do not
depend on the SQL dialect. Spark's built-in range partitioning supports neither strings nor timestamps
without a time zone, and splits evenly by value rather than by row count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import pairwise

from fieldtally.period import Period


def day_predicates(column: str, period: Period) -> list[str]:
    """Return one predicate per day of the period, plus one for all later rows."""
    day_offsets = range(1, (period.last_day - period.first_day).days + 2)
    start = datetime.combine(period.first_day, time.min)
    return range_predicates(
        column, (start + timedelta(offset) for offset in day_offsets)
    )


def quantile_statement(table: str, column: str, num_partitions: int) -> str:
    """Build standard SQL for the lower bound (``cut``) of each equal-sized ``tile`` except the first.

    The database sorts the keys, so the boundaries ascend according to its own collation.
    """
    ntile_query = (
        f"SELECT {column} AS split_key, NTILE({num_partitions:d}) OVER (ORDER BY {column}) AS tile "
        f"FROM {table} WHERE {column} IS NOT NULL"
    )
    return f"SELECT tile, MIN(split_key) AS cut FROM ({ntile_query}) tiles WHERE tile > 1 GROUP BY tile"


def range_predicates(column: str, boundaries: Iterable) -> list[str]:
    """Build range predicates from ascending boundaries. Nulls go to the first partition.

    A repeated boundary value gets its own partition. A boundary with no portable SQL literal
    is skipped, which only merges the two adjacent ranges.
    """
    literals: Sequence[str] = [
        literal for literal in map(_literal, boundaries) if literal
    ]
    bounds = []
    for literal in dict.fromkeys(literals):
        bounds.append((f"{column} < {literal}", f"{column} >= {literal}"))
        if literals.count(literal) > 1:
            bounds.append((f"{column} <= {literal}", f"{column} > {literal}"))
    if not bounds:
        return ["1 = 1"]
    return [
        f"{bounds[0][0]} OR {column} IS NULL",
        *(f"{lower} AND {upper}" for (_, lower), (upper, _) in pairwise(bounds)),
        bounds[-1][1],
    ]


def _literal(value: object) -> str | None:
    if isinstance(value, datetime):
        return f"{{ts '{value:%Y-%m-%d %H:%M:%S}'}}"
    if isinstance(value, date):
        return f"{{d '{value}'}}"
    if isinstance(value, int | Decimal):
        return f"{Decimal(value):f}"
    return (
        f"'{value}'"
        if isinstance(value, str) and re.fullmatch(r"[\w .:/@+-]+", value, re.ASCII)
        else None
    )
