"""Validate per-tenant row counts using metrics observed during the write, avoiding a second scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, struct

# Each row adds its tenant hash to a checksum, so count errors across tenants do not cancel out.
_TENANT_HASH = "pmod(xxhash64(tenant_id), 1000003)"


class RowCountMismatchError(RuntimeError):
    """Raised when the written rows do not match the expected row count or checksum."""


class RowCountTracker:
    """Tracks the row count and checksum across any number of writes."""

    def __init__(self, table: str):
        self.table = table
        self._observations: list[Observation] = []

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation attached, valid for one action.

        Call this after the final shuffle so that retried tasks are counted only once.
        """
        observation = Observation()
        self._observations.append(observation)
        return df.observe(observation, *_totals("1L"))

    def expected(self, row_count_expr: str) -> Column:
        """Build an aggregate of per-tenant row counts that yields the arguments for `confirm`."""
        return struct(*_totals(row_count_expr)).alias(self.table)

    def confirm(self, expected_count: int, expected_checksum: int) -> None:
        """Raise `RowCountMismatchError` unless the completed writes match the expected totals."""
        metrics = [observation.get for observation in self._observations]
        actual_count, actual_checksum = (
            sum(m[name] for m in metrics) for name in ("rows", "checksum")
        )
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"{self.table}: {actual_count} rows were written, but {expected_count} counted"
            )
        if actual_checksum != expected_checksum:
            raise RowCountMismatchError(
                f"{self.table}: rows were written for other tenants than were counted"
            )


def _totals(row_count_expr: str) -> list[Column]:
    return [
        expr(f"coalesce(sum({row_count_expr}), 0) AS rows"),
        expr(f"coalesce(sum({row_count_expr} * {_TENANT_HASH}), 0) AS checksum"),
    ]
