"""DuckDB SQL reference implementations of the named queries for the default as-of date.

These statements favour clarity over performance, and the tests compare the Spark results against
them. They read views named after the input tables. Two directives let a file reuse other files:

``-- uses: a, b``
    The file selects from the results of ``a.sql`` and ``b.sql``.
``-- is: a, b=c``
    The file is an alias for ``a.sql``, with its dependency ``b.sql`` replaced by ``c.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str, **overrides: str) -> str:
    """Build a single statement from the named SQL file, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql_text = (
            files(__package__)
            .joinpath(f"{overrides.get(table, table)}.sql")
            .read_text("utf-8")
        )
        for dependency in _parse_directive("uses", sql_text):
            if dependency not in ctes:
                add_cte(dependency)
        if variant := _parse_directive("is", sql_text):
            base, *substitutions = variant
            sql_text = build_statement(
                base, **overrides, **dict(pair.split("=") for pair in substitutions)
            )
        ctes[table] = sql_text

    add_cte(name)
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}\n"


def _parse_directive(keyword: str, sql_text: str) -> list[str]:
    match = re.search(rf"^-- {keyword}: (.+)$", sql_text, re.MULTILINE)
    return match[1].split(", ") if match else []
