"""Cleaning and normalization of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, ltrim, nullif, regexp_replace, trim

# Matches any Unicode whitespace character. Spark's `trim` removes only ASCII spaces.
_WHITE_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    leading = rf"\A{_WHITE_SPACE}+"
    trailing = rf"(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z"
    return regexp_replace(text, f"{leading}|{trailing}", "")


def unquote(text: Column | str) -> Column:
    """Remove whitespace, then single quotes, then double quotes from both ends."""
    return btrim(btrim(strip(text), lit("'")), lit('"'))


def null_if_blank(text: Column | str) -> Column:
    """Return the stripped text, or null if it is empty."""
    return nullif(strip(text), lit(""))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing, collapsing whitespace and trimming."""
    return trim(regexp_replace(lower(name), f"{_WHITE_SPACE}+", " "))


def normalize_doctor_name(name: Column | str) -> Column:
    """Apply `normalize_name` and remove a leading "Dr" title."""
    return trim(regexp_replace(normalize_name(name), r"\Adr[. ]", ""))


def normalize_employee_id(emp_id: Column | str) -> Column:
    """Trim and lowercase an ID and remove leading zeros, since devices format IDs inconsistently."""
    return ltrim(lower(trim(emp_id)), lit("0"))
