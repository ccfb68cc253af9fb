"""Parsing of prescription forms: JSON objects that map each product to ``"<Rx>|<strips>"``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from fieldtally.functions.json_text import apply, find_first_member, parse_json_members

SEPARATOR = "|"


def get_product_entry(form_col: str, product_col: str) -> Column:
    """Return the form's string entry for the product, or null if there is none or the form is malformed."""
    member = find_first_member(parse_json_members(form_col), product_col)
    return apply(member, "member -> IF(member.kind = 'string', member.value, NULL)")


def split_pair(entry_col: str) -> tuple[Column, Column]:
    """Split an entry on the first separator. Both parts are null if the separator is missing."""
    position = f"nullif(instr({entry_col}, '{SEPARATOR}'), 0)"
    return expr(f"left({entry_col}, {position} - 1)"), expr(
        f"substr({entry_col}, {position} + 1)"
    )


def try_parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer, allowing surrounding spaces. Return null for invalid input."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def parse_entry_counts(entry_col: str) -> dict[str, Column]:
    """Parse ``rx_count`` and ``strips`` from an entry. If one is malformed, the other is still parsed."""
    rx_text, strips_text = split_pair(entry_col)
    return {"rx_count": try_parse_int(rx_text), "strips": try_parse_int(strips_text)}
