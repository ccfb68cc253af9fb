"""Parsing of the towns an employee covers, given as a JSON array or a single plain-text name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from fieldtally.functions.json_text import apply, parse_json_string_array


def join_regions(region_list: Column | str) -> Column:
    """Convert a JSON array of strings to a comma-separated string, leaving other text unchanged."""
    joined = apply(
        parse_json_string_array(region_list),
        "towns -> IF(forall(towns, town -> town IS NOT NULL), array_join(towns, ', '), NULL)",
    )
    return coalesce(joined, region_list)


def distinct_towns(region_list: Column | str) -> Column:
    """Return the distinct, trimmed, non-empty town names. Plain text is treated as a single town."""
    return apply(
        coalesce(parse_json_string_array(region_list), array(region_list)),
        "towns -> array_distinct(filter(transform(towns, town -> trim(town)), town -> town != ''))",
    )
