"""Strict, type-preserving parsing of JSON whose member names are not known in advance.

`from_json` alone cannot distinguish ``"2"`` from ``2`` and ignores content after the first value.
Every string is therefore tagged with a leading quote character before parsing, so the first
character of a parsed value identifies its JSON type. Numbers become strings with a separate tag,
which avoids losing precision in a conversion to double. The text is then wrapped in an array that
ends in an untagged marker. The input cannot forge this marker, so finding it as the second element
confirms that the text contained exactly one value.

Most inputs contain only strings without escapes. These take a fast path: they are validated with a
regex and split on quotes, which is several times faster than parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    reverse,
    rlike,
    split,
    when,
)

_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+")'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the next unquoted number that ends a value. Captures the preceding text and the number.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})(?=\s*+[,\]}}])'
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}: ?{_PLAIN_STRING}"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:, ?{_PLAIN_MEMBER})*+\}}\z"
_PLAIN_ARRAY = rf"\A\[{_PLAIN_STRING}(?:, ?{_PLAIN_STRING})*+\]\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_UNTAG_MEMBER_SQL = rf"""
    struct(
        substr(pair.key, 2) AS name,
        CASE coalesce(left(pair.value, 1), 'n')
            WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
        END AS kind,
        IF(left(pair.value, 1) IN ('"', '#'),
           substr(pair.value, 2),
           regexp_replace(pair.value, r'"#([^"]*+)"|(")\\"{_REST_OF_STRING}', '$1$2$3')) AS value
    )
"""

# Sorting makes duplicates adjacent, which keeps deduplication fast for very large objects.
_DEDUPLICATE_MEMBERS_SQL = """
    members -> IF(
        size(array_distinct(members.name)) = size(members),
        members,
        flatten(transform(
            array(sort_array(transform(members, (member, place) -> struct(member.name, place)))),
            by_name -> transform(
                sort_array(
                    filter(by_name, (one, index) -> NOT one.name <=> get(by_name, index - 1).name).place
                ),
                place -> members[place]
            )
        ))
    )
"""

_MEMBERS_TO_JSON_SQL = """
    members -> '{' || array_join(transform(members, member ->
        btrim(to_json(array(member.name)), '[]') || ':' || CASE member.kind
            WHEN 'string' THEN btrim(to_json(array(member.value)), '[]')
            WHEN 'null' THEN 'null'
            ELSE member.value
        END), ',') || '}'
"""


def apply(value: Column, sql_lambda: str) -> Column:
    """Apply a SQL lambda to a value, evaluating the value once however often it is referenced."""
    return get(call_function("transform", array(value), expr(sql_lambda)), 0)


def parse_json_members(text: Column | str) -> Column:
    """Parse the members of a JSON object into ``array<struct<name, kind, value>>``.

    Member order and duplicates are preserved. ``kind`` is the JSON type. ``value`` is the
    content of a string, null for JSON null, and compact JSON text for any other type. Returns
    null unless the entire input is a single well-formed object.
    """
    fast_path = apply(
        split(text, '"'),
        "parts -> transform(sequence(1, size(parts) - 2, 4), index ->"
        " struct(parts[index] AS name, 'string' AS kind, parts[index + 2] AS value))",
    )
    parsed = apply(
        _parse_tagged(text, "map<string, string>", marker='{"end":null}'),
        f"found -> transform(map_entries(found), pair -> {_UNTAG_MEMBER_SQL})",
    )
    return when(rlike(text, lit(_PLAIN_OBJECT)), fast_path).otherwise(parsed)


def parse_nested_json_objects(text: Column | str) -> Column:
    """Parse a JSON object of objects into ``array<struct<name, members>>``.

    ``members`` has the format returned by `parse_json_members`. Returns null unless the entire
    input is a single well-formed object whose values are all objects.
    """
    return apply(
        _parse_tagged(text, "map<string, map<string, string>>", marker='{"end":null}'),
        f"""
        found -> IF(exists(map_values(found), one -> one IS NULL), NULL,
            transform(map_entries(found), one -> struct(
                substr(one.key, 2) AS name,
                transform(map_entries(one.value), pair -> {_UNTAG_MEMBER_SQL}) AS members)))
        """,
    )


def parse_json_string_array(text: Column | str) -> Column:
    """Parse a JSON array, replacing non-string elements with null.

    Returns null unless the entire input is a single well-formed array.
    """
    fast_path = apply(
        split(text, '"'), "parts -> filter(parts, (part, index) -> index % 2 = 1)"
    )
    parsed = apply(
        _parse_tagged(text, "array<string>", marker='["end"]'),
        """found -> transform(found, item -> IF(startswith(item, '"'), substr(item, 2), NULL))""",
    )
    return when(rlike(text, lit(_PLAIN_ARRAY)), fast_path).otherwise(parsed)


def find_first_member(members: Column, name_expr: str) -> Column:
    """Return the first `parse_json_members` entry whose name equals the SQL expression, or null."""
    return apply(
        members,
        f"every -> get(filter(every, candidate -> candidate.name = {name_expr}), 0)",
    )


def deduplicate_members_keep_first(members: Column) -> Column:
    """Deduplicate members by name, keeping the first occurrence.

    Accepts the output of `parse_json_members` or `parse_nested_json_objects`.
    """
    return apply(members, _DEDUPLICATE_MEMBERS_SQL)


def deduplicate_members_keep_last(members: Column) -> Column:
    """Deduplicate members by name, keeping the last occurrence.

    Accepts the output of `parse_json_members` or `parse_nested_json_objects`.
    """
    return reverse(deduplicate_members_keep_first(reverse(members)))


def members_to_json(members: Column) -> Column:
    """Serialize the output of `parse_json_members` to compact JSON, preserving value types."""
    return apply(members, _MEMBERS_TO_JSON_SQL)


def _parse_tagged(text: Column | str, sql_type: str, marker: str) -> Column:
    tagged = regexp_replace(text, f'"{_REST_OF_STRING}', r'"\\"$1')
    tagged = regexp_replace(tagged, _NEXT_NUMBER, '$1"#$2"')
    wrapped = concat(lit('{"items":['), tagged, lit(f",{marker}]}}"))
    parsed = from_json(
        wrapped, f"items array<{sql_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    marker_is_second = f"to_json(get(parsed.items, 1)) = '{marker}'"
    return apply(
        parsed,
        f"parsed -> IF(parsed.corrupt IS NULL AND {marker_is_second}, parsed.items[0], NULL)",
    )
