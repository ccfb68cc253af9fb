"""Tests for column expressions. All JSON is synthetic, and much of it is intentionally malformed."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, struct

from fieldtally import Period
from fieldtally.functions import json_text, text
from fieldtally.functions.labels import sanitize_label
from fieldtally.functions.measures import execution_percent
from fieldtally.functions.prescriptions import parse_entry_counts, get_product_entry
from fieldtally.functions.regions import distinct_towns, join_regions
from fieldtally.functions.roles import title_to_role
from tests.support import make_df

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    list: "array",
    tuple: "object",
}


def evaluate_expression(spark, inputs, expression) -> dict:
    rows = make_df(spark, x=list(inputs)).select("x", expression.alias("y")).collect()
    return {row.x: row.y for row in rows}


def check(spark, expression, cases: dict) -> None:
    assert evaluate_expression(spark, cases, expression) == cases


def parse(document: str):
    """Parse JSON with the standard library, representing objects as tuples of key-value pairs."""
    return json.loads(document, object_pairs_hook=tuple)


def test_entry_parses_into_two_integers(spark):
    cases = {
        "3|20": (3, 20),
        " 3 | 20 ": (3, 20),
        "-2|+08": (-2, 8),
        "n/a|7": (None, 7),
        "3|": (3, None),
        "12": (None, None),
        "1|2|3": (1, None),
        "2.5|1e2": (None, None),
        "1\t|2\n": (None, None),
        "٣|1": (None, 1),
        "-2147483648|2147483648": (-2147483648, None),
        None: (None, None),
    }
    check(spark, struct(*parse_entry_counts("x").values()), cases)


def test_product_entry_uses_first_matching_key_and_requires_string_value(spark):
    cases = {
        '{"a.b": "1|2", "a.b": "3|4"}': "1|2",
        '{"other": {"x": 1, "x": 2}, "a\\u002eb": "24"}': "24",
        '{"a.b": 24}': None,
        '{"a.b": null, "a.b": "1|2"}': None,
        '{"a.b": ["1|2"]}': None,
        '{"a": {"b": "1|2"}}': None,
        '{"A.B": "1|2"}': None,
        '{"a.b": "1|2", "cut': None,
        '{"a.b": "1|2"} and more': None,
        '[{"a.b": "1|2"}]': None,
        '{"a.b": "1|2", "c": NaN}': None,
        '{"a.b": "1|2"},{"end":"end"}]}': None,
    }
    check(spark, get_product_entry("x", "'a.b'"), cases)


def generate_mutations(*seeds: str) -> dict[str, object]:
    """Map random mutations of the seed documents to their parsed values, or None if invalid."""
    rng = random.Random(3)
    parsed_documents = {}
    for seed in seeds * 2000:
        characters = list(seed)
        for _ in range(rng.randint(0, 2)):
            start = rng.randrange(len(characters) + 1)
            end = start + rng.choice([0, 1, 1, 9])
            characters[start:end] = rng.choice([*'"\\{}[],: 1a\n', ""])
        document = "".join(characters)
        try:
            parsed_documents[document] = parse(document)
        except ValueError:
            parsed_documents[document] = None
    return parsed_documents


def test_json_members_agree_with_python_on_mutated_documents(spark):
    parsed_documents = generate_mutations(
        r'{"a": "x\"y\\", "b": [1, {"c": "é", "c": null}], "a": true, "": -1.5, "d": {}, "e": "2"}',
        '{"a": "1|2", "b":"","a": "é"}',
    )
    members = json_text.parse_json_members("x")
    results = evaluate_expression(
        spark, parsed_documents, struct(members, json_text.members_to_json(members))
    )
    for document, (actual, serialized) in results.items():
        expected = parsed_documents[document]
        if isinstance(expected, tuple):
            expected_types = [
                (name, JSON_TYPES.get(type(value), "null")) for name, value in expected
            ]
            assert [
                (member.name, member.kind) for member in actual
            ] == expected_types, document
            assert parse(serialized) == expected, document
        else:
            assert actual is None, document


def test_json_round_trip_preserves_numeric_literals(spark):
    document = '{"a":12345678901234567890.12,"b":1e999,"c":[-0,1.50,{"d":2E+3,"#1":"#2"}],"e":"#3","4,":"5]"}'
    check(
        spark,
        json_text.members_to_json(json_text.parse_json_members("x")),
        {document: document, '{"a":01}': None},
    )


def test_json_objects_agree_with_python_on_mutated_documents(spark):
    parsed_documents = generate_mutations(
        '{"1": {"a": "x", "a": [2]}, "2": {}, "1": {"b": {}}}',
        '{"1": null, "2": "", "3": {}}',
    )
    for document, actual in evaluate_expression(
        spark, parsed_documents, json_text.parse_nested_json_objects("x")
    ).items():
        expected = parsed_documents[document]
        if isinstance(expected, tuple) and all(
            isinstance(value, tuple) for _, value in expected
        ):
            expected_names = [
                (name, [key for key, _ in members]) for name, members in expected
            ]
            assert [
                (obj.name, [member.name for member in obj.members]) for obj in actual
            ] == expected_names
        else:
            assert actual is None, document


def test_json_strings_agree_with_python_on_mutated_documents(spark):
    expected = {
        document: (
            [item if isinstance(item, str) else None for item in parsed]
            if isinstance(parsed, list)
            else None
        )
        for document, parsed in generate_mutations(
            '["a", "b,c",""]', r'["\u00e9", 1, null, ["x"]]'
        ).items()
    }
    check(spark, json_text.parse_json_string_array("x"), expected)


def test_long_string_with_many_escapes_is_not_truncated(spark):
    note = 'a "quoted" word\n' * 50_000
    (members,) = evaluate_expression(
        spark, [json.dumps({"note": note})], json_text.parse_json_members("x")
    ).values()
    assert members[0].value == note


def test_deduplicate_members_keeps_first_or_last(spark):
    members = json_text.parse_json_members("x")
    document = '{"b": 1, "a": 2, "b": 3, "c": 4, "a": 5}'
    keep_first = json_text.members_to_json(
        json_text.deduplicate_members_keep_first(members)
    )
    keep_last = json_text.members_to_json(
        json_text.deduplicate_members_keep_last(members)
    )
    check(
        spark,
        array(keep_first, keep_last),
        {document: ['{"b":1,"a":2,"c":4}', '{"b":3,"c":4,"a":5}']},
    )


def test_execution_percent_divides_first_and_rounds_half_to_even(spark):
    pairs_df = spark.range(60 * 60).selectExpr(
        "id DIV 60 AS total_camps", "id % 60 AS expected_camps"
    )
    percentages = {
        (t, e): p for t, e, p in pairs_df.select("*", execution_percent()).collect()
    }
    assert [
        percentages[pair] for pair in [(1, 8), (3, 8), (23, 40), (5, 0), (5, 4)]
    ] == [12, 38, 57, 0, 125]
    assert all(
        p == (round(t / e * 100) if e else 0) for (t, e), p in percentages.items()
    )


def test_unquote_strips_whitespace_then_single_then_double_quotes(spark):
    cases = {
        " 'a'\t": "a",
        "'\"a\"'": "a",
        "\"'a'\"": "'a'",
        "' a '": " a ",
        "\xa0a\n": "a",
        None: None,
    }
    check(spark, text.unquote("x"), cases)


def test_normalizes_doctor_names_and_employee_ids(spark):
    doctor_cases = {
        " DR.\tÄnn  Bo ": "änn bo",
        "Dr Dr A": "dr a",
        "Drew": "drew",
        "Dr.": "",
        "dr ": "dr",
    }
    check(spark, text.normalize_doctor_name("x"), doctor_cases)
    check(
        spark,
        text.normalize_employee_id("x"),
        {" 0070 ": "70", "E01": "e01", "000": ""},
    )


def test_manager_role_requires_exact_title_ignoring_case(spark):
    cases = {
        "Abm": "abm",
        "RBM": "rbm",
        "sm": "sm",
        " SM": "mr",
        "Trainee": "mr",
        "": "mr",
        None: "mr",
    }
    check(spark, title_to_role("x"), cases)


def test_label_is_truncated_before_sanitizing(spark):
    cases = {
        "\ta/b\\c:[d]?* ": "a-b-c-(d)",
        "?" + "x" * 40: "x" * 30,
        "😀" * 40: "😀" * 31,
    }
    check(spark, sanitize_label("x"), cases)


def test_region_lists(spark):
    check(
        spark,
        join_regions("x"),
        {'["A", "B"]': "A, B", "[]": "", '["A",1]': '["A",1]', "A": "A"},
    )
    town_cases = {
        '["A", " A ", "", 1, "a"]': ["A", "a"],
        "A, B": ["A, B"],
        '["A"': ['["A"'],
        None: [],
    }
    check(spark, distinct_towns("x"), town_cases)


def test_period_boundaries():
    assert Period.month_to_date(date(2025, 6, 24)) == Period(
        datetime(2025, 6, 1), datetime(2025, 6, 24)
    )
    assert Period.month_to_date(datetime(2025, 6, 24, 18)).end == datetime(
        2025, 6, 24, 18
    )
    assert Period.month_to_date().last_day == date.today()
    assert Period.whole_months(date(2023, 12, 9), date(2024, 2, 1)).last_day == date(
        2024, 2, 29
    )
    with pytest.raises(ValueError):
        Period.whole_months(date(2025, 6, 1), date(2025, 5, 1))
