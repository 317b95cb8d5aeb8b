"""Table-driven tests for the column expressions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from math import nan

import pytest
from pyspark.sql.functions import struct

from patronkit.functions import contacts, json_values, keys, tags, values


@pytest.fixture
def check(spark):
    """Return an assertion helper for `(*inputs, expected)` cases whose inputs match `schema`."""

    def assert_cases(expression, schema: str, cases: list[tuple]) -> None:
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        actual = [row[0] for row in df.select(expression).collect()]
        assert actual == [case[-1] for case in cases]

    return assert_cases


@pytest.mark.parametrize(
    ("kind", "present", "absent"),
    [
        ("string", ["0", "false", " "], ["", None]),
        ("long", [1, -1], [0, None]),
        ("double", [0.1], [0.0, -0.0, nan, None]),
        ("decimal(9,2)", [Decimal("0.01")], [Decimal("0.00")]),
        ("boolean", [True], [False, None]),
    ],
)
def test_is_present(check, kind, present, absent):
    cases = [(value, True) for value in present] + [(value, False) for value in absent]
    check(values.is_present("x"), f"x {kind}", cases)


def test_parse_leading_integer_from_strings(check):
    cases = [(" -7x", -7), ("1e3", 1), ("+08", 8), ("\u00a012.9", 12), ("9" * 20, None)]
    cases += [(text, None) for text in (".5", "abc", "", "- 1", None)]
    check(values.parse_leading_integer("x"), "x string", cases)


def test_parse_leading_integer_from_numbers(check):
    double_cases = [(12.9, 12), (-12.9, -12), (nan, None), (1e30, None)]
    check(values.parse_leading_integer("x"), "x double", double_cases)
    check(
        values.parse_leading_integer("x"),
        "x decimal(18,2)",
        [(Decimal("-0.99"), 0), (None, None)],
    )


def test_seconds_between_ignores_daylight_saving(check):
    dst_case = (
        datetime(2024, 3, 10, 1),
        datetime(2024, 3, 10, 3, 0, 0, 1),
        Decimal("7200.000001"),
    )
    check(
        values.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", [dst_case]
    )


def test_timestamp_ntz_round_trips_through_utc(check):
    dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    dst_overlap = datetime(2024, 11, 3, 6, 30, 0, 999_999)
    round_trip = values.as_utc_timestamp_ntz(values.as_utc_instant("x"))
    check(
        round_trip, "x timestamp_ntz", [(dst_gap, dst_gap), (dst_overlap, dst_overlap)]
    )


def test_profile_key(check):
    cases = [
        (5, 9, "uid5"),
        (0, 9, "gid9"),
        (None, -3, "gid-3"),
        (0, 0, None),
        (None, None, None),
    ]
    check(keys.profile_key("a", "g"), "a long, g long", cases)
    check(
        keys.profile_key("a", "g"),
        "a string, g string",
        [("0", "9", "uid0"), ("", "x", "gidx")],
    )


def test_is_from_guest(check):
    cases = [
        ("5", True),
        ("0", False),
        ("-1", False),
        ("visitor", False),
        (None, False),
    ]
    check(keys.is_from_guest("x"), "x string", cases)


def test_full_name(check):
    cases = [
        ("a", "b", "a b"),
        ("", "b", "b"),
        ("a", None, "a"),
        (None, "", ""),
        (" ", "b", "  b"),
    ]
    check(contacts.full_name("a", "b"), "a string, b string", cases)


def test_merge_tags(check):
    cases = [(["b", None], ["a", "b"], ["b", None, "a"])]
    cases += [(None, ["a", "a"], ["a"]), (None, None, [])]
    check(tags.merge_tags("a", "b"), "a array<string>, b array<string>", cases)


def test_format_tags(check):
    cases = [(["a", "b"], ",a,b,"), (["a", None], ",a,,"), (["", None], ",,,")]
    cases += [(empty, "") for empty in ([], [None], [""], None)]
    check(tags.format_tags("x"), "x array<string>", cases)


def test_parse_json_object_accepts_only_a_single_complete_object(check):
    # Deliberately malformed JSON: truncated, concatenated, or with trailing content.
    invalid = [
        '{"a":1',
        '{"a":1}{"a":2}',
        '{"a":1}}',
        '{"a":1},2',
        '{"a":1},2]',
        "{'a':1}",
    ]
    invalid += ["[]", '"{}"', "null", "", None]
    cases = [(text, False) for text in invalid] + [
        (" {} ", True),
        ('{"a":1,"a":2}', True),
    ]
    check(json_values.parse_json_object("x").isNotNull(), "x string", cases)


def test_json_is_truthy(check):
    truthy = ['"x"', '"0"', '"false"', "1", "0.5", "true", "{}", "[]"]
    falsy = ['""', "0", "0.00", "-0.0", "0e3", "-0e0", "false", "null"]
    cases = [(f'{{"m":{value}}}', value in truthy) for value in truthy + falsy]
    field = json_values.parse_json_object("x")["m"]
    check(
        json_values.json_is_truthy(field),
        "x string",
        [*cases, ("{}", False), (None, False)],
    )


def test_json_identifier(check):
    ids_by_literal = {
        '"a"': "a",
        "12": "12",
        "-3": "-3",
        "7" * 25: "7" * 25,
        "7" * 45: "7" * 45,
    }
    ids_by_literal |= dict.fromkeys(['""', "12.0", "1e3", "true", "null", "[1]"])
    cases = [
        (f'{{"m":{literal}}}', expected) for literal, expected in ids_by_literal.items()
    ]
    check(
        json_values.json_identifier(json_values.parse_json_object("x"), "x", "m"),
        "x string",
        cases,
    )


def test_to_lossless_json_preserves_nulls_and_microseconds(check):
    case = (
        None,
        datetime(2024, 3, 10, 2, 30, 0, 7),
        '{"a":null,"b":"2024-03-10T02:30:00.000007"}',
    )
    check(
        json_values.to_lossless_json(struct("a", "b")),
        "a string, b timestamp_ntz",
        [case],
    )
