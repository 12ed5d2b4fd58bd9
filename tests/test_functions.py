"""Tests for column expressions. All addresses, numbers and malformed lines are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from millrace.functions.dates import (
    floor_to_minutes,
    parse_booking_date,
    parse_event_time,
)
from millrace.functions.json import DOCUMENT, has_value, with_json_fields
from millrace.functions.money import apply_markup, unit_price_cents
from millrace.functions.search import count_at_most
from millrace.functions.sql import text_literal
from millrace.functions.text import (
    EMAIL_PATTERN,
    comparable_phone,
    is_valid_email,
    mail_domain,
    parse_reading,
)
from tests.comparing import create_df


def apply_column_function(spark, function, values, sql_type="string"):
    """Apply a column function and return a mapping from each input value to its result."""
    df = create_df(spark, [(value,) for value in values], f"value {sql_type}")
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_booking_date_accepts_exactly_one_format(spark):
    valid = {
        "01-15-2024": date(2024, 1, 15),
        "02-29-2024": date(2024, 2, 29),
        "10-10-1582": date(1582, 10, 10),
    }
    malformed = [
        "2024-01-15",
        "1-5-2024",
        "01/15/2024",
        " 01-15-2024",
        "01-15-2024\n",
        "٠١-١٥-٢٠٢٤",
        "",
        None,
    ]
    out_of_range = [
        "02-29-2023",
        "02-30-2024",
        "13-01-2024",
        "00-10-2024",
        "01-01-0000",
    ]
    expected = valid | dict.fromkeys([*malformed, *out_of_range])
    assert apply_column_function(spark, parse_booking_date, expected) == expected


def test_parse_event_time_keeps_microseconds_and_ignores_session_time_zone(
    strained_spark,
):
    malformed = [
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00.000001",
        "2024-03-10T02:30:00.000001Z",
    ]
    out_of_range = [
        "2024-03-10T24:00:00.000000",
        "2024-03-10T23:59:60.000000",
        "2024-02-30T00:00:00.000000",
    ]
    expected = {
        "2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1)
    } | dict.fromkeys([*malformed, *out_of_range])
    assert apply_column_function(strained_spark, parse_event_time, expected) == expected


def test_floors_to_the_hour_in_dst_gap_and_before_epoch(strained_spark):
    expected = {
        datetime(2024, 3, 10, 2, 59, 59, 999999): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
    }
    assert (
        apply_column_function(
            strained_spark,
            lambda ts: floor_to_minutes(ts, 60),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_email_validation_allows_only_a_single_trailing_line_feed(spark):
    valid = ["a@b.co", "A.b%+-_@x-y.z.org", "..@-.aa", "a@b.co\n"]
    invalid = [
        "a@b.co\r\n",
        "a@b.co\r",
        "a@b.co\n\n",
        "a@b.co\u2028",
        " a@b.co",
        "a@b.c",
        "@b.co",
        "é@b.co",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert apply_column_function(spark, is_valid_email, expected) == expected


def test_email_validation_matches_python_regex_on_fuzzed_addresses(spark):
    rng = random.Random(3)
    emails = {
        "".join(
            rng.choice("a.@-+ \né") if rng.random() < 0.15 else c for c in "ab@cd.efg"
        )
        for _ in range(2000)
    }
    expected = {
        email: re.fullmatch(EMAIL_PATTERN + "\n?", email) is not None
        for email in emails
    }
    assert set(expected.values()) == {True, False}
    assert apply_column_function(spark, is_valid_email, emails) == expected


def test_mail_domain_splits_on_last_at_sign_and_lowercases_only_ascii(spark):
    expected = {
        "a@b@Example.ORG ": "example.org ",
        "a@É.org": "É.org",
        "a@": "",
        "none": None,
        None: None,
    }
    assert apply_column_function(spark, mail_domain, expected) == expected


def test_phone_number_requires_seven_ascii_digits(spark):
    expected = {"(555) 01-00": "5550100", "555 010": None, "٥٥٥٠١٠٠": None}
    assert apply_column_function(spark, comparable_phone, expected) == expected


def test_parse_reading_accepts_only_plain_decimals(spark):
    valid = {text: Decimal(text) for text in ["-999", "007.10", "999999999.999"]}
    expected = valid | dict.fromkeys(
        ["4,5", "4 C", "1e3", "NaN", "+4", "4.", "4\n", "1.2345", "1234567890", ""]
    )
    assert apply_column_function(spark, parse_reading, expected) == expected


def test_markup_is_exact_for_smallest_and_largest_amounts(spark):
    expected = {
        amount: amount * Decimal("1.05")
        for amount in (Decimal("0.01"), Decimal("-9999999999999999.99"))
    }
    assert (
        apply_column_function(
            spark,
            lambda amount: apply_markup(amount, "1.05"),
            expected,
            "decimal(18,2)",
        )
        == expected
    )


@pytest.mark.parametrize("rate", ["", "1,05", "-1", "1.00001", "1' OR '1"])
def test_markup_rejects_invalid_rate(spark, rate):
    with pytest.raises(ValueError, match="markup rate"):
        apply_markup(lit(1), rate)


def test_unit_price_rounds_half_up(spark):
    expected = {
        Decimal("0.01"): 0,
        Decimal("0.02"): 1,
        Decimal("0.09"): 2,
        Decimal("0.10"): 3,
    }
    assert (
        apply_column_function(
            spark,
            lambda amount: unit_price_cents(amount, lit(4)),
            expected,
            "decimal(18,2)",
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 4, 7])
def test_binary_search_matches_linear_count(spark, size):
    bounds = list(range(0, 2 * size, 2))
    expected = {
        value: sum(bound <= value for bound in bounds) for value in range(-1, 15)
    } | {None: 0}
    assert (
        apply_column_function(
            spark, lambda value: count_at_most(value, bounds, "int"), expected, "int"
        )
        == expected
    )


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\n ${spark.app.name} `x` \n%"
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text


def parse_json_lines(workspace, lines, **fields):
    df = create_df(workspace.flow_session, [(line,) for line in lines], "line string")
    return with_json_fields(df, "line", fields)


def test_line_must_be_exactly_one_json_object(workspace):
    objects = [
        "{}",
        ' {"id": 1}\t',
        '{"id": "text", "error": [{"x": 1, "x": 2}]}',
        '{"id": {"x": 1, "x": 2}}',
    ]
    non_objects = [None, "", "null", "5", '""', '"text"', "[]", '[{"id": 1}]']
    malformed = [
        '{"id": 1',
        "{'id': 1}",
        '{"id": 01}',
        '{"id": NaN}',
        '{"id": 1,}',
        '{"id": "\\q"}',
        '{"x": "a\tb"}',
    ]
    trailing_data = [
        "{} junk",
        "{}{}",
        "{},{}",
        "{}]",
        '{}],"x":[{}',
        "{}]} junk",
        "{},",
    ]
    expected = dict.fromkeys(objects, True) | dict.fromkeys(
        [*non_objects, *malformed, *trailing_data], False
    )
    assert (
        dict(
            parse_json_lines(workspace, expected, id="bigint")
            .select("line", isnotnull(DOCUMENT))
            .collect()
        )
        == expected
    )


def test_json_type_mismatch_nulls_only_the_affected_field(workspace):
    expected = {
        '{"id": -9223372036854775808, "name": " a\\u00e9\\n", "ok": false}': (
            -(2**63),
            " aé\n",
            False,
            True,
        ),
        '{"id": 9223372036854775808, "name": "", "ok": "true"}': (None, "", None, True),
        '{"id": "1", "name": 1, "ok": 1}': (None, None, None, True),
        '{"id": 1.0, "name": ["a"], "ok": true}': (None, None, True, True),
        '{"id": 1e2, "name": {"a": "b"}}': (None, None, None, True),
        '{"id": null, "Name": "a"}': (None, None, None, False),
        '{"ID": 1, "inner": {"id": 2}}': (None, None, None, False),
        '{"id": 1, "id": 2}': (2, None, None, True),
    }
    df = parse_json_lines(workspace, expected, id="bigint", name="string", ok="boolean")
    assert {
        row[0]: row[1:]
        for row in df.select("line", "id", "name", "ok", has_value("id")).collect()
    } == expected
