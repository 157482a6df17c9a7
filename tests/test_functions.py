"""Unit tests for column expressions."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from shelfspark.functions import json_values, numbers, text, times
from shelfspark.functions.fetches import page_url
from shelfspark.operators.frames import with_parsed_json
from tests.support import create_df


@pytest.fixture
def check(spark):
    def assert_cases(function, input_type, cases):
        indexed_inputs = [(index, value) for index, (value, _) in enumerate(cases)]
        if input_type == "JSON":
            df = with_parsed_json(
                create_df(spark, "number INT, text STRING", indexed_inputs),
                col("text"),
                "VARIANT",
            )
            df = df.withColumnRenamed("parsed", "value")
        else:
            df = create_df(spark, f"number INT, value {input_type}", indexed_inputs)
        results = df.orderBy("number").select(function(col("value"))).collect()
        assert [
            (value, result) for (value, _), (result,) in zip(cases, results)
        ] == cases

    return assert_cases


def test_trim_chars_match_python_whitespace():
    assert set(text.TRIM_CHARS) == {
        char for char in map(chr, range(0x110000)) if char.isspace()
    }


def test_trim_to_null(check):
    zwsp = "\N{ZERO WIDTH SPACE}"
    cases = [
        ("\t A ", "A"),
        (text.TRIM_CHARS, None),
        ("", None),
        (None, None),
        (f"{text.TRIM_CHARS}a b{zwsp}", f"a b{zwsp}"),
    ]
    check(text.trim_to_null, "STRING", cases)


def test_default_is_applied_before_trimming(check):
    check(
        text.default_then_trim,
        "STRING",
        [(" Poetry ", "Poetry"), (None, "unknown"), ("", "unknown"), ("  ", "")],
    )


def test_lower_case_follows_unicode_rules(check):
    check(
        text.lower_case,
        "STRING",
        [(word, word.lower()) for word in ("İSTANBUL", "ΟΔΟΣ", "POESÍA I", "STRAẞE")],
    )


def test_words(check):
    check(
        text.words,
        "STRING",
        [("The Été, the SEA #2", ["the", "été", "sea", "2"]), (None, []), ("?!", [])],
    )


def test_parse_price(check):
    cases = [
        ("£51.77", 51.77),
        ("Â£51.77", 51.77),
        ("1,234.50", 1234.5),
        ("12,99", 1299.0),
        ("-5", 5.0),
        (".5", 0.5),
    ]
    check(
        numbers.parse_price,
        "STRING",
        cases + [(invalid, 0.0) for invalid in ("1.2.3", "free", ".", None, "9" * 400)],
    )


def test_rating_from_words(check):
    cases = [
        (["star-rating", "Three"], 3),
        (["Five", "Two"], 5),
        (["three"], 0),
        ([], 0),
        (None, 0),
    ]
    check(numbers.rating_from_words, "ARRAY<STRING>", cases)


def test_money_rounding_uses_exact_binary_value(check):
    rng = random.Random(0)
    amounts = [2.675, 2.665, 0.125, 0.005, 1234567.891, -1.005] + [
        rng.randrange(10**6) / 100 + 0.005 for _ in range(500)
    ]
    check(
        numbers.to_pence,
        "DOUBLE",
        [(amount, float(f"{amount:.2f}")) for amount in amounts],
    )
    check(
        numbers.money_label,
        "DOUBLE",
        [(amount, f"£{amount:.2f}") for amount in amounts],
    )


def test_page_urls(check):
    cases = [
        (1, "https://shop.example/"),
        (1200, "https://shop.example/catalogue/page-1200.html"),
    ]
    check(
        lambda page_num: page_url(lit("https://shop.example/"), page_num), "INT", cases
    )


def test_json_must_be_exactly_one_value(check):
    valid = ["{}", ' {"a": [1]}\n', "null", "7"]
    invalid = ["", "{} x", "{}]", "{},1", "{},1]", "{}{}", '{"a":1,"a":1}', "NaN"]
    cases = [(value, True) for value in valid] + [(value, False) for value in invalid]
    check(lambda value: value.isNotNull(), "JSON", cases)


def test_numeric_coercion_depends_on_json_type(check):
    def to_loose_value(value):
        return json_values.LooseValue.unpack(json_values.LooseValue.pack(value))

    integer_cases = [
        ("4.5", 4),
        ('"4"', 4),
        ('"4.5"', None),
        ("true", 1),
        ('"true"', None),
        ("-0.9", 0),
        ("3e9", None),
    ]
    check(lambda value: to_loose_value(value).as_integer(), "JSON", integer_cases)
    double_cases = [
        ('"12.5"', 12.5),
        ("true", 1.0),
        ('"£5"', None),
        ('"1d"', None),
        ("[1]", None),
        ("1e400", math.inf),
    ]
    check(lambda value: to_loose_value(value).as_double(), "JSON", double_cases)


def test_timestamps_are_formatted_in_utc():
    assert (
        times.format_utc_timestamp(datetime(2026, 6, 1)) == "2026-06-01T00:00:00.000000"
    )
    assert (
        times.format_utc_timestamp(
            datetime(2026, 6, 1, tzinfo=timezone(timedelta(hours=2)))
        )
        == "2026-05-31T22:00:00.000000"
    )
    now = datetime.fromisoformat(times.format_utc_timestamp()).replace(tzinfo=UTC)
    assert abs(now - datetime.now(UTC)) < timedelta(minutes=1)
