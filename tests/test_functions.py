"""Tests that column functions match plain Python results on edge cases."""

import hashlib
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lawloom.functions.keys import (
    article_key,
    content_key,
    law_key,
    md5_mod,
    deterministic_event_id,
)
from lawloom.functions.text import (
    contains_text,
    extract_first_int,
    parse_positive_int,
    render_template,
    parse_unsigned_int,
)
from lawloom.functions.times import (
    epoch_hour,
    format_iso_timestamp,
    parse_iso_timestamp,
    parse_law_date,
    descending_time_key,
    seconds_between,
)
from lawloom.functions.trimming import truncate_at_sentence


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on the string column ``value`` against an input-to-output dict."""

    def assert_maps(expression, expected):
        df = spark.createDataFrame([(value,) for value in expected], "value string")
        assert dict(df.select("value", expression).collect()) == expected

    return assert_maps


def md5_as_int(text):
    return int(hashlib.md5(text.encode()).hexdigest(), 16)


def hash_to_id(text):
    return str(md5_as_int(text) % 1_000_000)


def test_integer_parsing_accepts_only_ascii_digits(check):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "+1", "-1", "1.0", "1e3", "٣", "1" * 13, None]
    )
    check(
        parse_unsigned_int("value"),
        {"0": 0, "007": 7, "9" * 12: 10**12 - 1} | invalid_cases,
    )
    check(
        parse_positive_int("value"), {"0": None, "000": None, "010": 10} | invalid_cases
    )
    check(
        extract_first_int("value"),
        {"제3조의2": 3, "x": None, "1234567890123": 123456789012, None: None},
    )


def test_iso_timestamps_are_parsed_strictly_and_converted_to_utc(check):
    valid_cases = {
        "2025-01-14": datetime(2025, 1, 14),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-14T01:02:03.4Z": datetime(2025, 1, 14, 1, 2, 3, 400000),
        "2025-01-14T01:00:00+09:00": datetime(2025, 1, 13, 16),
        "2025-01-14T23:45:00.000001-00:30": datetime(2025, 1, 15, 0, 15, 0, 1),
        "2025-01-14T23:59:00+23:59": datetime(2025, 1, 14),
    }
    suffixes = [
        "T10:00",
        " 10:00:00",
        "T24:00:00",
        "T10:00:60",
        "T10:00:00.1234567",
        "T10:00:00+0900",
        "Z",
        "\n",
    ]
    invalid_inputs = [
        "20250114",
        "2025-02-29",
        "0000-01-01",
        "2025-1-4",
        "",
        None,
        *(f"2025-01-14{suffix}" for suffix in suffixes),
    ]
    check(parse_iso_timestamp("value"), valid_cases | dict.fromkeys(invalid_inputs))
    check(
        parse_iso_timestamp(format_iso_timestamp(parse_iso_timestamp("value"))),
        valid_cases,
    )


def test_law_dates_are_parsed_without_timezone_conversion(check):
    valid_cases = {
        "20240229": date(2024, 2, 29),
        "00010101": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "2025-01-14T01:00:00+09:00": date(2025, 1, 14),
    }
    invalid_inputs = [
        "20250229",
        "00000101",
        "2025.01.14",
        " 20250114",
        "202501140",
        "2025-01-14T25:00:00",
        "",
        None,
    ]
    check(parse_law_date("value"), valid_cases | dict.fromkeys(invalid_inputs))


def test_time_arithmetic_ignores_daylight_saving(check):
    timestamp = parse_iso_timestamp("value")
    start = parse_iso_timestamp(F.lit("2025-03-09T01:00:00"))
    check(
        seconds_between(start, timestamp),
        {"2025-03-09T04:00:00.000001": 10800.000001, "2025-03-09": -3600.0},
    )
    check(
        epoch_hour(timestamp),
        {
            "1969-12-31T23:59:59": -1,
            "1970-01-01T00:59:59.999999": 0,
            "2025-07-01": 486480,
        },
    )


def test_descending_time_key_sorts_nulls_last(spark):
    expected = [
        "9999-12-31T23:59:59.999999",
        "9999-12-31T23:59:59.999998",
        "2025-01-01",
        "0001-01-01",
        "bad",
    ]
    df = spark.createDataFrame([(value,) for value in sorted(expected)], "value string")
    assert [
        row.value
        for row in df.orderBy(
            descending_time_key(parse_iso_timestamp("value"))
        ).collect()
    ] == expected


@pytest.mark.parametrize("modulus", [1, 12, 1_000_000, 2**31 - 1])
def test_md5_mod_uses_all_128_bits(check, modulus):
    texts = ["", "법😀", *map(str, range(200))]
    check(
        md5_mod("value", modulus), {text: md5_as_int(text) % modulus for text in texts}
    )


def test_message_keys_at_boundary_values(check):
    law_id = F.lit("LAW-1")
    number = F.col("value").cast("long")
    size_buckets = {
        "10000": "small",
        "10001": "medium",
        "50000": "medium",
        "50001": "large",
    }
    check(
        content_key(law_id, number),
        {"0": "LAW-1"}
        | {
            size: hash_to_id(f"LAW-1_{bucket}") for size, bucket in size_buckets.items()
        },
    )
    check(
        law_key(law_id, number, parse_iso_timestamp(F.lit("2025-07-01"))),
        {"301": "ministry_1", None: hash_to_id("LAW-1_486480")},
    )
    groups = {"-1": -1, "9": 0, "10": 1}
    check(
        article_key(law_id, F.lit(None), number),
        {
            article_no: hash_to_id(f"LAW-1_group_{group}")
            for article_no, group in groups.items()
        },
    )
    check(
        article_key(law_id, F.lit(7), number), {"25": hash_to_id("ministry_7_group_2")}
    )


def test_event_ids_distinguish_field_boundaries_and_nulls(spark):
    rows = [("a", "bc"), ("ab", "c"), ("abc", None), (None, "abc"), ("abc", "")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(deterministic_event_id("x", "y")).distinct().count() == 5


def test_contains_text_matches_literally_and_ignores_only_ascii_case(check):
    check(
        contains_text("value", "a.%_\\E(b"),
        {"xA.%_\\e(Bx": True, "ax%_\\E(b": False, None: None},
    )
    check(
        contains_text("value", "ké"),
        {"Ké": True, "KÉ": False, "\N{KELVIN SIGN}é": False},
    )


def test_contains_text_supports_wildcards_when_enabled(check):
    check(
        contains_text("value", "a%b_.", wildcards=True),
        {"A\n\nb😀.": True, "ab.": False, "abcd": False},
    )


def test_truncate_at_sentence_keeps_longest_prefix_within_limit(check):
    def reference_truncate(text, limit):
        if len(text) <= limit:
            return text
        sentences = text.split(". ")
        count = max(
            n
            for n in range(len(sentences) + 1)
            if sum(len(sentence) + 2 for sentence in sentences[:n]) <= limit
        )
        return ". ".join(sentences[:count]).rstrip(". ")

    rng = random.Random(3)
    texts = [
        "".join(rng.choices([". ", ".", " ", "\n", "a", "😀"], k=rng.randrange(25)))
        for _ in range(600)
    ]
    check(
        truncate_at_sentence("value", 12),
        {text: reference_truncate(text, 12) for text in texts} | {None: None},
    )


def test_render_template_substitutes_values_verbatim(check):
    check(
        render_template("{{x}} 100% {x}", {"x": "value"}),
        {"{x}%s": "{{x}%s} 100% {x}%s", None: "{} 100% "},
    )
    check(
        render_template("(x) {typo} { x } {", {"x": "value"}),
        {"a": "(x) {typo} { x } {"},
    )
