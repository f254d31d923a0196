"""Tests that JSON parsing enforces strict syntax but tolerates schema mismatches."""

import json
import random

from pyspark.sql.types import ArrayType, MapType, StructType

from lawloom.functions.nested import normalize_json_entries
from lawloom.operators.json_reader import with_parsed_json
from lawloom.schemas import TEXT, record
from tests.support import collect_rows

SCHEMA = record(
    "a", b=record("a", b=ArrayType(record("a b")), c=ArrayType(TEXT)), c=record("a")
)


def conform_to_schema(value, schema):
    if isinstance(schema, StructType):
        return (
            {f.name: conform_to_schema(value.get(f.name), f.dataType) for f in schema}
            if isinstance(value, dict)
            else None
        )
    if isinstance(schema, ArrayType):
        return (
            [conform_to_schema(element, schema.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False).replace(
        "😀", r"\uD83D\uDE00"
    )


def assert_matches_python_json(spark, texts):
    parsed_df = with_parsed_json(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "value",
        "text",
        SCHEMA,
    )
    for row in collect_rows(parsed_df):
        try:
            expected = conform_to_schema(json.loads(row["text"]), SCHEMA)
        except (TypeError, ValueError):
            expected = None
        assert row["value"] == expected, row["text"]


def random_value(rng, depth):
    if depth == 0 or rng.random() < 0.25:
        return rng.choice([None, 7, 1.5, 2.0, True, "", "é😀\n", '{"a": 1}', "[1]"])
    if rng.random() < 0.35:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return {
        key: random_value(rng, depth - 1)
        for key in rng.sample("abcA", rng.randrange(5))
    }


def test_random_nested_json_matches_python_parser(spark):
    rng = random.Random(5)
    values = [random_value(rng, 5) for _ in range(3000)]
    assert_matches_python_json(
        spark, [json.dumps(value, indent=rng.choice([None, 1])) for value in values]
    )


def test_malformed_json_parses_to_null(spark):
    # Synthetic inputs: valid JSON truncated, or with one character deleted, at every position.
    valid_json = '{"a": "x", "b": {"a": 1, "b": [{"a": 2}, {"b": [3]}], "c": ["y"]}, "c": {"z": {"a": null}}, "z": [true]}'
    corrupted = [
        text
        for n in range(len(valid_json))
        for text in (
            valid_json[:n],
            valid_json[n:],
            valid_json[:n] + valid_json[n + 1 :],
        )
    ]
    corrupted += ["{'a': 1}", '{"a": "\t"}', '{"a": 01}', '{"z": "\\x"}']
    with_trailing_text = [
        valid_json + suffix
        for suffix in (" ", "x", "}", "]", ",", valid_json, "," + valid_json, "]}")
    ]
    assert_matches_python_json(spark, [None, *corrupted, *with_trailing_text])


def test_input_cannot_escape_json_wrapper(spark):
    # Synthetic injection attempts: close the wrapper array, then try to make the result valid JSON again.
    suffixes = [
        '],"z":[1',
        '],"closed":true} junk',
        '],"values":[{"a":"b"}',
        ',{"a":"b"}]}',
        ',{"z":[1',
        ",[1",
        "]}",
    ]
    assert_matches_python_json(
        spark,
        [prefix + suffix for prefix in ('{"a":"a"}', '{"c":5}') for suffix in suffixes],
    )


def test_duplicate_keys_keep_last_value(spark):
    texts = [
        '{"a": 1, "a": 2}',
        '{"a": 1, "a": null}',
        '{"c": {"a": 1}, "c": {}}',
        '{"c": {"a": 1}, "c": null}',
        '{"c": 5, "c": {"a": 1}}',
        '{"c": {"a": 1}, "c": 5}',
        '{"b": {"c": ["x"], "c": "x"}}',
        '{"b": {"b": [7, {"a": 1, "a": 2}]}}',
    ]
    assert_matches_python_json(spark, texts)


def test_normalize_json_entries_deduplicates_sorts_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [('{"b": 1, "a": "x", "b": [2], "c": 3, "c": null}',)], "text string"
    )
    entries = (
        with_parsed_json(df, "members", "text", MapType(TEXT, TEXT))
        .select(normalize_json_entries("members"))
        .first()[0]
    )
    assert [tuple(entry) for entry in entries] == [("a", "x"), ("b", "[2]")]
