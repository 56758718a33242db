"""Tests for column expressions: strict time and JSON parsing, date arithmetic, n-grams and vectors."""

import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import array, col, sort_array

from feedops.functions import numbers, times, vectors
from feedops.functions.json_text import JsonField, with_json_fields
from feedops.functions.text import character_ngrams
from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.helpers import create_df, records, utc


def evaluate(spark, expression, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def test_timestamp_parsing_is_independent_of_session_time_zone(as_if_large):
    cases = {
        "2024-01-05T10:00:00": "2024-01-05T10:00",
        "2024-01-05 10:00:00Z": "2024-01-05T10:00",
        "2024-01-05T10:00:00.000001+09:00": "2024-01-05T01:00:00.000001",
        "2024-02-29T23:59:59.5-05:30": "2024-03-01T05:29:59.5",
    }
    parsed = evaluate(as_if_large, times.parse_timestamp("value"), "string", cases)
    assert parsed == [utc(text) for text in cases.values()]


def test_invalid_timestamps_and_dates_parse_to_null(spark):
    assert set(
        evaluate(spark, times.parse_timestamp("value"), "string", INVALID_TIMESTAMPS)
    ) == {None}
    texts = ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29 ", "2024", None]
    parsed = evaluate(spark, times.parse_date("value"), "string", texts)
    assert parsed == [date(2024, 2, 29), *[None] * 5]


def test_tokyo_day_starts_at_15_utc(as_if_large):
    texts = ["2024-01-14T14:59:59.999999", "2024-01-14T15:00", "1969-12-31T14:59:59.5"]
    days = evaluate(as_if_large, times.tokyo_day("value"), "timestamp", map(utc, texts))
    assert days == [date(2024, 1, 14), date(2024, 1, 15), date(1969, 12, 31)]


def test_timestamps_are_formatted_in_utc_without_fractional_seconds(as_if_large):
    timestamps = [utc("2024-03-10T02:30:00.9"), None]
    formatted = evaluate(
        as_if_large, times.format_utc("value"), "timestamp", timestamps
    )
    assert formatted == ["2024-03-10T02:30:00", None]


def test_floor_and_ceil_division_handle_negative_and_large_values(spark):
    values = [-7, -6, 0, 7, 2**62 + 1]
    value = col("value")
    quotients = array(numbers.floor_div(value, 3), numbers.ceil_div(value, 3))
    assert evaluate(spark, quotients, "bigint", values) == [
        [n // 3, -(-n // 3)] for n in values
    ]


def test_non_finite_numbers_become_null(spark):
    values = [-1.5, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.finite("value"), "float", values) == [
        -1.5,
        *[None] * 4,
    ]


def read_json(spark, texts, **fields):
    df = with_json_fields(
        create_df(spark, "text string", list(zip(texts))), "text", "read", fields
    )
    return [row["read"] for row in records(df.select("read"))]


def test_json_must_be_exactly_one_value(plain):
    valid = [
        ' {"a": [1]}\n',
        "[]",
        "3",
        '{"a": 1, "a": 2}',
        "[" * 1_500 + "]" * 1_500,
        "1" * 5_000,
    ]
    invalid = [
        None,
        "",
        '{"a": 1',
        "{} {}",
        "{},{}",
        "[1]]",
        "{'a': 1}",
        "<html>",
        "[NaN]",
        '"\n"',
    ]
    results = read_json(plain, valid + invalid, a=JsonField("a", "string"))
    assert [result is not None for result in results] == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_duplicate_json_key_uses_last_value_and_parses_identically(plain):
    base_values = [
        None,
        True,
        7,
        -2.5,
        2**70,
        "7",
        "é\n",
        "{}",
        {"b": "x", "a": 1},
        [],
        [None],
    ]
    values = [
        *base_values,
        base_values,
        [base_values],
        [["x", None], []],
        [[None]],
        [["x"], [7]],
        [["x"], None],
    ]
    types = [
        "string",
        "array<double>",
        "array<struct<a: bigint>>",
        "array<array<string>>",
    ]
    fields = {
        f"as_{i}": JsonField("value", data_type) for i, data_type in enumerate(types)
    }
    fields["text"] = JsonField("value", types[-1], text_only=True)
    single_key_texts = [json.dumps({"value": value}) for value in values]
    duplicate_key_texts = [
        f'{{"value": "replaced", {text[1:]}' for text in single_key_texts
    ]
    assert read_json(plain, duplicate_key_texts, **fields) == read_json(
        plain, single_key_texts, **fields
    )


def test_ngrams_are_code_point_bigrams_with_only_ascii_lowercased(spark):
    texts = ["AÀ🌱\n", "aaa", "x", None]
    ngrams = evaluate(spark, sort_array(character_ngrams("value")), "string", texts)
    assert ngrams == [["aÀ", "À🌱", "🌱\n"], ["aa", "aa"], [], None]


def test_is_usable_requires_expected_dimension_and_finite_values(spark):
    candidates = [
        [0.0, 1.0],
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.inf],
        [1.0, 2.0, 3.0],
    ]
    usable = evaluate(spark, vectors.is_usable("value", 2), "array<float>", candidates)
    assert usable == [True, *[False] * 6]


def test_l2_normalize_returns_unit_vector_or_null_for_zero_vector(spark):
    normalized = evaluate(
        spark, vectors.l2_normalize("value"), "array<float>", [[3, -4], [0, 0]]
    )
    assert normalized == [pytest.approx([0.6, -0.8]), None]
