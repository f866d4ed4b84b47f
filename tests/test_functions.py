"""Test column expressions against Python's built-in parsers and NumPy."""

import csv
import io
import json
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from wattline.functions import clock
from wattline.functions.csv_text import split_fields, unquote
from wattline.functions.json_text import parse_flat_numeric_object, parse_object
from wattline.functions.numbers import (
    format_decimals,
    parse_bigint,
    parse_double,
    floor_div,
)
from wattline.functions.samples import array_summary

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = make_df(spark, enumerate(inputs), f"n int, x {data_type}").select(
        "n", function(F.col("x"))
    )
    return [result for _, result in sorted(df.collect(), key=lambda row: row.n)]


def test_parse_double_accepts_only_finite_decimal_strings(spark):
    valid = ["7", " -0.5 ", "+1.25e2", "1E-400"]
    invalid = [
        "",
        " ",
        "NaN",
        "inf",
        "12,5",
        "1d",
        "0x10",
        "1e400",
        "1\n",
        "\t1",
        "٣",
        "1_0",
        None,
    ]
    expected = [*map(float, valid), *[None] * len(invalid)]
    assert evaluate_column_function(spark, parse_double, valid + invalid) == expected


def test_parse_bigint_truncates_without_precision_loss(spark):
    cases = {
        "3.7": 3,
        " -0.7 ": 0,
        "+8": 8,
        "-2.5E1": -25,
        "7.99999999999999999999": 7,
        "0.7999999999999999999999999e1": 7,
        "-9.999999999999999999999999e-1": 0,
        "-10e-1": -1,
        " 12E+3 ": 12_000,
        "9007199254740993": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9.3e18": None,
        "1e-999999999": 0,
        "1e999999999": None,
        "p1": None,
    }
    assert evaluate_column_function(spark, parse_bigint, cases) == list(cases.values())


def test_floor_div_rounds_down_for_any_bigint(spark):
    numbers = [-7, -6, 0, 7, 2**63 - 1]
    assert evaluate_column_function(
        spark, lambda x: floor_div(x, 3), numbers, "bigint"
    ) == [n // 3 for n in numbers]


def test_format_decimals_matches_python_rounding(spark):
    numbers = [0.125, 0.375, 2.675, 0.005, 0.015, 1234567.891, 0.0, 99.995]
    formatted = evaluate_column_function(
        spark, lambda x: format_decimals(x, 2), numbers, "double"
    )
    assert formatted == [f"{number:.2f}" for number in numbers]


def test_calendar_functions_use_utc(spark):
    timestamps = range(1_709_510_399, 1_710_200_000, 43_201)
    datetimes = [datetime.fromtimestamp(timestamp, UTC) for timestamp in timestamps]
    assert evaluate_column_function(spark, clock.hour_of_day, timestamps, "bigint") == [
        dt.hour for dt in datetimes
    ]
    weekend_flags = [dt.weekday() > 4 for dt in datetimes]
    assert (
        evaluate_column_function(spark, clock.is_weekend, timestamps, "bigint")
        == weekend_flags
    )


def test_parse_object_requires_single_strict_json_object(spark):
    valid = ['{"a":1}', ' {"a" : 1}\n', '{"a":0,"a":1}', '{"\\u0061":1,"b":{"a":2}}']
    # Deliberately invalid inputs, some of which target the end-of-input check.
    invalid = [
        "",
        "null",
        "5",
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    invalid += [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1},{"a":1}',
        '{"a":1},{"end_of_text":0}]',
        '{"a":1',
    ]
    parsed = evaluate_column_function(
        spark, lambda x: parse_object(x, "a int")["a"], valid + invalid
    )
    assert parsed == [1] * len(valid) + [None] * len(invalid)


def test_json_fast_path_returns_null_for_unsupported_input(spark):
    texts = [
        '{"a": 1, "b":-2.5e1}',
        '{"b":1,"a":2}',
        '{"a":01,"b":2}',
        '{"a":1e400,"b":2}',
    ]
    parsed = evaluate_column_function(
        spark, lambda x: parse_flat_numeric_object(x, ["a", "b"]), texts
    )
    assert parsed == [list(json.loads(texts[0]).values()), None, None, None]


@few_examples
@given(
    st.lists(
        st.lists(st.text(' ,"a1é'), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_column_function(
            spark, lambda x: F.transform(split_fields(x), unquote), lines
        )
        == records
    )


def test_csv_handles_unclosed_quotes_and_large_fields(spark):
    long_line = '1,"' + 'x,""' * 200_000 + '",3'
    field_counts = evaluate_column_function(
        spark,
        lambda x: F.array_size(split_fields(x)),
        ['1,"2', '"a""', long_line, 'a"b,'],
    )
    assert field_counts == [None, None, 3, 2]


@few_examples
@given(
    st.lists(
        st.lists(st.floats(0, 1e4), min_size=1, max_size=12), min_size=10, max_size=20
    )
)
def test_array_summary_matches_numpy(spark, samples):
    summaries = evaluate_column_function(
        spark, array_summary, map(sorted, samples), "array<double>"
    )
    for summary, sample in zip(summaries, samples, strict=True):
        assert summary[:2] == pytest.approx((np.mean(sample), np.std(sample)), abs=1e-9)
        assert summary[2:] == (
            min(sample),
            max(sample),
            *np.percentile(sample, [90, 95, 99]),
        )
