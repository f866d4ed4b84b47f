"""Fuzz tests that compare message and CSV row validation against Python's built-in parsers.

All input is synthetic and deliberately corrupted.
"""

import csv
import json
import math
import random
import re
from decimal import Decimal

from tests.building import (
    HEADER,
    make_export_lines,
    messages,
    payload,
    collect_sorted_rows,
)
from wattline.operators.exports import (
    coerce_readings,
    extract_data_rows,
    filter_valid_rows,
)
from wattline.operators.messages import check_messages
from wattline.schema import READING_FIELDS

CORRUPTION_TOKENS = [*"\"\\{}[],:.-+eE0 \t\0é'/", ""]
CORRUPTION_TOKENS += [
    "null",
    "true",
    "NaN",
    "99999",
    ".99999999999999999",
    "e39",
    '"id":',
    "\\u00",
]
INTEGER_FIELDS = [name for name in READING_FIELDS if name != "value"]
FLOAT_OVERFLOW = 2.0**128 - 2.0**103


def corrupt_texts(texts, count):
    rng = random.Random(9)
    for text in rng.choices(texts, k=count):
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(CORRUPTION_TOKENS)
                + text[start + rng.randrange(3) :]
            )
        yield text


def is_number(text):
    return re.fullmatch(r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", text) and math.isfinite(
        float(text)
    )


def parse_integer(value):
    return int(Decimal(value)) if float(value) else 0


def is_storable(name, value):
    if value is None or isinstance(value, bool):
        return name != "id" if value is None else name == "property"
    if not (isinstance(value, str) and is_number(value)):
        return False
    if name == "value":
        return abs(float(value)) < FLOAT_OVERFLOW
    return parse_integer(value) in (
        range(-128, 128) if name == "property" else range(2**32)
    )


def expected_message_result(text):
    try:
        body = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "malformed", None, *[None] * len(INTEGER_FIELDS)
    errors = [("missing", name) for name in READING_FIELDS if name not in body]
    errors = errors or [
        ("invalid", n) for n in READING_FIELDS if not is_storable(n, body[n])
    ]
    valid_values = (
        body.get(n) if is_storable(n, body.get(n)) else None for n in INTEGER_FIELDS
    )
    parsed_values = (
        None if value is None else parse_integer(value) for value in valid_values
    )
    return *(errors[0] if errors else (None, None)), *parsed_values


def expected_row_error(text):
    # Append a sentinel line to detect an unclosed quote, which consumes the next line.
    records = list(csv.reader([text, "end"]))
    if len(records) != 2 or len(records[0]) != len(READING_FIELDS):
        return "shape", None
    for name, value in zip(READING_FIELDS, records[0]):
        if name == "value":
            is_valid = is_number(value) or not value.strip(" ")
        else:
            is_valid = is_number(value) and -(2**63) - 1 < Decimal(value) < 2**63
        if not is_valid:
            return "number", name
    return None, None


def expected_row_reading(text):
    fields = dict(zip(READING_FIELDS, next(csv.reader([text]))))
    value = float(fields["value"]) if fields["value"].strip(" ") else None
    return value, *(parse_integer(fields[name]) for name in INTEGER_FIELDS)


def test_corrupted_messages_match_reference_parser(spark):
    valid_payloads = [
        payload(41),
        payload("7", value=None, property=True, note={"id": ["a", 1.5]}),
    ]
    texts = list(corrupt_texts(valid_payloads, 20_000))
    validated_df = check_messages(messages(spark, texts))
    results = collect_sorted_rows(
        validated_df, "payload", "reason", "field", *INTEGER_FIELDS
    )
    assert [row for row in results if row[1:] != expected_message_result(row[0])] == []
    assert (
        len(results) == len(texts) and len({reason for _, reason, *_ in results}) == 4
    )


def test_corrupted_csv_rows_match_reference_parser(spark):
    texts = list(
        corrupt_texts(["41,1709510400,12.5,1,2,3,4", '"41", 9 ,"",1,2,3,"4"'], 20_000)
    )
    typed_df = coerce_readings(
        extract_data_rows(make_export_lines(spark, {"a.csv": [HEADER, *texts]}))
    )
    results = collect_sorted_rows(typed_df, "line_text", "reason", "field")
    assert [row for row in results if row[1:] != expected_row_error(row[0])] == []
    assert len(results) == len(texts) and len({reason for _, reason, _ in results}) == 3


def test_plain_and_unusual_number_formats_are_coerced_exactly(spark):
    max_18_digit, max_bigint = 10**18 - 1, 2**63 - 1
    rows = [
        f"{max_18_digit},-{max_18_digit},-0.25,01,2,3,4",
        f"{max_bigint},9,{max_bigint}.5,1,2,3,4",
    ]
    texts = [*rows, *corrupt_texts([*rows, '"41", 9 ,"",1,2.9,3e1,"4"'], 5_000)]
    valid_df = filter_valid_rows(
        coerce_readings(
            extract_data_rows(make_export_lines(spark, {"a.csv": [HEADER, *texts]}))
        )
    )
    expected = {
        (text, *expected_row_reading(text))
        for text in texts
        if expected_row_error(text) == (None, None)
    }
    assert (
        set(collect_sorted_rows(valid_df, "line_text", "value", *INTEGER_FIELDS))
        == expected
    )
