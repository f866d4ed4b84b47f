"""Tests for message validation, encoding and ingest responses."""

import json

from pyspark.sql import functions as F

from tests.building import (
    HEADER,
    make_export_lines,
    load,
    messages,
    payload,
    collect_sorted_rows,
    make_stored_readings,
)
from wattline.operators.exports import coerce_readings, extract_data_rows
from wattline.operators.messages import check_messages, encode_messages, ingest_outcomes
from wattline.queries import stages
from wattline.schema import READING_FIELDS
from wattline.sources.tables import stored_readings

ACCEPTED = (200, None)
STORAGE_FAILED = (500, "Database storage failed")
INTERNAL_ERROR = (500, "Internal server error")


def test_ingest_returns_expected_response_for_each_payload(spark):
    # Synthetic payloads, many of them deliberately invalid.
    cases = [
        (payload(1), ACCEPTED),
        (payload(2, note="extra"), ACCEPTED),
        (payload(3, value=None), ACCEPTED),
        (payload(4, property=-128), ACCEPTED),
        (payload(5, plug_id="5", property=True), ACCEPTED),
        (payload(4_294_967_295), ACCEPTED),
        (payload(6, plug_id=-0.5, timestamp=0), ACCEPTED),
        ('{"id": -1, ' + payload(7)[1:], ACCEPTED),
        ('{"id": 8, "timestamp": "x", "property": 1}', (400, "Missing field: value")),
        (payload(9).replace("house_id", "House_ID"), (400, "Missing field: house_id")),
        ("{}", (400, "Missing field: id")),
        (payload(None), STORAGE_FAILED),
        (payload(-1), STORAGE_FAILED),
        (payload(4_294_967_296), STORAGE_FAILED),
        (payload(10, value="abc"), STORAGE_FAILED),
        (payload(10, value=1e39), STORAGE_FAILED),
        (payload(10).replace("12.5", "1e400"), STORAGE_FAILED),
        (payload(10, property=128), STORAGE_FAILED),
        (payload(10, property="true"), STORAGE_FAILED),
        (payload(10), ACCEPTED),
        (payload("1.9"), STORAGE_FAILED),
        (payload(0), STORAGE_FAILED),
        ("{bad", INTERNAL_ERROR),
        (payload(11) + payload(12), INTERNAL_ERROR),
        (payload(13).replace("12.5", '"a\\q'), INTERNAL_ERROR),
        (payload(13).replace("12.5", '"a\t'), INTERNAL_ERROR),
        (None, INTERNAL_ERROR),
    ]
    messages_df = messages(spark, (text for text, _ in cases))
    outcomes = collect_sorted_rows(
        ingest_outcomes(messages_df, make_stored_readings(spark, [load(1, 1.0)]))
    )
    assert [outcome[2:] for outcome in outcomes] == [expected for _, expected in cases]
    assert all(
        (record_id is not None) == (status == 200)
        for _, record_id, status, _ in outcomes
    )


def test_json_and_csv_truncate_integers_without_precision_loss(spark):
    expected_ids = {
        '"7.99999999999999999"': 7,
        "8.9999999999999999999999e1": 89,
        "3000000000.9999999": 3_000_000_000,
        "4294967295.9999999": 4_294_967_295,
    }
    rows = [
        (raw_id, "9", "1.5", "0.99999999999999999", "1", "1", "1")
        for raw_id in expected_ids
    ]
    payloads = (
        "{" + ", ".join(map('"{}": {}'.format, READING_FIELDS, row)) + "}"
        for row in rows
    )
    json_df = check_messages(messages(spark, payloads))
    csv_df = coerce_readings(
        extract_data_rows(
            make_export_lines(spark, {"a.csv": [HEADER, *map(",".join, rows)]})
        )
    )
    for df in (json_df, csv_df):
        assert collect_sorted_rows(df, "id", "property", "reason") == [
            (n, 0, None) for n in expected_ids.values()
        ]


def test_payloads_have_all_keys_in_order_with_explicit_nulls(spark):
    (text,) = encode_messages(make_stored_readings(spark, [load(None, 0.5)])).first()
    assert list(json.loads(text).items()) == list(
        zip(READING_FIELDS, (0, None, 0.5, 1, 1, 1, 1))
    )


def test_encode_decode_round_trip(spark, small_tables):
    decoded_df = check_messages(stages.encode_messages(spark, small_tables))
    original_df = stored_readings(spark, small_tables).withColumn("reason", F.lit(None))
    columns = (*READING_FIELDS, "reason")
    assert collect_sorted_rows(decoded_df, *columns) == collect_sorted_rows(
        original_df, *columns
    )
