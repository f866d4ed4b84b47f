"""Test reading, splitting and publishing CSV exports and loading them into the store."""

import json
from itertools import pairwise

import pytest

from tests.building import (
    HEADER,
    crash_after_second_call,
    list_data_files,
    make_export_lines,
    collect_sorted_rows,
)
from wattline.jobs.exports import load_exports, publish_exports, split_export_files
from wattline.plans.lookups import BROADCAST_LIMIT_SETTING
from wattline.session import temporary_settings
from wattline.sources.store import ShardStore
from wattline.sources.text_files import read_lines
from wattline.streaming.replay import Pace

OTHER_HEADER = "note,house_id,household_id,plug_id,property,value,timestamp,id"

# Synthetic exports with a blank line, a malformed row, an out-of-range ID and an ID in both files.
EXPORTS = {
    "a.csv": [
        HEADER,
        *(f"{n},9,1.5,1,1,1,1" for n in range(7, 0, -1)),
        "",
        "x",
        "-1,9,,1,1,1,1",
    ],
    "b.csv": [OTHER_HEADER, *(f'"q, ""r""",2,2,2,0,2.5,9,{n}' for n in (7, 8, 9, 10))],
}


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a b+c%.csv": [f"line {n}" for n in range(400)],
        "sub/ü.csv": ["x", "", "z"],
    }
    (tmp_path / "in put" / "sub").mkdir(parents=True)
    for name, lines in files.items():
        (tmp_path / "in put" / name).write_text("\r\n".join(lines), newline="")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_lines(spark, str(tmp_path / "in put"))
    assert collect_sorted_rows(lines_df) == collect_sorted_rows(
        make_export_lines(spark, files)
    )


def test_reads_single_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("﻿id\n1\n")
    lines_df = read_lines(spark, str(tmp_path / "one.csv"))
    assert collect_sorted_rows(lines_df) == [("one.csv", 1, "id"), ("one.csv", 2, "1")]


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="The input does not exist"):
        read_lines(spark, str(tmp_path / "absent"))


def test_hidden_export_file_raises_value_error(spark, tmp_path):
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "_late.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="Rename _late.csv"):
        read_lines(spark, str(tmp_path))


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_split_preserves_order_and_headers_and_overwrites_output(
    spark, tmp_path, broadcast_bytes
):
    split_export_files(make_export_lines(spark, EXPORTS), str(tmp_path), parts=12)
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        BROADCAST_LIMIT_SETTING: broadcast_bytes,
    }
    with temporary_settings(spark, multi_partition_conf):
        split_export_files(make_export_lines(spark, EXPORTS), str(tmp_path))
    assert len(list_data_files(tmp_path / "part=5")) > 2
    output_rows = [
        (file.parent.parent.name, header, row)
        for file in list_data_files(tmp_path)
        for header, *rows in [file.read_text().splitlines()]
        for row in rows
    ]
    parts = [f"part={n}" for n in (1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5, 5, 5)]
    source_rows = [
        (header, row) for header, *rows in EXPORTS.values() for row in rows if row
    ]
    assert output_rows == [
        (part, *row) for part, row in zip(parts, source_rows, strict=True)
    ]


def test_empty_parts_include_header(spark, tmp_path):
    split_export_files(
        make_export_lines(spark, {"a.csv": [HEADER, "#only"]}), str(tmp_path), parts=3
    )
    contents = [file.read_text() for file in list_data_files(tmp_path)]
    assert contents == [f"{HEADER}\n", f"{HEADER}\n", f"{HEADER}\n#only\n"]


def test_load_resumes_after_failure_and_is_idempotent(spark, tmp_path):
    store = ShardStore(spark, f"{tmp_path}/store")
    exports = make_export_lines(spark, EXPORTS)
    with crash_after_second_call(store, "insert"):
        load_exports(exports, store, str(tmp_path), batch_limit=3)
    assert (
        store.read().count() == 6
        and len(list(tmp_path.glob("topic/0*/part_no=*"))) == 5
    )
    for _ in range(2):
        assert load_exports(exports, store, str(tmp_path))["total_records"] == 10
        assert spark.read.parquet(f"{tmp_path}/bad_rows").count() == 1
        rejects = spark.read.parquet(f"{tmp_path}/rejects")
        assert collect_sorted_rows(rejects, "reason") == [("duplicate",), ("invalid",)]
    assert collect_sorted_rows(store.read().filter("id = 7"), "value") == [(1.5,)]

    new_exports = make_export_lines(
        spark, {"c.csv": [HEADER, "1,9,3,1,1,1,1", "11,9,3,1,1,1,1"]}
    )
    assert load_exports(new_exports, store, str(tmp_path))["total_records"] == 11
