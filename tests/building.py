"""Helpers for building test data and injecting failures."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattline.schema import LOAD, MESSAGE_SCHEMA, READING_FIELDS, STORE_SCHEMA, WORK

HEADER = ",".join(READING_FIELDS)
MONDAY = 1_709_510_400  # 4 March 2024, 00:00 UTC


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame through Arrow, so that downstream jobs do not need a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def load(timestamp: int | None, value: float | None, plug: tuple = (1, 1, 1)) -> tuple:
    """Build a load reading without id or shard. ``plug`` is (house_id, household_id, plug_id)."""
    return (timestamp, value, LOAD, *reversed(plug))


def work(timestamp: int | None, value: float | None, plug: tuple = (1, 1, 1)) -> tuple:
    return (timestamp, value, WORK, *reversed(plug))


def make_stored_readings(spark: SparkSession, readings: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `load` and `work` rows with sequential ids and round-robin shards."""
    return make_df(
        spark, ((n, *row, n % 5) for n, row in enumerate(readings)), STORE_SCHEMA
    )


def payload(reading_id: object, **changes: object) -> str:
    fields = dict(zip(READING_FIELDS, (reading_id, MONDAY, 12.5, LOAD, 1, 1, 1)))
    return json.dumps({**fields, **changes})


def messages(
    spark: SparkSession, payloads: Iterable[str | None], start_offset: int = 0
) -> DataFrame:
    """Create messages at consecutive offsets, each with the timestamp ``MONDAY + offset``."""
    rows = (
        (offset, datetime.fromtimestamp(MONDAY + offset, UTC), text)
        for offset, text in enumerate(payloads, start_offset)
    )
    return make_df(spark, rows, MESSAGE_SCHEMA)


def make_export_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = (
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    )
    return make_df(spark, rows, "file_name string, line_no bigint, line_text string")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory: Path) -> list[Path]:
    """Recursively list the Spark part files under ``directory``, sorted by path."""
    return sorted(directory.rglob("part-*"))


def crash_after_second_call(target: object, method_name: str):
    """Patch a method to raise after its second call, and return a matching ``pytest.raises``.

    Simulates a crash after a micro-batch is written but before the stream commits it.
    """
    original = getattr(target, method_name)
    results = []

    def failing_wrapper(*args):
        results.append(original(*args))
        if len(results) == 2:
            raise OSError("made-up crash")

    setattr(target, method_name, failing_wrapper)
    return pytest.raises(StreamingQueryException, match="made-up crash")


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)
