"""Jobs that split raw CSV exports, publish them, or load them into the store end to end.

The jobs take the exports as lines, from `wattline.sources.text_files.read_lines` or a table.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattline.operators.exports import (
    DEFAULT_PARTS,
    LINE_ORDER,
    bad_rows,
    coerce_readings,
    filter_data_lines,
    extract_data_rows,
    filter_valid_rows,
    extract_headers,
    split_exports,
)
from wattline.operators.messages import encode_messages
from wattline.operators.shards import verify_counts
from wattline.schema import READING_FIELDS
from wattline.session import cached
from wattline.sources.batch_tables import AppendTable, content_fingerprint
from wattline.sources.feeds import DEFAULT_BATCH_ROWS
from wattline.sources.reports import save_table
from wattline.sources.text_files import read_lines, write_csv_parts
from wattline.sources.topics import FolderTopic, Topic
from wattline.streaming.ingest import Store, ingest_stream
from wattline.streaming.replay import Pace, send_throttled

log = logging.getLogger(__name__)

_BAD_ROW_COLUMNS = (
    "file_name string, line_no bigint, reason string, field string, line_text string"
)
_CONTENT = (*LINE_ORDER, "line_text", *READING_FIELDS)


def scan_exports(spark: SparkSession, path: str) -> DataFrame:
    """Return the valid readings in the CSV files at ``path``, with file name and line number."""
    rows = filter_valid_rows(
        coerce_readings(extract_data_rows(read_lines(spark, path)))
    )
    return rows.select(*LINE_ORDER, *READING_FIELDS)


def split_export_files(
    lines: DataFrame, output: str, parts: int = DEFAULT_PARTS
) -> DataFrame:
    """Overwrite ``output`` with the exports split into contiguous parts, one per publisher.

    Returns each row with its part number and its position within that part.
    """
    rows = split_exports(filter_data_lines(lines), parts)
    write_csv_parts(rows, extract_headers(lines), output, parts)
    return rows.select(*LINE_ORDER, "part_no", "row_no", "line_text")


def quarantine_export_rows(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite the table ``output`` with the rows that cannot be parsed as readings."""
    return save_table(bad_rows(coerce_readings(extract_data_rows(lines))), output)


def publish_exports(
    lines: DataFrame, topic: Topic, quarantine_path: str, throttle: Pace | None = None
) -> int:
    """Publish one message per valid row, in file and line order, and return the message count.

    Messages are sent all at once, or in rate-limited batches if ``throttle`` is given. Invalid
    rows overwrite the table at ``quarantine_path``.
    """
    observation = Observation()
    with cached(
        _parse_for_publishing(extract_data_rows(lines).orderBy(*LINE_ORDER))
    ) as rows:
        save_table(
            bad_rows(rows.observe(observation, content_fingerprint(_CONTENT))),
            quarantine_path,
        )
        payloads = encode_messages(filter_valid_rows(rows))
        label = observation.get["label"]
        sent = (
            send_throttled(payloads, label, topic, throttle)
            if throttle
            else topic.publish(payloads, label)
        )
    log.info("Published %d messages.", sent)
    return sent


def load_exports(
    lines: DataFrame,
    store: Store,
    job_dir: str,
    topic: Topic | None = None,
    parts: int = DEFAULT_PARTS,
    batch_limit: int = DEFAULT_BATCH_ROWS,
) -> dict[str, int]:
    """Split the exports, publish each part, consume the topic, and return the store's counts.

    ``job_dir`` holds ``bad_rows``, ``rejects`` and ``progress``, plus ``topic`` if none is given.
    Parts are published in parallel and consumed ``batch_limit`` messages at a time. Rerunning with
    the same directory resumes from the last batch without storing duplicates. With a
    `FolderTopic`, parts that were already published are also skipped.
    """
    topic = topic or FolderTopic(store.spark, f"{job_dir}/topic")
    with cached(
        _parse_for_publishing(split_exports(extract_data_rows(lines), parts))
    ) as rows:
        label = rows.agg(content_fingerprint(_CONTENT)).first().label
        quarantine = AppendTable(store.spark, f"{job_dir}/bad_rows", _BAD_ROW_COLUMNS)
        quarantine.append(bad_rows(rows), label)
        sent = topic.publish(encode_messages(filter_valid_rows(rows), "part_no"), label)
    log.info("Published %d messages in %d parts.", sent, parts)

    messages = topic.subscribe(batch_limit)
    ingest_stream(
        messages, store, f"{job_dir}/rejects", f"{job_dir}/progress"
    ).awaitTermination()
    counts = dict(sorted(verify_counts(store.read(), store.shards).collect()))
    log.info("The store now holds %s.", counts)
    return counts


def _parse_for_publishing(rows: DataFrame) -> DataFrame:
    """Apply `coerce_readings`, drop ``row_no`` and keep ``line_text`` only for invalid rows."""
    invalid_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    return coerce_readings(rows).withColumn("line_text", invalid_text).drop("row_no")
