"""Queries that expose each pipeline stage individually.

Use them to trace bad records to a stage, or to export intermediate results to other tools.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs.exports import scan_exports, split_export_files
from wattline.operators import energy, exports, messages, result_documents, runs, shards
from wattline.queries.ingest import SPLIT_EXPORT_FILES_SQL
from wattline.queries.performance import RUN_SUMMARY_SQL
from wattline.queries.shared_sql import (
    EXPORT_CTES_SQL,
    READING_FIELDS_SQL,
    MESSAGES_CTE,
    shard_sql,
)
from wattline.schema import LOAD, READING_FIELDS
from wattline.session import new_scratch_path
from wattline.sources import tables


def scan_readings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Split the exports into one CSV part per publisher and scan the readings in each part."""
    parts_path = new_scratch_path(spark, "parts")
    split_export_files(tables.export_lines(spark, folder), parts_path)
    part_no = (
        F.regexp_extract("file_name", r"\Apart=([0-9]+)/", 1)
        .cast("int")
        .alias("part_no")
    )
    return scan_exports(spark, parts_path).select(part_no, *READING_FIELDS)


SCAN_READINGS_CSV_SQL = f"""
    WITH {EXPORT_CTES_SQL}
    SELECT part_no, {READING_FIELDS_SQL}
    FROM (FROM typed_rows WHERE reason IS NULL)
    JOIN ({SPLIT_EXPORT_FILES_SQL}) USING (file_name, line_no)"""


def coerce_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export data row with its successfully cast fields and any validation error."""
    typed_df = exports.coerce_readings(
        exports.extract_data_rows(tables.export_lines(spark, folder))
    )
    return typed_df.select(*exports.LINE_ORDER, *READING_FIELDS, "reason", "field")


COERCE_READINGS_SQL = f"""
    WITH {EXPORT_CTES_SQL}
    SELECT file_name, line_no, {READING_FIELDS_SQL}, reason, field FROM typed_rows"""


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each stored reading to the JSON payload a publisher would send."""
    return messages.encode_messages(tables.stored_readings(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message, keeping the field values that are valid for the store."""
    decoded_df = messages.decode_messages(tables.sensor_messages(spark, folder))
    return decoded_df.select("message_offset", *READING_FIELDS, "malformed")


DECODE_MESSAGES_SQL = f"""
    WITH {MESSAGES_CTE} SELECT message_offset, {READING_FIELDS_SQL}, body IS NULL AS malformed FROM checked"""


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first required field missing from each message's JSON object, if any."""
    decoded_df = messages.decode_messages(tables.sensor_messages(spark, folder))
    return decoded_df.select("message_offset", "missing_field")


CHECK_REQUIRED_FIELDS_SQL = f"""
    WITH {MESSAGES_CTE}
    SELECT message_offset, CASE WHEN body IS NOT NULL THEN absent END AS missing_field
    FROM checked"""


def check_column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's first field that is present but invalid for the store, if any."""
    decoded_df = messages.decode_messages(tables.sensor_messages(spark, folder))
    return decoded_df.select("message_offset", "invalid_field")


CHECK_COLUMN_DOMAINS_SQL = f"""
    WITH {MESSAGES_CTE} SELECT message_offset, faulty AS invalid_field FROM checked"""


def assign_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored row's current shard and the shard its id hashes to."""
    stored_df = tables.stored_readings(spark, folder).withColumnRenamed(
        "shard", "current_shard"
    )
    return shards.assign_shard(stored_df).select("id", "current_shard", "shard")


ASSIGN_SHARD_SQL = (
    f"SELECT id, shard AS current_shard, {shard_sql(5)} AS shard FROM shard_readings"
)


def filter_by_property(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored load readings unchanged."""
    return energy.filter_by_property(tables.stored_readings(spark, folder), LOAD)


FILTER_BY_PROPERTY_SQL = (
    f"SELECT {READING_FIELDS_SQL}, shard FROM shard_readings WHERE property = 1"
)


def get_successful_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs used for statistics: successful, timed and deduplicated."""
    return runs.successful_runs(tables.run_records(spark, folder))


GET_SUCCESSFUL_RUNS_SQL = """
    SELECT DISTINCT * EXCLUDE (success, error) FROM run_records
    WHERE success AND execution_time IS NOT NULL"""


def extract_experiment_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the experiment from each result file's name, including unreadable files."""
    result_files_df = result_documents.filter_result_files(
        tables.result_files(spark, folder)
    )
    return result_files_df.select("file_name", "experiment")


EXTRACT_EXPERIMENT_FROM_PATH_SQL = """
    SELECT file_name, replace(file_name[:-6], '_results', '') AS experiment
    FROM result_files WHERE ends_with(file_name, '_results.json')"""


def format_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Format each experiment's execution time statistics as strings with two decimal places."""
    return runs.format_summary(
        runs.run_summary(tables.run_records(spark, folder)), ["experiment"]
    )


FORMAT_SUMMARY_SQL = f"""
    SELECT experiment, {", ".join(f"printf('%.2f', {stat}) AS {stat}" for stat in runs.REPORT_HEADINGS)}
    FROM ({RUN_SUMMARY_SQL})"""
