"""Readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from wattline.schema import MESSAGE_SCHEMA, RUN_SCHEMA
from wattline.sources.files import Location
from wattline.sources.store import ShardStore
from wattline.sources.topics import FolderTopic

# Default Parquet row group size. A row group is the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def open_reading_store(spark: SparkSession, folder: str) -> ShardStore:
    """Open the sharded reading store in ``folder``."""
    return ShardStore(spark, f"{folder}/shard_readings.parquet")


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings from all shards."""
    return open_reading_store(spark, folder).read()


def open_message_topic(spark: SparkSession, folder: str) -> FolderTopic:
    """Open the existing message topic for subscription."""
    topic = FolderTopic(spark, f"{folder}/sensor_messages.parquet")
    topic.location.require("The topic")
    return topic


def sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the message topic archive, repartitioning if needed so parsing uses all cores."""
    archive = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{folder}/sensor_messages.parquet"
    )
    return repartition_if_small(archive, "message_offset")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV exports table, one row per line."""
    schema = "file_name string, line_no bigint, line_text string"
    return spark.read.schema(schema).parquet(f"{folder}/export_lines.parquet")


def run_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the timing sweep log, one row per iteration."""
    schema = StructType([StructField("sweep_id", LongType()), *RUN_SCHEMA.fields])
    return spark.read.schema(schema).parquet(f"{folder}/run_records.parquet")


def result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the result documents table, one row per file."""
    schema = "file_name string, file_text string"
    return spark.read.schema(schema).parquet(f"{folder}/result_files.parquet")


def experiment_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the planned sweep configurations, one row per config file."""
    schema = (
        "config_file string, experiment_name string, parameters struct<m: int, r: int>, "
        "iterations int, description string"
    )
    return spark.read.schema(schema).parquet(f"{folder}/experiment_configs.parquet")


def repartition_if_small(
    df: DataFrame, key: str, core_bytes: int = _ROW_GROUP_BYTES
) -> DataFrame:
    """Repartition ``df`` across all cores by the unique ``key`` if its scan would leave some idle.

    A table with at least one file or ``core_bytes`` bytes per core is never shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = (Location(spark, unquote(file)).size() for file in files)
    is_small = len(files) < num_cores and sum(file_sizes) < num_cores * core_bytes
    return df.repartition(num_cores, key) if is_small else df
