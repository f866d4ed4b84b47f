"""Schemas, keys and codes shared by every job.

A *reading* is a single measurement from one plug. Two series share one table: *load* is the
instantaneous power in W, and *work* is the plug's cumulative energy counter in kWh.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Codes for the `property` field.
WORK = 0
LOAD = 1

# A plug id is only unique within its household, and a household id within its house.
HOUSEHOLD_KEY = ("house_id", "household_id")
PLUG_KEY = ("house_id", "household_id", "plug_id")

DEFAULT_SHARDS = 5
SHARD_TABLE_PREFIX = "sensor_data_shard_"
RESULT_FILE_SUFFIX = "_results.json"

READING_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("timestamp", LongType()),
        StructField("value", FloatType()),
        StructField("property", IntegerType()),
        StructField("plug_id", LongType()),
        StructField("household_id", LongType()),
        StructField("house_id", LongType()),
    ]
)
READING_FIELDS = tuple(READING_SCHEMA.fieldNames())

STORE_SCHEMA = StructType([*READING_SCHEMA.fields, StructField("shard", IntegerType())])

MESSAGE_SCHEMA = StructType(
    [
        StructField("message_offset", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# One timed iteration of an experiment with `m` input and `r` shuffle partitions.
RUN_SCHEMA = StructType(
    [
        StructField("experiment", StringType()),
        StructField("iteration", IntegerType()),
        StructField("execution_time", DoubleType()),
        StructField("load_count", LongType()),
        StructField("work_count", LongType()),
        StructField("m", IntegerType()),
        StructField("r", IntegerType()),
        StructField("success", BooleanType()),
        StructField("error", StringType()),
    ]
)
