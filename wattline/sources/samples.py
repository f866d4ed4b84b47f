"""Synthetic readings for smoke testing a cluster before real data is available.

Every field is derived from the row id, so any number of rows can be generated in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import floor_div

DEFAULT_SAMPLE_SIZE = 1000
_FIRST_TIMESTAMP = 1_609_459_200  # 1 January 2021, 00:00 UTC


def generate_load_readings(
    spark: SparkSession, size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Generate ``size`` readings cycling from 100 to 590 by 10. Odd ids are load readings."""
    return _build_readings(spark.range(size), 100 + F.col("id") % 50 * 10)


def generate_work_readings(
    spark: SparkSession, size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Generate work readings for the even ids below ``size``, sharing one cumulative counter.

    The increments cycle through 0.1, 0.2, 0.3, 0.4 and 0.5. The value in tenths is 15 per full
    cycle plus a triangular number, so no running sum is needed.
    """
    steps = floor_div(F.col("id") % 10, 2) + 1
    tenths = 15 * floor_div("id", 10) + floor_div(steps * (steps + 1), 2)
    return _build_readings(spark.range(0, size, 2), tenths / 10)


def _build_readings(ids_df: DataFrame, value: Column) -> DataFrame:
    row_id = F.col("id")
    return ids_df.select(
        "id",
        (row_id + _FIRST_TIMESTAMP).alias("timestamp"),
        value.cast("float").alias("value"),
        (row_id % 2).cast("int").alias("property"),
        (row_id % 5 + 1).alias("plug_id"),
        (row_id % 3 + 1).alias("household_id"),
        (row_id % 2 + 1).alias("house_id"),
    )
