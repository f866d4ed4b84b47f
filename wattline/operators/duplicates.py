"""Detection and removal of cross-shard duplicates caused by redelivered readings.

Ids are unique within a shard, so the number of rows per id is bounded by the shard count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.energy import filter_by_property
from wattline.plans.sizing import estimate_task_count
from wattline.schema import LOAD, PLUG_KEY, READING_FIELDS


def dedup_by_id(readings: DataFrame, order_by: str = "shard") -> DataFrame:
    """Deduplicate by id, keeping the row with the lowest ``order_by`` (must be unique per id)."""
    non_key_cols = [name for name in readings.columns if name != "id"]
    return (
        readings.repartition(estimate_task_count(readings), "id")
        .groupBy("id")
        .agg(F.min_by(F.struct(*non_key_cols), order_by).alias("kept"))
        .select("id", "kept.*")
        .select(*readings.columns)
    )


def cross_shard_duplicates(stored: DataFrame) -> DataFrame:
    """Return duplicated ids with their ``copies``, ``shards`` and number of distinct versions."""
    with_counts = stored.withColumn(
        "copies", F.count("*").over(Window.partitionBy("id"))
    )
    versions = (
        with_counts.filter(F.col("copies") > 1)
        .groupBy(*READING_FIELDS, "copies")
        .agg(F.collect_list("shard").alias("shards"))
    )
    return versions.groupBy("id", "copies").agg(
        F.sort_array(F.flatten(F.collect_list("shards"))).alias("shards"),
        F.count("*").alias("versions"),
    )


def duplicate_bias_per_plug(stored: DataFrame) -> DataFrame:
    """Compare average load before and after deduplication for each plug that has duplicates.

    A row is a duplicate (``surplus``) if its id also exists in a lower shard.
    """
    first_shard = F.min("shard").over(Window.partitionBy("id"))
    flagged = stored.withColumn("surplus", F.col("shard") > first_shard)
    return (
        filter_by_property(flagged, LOAD)
        .filter(F.col("value").isNotNull())
        .groupBy(*PLUG_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count_if("surplus").alias("surplus_readings"),
            F.avg("value").alias("average_all"),
            F.avg(F.when(~F.col("surplus"), F.col("value"))).alias("average_distinct"),
        )
        .filter(F.col("surplus_readings") > 0)
    )
