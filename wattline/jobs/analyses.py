"""Run the two core analyses and save the results as sorted CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.energy import (
    average_load_per_plug,
    repartition_readings,
    total_work_per_house,
)
from wattline.schema import PLUG_KEY
from wattline.sources.reports import save_csv
from wattline.sources.samples import (
    DEFAULT_SAMPLE_SIZE,
    generate_load_readings,
    generate_work_readings,
)


def sorted_average_load(
    readings: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return the average load per plug, sorted by plug key with nulls first."""
    return average_load_per_plug(repartition_readings(readings, partitions)).orderBy(
        *PLUG_KEY
    )


def sorted_total_work(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Return the total work per house, sorted by house with nulls first."""
    return total_work_per_house(repartition_readings(readings, partitions)).orderBy(
        "house_id"
    )


def save_average_load(
    readings: DataFrame, output: str, partitions: int | None = None
) -> DataFrame:
    """Overwrite ``output`` with the result of `sorted_average_load`."""
    return save_csv(sorted_average_load(readings, partitions), output)


def save_total_work(
    readings: DataFrame, output: str, partitions: int | None = None
) -> DataFrame:
    """Overwrite ``output`` with the result of `sorted_total_work`."""
    return save_csv(sorted_total_work(readings, partitions), output)


def analyse_sample(spark: SparkSession, size: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """Run both analyses on synthetic readings to smoke test a cluster without input data."""
    load_df = average_load_per_plug(generate_load_readings(spark, size)).select(
        F.lit("average_load").alias("analysis"),
        *PLUG_KEY,
        F.col("average_load").alias("result")
    )
    work_df = total_work_per_house(generate_work_readings(spark, size)).select(
        F.lit("total_work").alias("analysis"),
        "house_id",
        F.col("total_work").alias("result"),
    )
    return load_df.unionByName(work_df, allowMissingColumns=True)
