"""Tables derived from the store so that downstream jobs can avoid scanning raw readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.clock import DAY, day_start
from wattline.operators.energy import merge_plug_totals, plug_totals
from wattline.operators.estimates import sample_load_per_house, sampled_average_load
from wattline.operators.series import SERIES_CODES, downsample_to_hourly, sorted_series
from wattline.sources.batch_tables import LayeredTable
from wattline.sources.reports import save_csv, save_table

_EPOCH = date(1970, 1, 1)


def export_sorted_series(store_df: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output/load`` and ``output/work`` with CSV files sorted by plug and time."""
    load_df, work_df = (
        save_csv(sorted_series(store_df, code), f"{output}/{name}").select(
            F.lit(name).alias("series"), "*"
        )
        for name, code in SERIES_CODES.items()
    )
    return load_df.unionByName(work_df)


def save_hourly_table(
    readings: DataFrame, output: str, day: date | None = None
) -> DataFrame:
    """Write the hourly table partitioned by UTC day and return the full table.

    Partitions for the days in ``readings`` are overwritten. If ``day`` is given, only that day is
    read, and its partition is overwritten even if it no longer has any readings.
    """
    if day is None:
        hourly = downsample_to_hourly(readings)
        df = hourly.withColumn("day_start", day_start("hour_start")).hint(
            "rebalance", "day_start"
        )
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(output, mode="overwrite", partitionBy="day_start")
    else:
        start = (day - _EPOCH).days * DAY
        day_filter = F.col("timestamp").between(start, start + DAY - 1)
        hourly = downsample_to_hourly(readings.filter(day_filter))
        save_table(hourly, f"{output}/day_start={start}")
    return (
        readings.sparkSession.read.schema(hourly.schema)
        .parquet(output)
        .drop("day_start")
    )


def save_load_sample(
    store_df: DataFrame, output: str, size: int = 500, seed: int = 0
) -> DataFrame:
    """Overwrite ``output`` with a sample of each house's loads, and return the estimated means."""
    sample = save_table(sample_load_per_house(store_df, size, seed), output)
    return sampled_average_load(store_df, sample)


class PlugSummary:
    """Average load and maximum work per plug, updated incrementally."""

    _COLUMNS = (
        "house_id bigint, household_id bigint, plug_id bigint, "
        "load_readings bigint, load_sum double, average_load double, "
        "latest_work float, latest_timestamp bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = LayeredTable(spark, path, self._COLUMNS, merge_plug_totals)

    def apply(self, readings: DataFrame, batch_label: str) -> None:
        """Merge ``readings`` into the summary, unless ``batch_label`` was already applied."""
        self._table.add(plug_totals(readings), batch_label)

    def read(self) -> DataFrame:
        """Return the summary as of the last completed batch."""
        return self._table.read().drop("load_sum")
