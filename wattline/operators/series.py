"""Clean, downsample, resample, align and export per-plug time series.

A *series* has no nulls and one value per plug and second, so a plug has at most 86,400 rows per
day. Time-ordered operations are partitioned by day to distribute high-volume plugs across tasks.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wattline.functions.clock import DAY, HOUR, MINUTE, hour_start
from wattline.functions.numbers import floor_to
from wattline.operators.energy import filter_by_property, when_property
from wattline.plans.ordering import number_rows
from wattline.plans.pruning import drop_null_rows
from wattline.plans.sequences import with_previous, with_running_aggregate
from wattline.plans.sizing import estimate_task_count
from wattline.schema import LOAD, PLUG_KEY, WORK

SERIES_KEY = (*PLUG_KEY, "property")
SERIES_CODES = {"load": LOAD, "work": WORK}
DAY_BLOCKS = (DAY,)

# A plug with no readings for longer than this is considered offline.
MAX_GAP_SECONDS = 2 * HOUR


def complete_readings(readings: DataFrame, *codes: int) -> DataFrame:
    """Return readings with the given property codes and a non-null plug, timestamp and value."""
    return drop_null_rows(
        filter_by_property(readings, *codes), *PLUG_KEY, "timestamp", "value"
    )


def load_series(readings: DataFrame) -> DataFrame:
    """Return load readings deduplicated by plug and ``timestamp``, keeping the max ``value``."""
    return _repartition_and_deduplicate(
        complete_readings(readings, LOAD), PLUG_KEY, estimate_task_count(readings)
    )


def load_by_hour(readings: DataFrame) -> GroupedData:
    """Group the `load_series` by plug and ``hour_start``, reusing the deduplication shuffle."""
    group_cols = (*PLUG_KEY, "hour_start")
    loads = complete_readings(readings, LOAD).withColumn(
        "hour_start", hour_start("timestamp")
    )
    repartitioned = loads.repartition(estimate_task_count(readings), *group_cols)
    return _max_per_second(repartitioned, group_cols).groupBy(*group_cols)


def work_series(readings: DataFrame) -> DataFrame:
    """Return work counter readings, deduplicated as in `load_series`."""
    return _repartition_and_deduplicate(
        complete_readings(readings, WORK), PLUG_KEY, estimate_task_count(readings)
    )


def both_series(readings: DataFrame) -> DataFrame:
    """Return `load_series` and `work_series` in one DataFrame, distinguished by ``property``."""
    complete = complete_readings(readings, LOAD, WORK)
    return _repartition_and_deduplicate(
        complete, SERIES_KEY, estimate_task_count(readings)
    )


def with_previous_reading(series: DataFrame) -> DataFrame:
    """Add ``previous_timestamp`` and, if there is a ``value`` column, ``previous_value``."""
    key_cols = [name for name in SERIES_KEY if name in series.columns]
    return with_previous(series, key_cols, "timestamp", DAY_BLOCKS)


def seconds_since_previous() -> Column:
    """Return the seconds since the previous reading. Requires `with_previous_reading`."""
    return F.col("timestamp") - F.col("previous_timestamp")


def change_since_previous() -> Column:
    """Return the change from the previous value as a double. Requires `with_previous_reading`."""
    return F.col("value").cast("double") - F.col("previous_value").cast("double")


def downsample_to_hourly(readings: DataFrame) -> DataFrame:
    """Compute the count and the mean, min, max and last value per plug, series and hour."""
    return (
        both_series(readings)
        .groupBy(*SERIES_KEY, hour_start("timestamp").alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max_by("value", "timestamp").alias("last_value"),
        )
    )


def resample_load(
    readings: DataFrame, step: int = 15 * MINUTE, max_age: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Resample each plug's load to a regular grid, forward-filling up to ``max_age`` seconds."""
    # Negate timestamps so that the lag acts as a lead.
    reversed_series = load_series(readings).withColumn("timestamp", -F.col("timestamp"))
    ts = -F.col("timestamp")
    next_ts = -F.col("previous_timestamp")
    grid_start = floor_to(ts + (step - 1), step)
    grid_end = F.least(next_ts - 1, ts + max_age)
    grid = F.when(grid_start <= grid_end, F.sequence(grid_start, grid_end, F.lit(step)))
    return (
        with_previous_reading(reversed_series)
        .withColumn("grid_time", F.explode(grid))
        .select(
            *PLUG_KEY,
            "grid_time",
            "value",
            (F.col("grid_time") - ts).alias("age_seconds")
        )
    )


def load_with_latest_work(readings: DataFrame) -> DataFrame:
    """As-of join each load reading to its plug's latest work reading at or before that time."""
    pivoted = (
        complete_readings(readings, LOAD, WORK)
        .groupBy(*PLUG_KEY, "timestamp")
        .agg(
            F.max(when_property(LOAD, F.col("value"))).alias("load_value"),
            F.max(when_property(WORK, F.col("value"))).alias("work_value"),
        )
    )
    # Include both values in the struct so the rows and their daily aggregates reuse one shuffle.
    reading = F.struct(
        F.col("timestamp").alias("work_timestamp"), "work_value", "load_value"
    )
    work = F.when(F.col("work_value").isNotNull(), reading)
    return (
        with_running_aggregate(
            pivoted, "work", F.max, work, PLUG_KEY, "timestamp", DAY_BLOCKS
        )
        .filter(F.col("load_value").isNotNull())
        .select(
            *PLUG_KEY,
            "timestamp",
            "load_value",
            "work.work_timestamp",
            "work.work_value"
        )
    )


def sorted_series(stored: DataFrame, code: int) -> DataFrame:
    """Return the stored rows of one series, sorted by plug and timestamp and numbered from 1."""
    sort_cols = (*PLUG_KEY, "timestamp", "id", "shard")
    numbered = number_rows(
        filter_by_property(stored, code).select(*sort_cols, "value"), sort_cols
    )
    return numbered.rows.select(
        (F.col("position") + 1).alias("row_no"), *sort_cols, "value"
    )


def _repartition_and_deduplicate(
    readings: DataFrame, key_cols: tuple[str, ...], num_partitions: int
) -> DataFrame:
    return _max_per_second(
        readings.repartition(num_partitions, *key_cols, "timestamp"), key_cols
    )


def _max_per_second(readings: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    return readings.groupBy(*key_cols, "timestamp").agg(F.max("value").alias("value"))
