"""Sessionize house or plug readings into activity periods that late-arriving rows can extend."""

from collections.abc import Sequence
from statistics import median_low

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import floor_to


def aggregate_time_buckets(
    df: DataFrame, by: Sequence[str], timestamp: Column, max_gap: int
) -> DataFrame:
    """Return the first and last timestamp and row count per group and ``max_gap``-second bucket.

    No gap within a bucket can end a period, so even the highest-volume sender is pre-aggregated
    to a few rows per day before the shuffle.
    """
    return (
        df.groupBy(*by, floor_to(timestamp, max_gap).alias("slot"))
        .agg(
            F.min(timestamp).alias("period_start"),
            F.max(timestamp).alias("period_end"),
            F.count("*").alias("readings"),
        )
        .drop("slot")
    )


def merge_periods(pieces: DataFrame, by: Sequence[str], max_gap: int) -> DataFrame:
    """Merge buckets or periods that overlap or are at most ``max_gap`` seconds apart."""
    window = Window.partitionBy(*by).orderBy("period_start", "period_end")
    max_previous_end = F.max("period_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "after_gap", F.col("period_start") - max_previous_end > max_gap
        )
        .withColumn("period", F.count_if("after_gap").over(window))
        .groupBy(*by, "period")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            F.sum("readings").alias("readings"),
        )
        .drop("period")
    )


def find_inactivity_gaps(
    periods: DataFrame, by: Sequence[str], max_gap: int, now: int
) -> DataFrame:
    """Return the inactivity gap after each period that has timed out by ``now``.

    ``raised_at`` is ``max_gap`` seconds after ``last_heard``. ``cleared_at`` is the start of the
    next period, or null if the gap is still open.
    """
    next_start = F.lead("period_start").over(
        Window.partitionBy(*by).orderBy("period_start")
    )
    return periods.select(
        *by,
        F.col("period_end").alias("last_heard"),
        (F.col("period_end") + max_gap).alias("raised_at"),
        next_start.alias("cleared_at"),
    ).filter(F.col("raised_at") < now)


def latest_plausible_time(timestamps: Sequence[int], max_step: int) -> int:
    """Return the latest timestamp reachable from the median in steps of at most ``max_step``.

    The result is robust to a minority of clocks running far ahead or behind.
    """
    latest = median_low(timestamps)
    for timestamp in sorted(timestamps):
        if latest < timestamp <= latest + max_step:
            latest = timestamp
    return latest
