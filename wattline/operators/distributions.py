"""Exact summary statistics, empirical distributions and box plot statistics for numeric columns.

Used for both run times and load readings. None of them collects a whole group into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.samples import QUARTILES, UPPER_PERCENTILES, box_fences
from wattline.plans.lookups import Lookup
from wattline.plans.quantiles import percentile_of_ranks, rank_values
from wattline.session import checkpoint, get_shuffle_partitions

_RANKS_PER_CHUNK = 10_000


def summarize(
    df: DataFrame, by: Sequence[str], value_col: str, count_as: str = "count"
) -> DataFrame:
    """Compute count, mean, population stddev, min, max and upper percentiles per group."""
    value = F.col("value").cast("double")
    deviation = value - F.col("group_mean")
    variance = F.sum(deviation * deviation * F.col("equal")) / F.sum("equal")
    return (
        rank_values(df, by, value_col)
        .groupBy(*by)
        .agg(
            F.sum("equal").alias(count_as),
            F.max("group_mean").alias("mean"),
            F.sqrt(variance).alias("std_dev"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            *(
                percentile_of_ranks(p).alias(name)
                for name, p in UPPER_PERCENTILES.items()
            ),
        )
    )


def ecdf(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the empirical CDF per group, with one row per input value.

    The k-th smallest of n values gets ``row_no`` k and ``cdf`` k/n. Ties get consecutive row
    numbers and therefore different ``cdf`` values. The ranks of a very frequent value are split
    into chunks, which are repartitioned before being exploded into rows.
    """
    last_rank = F.col("below") + F.col("equal")
    chunk_starts = F.sequence(F.col("below") + 1, last_rank, F.lit(_RANKS_PER_CHUNK))
    ranks = F.sequence(
        "first_rank", F.least(F.col("first_rank") + _RANKS_PER_CHUNK - 1, last_rank)
    )
    return (
        rank_values(df, by, value_col)
        .withColumn("first_rank", F.explode(chunk_starts))
        # An explicit count stops AQE from coalescing partitions that are small until exploded.
        .repartition(get_shuffle_partitions(df.sparkSession), *by, "first_rank")
        .withColumn("row_no", F.explode(ranks))
        .select(
            *by,
            "row_no",
            F.col("value").alias(value_col),
            (F.col("row_no") / F.col("group_size")).alias("cdf"),
        )
    )


def box_stats(
    df: DataFrame, by: Sequence[str], value_col: str, list_outliers: bool = False
) -> DataFrame:
    """Compute the quartiles, whiskers and ``outlier_count`` per group.

    Each whisker extends to the farthest value within 1.5 * IQR of the box and never ends inside
    it. ``list_outliers`` replaces the count with an ascending ``outliers`` array; use it only
    when a group's outliers fit in a single row.
    """
    ranks = checkpoint(rank_values(df, by, value_col))
    quartiles = ranks.groupBy(*by).agg(
        *(percentile_of_ranks(p).alias(name) for name, p in QUARTILES.items())
    )
    value = F.col("value").cast("double")
    is_inlier = value.between(*box_fences(F.col("q1"), F.col("q3")))
    aggregate_outliers = _collect_outliers if list_outliers else _count_outliers
    return (
        Lookup(quartiles, by)
        .attach(ranks, F.col("bin"))
        .groupBy(*by, *QUARTILES)
        .agg(
            F.least(F.min(F.when(is_inlier, value)), F.col("q1")).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), F.col("q3")).alias(
                "whisker_high"
            ),
            aggregate_outliers(~is_inlier),
        )
    )


def _count_outliers(is_outlier: Column) -> Column:
    return F.sum(F.when(is_outlier, F.col("equal")).otherwise(0)).alias("outlier_count")


def _collect_outliers(is_outlier: Column) -> Column:
    values = F.array_repeat(F.col("value").cast("double"), F.col("equal").cast("int"))
    return F.sort_array(F.flatten(F.collect_list(F.when(is_outlier, values)))).alias(
        "outliers"
    )
