"""Exact ranks and percentiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory. This module
counts duplicate values before the shuffle and sorts them within bins of bounded size. Only the
per-bin totals are combined in a single task per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from wattline.functions.samples import interpolate
from wattline.session import checkpoint

# Bins per power of two. Each bin holds fewer than 400,000 distinct 32-bit floats.
_FLOAT_BINS = 32
_LOWEST_EXPONENT = -150


def rank_values(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return rank statistics per group and distinct non-null value. Values must be finite.

    Output columns: ``by``, ``value``, its ``bin``, the counts of rows ``equal`` to and ``below``
    it, ``group_size``, ``group_mean``, and any ``extra_aggs`` over the rows with that value.
    """
    value_counts = _with_bins(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("equal"), *extra_aggs),
        by,
    )

    group_window = Window.partitionBy(*by).orderBy("bin")
    preceding_bins = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bins = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bin_sum = F.sum(F.col("value").cast("double") * F.col("equal"))
    group_size = F.sum("bin_size").over(all_bins)
    bin_headers = (
        value_counts.groupBy(*by, "bin")
        .agg(F.sum("equal").alias("bin_size"), bin_sum.alias("bin_sum"))
        .select(
            *by,
            "bin",
            F.coalesce(F.sum("bin_size").over(preceding_bins), F.lit(0)).alias("equal"),
            group_size.alias("group_size"),
            (F.sum("bin_sum").over(all_bins) / group_size).alias("group_mean"),
        )
    )

    # A header's null value sorts first in its bin, so the window propagates its totals to each row.
    preceding_rows = Window.partitionBy(*by, "bin").orderBy("value")
    preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
    return (
        value_counts.unionByName(bin_headers, allowMissingColumns=True)
        .withColumns(
            {
                "below": F.sum("equal").over(preceding_rows),
                "group_size": F.max("group_size").over(preceding_rows),
                "group_mean": F.max("group_mean").over(preceding_rows),
            }
        )
        .filter(F.col("value").isNotNull())
    )


def value_at_rank(rank: Column) -> Column:
    """Build an aggregate over `rank_values` that returns the value at zero-based ``rank``."""
    contains_rank = (F.col("below") <= rank) & (rank < F.col("below") + F.col("equal"))
    return F.max(F.when(contains_rank, F.col("value")))


def percentile_of_ranks(fraction: float) -> Column:
    """Build an aggregate over `rank_values` that interpolates at rank ``fraction * (n - 1)``."""
    position = (F.col("group_size") - 1) * F.lit(fraction)
    return interpolate(
        value_at_rank(F.floor(position)),
        value_at_rank(F.ceil(position)),
        F.max(position),
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has non-null values, with a column per named percentile."""
    percentile_cols = (
        percentile_of_ranks(p).alias(name) for name, p in fractions.items()
    )
    return rank_values(df, by, value_col).groupBy(*by).agg(*percentile_cols)


def _with_bins(value_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``bin`` number that is non-decreasing in ``value`` within each group.

    32-bit floats have few enough distinct values for fixed bin boundaries. Wider types could
    overload any fixed bin, so they are range partitioned into bins of similar size. Range
    boundaries are sampled, so that result is checkpointed.
    """
    value = F.col("value")
    if not isinstance(value_counts.schema["value"].dataType, FloatType):
        partitioned_df = value_counts.repartitionByRange(*by, value)
        return checkpoint(partitioned_df.withColumn("bin", F.spark_partition_id()))
    magnitude = F.floor((F.log2(F.abs(value)) - _LOWEST_EXPONENT) * _FLOAT_BINS)
    signed_bin = F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    return value_counts.withColumn("bin", signed_bin)
