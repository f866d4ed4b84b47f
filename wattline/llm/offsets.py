"""Distributed prefix sums for groups that may be too large for a single task.

Each group is split into ordered range buckets. Only the bucket totals go through a group-wide
window; the rows themselves are sorted within each bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.session import get_shuffle_partitions


def range_bucket_count(spark: SparkSession) -> int:
    """Return a power of two that gives each shuffle partition several buckets per group."""
    return 4 << get_shuffle_partitions(spark).bit_length()


def hash_range_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Map a 64-bit hash to an equal-width, order-preserving bucket using its leading bits."""
    return F.shiftright(hash_col, 65 - range_bucket_count(spark).bit_length())


def with_offset(
    df: DataFrame,
    group: Column,
    bucket: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    narrow_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each group.

    Rows are ordered by ``bucket``, then ``order_by``. ``df`` is scanned twice unless ``narrow_df``
    provides the same rows without their large columns.
    """
    key = F.struct(group.alias("group"), bucket.alias("piece")).alias("cell")
    totals = (
        (df if narrow_df is None else narrow_df)
        .groupBy(key)
        .agg(F.sum(amount).alias("total"))
    )
    w_group = Window.partitionBy("cell.group").orderBy("cell.piece")
    offsets = totals.select(
        "cell", (F.sum("total").over(w_group) - F.col("total")).alias("offset")
    )
    w_bucket = (
        Window.partitionBy("cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.select("*", key)
        .join(offsets, "cell")
        .withColumn("offset", F.col("offset") + F.sum(amount).over(w_bucket) - amount)
        .drop("cell")
    )
