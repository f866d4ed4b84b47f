"""Global row numbering and top-N selection per group."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.binding import array_literal
from wattline.session import checkpoint

# `monotonically_increasing_id` stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    """Sorted rows with a zero-based ``position`` column, and the total row count."""

    rows: DataFrame
    total: int


def with_sequence(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add a unique, increasing bigint id that may have gaps.

    Spark samples range partition boundaries at random, so the result is checkpointed to keep ids
    stable across downstream steps and retries. A unique sort key partitions evenly under any skew.
    """
    return checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> NumberedRows:
    """Sort ``df`` and assign consecutive row numbers, shuffling the rows once.

    Only per-partition row counts are collected to the driver.
    """
    sorted_df = with_sequence(df, order_by, "position")
    partition_id = F.shiftright("position", _ROW_INDEX_BITS).cast("int")
    row_index = F.col("position").bitwiseAND(2**_ROW_INDEX_BITS - 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
    )
    offsets = list(accumulate(ordered_counts, initial=0))
    offset = array_literal(offsets, "bigint")[partition_id]
    return NumberedRows(
        sorted_df.withColumn("position", offset + row_index), offsets[-1]
    )


def split_contiguous(
    df: DataFrame, order_by: Sequence[Column | str], num_parts: int
) -> DataFrame:
    """Split ``df`` into contiguous parts, adding one-based ``part_no`` and ``row_no`` columns.

    Each part gets ``n // num_parts`` rows and the last also gets the remainder, so 13 rows split
    into five parts as 2, 2, 2, 2, 5.
    """
    if num_parts < 1:
        raise ValueError(f"The number of parts must be at least 1, not {num_parts}.")
    numbered_df, total = number_rows(df, order_by)
    part_size = total // num_parts
    part_index = F.lit(num_parts - 1).cast("bigint")
    if part_size:
        part_index = F.least(
            F.call_function("div", F.col("position"), F.lit(part_size)), part_index
        )
    return numbered_df.withColumns(
        {
            "part_no": (part_index + 1).cast("int"),
            "row_no": F.col("position") - part_index * part_size + 1,
        }
    ).drop("position")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    chunk_key: Column,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``place``.

    Rows are first ranked per ``chunk_key``, so only each chunk's top rows reach the final task.
    """

    def take_top_n(
        candidates: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(F.col("place") <= n)

    return take_top_n(take_top_n(df, [*by, chunk_key]), by)
