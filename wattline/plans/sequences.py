"""Skew-resistant lag, running aggregates and run detection over an integer ordering column.

A plain window processes an entire group in one task. This module splits the ordering column into
blocks of a fixed *span*. The column must be non-null and unique within each group, so a block
holds at most *span* rows. Blocks are processed independently and then combined using only
per-block summaries. Additional, wider spans split those summaries into blocks in turn; each span
must be a multiple of the previous one.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import floor_to

# Limits a window partition to 2**16 rows or 2**24 summaries over the full bigint range.
BIGINT_SPANS = (2**16, 2**40)

_BLOCK_COLUMN = "_block"


def with_previous(
    df: DataFrame, by: Sequence[str], order_col: str, spans: Sequence[int]
) -> DataFrame:
    """Add a lagged ``previous_<name>`` for each column not in ``by``; null on a group's first row."""
    fields = [name for name in df.columns if name not in by]

    def add_lag_columns(
        segments: DataFrame, last_prefix: str, partition_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(order_col)
        lag_cols = (
            F.lag(last_prefix + f).over(window).alias(f"previous_{f}") for f in fields
        )
        return segments.select(*by, *fields, *lag_cols)

    # A segment summarises consecutive rows by its first row and, in prefixed columns, its last.
    # Initially each segment is a single row, so no prefix is needed.
    segments, last_prefix, lagged_dfs = df, "", []
    for span in spans:
        # The window and the aggregation below reuse this shuffle.
        segments = segments.withColumn(
            _BLOCK_COLUMN, floor_to(order_col, span)
        ).repartition(*by, _BLOCK_COLUMN)
        within_blocks = add_lag_columns(segments, last_prefix, [*by, _BLOCK_COLUMN])
        lagged_dfs.append(
            within_blocks.filter(F.col(f"previous_{order_col}").isNotNull())
        )
        segments = segments.groupBy(*by, _BLOCK_COLUMN).agg(
            *(F.min_by(f, order_col).alias(f) for f in fields),
            *(F.max_by(last_prefix + f, order_col).alias(f"_last_{f}") for f in fields),
        )
        last_prefix = "_last_"
    return reduce(
        DataFrame.unionByName, [*lagged_dfs, add_lag_columns(segments, last_prefix, by)]
    )


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    by: Sequence[str],
    order_col: str,
    spans: Sequence[int],
    include_current: bool = True,
) -> DataFrame:
    """Add ``output_col``, the cumulative ``agg_func`` of ``value`` within each group.

    ``agg_func`` must be able to merge its own partial results, like ``F.sum``, ``F.min`` or ``F.max``.
    """
    df = df.withColumn(output_col, value)
    frame = (Window.unboundedPreceding, Window.currentRow if include_current else -1)
    if not spans:
        window = Window.partitionBy(*by).orderBy(order_col).rowsBetween(*frame)
        return df.withColumn(output_col, agg_func(output_col).over(window))

    span, *wider_spans = spans
    block_totals = df.groupBy(*by, floor_to(order_col, span).alias(order_col)).agg(
        agg_func(output_col).alias(output_col)
    )
    prefix_totals = with_running_aggregate(
        block_totals,
        output_col,
        agg_func,
        F.col(output_col),
        by,
        order_col,
        wider_spans,
        False,
    )

    # Seed each block with a row aggregating all preceding blocks; its null sort key puts it first.
    window = (
        Window.partitionBy(*by, _BLOCK_COLUMN).orderBy(order_col).rowsBetween(*frame)
    )
    return (
        df.withColumn(_BLOCK_COLUMN, floor_to(order_col, span))
        .unionByName(
            prefix_totals.withColumnRenamed(order_col, _BLOCK_COLUMN),
            allowMissingColumns=True,
        )
        .withColumn(output_col, agg_func(output_col).over(window))
        .filter(F.col(order_col).isNotNull())
        .drop(_BLOCK_COLUMN)
    )


def find_runs(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_col: str,
    state: Column,
    span: int,
    max_gap: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same non-null ``state`` (gaps and islands).

    A gap in ``order_col`` larger than ``max_gap`` also ends a run. Returns ``by``, ``state``,
    ``run_start``, ``run_end``, ``row_count``, and the ``total`` and ``peak`` of ``value_col``.
    ``tasks`` sets the number of partitions used to sort the blocks; by default Spark chooses.
    """
    single_row_runs = df.select(
        *by,
        floor_to(order_col, span).alias(_BLOCK_COLUMN),
        state.alias("state"),
        F.col(order_col).alias("run_start"),
        F.col(order_col).alias("run_end"),
        F.lit(1).alias("row_count"),
        F.col(value_col).alias("total"),
        F.col(value_col).alias("peak"),
        F.lit(True).alias("_opens"),
    )
    block_runs = _merge_runs(single_row_runs, by, max_gap, tasks)

    # Only a block's first and last runs can extend into adjacent blocks. Move those to one
    # partition per group, and keep interior runs partitioned by block.
    is_interior = ~F.col("_opens") & ~F.col("_closes")
    regrouped = block_runs.withColumn(
        _BLOCK_COLUMN, F.when(is_interior, F.col(_BLOCK_COLUMN))
    )
    return _merge_runs(regrouped, by, max_gap, tasks).drop(
        _BLOCK_COLUMN, "_opens", "_closes"
    )


def _merge_runs(
    runs: DataFrame, by: Sequence[str], max_gap: int | None, tasks: int | None
) -> DataFrame:
    """Merge each ``_opens`` run into the previous run in its block if the state and gap allow."""
    if tasks is not None:
        runs = runs.repartition(tasks, *by, _BLOCK_COLUMN)
    window = Window.partitionBy(*by, _BLOCK_COLUMN).orderBy("run_start")
    previous_end = F.lag("run_end").over(window)
    is_continuation = F.col("_opens") & (F.col("state") == F.lag("state").over(window))
    if max_gap is not None:
        is_continuation &= F.col("run_start") - previous_end <= max_gap
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumns(
            {
                "_starts": F.when(is_continuation, 0).otherwise(1),
                "_is_first": previous_end.isNull(),
                "_is_last": F.lead("run_start").over(window).isNull(),
            }
        )
        .withColumn("_run", F.sum("_starts").over(cumulative_window))
        .groupBy(*by, _BLOCK_COLUMN, "_run")
        .agg(
            F.max("state").alias("state"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("row_count").alias("row_count"),
            F.sum("total").alias("total"),
            F.max("peak").alias("peak"),
            F.max("_is_first").alias("_opens"),
            F.max("_is_last").alias("_closes"),
        )
        .drop("_run")
    )
