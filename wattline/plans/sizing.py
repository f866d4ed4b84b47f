"""Partition sizing by row count, to keep per-task memory stable.

Spark sizes scans and coalesced shuffle partitions by compressed bytes, but a reading takes ten
times as much memory in a sort or hash table. Steps that buffer nearly all of their rows are
therefore repartitioned explicitly, which also moves partial aggregation out of the scan stage.
"""

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.wattline.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Below this row count, an extra task is not worth its startup overhead, even on an idle core.
_MIN_ROWS_PER_CORE = 20_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    setting = spark.conf.get(TASK_ROWS_SETTING, None)
    rows_per_task = DEFAULT_TASK_ROWS if setting is None else int(setting)
    if rows_per_task < 1:
        raise ValueError(
            f"{TASK_ROWS_SETTING} must be at least 1, not {rows_per_task}."
        )
    return rows_per_task


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the number of tasks needed to process ``tables`` and use the available cores.

    The tables are counted eagerly, which for plain Parquet reads only the file footers.
    """
    spark = tables[0].sparkSession
    total_rows = sum(table.count() for table in tables)
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS_PER_CORE
    )
    return max(math.ceil(total_rows / get_rows_per_task(spark)), usable_cores, 1)
