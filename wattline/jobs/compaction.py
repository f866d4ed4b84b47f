"""Compact a store's small files into larger ones, sorted for reads by property, plug and time.

New shards are staged alongside the old ones and swapped in by renaming. The store rejects reads
and writes while a swap is pending; rerunning the job completes it. Old files are archived under
``_replaced``, and their retention is left to the store's owner.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.plans.lookups import Lookup, salt
from wattline.plans.sizing import get_rows_per_task
from wattline.schema import STORE_SCHEMA
from wattline.sources.store import READ_ORDER, ShardStore

DEFAULT_FILE_ROWS = 10_000_000

# Each task's last file may be undersized. Writing several files per task keeps most files full.
_FILES_PER_TASK = 4

# Each large file gets its own task. Range boundaries are sampled, so leave headroom for error.
_LARGE_FILE_FILL = 0.8


def compact_store(store: ShardStore, file_rows: int = DEFAULT_FILE_ROWS) -> None:
    """Rewrite every shard, in one shuffle, as files of at most ``file_rows`` consecutive rows.

    Row values and shard assignments are preserved. Concurrent writes are not allowed.
    """
    if file_rows < 1:
        raise ValueError(f"A file must hold at least one row, not {file_rows}.")
    if not store.pending_swap.exists():
        _write_compacted(store, file_rows)
    swap_dir = store.pending_swap
    (swap_dir / "old").make_folder()
    for shard in (swap_dir / "new").children():
        if (store.location / shard).exists():
            (store.location / shard).move_to(swap_dir / "old" / shard)
        (swap_dir / "new" / shard).move_to(store.location / shard)
    archive_root = store.location / "_replaced"
    archive_root.make_folder()
    archive_dir = archive_root.new_child("compaction-")
    store.edition.write_text(archive_dir.name)
    swap_dir.move_to(archive_dir)


def with_file_numbers(store: ShardStore) -> DataFrame:
    """Read a compacted store and add ``file_no``, the 1-based file number within each shard."""
    rows = store.read().withColumn("file_name", F.col("_metadata.file_name"))
    # Spark file names contain the task's partition id and a per-task file counter.
    sort_keys = (
        F.regexp_extract("file_name", pattern, 1).cast("bigint")
        for pattern in (r"^part-(\d+)-", r"[.-]c(\d+)\.")
    )
    file_no = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys))
    files = store.files().distinct().withColumn("file_no", file_no)
    numbered = Lookup(files, ["shard", "file_name"]).attach(rows, salt("id"))
    return numbered.select(*STORE_SCHEMA.fieldNames(), "file_no")


def _write_compacted(store: ShardStore, file_rows: int) -> None:
    initial_batches = store.batches()
    readings = store.read()
    staging_dir = store.location.new_child("_draft-")
    compacted = ShardStore(store.spark, (staging_dir / "new").path, store.shards)
    compacted.write_compacted(
        _partition_by_range(readings, store.row_counts(), file_rows), file_rows
    )
    if store.batches() != initial_batches:
        staging_dir.discard()
        raise ValueError(
            f"Stop whatever writes to {store.location.path} before compacting it."
        )
    staging_dir.move_to(store.pending_swap)


def _partition_by_range(
    readings: DataFrame, counts: dict[int, int], file_rows: int
) -> DataFrame:
    """Range-partition each shard so that a partition holds a few small files or one large file."""
    target_rows = min(
        file_rows * _FILES_PER_TASK, get_rows_per_task(readings.sparkSession)
    )
    rows_per_partition = max(target_rows, file_rows * _LARGE_FILE_FILL)

    def repartition_shard(shard: int, row_count: int) -> DataFrame:
        num_partitions = (
            math.ceil(row_count / rows_per_partition) if row_count > file_rows else 1
        )
        return readings.filter(F.col("shard").eqNullSafe(shard)).repartitionByRange(
            num_partitions, *READ_ORDER
        )

    shard_dfs = [repartition_shard(*item) for item in counts.items()]
    return reduce(DataFrame.union, shard_dfs) if shard_dfs else readings
