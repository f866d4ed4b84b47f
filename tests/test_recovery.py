"""Tests that jobs recover from partial failures and keep scratch files on shared storage."""

from types import SimpleNamespace

import pytest

from tests.building import (
    inject_task_failures,
    load,
    messages,
    payload,
    collect_sorted_rows,
    make_stored_readings,
)
from tests.comparing import assert_matches_sql
from wattline.jobs.derived_tables import export_sorted_series
from wattline.jobs.exports import load_exports
from wattline.jobs.store import merge_messages, reshard_store
from wattline.queries import series
from wattline.session import get_checkpoint_folder, new_scratch_path, temporary_settings
from wattline.sources.database import ShardDatabase, create_embedded_database
from wattline.sources.store import ShardStore
from wattline.sources.tables import export_lines, stored_readings


def test_row_numbers_are_correct_after_task_failures(spark, small_tables, tmp_path):
    exported_df = export_sorted_series(
        inject_task_failures(stored_readings(spark, small_tables)), str(tmp_path)
    )
    assert_matches_sql(exported_df, series.EXPORT_SORTED_SERIES_SQL, small_tables)


def test_merge_retry_completes_partially_written_batch(spark, tmp_path):
    class InterruptedStore(ShardStore):
        def insert(self, readings):
            super().insert(readings.filter("shard < 2"))
            raise OSError("made-up crash")

    batch_df = messages(spark, (payload(i % 20) for i in range(25)))
    store = ShardStore(spark, f"{tmp_path}/store")
    store.create()
    with pytest.raises(OSError, match="made-up crash"):
        merge_messages(
            batch_df,
            InterruptedStore(spark, f"{tmp_path}/store"),
            f"{tmp_path}/rejects",
        )
    assert 0 < store.read().count() < 20
    merge_messages(batch_df, store, f"{tmp_path}/rejects")
    assert collect_sorted_rows(store.read(), "id") == [(i,) for i in range(20)]
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 5


def test_database_append_retries_on_duplicate_key(spark):
    readings = make_stored_readings(spark, [load(1, 1.0)] * 6).filter("shard = 0")
    url = create_embedded_database(spark).url
    read_calls = []

    class StaleFirstReadDatabase(ShardDatabase):
        def read_shard(self, shard):
            read_calls.append(shard)
            return super().read_shard(shard).filter(f"{len(read_calls)} > 1")

    database = ShardDatabase(spark, url, shards=1, writers_per_table=1)
    database.append(readings.filter("id = 0"))
    StaleFirstReadDatabase(spark, url, shards=1, writers_per_table=1).append(readings)
    assert len(read_calls) == 2 and collect_sorted_rows(
        database.read()
    ) == collect_sorted_rows(readings)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "test") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_are_reverted_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    with pytest.raises(KeyError), temporary_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf
