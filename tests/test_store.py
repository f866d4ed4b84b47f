"""Tests for the file and JDBC sharded stores and their derived tables."""

import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import (
    MONDAY,
    list_data_files,
    load,
    messages,
    payload,
    collect_sorted_rows,
    make_stored_readings,
    work,
)
from wattline.functions.clock import DAY
from wattline.jobs import derived_tables
from wattline.jobs import store as store_jobs
from wattline.jobs.analyses import save_average_load
from wattline.session import temporary_settings
from wattline.sources.batch_tables import LayeredTable
from wattline.sources.database import (
    ShardDatabase,
    get_configured_database,
    create_embedded_database,
)
from wattline.sources.files import Location
from wattline.sources.journal import CommitLog
from wattline.sources.store import ShardStore
from wattline.sources.tables import stored_readings

SPARK_FAILURE = (Py4JJavaError, PySparkException)


@pytest.fixture
def store(spark, tmp_path):
    populated_store = ShardStore(spark, f"{tmp_path}/store")
    populated_store.fill(
        make_stored_readings(
            spark, [load(MONDAY, 1.0), load(MONDAY, 2.0), work(None, None)]
        )
    )
    return populated_store


def test_read_fails_on_missing_shard(spark, store):
    with pytest.raises(FileNotFoundError, match="should have shards 0 to 5"):
        ShardStore(spark, store.location.path, shards=6).read()


def test_read_fails_on_corrupt_file_regardless_of_session_config(
    spark, store, tmp_path
):
    (list_data_files(tmp_path)[0].parent / "part-x.parquet").write_text(
        "made-up damage"
    )
    with temporary_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(SPARK_FAILURE, match="part-x"):
            store.read().count()


def test_reshard_writes_independently_readable_shards(spark, store, tmp_path):
    resharded_df = store_jobs.reshard_store(
        store.read(), ShardStore(spark, f"{tmp_path}/new", 8)
    )
    for reading_id, shard in collect_sorted_rows(resharded_df, "id", "new_shard"):
        assert (reading_id,) in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/new/shard={shard}"), "id"
        )


def test_jobs_refuse_to_overwrite_source_store(store, tmp_path):
    with pytest.raises(FileExistsError, match="is not empty"):
        store_jobs.dedup_store(store.read(), store)
    with pytest.raises(ValueError, match="own input"):
        save_average_load(store.read(), str(tmp_path))
    assert store.read().count() == 3


def test_deduplication_is_idempotent(spark, small_tables, tmp_path):
    source_df = stored_readings(spark, small_tables)
    first_target = ShardStore(spark, f"{tmp_path}/once")
    second_target = ShardStore(spark, f"{tmp_path}/twice")
    duplicate_count = source_df.count() - source_df.select("id").distinct().count()
    assert store_jobs.dedup_store(source_df, first_target) == duplicate_count > 0
    assert store_jobs.dedup_store(first_target.read(), second_target) == 0


def test_merge_is_idempotent(spark, store, tmp_path):
    messages_df = messages(
        spark, [payload(0), payload(7, value=1), payload(7, value=2), "{}"]
    )
    for _ in range(2):
        store_jobs.merge_messages(messages_df, store, f"{tmp_path}/rejects")
        assert collect_sorted_rows(store.read(), "id", "value") == [
            (0, 1),
            (1, 2),
            (2, None),
            (7, 1),
        ]
        rejects = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/rejects"), "message_offset", "reason"
        )
        assert rejects == [(0, "duplicate"), (2, "duplicate"), (3, "missing")]


def test_statistics_are_saved_as_single_json_document(store, tmp_path):
    store_jobs.save_statistics(store.read(), f"{tmp_path}/statistics")
    (file,) = list_data_files(tmp_path / "statistics")
    assert json.loads(file.read_text()) == {
        "total_records": 3,
        "shard_distribution": {f"sensor_data_shard_{n}": int(n < 3) for n in range(5)},
        "num_shards": 5,
    }


def test_database_append_preserves_extreme_values_and_skips_existing_rows(spark):
    readings_df = make_stored_readings(
        spark, [load(2**40, 3.4e38), load(0, 1e-45), (None, None, -128, None, 0, 2**32)]
    )
    database = create_embedded_database(spark)
    with pytest.raises(SPARK_FAILURE, match="does not exist"):
        database.read()
    database.append(readings_df.limit(1))
    database.append(readings_df)
    assert collect_sorted_rows(database.read()) == collect_sorted_rows(readings_df)


def test_database_uses_session_jdbc_config_and_hides_password(spark):
    # Dummy credentials for this test.
    url = create_embedded_database(spark).url
    credentials = {"user": "app", "password": "made-up"}
    settings = {
        f"spark.wattline.jdbc.{key}": value
        for key, value in {"url": url, **credentials}.items()
    }
    with temporary_settings(spark, settings):
        database = get_configured_database(spark)
    assert (database.url, database.properties) == (
        url,
        credentials,
    ) and "made-up" not in repr(database)
    database.create()
    assert database.read().isEmpty()


def test_jdbc_read_partitions_are_balanced_despite_outlier_id(spark):
    readings_df = make_stored_readings(spark, [load(MONDAY, 1.0)] * 300).withColumns(
        {"id": F.expr("if(id = 0, 4294967295, id * 100000)"), "shard": F.lit(0)}
    )
    url = create_embedded_database(spark).url
    database = ShardDatabase(
        spark,
        url,
        shards=1,
        writers_per_table=1,
        rows_per_writer=110,
        rows_per_reader=50,
    )
    database.append(readings_df)
    partition_sizes = [
        size
        for _, size in database.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 70


def test_export_is_globally_sorted_in_filename_order(spark, small_tables, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        derived_tables.export_sorted_series(
            stored_readings(spark, small_tables), str(tmp_path)
        )
    for series in ("load", "work"):
        lines_per_file = [
            file.read_text().splitlines() for file in list_data_files(tmp_path / series)
        ]
        row_numbers = [
            int(line.split(",")[0])
            for _, *data_lines in lines_per_file
            for line in data_lines
        ]
        assert len(lines_per_file) > 1 and row_numbers == list(
            range(1, len(row_numbers) + 1)
        )


def test_daily_rerun_overwrites_only_target_day(spark, tmp_path):
    def make_two_day_readings(value):
        return make_stored_readings(
            spark, [load(MONDAY + DAY - 1, value), load(MONDAY + DAY, value)]
        )

    derived_tables.save_hourly_table(make_two_day_readings(1.0), str(tmp_path))
    hourly_df = derived_tables.save_hourly_table(
        make_two_day_readings(2.0), str(tmp_path), date(2024, 3, 5)
    )
    assert [
        mean for _, mean in collect_sorted_rows(hourly_df, "hour_start", "mean_value")
    ] == [1.0, 2.0]
    hourly_df = derived_tables.save_hourly_table(
        make_stored_readings(spark, []), str(tmp_path), date(2024, 3, 4)
    )
    assert collect_sorted_rows(hourly_df, "mean_value") == [(2.0,)]


def test_summary_updates_are_atomic_and_idempotent(spark, tmp_path):
    summary = derived_tables.PlugSummary(spark, str(tmp_path))
    first_df = make_stored_readings(spark, [load(1, 10.0)])
    second_df = make_stored_readings(spark, [load(2, 30.0), work(3, 4.0)])
    summary.apply(first_df, "monday")
    with pytest.raises(SPARK_FAILURE, match="made-up failure"):
        summary.apply(
            second_df.filter(F.raise_error("made-up failure").isNull()),
            "5 March/late: b",
        )
    assert collect_sorted_rows(summary.read()) == [(1, 1, 1, 1, 10.0, None, None)]

    restarted = derived_tables.PlugSummary(spark, str(tmp_path))
    for _ in range(2):
        restarted.apply(second_df, "5 March/late: b")
        restarted.apply(first_df, "monday")
    assert collect_sorted_rows(restarted.read()) == [(1, 1, 1, 2, 20.0, 4.0, 3)]


def test_layers_are_compacted_and_cleaned_up_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.delattr(Location, "_names")
    table = LayeredTable(spark, str(tmp_path), "id bigint, n bigint", sum_by_id)
    for batch_id in range(18):
        table.add(
            spark.range(batch_id % 3 + 1).withColumn("n", F.lit(1)), f"batch {batch_id}"
        )
    assert len(table.note()["layers"]) == len(list((tmp_path / "data").iterdir())) == 4

    reopened = LayeredTable(spark, str(tmp_path), table.columns, sum_by_id)
    assert collect_sorted_rows(reopened.read()) == [(0, 18), (1, 12), (2, 6)]
    assert reopened.has_batch("batch 3") and not reopened.has_batch("batch 18")


def test_commit_log_ignores_incomplete_commit(spark, tmp_path, monkeypatch):
    commit_log = CommitLog(Location(spark, str(tmp_path)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Location, "move_to")
        commit_log.commit("first", {})
    assert commit_log.find("first") is None
    commit_log.commit("second", {"n": 2})
    assert (
        commit_log.find("first"),
        commit_log.find("second")["n"],
        commit_log.size(),
    ) == (None, 2, 1)
