"""Test that compaction rewrites a store's files without changing its data."""

import math
import shutil

import pytest

from tests.building import (
    MONDAY,
    list_data_files,
    load,
    messages,
    payload,
    collect_sorted_rows,
    make_stored_readings,
)
from wattline.jobs.compaction import compact_store, with_file_numbers
from wattline.jobs.store import merge_messages
from wattline.sources.files import Location
from wattline.sources.store import ShardStore
from wattline.sources.tables import stored_readings
from wattline.streaming.reading_views import OnlinePeriodView


@pytest.fixture
def store(spark, tmp_path):
    fragmented_store = ShardStore(spark, f"{tmp_path}/store", shards=6)
    fragmented_store.fill(
        make_stored_readings(spark, [load(MONDAY, 1.0)] * 40).repartition(4)
    )
    return fragmented_store


def test_shard_row_counts_use_aggregate_pushdown(spark, store, monkeypatch):
    df_class = type(store.read())
    original_conf = spark.conf.getAll
    plans = []
    original_collect = df_class.collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_plan_and_collect)
    compact_store(store)
    assert plans and all("PushedAggregation: [COUNT(*)]" in plan for plan in plans)
    assert spark.conf.getAll == original_conf


def test_shard_row_counts_include_all_batches(spark, store):
    store.insert(
        make_stored_readings(spark, [load(None, None, (None, None, None))] * 7)
    )
    assert store.row_counts() == {0: 10, 1: 10, 2: 9, 3: 9, 4: 9}


def test_files_are_numbered_without_being_opened(store, tmp_path):
    compact_store(store, file_rows=5)
    contents = {file: file.read_bytes() for file in list_data_files(tmp_path / "store")}
    for file, content in contents.items():
        file.write_bytes(
            bytes(len(content))
        )  # Corrupt the file so that any scan would fail.
    numbered_df = with_file_numbers(store)
    for file, content in contents.items():
        file.write_bytes(content)
    assert collect_sorted_rows(numbered_df, "id", "file_no") == [
        (n, 1 + n // 25) for n in range(40)
    ]


def test_duplicate_file_names_do_not_duplicate_rows(store, tmp_path):
    compact_store(store)
    (batch_dir,) = (tmp_path / "store/shard=0").glob("batch=*")
    shutil.copytree(batch_dir, batch_dir.with_name("batch=copy"))
    assert collect_sorted_rows(
        with_file_numbers(store).drop("file_no")
    ) == collect_sorted_rows(store.read())


@pytest.mark.parametrize("count", [0, 3])
def test_compaction_and_numbering_handle_nulls_duplicates_and_empty_shards(
    spark, tmp_path, count
):
    df = make_stored_readings(spark, [(None,) * 6] * count)
    store = ShardStore(spark, f"{tmp_path}/shard=9/my store")
    store.fill(df.union(df))
    compact_store(store, file_rows=1)
    assert collect_sorted_rows(with_file_numbers(store)) == [
        (*row, n) for row in collect_sorted_rows(df) for n in (1, 2)
    ]


@pytest.mark.parametrize("renames", [0, 2, 5, 13])
def test_retry_does_not_lose_or_duplicate_rows(
    spark, store, tmp_path, monkeypatch, renames
):
    expected = collect_sorted_rows(store.read())
    original_move = Location.move_to
    completed_moves = []

    def move_or_fail(source, target):
        if len(completed_moves) == renames:
            raise OSError("made-up stop")
        completed_moves.append(original_move(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(Location, "move_to", move_or_fail)
        compact_store(store)
    for operation in (store.read, store.create) if renames else ():
        with pytest.raises(FileExistsError, match="cut short"):
            operation()
    compact_store(store)
    assert (
        collect_sorted_rows(store.read()) == expected
        and len(store.read().inputFiles()) == 5
    )

    merge_messages(
        messages(spark, [payload(39), payload(40)]), store, f"{tmp_path}/rejects"
    )
    assert collect_sorted_rows(store.read(), "id") == [(n,) for n in range(41)]


def test_view_does_not_double_count_compacted_rows(spark, store, tmp_path):
    expected = collect_sorted_rows(
        OnlinePeriodView(spark, f"{tmp_path}/old").catch_up(store.follow())
    )
    compact_store(store)
    with pytest.raises(ValueError, match="was rewritten"):
        OnlinePeriodView(spark, f"{tmp_path}/old").catch_up(store.follow())
    assert (
        collect_sorted_rows(
            OnlinePeriodView(spark, f"{tmp_path}/new").catch_up(store.follow())
        )
        == expected
    )
