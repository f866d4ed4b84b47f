"""Tests that streaming results match batch results across batch sizes, crashes and replays."""

import math
import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    MONDAY,
    crash_after_second_call,
    list_data_files,
    load,
    messages,
    payload,
    collect_sorted_rows,
    make_stored_readings,
    work,
)
from tests.comparing import assert_matches_sql
from wattline.functions.clock import HOUR
from wattline.operators.messages import encode_messages
from wattline.queries import live
from wattline.schema import READING_FIELDS
from wattline.sources.store import ShardStore
from wattline.sources.tables import open_message_topic, sensor_messages, stored_readings
from wattline.streaming import message_views, reading_views


def subscribe_in_four_batches(spark, data_dir):
    return open_message_topic(spark, data_dir).subscribe(
        sensor_messages(spark, data_dir).count() // 4 + 1
    )


MESSAGE_VIEWS = {
    message_views.AverageLoadView: live.STREAM_AVERAGE_LOAD_PER_PLUG_SQL,
    message_views.TotalWorkView: live.STREAM_TOTAL_WORK_PER_HOUSE_SQL,
    message_views.IngestMonitorView: live.STREAM_INGEST_MONITOR_SQL,
    message_views.LoadAlertView: live.STREAM_LOAD_ALERTS_SQL,
    message_views.SilentPlugView: live.STREAM_SILENT_PLUG_ALERTS_SQL,
}
READING_VIEWS = {
    reading_views.SlidingHouseLoadView: live.STREAM_SLIDING_HOUSE_LOAD_SQL,
    reading_views.PlugStateView: live.STREAM_CURRENT_PLUG_STATE_SQL,
    reading_views.OnlinePeriodView: live.STREAM_HOUSE_ONLINE_PERIODS_SQL,
    reading_views.LoadWorkPairView: live.STREAM_LOAD_WORK_PAIRS_SQL,
}


@pytest.mark.parametrize("kind", [*MESSAGE_VIEWS, *READING_VIEWS])
def test_view_recovers_from_crash_and_writes_incrementally(
    spark, small_tables, tmp_path, kind
):
    readings_df = stored_readings(spark, small_tables)
    if kind in MESSAGE_VIEWS:
        feed = subscribe_in_four_batches(spark, small_tables)
        single_row_df = messages(spark, [payload(1)], 10**7)
    else:
        store = ShardStore(spark, f"{tmp_path}/store")
        store.fill(readings_df)
        feed = store.follow(batch_files=1)
        single_row_df = make_stored_readings(spark, [load(MONDAY, 1.0)])
    options = {
        message_views.LoadAlertView: {"history": readings_df},
        message_views.SilentPlugView: {"max_silence": HOUR // 2},
    }.get(kind, {})

    failing_view, view = (kind(spark, f"{tmp_path}/view", **options) for _ in range(2))
    with crash_after_second_call(failing_view, "apply"):
        failing_view.catch_up(feed)
    assert_matches_sql(
        view.catch_up(feed), (MESSAGE_VIEWS | READING_VIEWS)[kind], small_tables
    )

    def snapshot_files():
        return {
            (file, file.stat().st_mtime_ns)
            for file in list_data_files(tmp_path / "view")
        }

    before = snapshot_files()
    view.apply(single_row_df, "one-row")
    assert before < snapshot_files()
    assert (
        sum(pq.read_metadata(file).num_rows for file, _ in snapshot_files() - before)
        <= 4
    )


def view_results_per_batch(spark, base_dir, view_class, *batches):
    store = ShardStore(spark, f"{base_dir}/store")
    view = view_class(spark, f"{base_dir}/view")
    for readings in batches:
        store.insert(make_stored_readings(spark, readings))
        yield collect_sorted_rows(view.catch_up(store.follow()))


def test_late_row_merges_two_online_periods(spark, tmp_path):
    batches = [load(0, 1.0), load(4 * HOUR, 1.0)], [work(2 * HOUR, None)]
    view_class = reading_views.OnlinePeriodView
    before, after = view_results_per_batch(spark, tmp_path, view_class, *batches)
    assert before == [(1, 0, 0, 1), (1, 4 * HOUR, 4 * HOUR, 1)]
    assert after == [(1, 0, 4 * HOUR, 3)]


def test_late_row_does_not_overwrite_newer_plug_state(spark, tmp_path):
    batches = [work(200, 0.5)], [work(100, 90.0), load(50, 7.0)]
    _, after = view_results_per_batch(
        spark, tmp_path, reading_views.PlugStateView, *batches
    )
    assert after == [(1, 1, 1, 50, 7.0, 200, 0.5)]


def test_silent_plug_alert_is_raised_after_timeout_and_cleared_by_same_plug(
    spark, tmp_path
):
    view = message_views.SilentPlugView(spark, str(tmp_path), max_silence=100)

    def send_and_collect_alerts(second, plug_id):
        view.apply(
            messages(spark, [payload(second, plug_id=plug_id)], second), str(second)
        )
        return collect_sorted_rows(view.read(), "plug_id", "raised_at", "cleared_at")

    assert send_and_collect_alerts(0, plug_id=1) == []
    assert send_and_collect_alerts(100, plug_id=2) == []
    assert send_and_collect_alerts(101, plug_id=2) == [(1, MONDAY + 100, None)]
    assert send_and_collect_alerts(150, plug_id=1) == [(1, MONDAY + 100, MONDAY + 150)]
    notifications = collect_sorted_rows(
        view.notices(), "noticed_at", "plug_id", "is_silent"
    )
    assert notifications == [(MONDAY + 101, 1, True), (MONDAY + 150, 1, False)]


def test_far_future_timestamp_does_not_trigger_alerts(spark, tmp_path):
    view = message_views.SilentPlugView(spark, str(tmp_path), max_silence=100)
    view.apply(messages(spark, (payload(n, plug_id=n) for n in range(5))), "healthy")
    future_sent_at = F.col("sent_at") + F.expr("INTERVAL 1 YEAR")
    future_df = messages(spark, [payload(9, plug_id=9)], 5).withColumn(
        "sent_at", future_sent_at
    )
    view.apply(future_df, "odd")
    assert view.read().isEmpty() and view.notices().isEmpty()


def test_recovery_is_reported_even_if_plug_times_out_again(spark, tmp_path):
    def make_plug_messages(plug_id, start_offset, count=1):
        return messages(
            spark,
            (payload(start_offset + n, plug_id=plug_id) for n in range(count)),
            start_offset,
        )

    view = message_views.SilentPlugView(spark, str(tmp_path), max_silence=100)
    view.apply(make_plug_messages(1, 0), "heard")
    view.apply(make_plug_messages(2, 200, count=3), "silent")
    view.apply(
        make_plug_messages(1, 210).union(make_plug_messages(2, 400, count=9)),
        "back and gone",
    )
    notifications = collect_sorted_rows(
        view.notices().filter("plug_id = 1"), "noticed_at", "is_silent"
    )
    assert notifications == [
        (MONDAY + 202, True),
        (MONDAY + 408, False),
        (MONDAY + 408, True),
    ]


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_replay_respects_rate_limit_and_delivers_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source_rows = collect_sorted_rows(stored_readings(spark, data_dir), *READING_FIELDS)
    replayed_rows = collect_sorted_rows(live.paced_replay(spark, data_dir))
    assert [row[:-1] for row in replayed_rows] == source_rows
    assert max(Counter(row[-1] for row in replayed_rows).values()) <= math.ceil(
        len(source_rows) / 4
    )
