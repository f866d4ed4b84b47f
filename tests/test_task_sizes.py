"""Tests that task count, rather than task size, scales with row count without changing results."""

import math
import uuid

import pytest

from tests.building import (
    MONDAY,
    list_data_files,
    load,
    collect_sorted_rows,
    make_stored_readings,
    work,
)
from wattline.jobs.compaction import compact_store
from wattline.queries.catalog import all_queries
from wattline.session import temporary_settings
from wattline.sources.store import ShardStore
from wattline.sources.tables import export_lines, sensor_messages, stored_readings
from wattline.streaming.reading_views import LoadWorkPairView

TASKS = 23


def run_with_small_tasks(spark, input_dfs, action):
    """Run ``action`` with rows per task set to 1/`TASKS` of the total rows in ``input_dfs``.

    Return its result and the number of executed stages with at least `TASKS` tasks.
    """
    rows_per_task = math.ceil(sum(df.count() for df in input_dfs) / TASKS)
    settings = {
        "spark.wattline.taskRows": str(rows_per_task),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with temporary_settings(spark, settings):
            result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    return result, sum(
        stage.numTasks >= TASKS for stage in stages if stage.numCompletedTasks
    )


def up_to_rounding(cell):
    return pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell


@pytest.mark.parametrize(
    "name, tables, large_steps",
    [
        ("frozen_load_periods", [stored_readings], 3),
        ("usage_sessions", [stored_readings], 3),
        ("house_load_forecast", [stored_readings], 1),
        ("co_switching_plug_groups", [stored_readings], 1),
        ("correlated_plug_pairs", [stored_readings], 1),
        ("daily_peak_per_house", [stored_readings], 1),
        ("fleet_peak_contribution", [stored_readings], 1),
        ("hour_of_day_profile", [stored_readings], 1),
        ("hourly_house_load", [stored_readings], 1),
        ("median_load_forecast", [stored_readings], 1),
        ("similar_houses", [stored_readings], 1),
    ],
)
def test_large_stage_task_count_scales_with_row_count(
    spark, small_tables, name, tables, large_steps
):
    def run_query():
        return collect_sorted_rows(all_queries()[name].run(spark, small_tables))

    rows, stage_count = run_with_small_tasks(
        spark, [read(spark, small_tables) for read in tables], run_query
    )
    assert stage_count == large_steps
    assert rows and rows == [tuple(map(up_to_rounding, row)) for row in run_query()]


def test_compaction_sorts_one_large_file_per_task(spark, tmp_path):
    readings_df = make_stored_readings(
        spark, [load(MONDAY + second, 1.0) for second in range(2_000)]
    )
    store = ShardStore(spark, f"{tmp_path}/store")
    store.fill(readings_df)
    run_with_small_tasks(
        spark, [readings_df], lambda: compact_store(store, file_rows=100)
    )
    for shard in range(5):
        task_ids = [
            file.name.split("-")[1]
            for file in list_data_files(tmp_path / f"store/shard={shard}")
        ]
        assert len(task_ids) == len(set(task_ids)) == 5
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(readings_df)


def test_load_work_pair_task_count_scales_with_batch_size(spark, tmp_path):
    timestamps = range(MONDAY, MONDAY + 30_000, 30)
    batch_df = make_stored_readings(
        spark,
        [make_reading(ts, 1.0) for ts in timestamps for make_reading in (load, work)],
    )
    partitioned_view, baseline_view = (
        LoadWorkPairView(spark, f"{tmp_path}/{name}") for name in ("spread", "plain")
    )
    _, stage_count = run_with_small_tasks(
        spark, [batch_df], lambda: partitioned_view.apply(batch_df, "first")
    )
    baseline_view.apply(batch_df, "first")
    assert stage_count >= 3
    for table in ("result", "seen_readings"):
        assert len(list_data_files(tmp_path / "spread" / table)) == TASKS
    assert (
        collect_sorted_rows(partitioned_view.read())
        == collect_sorted_rows(baseline_view.read())
        and baseline_view.read().count() == 2_997
    )
