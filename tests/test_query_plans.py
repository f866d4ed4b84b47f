"""Tests for physical plan properties that results and timings on small data cannot reveal."""

import contextlib
import io
import re

import pytest

from wattline.operators import energy, exports, messages, sensor_faults
from wattline.queries.catalog import all_queries
from wattline.session import temporary_settings
from wattline.sources.tables import (
    export_lines,
    sensor_messages,
    repartition_if_small,
    stored_readings,
)

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_LIMIT_BYTES = 8000


def explain_plan(df, mode="formatted"):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "analysis, code",
    [(energy.average_load_per_plug, 1), (energy.total_work_per_house, 0)],
)
def test_core_analyses_use_column_pruning_pushdown_and_partial_aggregation(
    spark, small_tables, analysis, code
):
    plan = explain_plan(analysis(stored_readings(spark, small_tables)))
    assert f"EqualTo(property,{code})" in plan and "partial_" in plan
    assert "ReadSchema: struct<value:float,property:int,plug_id:bigint," in plan
    assert "RoundRobin" not in plan


def test_null_filters_are_pushed_down(spark, small_tables):
    plan = explain_plan(
        sensor_faults.reporting_gaps(stored_readings(spark, small_tables))
    )
    assert "IsNotNull(timestamp)" in plan


def test_filtering_on_validation_result_does_not_reparse_payload(spark, small_tables):
    validated_df = messages.check_messages(sensor_messages(spark, small_tables))
    assert (
        explain_plan(messages.deduplicate_messages(validated_df)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_repartitions_only_tables_too_small_to_use_all_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism

    def is_shuffled(num_files, **kwargs):
        path = f"{tmp_path}/table of {num_files}"
        spark.range(1000, numPartitions=num_files).write.parquet(path, mode="ignore")
        return "Exchange" in explain_plan(
            repartition_if_small(spark.read.parquet(path), "id", **kwargs)
        )

    assert is_shuffled(num_files=1) == (num_cores > 1)
    assert not is_shuffled(num_files=1, core_bytes=1) and not is_shuffled(
        num_files=num_cores
    )


def test_parser_codegen_stays_within_jit_method_limit(spark, small_tables):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        exports_df = exports.coerce_readings(
            exports.extract_data_rows(export_lines(spark, small_tables))
        )
        messages_df = messages.check_messages(sensor_messages(spark, small_tables))
        for df in (exports_df, messages_df):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) <= JIT_METHOD_LIMIT_BYTES


@pytest.mark.parametrize(
    "name",
    [
        "counter_resets",
        "time_weighted_load_per_plug",
        "load_work_consistency",
        "load_with_latest_work",
        "resample_load",
        "top_plugs_per_house",
        "load_summary_per_house",
        "load_ecdf_per_house",
        "standby_load_per_household",
        "energy_rollup",
    ],
)
def test_plan_branches_reuse_single_scan(spark, small_tables, name):
    result_df = all_queries()[name].run(spark, small_tables)
    result_df.collect()
    final_plan = explain_plan(result_df, "simple").split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert not any(node in final_plan for node in ("Cartesian", "NestedLoop", "Python"))
