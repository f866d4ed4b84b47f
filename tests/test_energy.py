"""Test the core analyses and statistics on datasets small enough to verify by hand."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    list_data_files,
    make_df,
    load,
    collect_sorted_rows,
    make_stored_readings,
    work,
)
from tests.comparing import assert_matches_sql
from wattline.jobs.analyses import analyse_sample, save_average_load, save_total_work
from wattline.operators import distributions, energy, load_levels
from wattline.queries import patterns
from wattline.schema import READING_SCHEMA
from wattline.sources.samples import generate_load_readings, generate_work_readings
from wattline.sources.tables import stored_readings


@pytest.fixture(scope="module")
def readings(spark):
    """Return readings that cover edge cases.

    Includes a null value, a plug ID shared by two households, a counter reset, an unknown
    property and a null house ID.
    """
    return make_stored_readings(
        spark,
        [
            load(100, 10),
            load(101, 30),
            load(102, None),
            load(100, 50, (1, 2, 1)),
            work(100, 9),
            work(200, 2),
            work(100, 4, (1, 2, 1)),
            work(100, 7, (2, 1, 1)),
            (100, 99, 2, 1, 1, 2),
            load(100, 8, (None, 1, 1)),
        ],
    )


@pytest.fixture(scope="module")
def times(spark):
    rows = [("a", time) for time in (1, 2, 2, 3, 4, 5, 6, 7, 8, 30)]
    return make_df(spark, rows, "g string, t double")


@pytest.mark.parametrize("partitions", [None, 7])
def test_average_load_is_saved_sorted_with_a_header(readings, tmp_path, partitions):
    save_total_work(readings, str(tmp_path))
    save_average_load(readings, str(tmp_path), partitions)
    assert "".join(
        file.read_text() for file in list_data_files(tmp_path)
    ).splitlines() == [
        "house_id,household_id,plug_id,average_load",
        ",1,1,8.0",
        "1,1,1,20.0",
        "1,2,1,50.0",
    ]


def test_work_uses_max_counter_value_even_after_reset(readings, tmp_path):
    assert collect_sorted_rows(energy.latest_work_per_plug(readings))[0] == (
        1,
        1,
        1,
        9.0,
        200,
    )
    assert collect_sorted_rows(save_total_work(readings, str(tmp_path))) == [
        (1, 13.0),
        (2, 7.0),
    ]


def test_result_counts_treat_null_as_a_key(readings):
    assert collect_sorted_rows(energy.result_counts(readings)) == [(10, 3, 2)]


def test_sample_counter_equals_cumulative_sum(spark):
    counter = itertools.accumulate(0.1 + n % 10 * 0.05 for n in range(0, 1_000, 2))
    work_df = generate_work_readings(spark)
    assert [value for _, value in collect_sorted_rows(work_df, "id", "value")] == list(
        map(np.float32, counter)
    )
    for sample_df in (work_df, generate_load_readings(spark)):
        assert sample_df.schema.simpleString() == READING_SCHEMA.simpleString()


def test_default_sample_produces_expected_results(spark):
    results = collect_sorted_rows(analyse_sample(spark))
    assert len(results) == 16
    assert results[0] == ("average_load", 2, 1, 1, pytest.approx(353.030303))
    assert results[-1] == ("total_work", 1, None, None, 2215.500045776367)


def test_summary_uses_population_stddev_and_interpolated_percentiles(times):
    (summary,) = distributions.summarize(times, ["g"], "t").collect()
    assert summary[1:] == pytest.approx((10, 6.8, 8.034924, 1, 30, 10.2, 20.1, 28.02))


def test_box_stats_returns_quartiles_whiskers_and_outliers(times):
    stats_df = distributions.box_stats(times, ["g"], "t", list_outliers=True)
    assert collect_sorted_rows(stats_df) == [("a", 2.25, 4.5, 6.75, 1, 8, [30])]


def test_whiskers_are_clamped_to_quartiles(spark):
    df = make_df(spark, [(1, x) for x in (0, 0, 0, 100)], "g int, x double")
    assert collect_sorted_rows(distributions.box_stats(df, ["g"], "x")) == [
        (1, 0, 0, 25, 0, 25, 1)
    ]


def test_ecdf_assigns_distinct_probabilities_to_ties(times):
    assert collect_sorted_rows(distributions.ecdf(times, ["g"], "t"), "t", "cdf")[
        1:3
    ] == [(2, 0.2), (2, 0.3)]


def test_ecdf_ranks_skewed_value_across_partitions(spark):
    df = spark.range(95_001).select(F.lit(1).alias("g"), F.lit(0.0).alias("x"))
    ecdf_df = distributions.ecdf(df, ["g"], "x").withColumn(
        "task", F.spark_partition_id()
    )
    row_count, distinct_ranks, max_rank, partition_count = ecdf_df.agg(
        F.count("*"),
        F.count_distinct("row_no"),
        F.max("row_no"),
        F.count_distinct("task"),
    ).first()
    assert row_count == distinct_ranks == max_rank == 95_001 and partition_count > 2


@pytest.mark.parametrize(
    "refine, sql",
    [
        (load_levels.clipped_average_load, patterns.CLIPPED_AVERAGE_LOAD_SQL),
        (load_levels.plug_power_levels, patterns.PLUG_POWER_LEVELS_SQL),
    ],
    ids=["clipping", "levels"],
)
def test_plugs_exceeding_collect_limit_match_reference_sql(
    spark, small_tables, refine, sql
):
    result_df = refine(stored_readings(spark, small_tables), max_gathered=100)
    assert_matches_sql(result_df, sql, small_tables)
