"""Boundary tests for time series operators, on inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tests.building import MONDAY, load, collect_sorted_rows, make_stored_readings, work
from wattline.functions.clock import DAY, HOUR
from wattline.operators import consumption, load_curves, sensor_faults, series
from wattline.schema import PLUG_KEY


def collect_single_plug_rows(df):
    return collect_sorted_rows(df.drop(*PLUG_KEY))


def test_session_spans_midnight_and_splits_on_gap_over_two_hours(spark):
    times = (DAY - HOUR, DAY + HOUR, DAY + 3 * HOUR + 1)
    readings = make_stored_readings(
        spark, [*(load(time, 20.0) for time in times), load(times[0], 5.0)]
    )
    assert collect_single_plug_rows(consumption.usage_sessions(readings)) == [
        (times[0], times[1], 2, 20.0, 20.0),
        (times[2], times[2], 1, 20.0, 20.0),
    ]
    assert collect_single_plug_rows(sensor_faults.reporting_gaps(readings)) == [
        (times[1], times[2], 7_201)
    ]


def test_resample_forward_fills_until_next_reading_or_max_age(spark):
    readings = make_stored_readings(
        spark, [load(1, 1.0), load(899, 2.0), load(1_800, 3.0)]
    )
    assert collect_single_plug_rows(series.resample_load(readings, max_age=900)) == [
        (900, 2.0, 1),
        (1_800, 3.0, 0),
        (2_700, 3.0, 900),
    ]


def test_latest_work_is_forward_filled_across_days(spark):
    loads = [load(time, 1.0) for time in (5, 20, 2 * DAY, 9 * DAY)]
    aligned_df = series.load_with_latest_work(
        make_stored_readings(spark, [*loads, work(10, 50.0), work(20, 2.0)])
    )
    assert [row[-2:] for row in collect_single_plug_rows(aligned_df)] == [
        (None, None),
        *[(20, 2.0)] * 3,
    ]


def test_max_counter_value_omits_energy_after_reset(spark):
    readings = make_stored_readings(
        spark,
        [work(day * DAY, kwh) for day, kwh in enumerate([100.0, 104.0, 0.0, 3.0])],
    )
    assert collect_sorted_rows(consumption.work_bias_per_house(readings)) == [
        (1, 104, 100, 7, 1, 3)
    ]
    assert [
        row[-1]
        for row in collect_single_plug_rows(consumption.cumulative_work(readings))
    ] == [0, 4, 4, 7]


def test_anomaly_lookback_window_is_exactly_one_day(spark):
    now = MONDAY + DAY + 100
    history = [load(now - DAY, 1.0), load(now - 1, 3.0)]
    readings = make_stored_readings(
        spark, [load(now - DAY - 1, 1e9), *history, load(now, 12.0)]
    )
    anomalies_df = sensor_faults.rolling_load_anomalies(readings, min_history=2)
    assert collect_single_plug_rows(anomalies_df) == [
        pytest.approx((now, 12.0, 2.0, 1.0, 10.0), rel=1e-12)
    ]


def test_daily_peak_breaks_ties_by_earliest_hour(spark):
    readings = make_stored_readings(
        spark, [load(0, 0.25), load(HOUR, 1.0), load(2 * HOUR, 1.0000005)]
    )
    assert collect_sorted_rows(
        load_curves.daily_peak_per_house(readings), "peak_hour_start"
    ) == [(HOUR,)]


def test_sparse_and_misdated_blocks_are_checked_against_neighbouring_blocks(spark):
    ids = [
        *range(20),
        2_000,
        2_001,
        *range(5_000, 5_020),
        *range(9_000, 9_020),
        20_000,
        20_001,
    ]
    misdated_ids = [3, 2_001, *range(5_000, 5_008), 20_001]
    readings = make_stored_readings(
        spark, [load(MONDAY + n - 365 * DAY * (n in misdated_ids), 1.0) for n in ids]
    )
    flagged_df = sensor_faults.misdated_readings(
        readings.withColumn("id", F.lit(ids)[F.col("id")])
    )
    assert collect_sorted_rows(
        flagged_df, "id", F.round(F.col("clock_error") / DAY)
    ) == [(n, -365) for n in misdated_ids]


def test_readings_without_reference_time_are_flagged_with_null_clock_error(spark):
    flagged_df = sensor_faults.misdated_readings(
        make_stored_readings(spark, [load(MONDAY, 1.0), load(5, 1.0)])
    )
    assert collect_sorted_rows(flagged_df, "id", "clock_error") == [
        (0, None),
        (1, None),
    ]
