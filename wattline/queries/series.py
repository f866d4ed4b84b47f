"""Per-plug time series queries: resampling, alignment, aggregation and fault detection."""

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs import derived_tables
from wattline.operators import consumption, sensor_faults, series
from wattline.queries.shared_sql import PLUG_KEY_SQL, SERIES_CTE
from wattline.session import new_scratch_path
from wattline.sources.tables import stored_readings


def export_sorted_series(spark: SparkSession, folder: str) -> DataFrame:
    """Export the load and work series separately as CSV, sorted by plug and timestamp."""
    output_path = new_scratch_path(spark, "series")
    return derived_tables.export_sorted_series(
        stored_readings(spark, folder), output_path
    )


EXPORT_SORTED_SERIES_SQL = f"""
    SELECT ['work', 'load'][property + 1] AS series,
           row_number() OVER (
               PARTITION BY property
               ORDER BY house_id NULLS FIRST, household_id NULLS FIRST, plug_id NULLS FIRST,
                        timestamp NULLS FIRST, id, shard) AS row_no,
           {PLUG_KEY_SQL}, timestamp, id, shard, value
    FROM shard_readings WHERE property IN (0, 1)"""


def downsample_to_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings per plug and hour and write them to a table partitioned by day."""
    output_path = new_scratch_path(spark, "hourly")
    return derived_tables.save_hourly_table(stored_readings(spark, folder), output_path)


DOWNSAMPLE_TO_HOURLY_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, property, timestamp // 3600 * 3600 AS hour_start, count(*) AS readings,
           avg(value::DOUBLE) AS mean_value, min(value) AS min_value, max(value) AS max_value,
           arg_max(value, timestamp) AS last_value
    FROM series GROUP BY ALL"""


def resample_load(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each plug's load to 15-minute intervals, forward-filling for up to two hours."""
    return series.resample_load(stored_readings(spark, folder))


RESAMPLE_LOAD_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, grid_time, arg_max(value, timestamp) AS value,
           grid_time - max(timestamp) AS age_seconds
    FROM (SELECT *,
                 unnest(range((timestamp + 899) // 900 * 900, timestamp + 7201, 900)) AS grid_time
          FROM loads)
    GROUP BY {PLUG_KEY_SQL}, grid_time"""


def load_with_latest_work(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each load reading to its plug's most recent work reading."""
    return series.load_with_latest_work(stored_readings(spark, folder))


LOAD_WITH_LATEST_WORK_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, l.timestamp, l.value AS load_value,
           w.timestamp AS work_timestamp, w.value AS work_value
    FROM loads l ASOF LEFT JOIN works w USING ({PLUG_KEY_SQL}, timestamp)"""


def running_work(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative energy consumption across the fleet."""
    return consumption.cumulative_work(stored_readings(spark, folder))


RUNNING_WORK_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, timestamp, greatest(coalesce(step, 0), 0) AS increment,
           (sum(increment) OVER (ORDER BY timestamp, {PLUG_KEY_SQL}))::FLOAT AS cumulative_work
    FROM works"""


def daily_energy_per_household(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily energy use per household, correcting for initial counter values and resets."""
    return consumption.daily_energy_per_household(stored_readings(spark, folder))


DAILY_ENERGY_PER_HOUSEHOLD_SQL = f"""
    WITH {SERIES_CTE}
    SELECT house_id, household_id, timestamp // 86400 * 86400 AS day_start,
           sum(greatest(step, 0)) AS energy_kwh, count(*) FILTER (step < 0) AS resets,
           count(DISTINCT plug_id) AS plugs
    FROM works WHERE step IS NOT NULL GROUP BY ALL"""


def top_plugs_per_house(spark: SparkSession, folder: str) -> DataFrame:
    """Return each house's top three plugs by energy use, with their share of the total."""
    return consumption.top_plugs_per_house(stored_readings(spark, folder))


TOP_PLUGS_PER_HOUSE_SQL = f"""
    WITH {SERIES_CTE}
    SELECT house_id,
           (row_number() OVER (PARTITION BY house_id
                               ORDER BY energy_kwh DESC, household_id, plug_id))::INTEGER AS place,
           household_id, plug_id, energy_kwh,
           energy_kwh / nullif(sum(energy_kwh) OVER (PARTITION BY house_id), 0) AS share
    FROM (SELECT {PLUG_KEY_SQL}, sum(greatest(coalesce(step, 0), 0)) AS energy_kwh FROM works GROUP BY ALL)
    QUALIFY place <= 3"""


def work_bias_per_house(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how initial values and resets bias each house's counters relative to actual use."""
    return consumption.work_bias_per_house(stored_readings(spark, folder))


WORK_BIAS_PER_HOUSE_SQL = f"""
    WITH {SERIES_CTE}
    SELECT house_id, sum(top) AS greatest_work, sum(start) AS starting_work,
           sum(rises) AS energy_kwh, sum(falls)::BIGINT AS resets,
           energy_kwh - (greatest_work - starting_work) AS hidden_by_resets
    FROM (SELECT {PLUG_KEY_SQL}, max(value::DOUBLE) AS top, arg_min(value::DOUBLE, timestamp) AS start,
                 sum(greatest(coalesce(step, 0), 0)) AS rises, count(*) FILTER (step < 0) AS falls
          FROM works GROUP BY ALL)
    GROUP BY house_id"""


def time_weighted_load_per_plug(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-weighted average load per plug."""
    return consumption.time_weighted_load_per_plug(stored_readings(spark, folder))


TIME_WEIGHTED_LOAD_PER_PLUG_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, coalesce(sum(held), 0)::BIGINT AS covered_seconds,
           sum(previous_value::DOUBLE * held) / sum(held) AS weighted_load
    FROM loads GROUP BY ALL"""


def standby_load_per_household(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each household's standby load and its share of the average load."""
    return consumption.standby_load_per_household(stored_readings(spark, folder))


STANDBY_LOAD_PER_HOUSEHOLD_SQL = f"""
    WITH {SERIES_CTE}
    SELECT house_id, household_id, count(*) AS plugs, sum(standby) AS standby_load,
           sum(mean) AS average_load,
           CASE WHEN average_load > 0 THEN standby_load / average_load END AS standby_share
    FROM (SELECT {PLUG_KEY_SQL}, quantile_cont(value::DOUBLE, 0.1) AS standby, avg(value::DOUBLE) AS mean
          FROM loads GROUP BY ALL)
    GROUP BY house_id, household_id"""


def usage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each plug's load readings into periods when its appliance was on."""
    return consumption.usage_sessions(stored_readings(spark, folder))


USAGE_SESSIONS_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, min(timestamp) AS session_start, max(timestamp) AS session_end,
           count(*) AS readings, avg(value::DOUBLE) AS mean_load, max(value) AS peak_load
    FROM (SELECT *, count(*) FILTER (previous_value < 20 OR timestamp - previous_timestamp > 7200)
                        OVER (PARTITION BY {PLUG_KEY_SQL} ORDER BY timestamp) AS session
          FROM loads WHERE value >= 20)
    GROUP BY {PLUG_KEY_SQL}, session"""


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than two hours between a plug's consecutive readings."""
    return sensor_faults.reporting_gaps(stored_readings(spark, folder))


REPORTING_GAPS_SQL = f"""
    SELECT {PLUG_KEY_SQL}, lag(timestamp) OVER (PARTITION BY {PLUG_KEY_SQL} ORDER BY timestamp) AS gap_start,
           timestamp AS gap_end, gap_end - gap_start AS gap_seconds
    FROM shard_readings
    WHERE house_id IS NOT NULL AND household_id IS NOT NULL AND plug_id IS NOT NULL
      AND timestamp IS NOT NULL
    QUALIFY gap_seconds > 7200"""


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings where a plug's work counter decreased."""
    return sensor_faults.counter_resets(stored_readings(spark, folder))


COUNTER_RESETS_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, timestamp, value, previous_timestamp, previous_value FROM works WHERE step < 0"""


def frozen_load_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of at least six hours where a plug's load was stuck at one non-zero value."""
    return sensor_faults.frozen_load_periods(stored_readings(spark, folder))


FROZEN_LOAD_PERIODS_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, min(timestamp) AS period_start, max(timestamp) AS period_end,
           count(*) AS readings, value
    FROM (SELECT *, count(*) FILTER (step <> 0) OVER (PARTITION BY {PLUG_KEY_SQL} ORDER BY timestamp) AS run
          FROM loads)
    GROUP BY {PLUG_KEY_SQL}, run, value
    HAVING value <> 0 AND readings >= 6 AND period_end - period_start >= 21600"""


def load_work_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the energy integrated from each plug's load with the energy its counter reports."""
    return sensor_faults.load_work_consistency(stored_readings(spark, folder))


LOAD_WORK_CONSISTENCY_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, sum(previous_value::DOUBLE * held) FILTER (property = 1) / 3600000 AS load_kwh,
           sum(greatest(step, 0)) FILTER (property = 0 AND step IS NOT NULL) AS counter_kwh,
           load_kwh / nullif(counter_kwh, 0) AS ratio
    FROM series GROUP BY {PLUG_KEY_SQL}"""


def misdated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose timestamp differs by more than a day from those of nearby ids."""
    return sensor_faults.misdated_readings(stored_readings(spark, folder))


MISDATED_READINGS_SQL = f"""
    WITH blocks AS (
        SELECT id // 1024 AS block,
               CASE WHEN count(*) >= 10
                     AND quantile_cont(timestamp, 0.75) - quantile_cont(timestamp, 0.25) <= 86400
                    THEN floor(median(timestamp))::BIGINT END AS time
        FROM shard_readings WHERE timestamp IS NOT NULL GROUP BY block),
    bounds AS (
        SELECT block, last_value(time IGNORE NULLS) OVER (ORDER BY block) AS earliest,
               last_value(time IGNORE NULLS) OVER (ORDER BY block DESC) AS latest
        FROM blocks)
    SELECT id, shard, {PLUG_KEY_SQL}, timestamp,
           CASE WHEN abs(timestamp - closest) > 86400 THEN closest END AS expected_timestamp,
           timestamp - expected_timestamp AS clock_error
    FROM (SELECT *, least(greatest(timestamp, earliest), latest) AS closest
          FROM shard_readings JOIN bounds ON block = id // 1024 WHERE timestamp IS NOT NULL)
    WHERE expected_timestamp IS NOT NULL OR (earliest IS NULL OR latest IS NULL)
      AND (abs(timestamp - coalesce(earliest, latest)) <= 86400) IS NOT TRUE"""


def rolling_load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect load anomalies using a rolling z-score over each plug's previous 24 hours."""
    return sensor_faults.rolling_load_anomalies(stored_readings(spark, folder))


ROLLING_LOAD_ANOMALIES_SQL = f"""
    WITH {SERIES_CTE}
    SELECT {PLUG_KEY_SQL}, timestamp, value, avg(value::DOUBLE) OVER history AS history_mean,
           stddev_pop(value::DOUBLE) OVER history AS history_std,
           (value - history_mean) / nullif(history_std, 0) AS z_score
    FROM loads
    WINDOW history AS (
        PARTITION BY {PLUG_KEY_SQL} ORDER BY timestamp RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history >= 12 AND history_std > 0.01 AND abs(z_score) > 4.5"""
