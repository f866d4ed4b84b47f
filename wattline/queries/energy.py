"""Average load, total work and load distribution queries over the readings as stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs import analyses
from wattline.jobs.derived_tables import PlugSummary, save_load_sample
from wattline.operators import distributions, energy, estimates
from wattline.queries.shared_sql import (
    KNOWN_LOADS_CTE,
    PLUG_KEY_SQL,
    box_sql,
    summary_sql,
)
from wattline.schema import DEFAULT_SHARDS, LOAD, PLUG_KEY
from wattline.session import new_scratch_path
from wattline.sources.tables import stored_readings


def average_load_per_plug(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average load per plug, write it as sorted CSV and read it back."""
    output_path = new_scratch_path(spark, "average-load")
    return analyses.save_average_load(stored_readings(spark, folder), output_path)


AVERAGE_LOAD_PER_PLUG_SQL = f"""
    SELECT {PLUG_KEY_SQL}, avg(value::DOUBLE) AS average_load
    FROM shard_readings WHERE property = 1 GROUP BY ALL"""


def latest_work_per_plug(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plug's maximum work counter value and latest work reading timestamp."""
    return energy.latest_work_per_plug(stored_readings(spark, folder))


LATEST_WORK_PER_PLUG_SQL = f"""
    SELECT {PLUG_KEY_SQL}, max(value) AS latest_work, max(timestamp) AS latest_timestamp
    FROM shard_readings WHERE property = 0 GROUP BY ALL"""


def total_work_per_house(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the work counters per house, write the result as sorted CSV and read it back."""
    output_path = new_scratch_path(spark, "total-work")
    return analyses.save_total_work(stored_readings(spark, folder), output_path)


TOTAL_WORK_PER_HOUSE_SQL = f"""
    SELECT house_id, sum(latest_work::DOUBLE) AS total_work
    FROM ({LATEST_WORK_PER_PLUG_SQL}) GROUP BY ALL"""


def result_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all readings, plugs with load readings and houses with work readings."""
    return energy.result_counts(stored_readings(spark, folder))


RESULT_COUNTS_SQL = f"""
    SELECT (SELECT count(*) FROM shard_readings) AS row_count,
           (SELECT count(*) FROM ({AVERAGE_LOAD_PER_PLUG_SQL})) AS load_count,
           (SELECT count(*) FROM ({TOTAL_WORK_PER_HOUSE_SQL})) AS work_count"""


def energy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up average load and total work at plug, household, house and fleet level."""
    return energy.energy_rollup(stored_readings(spark, folder))


ENERGY_ROLLUP_SQL = f"""
    SELECT ['plug', 'household', 'house', 'fleet'][bit_count(grouping({PLUG_KEY_SQL})) + 1] AS level,
           {PLUG_KEY_SQL}, count(*) AS plugs, sum(total) / nullif(sum(n), 0) AS average_load,
           sum(work::DOUBLE) AS total_work
    FROM (SELECT {PLUG_KEY_SQL}, sum(value::DOUBLE) FILTER (property = 1) AS total,
                 count(value) FILTER (property = 1) AS n, max(value) FILTER (property = 0) AS work
          FROM shard_readings WHERE property IN (0, 1) GROUP BY ALL)
    GROUP BY ROLLUP ({PLUG_KEY_SQL})"""


def sample_readings_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average load and total work on synthetic readings matching the store's row count."""
    return analyses.analyse_sample(spark, stored_readings(spark, folder).count())


SAMPLE_READINGS_ANALYSIS_SQL = f"""
    WITH made AS (
        SELECT i, i % 2 + 1 AS house_id, i % 3 + 1 AS household_id, i % 5 + 1 AS plug_id
        FROM (SELECT row_number() OVER () - 1 AS i FROM shard_readings)),
    counter AS (
        SELECT *, (sum(0.1 + i % 10 * 0.05) OVER (ORDER BY i))::DOUBLE::FLOAT AS value
        FROM made WHERE i % 2 = 0)
    SELECT 'average_load' AS analysis, {PLUG_KEY_SQL}, avg(100 + i % 50 * 10) AS result
    FROM made WHERE i % 2 = 1 GROUP BY ALL
    UNION ALL
    SELECT 'total_work', house_id, NULL, NULL, sum(work::DOUBLE)
    FROM (SELECT {PLUG_KEY_SQL}, max(value) AS work FROM counter GROUP BY ALL) GROUP BY house_id"""


def upsert_plug_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each shard into the plug summary, replaying the last one to exercise idempotency."""
    readings = stored_readings(spark, folder)
    summary = PlugSummary(spark, new_scratch_path(spark, "plug-summary"))
    for shard in (*range(DEFAULT_SHARDS), DEFAULT_SHARDS - 1):
        summary.apply(readings.filter(F.col("shard") == shard), f"shard-{shard}")
    return summary.read()


UPSERT_PLUG_SUMMARY_SQL = f"""
    SELECT {PLUG_KEY_SQL}, count(value) FILTER (property = 1) AS load_readings,
           avg(value::DOUBLE) FILTER (property = 1) AS average_load,
           max(value) FILTER (property = 0) AS latest_work,
           max(timestamp) FILTER (property = 0) AS latest_timestamp
    FROM shard_readings WHERE property IN (0, 1) GROUP BY ALL"""


def load_summary_per_house(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each house's load mean, standard deviation, min, max and exact upper percentiles."""
    return distributions.summarize(
        _read_load_readings(spark, folder), ["house_id"], "value", "readings"
    )


LOAD_SUMMARY_PER_HOUSE_SQL = f"""
    WITH {KNOWN_LOADS_CTE}
    SELECT house_id, count(*) AS readings, {summary_sql("value::DOUBLE")}
    FROM known_loads GROUP BY ALL"""


def load_box_stats_per_plug(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics and the outlier count for each plug's load."""
    return distributions.box_stats(
        _read_load_readings(spark, folder), PLUG_KEY, "value"
    )


LOAD_BOX_STATS_PER_PLUG_SQL = f"WITH {KNOWN_LOADS_CTE}" + box_sql(
    "known_loads",
    PLUG_KEY_SQL,
    "value::DOUBLE",
    "count(*) FILTER (is_outlier) AS outlier_count",
)


def load_ecdf_per_house(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the empirical CDF of each house's load, with one point per reading."""
    return distributions.ecdf(_read_load_readings(spark, folder), ["house_id"], "value")


LOAD_ECDF_PER_HOUSE_SQL = f"""
    WITH {KNOWN_LOADS_CTE}
    SELECT house_id, row_number() OVER (PARTITION BY house_id ORDER BY value) AS row_no, value,
           row_no / count(*) OVER (PARTITION BY house_id) AS cdf
    FROM known_loads"""


def approx_load_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fleet's median and upper load percentiles for each day."""
    return estimates.approx_load_percentiles(stored_readings(spark, folder))


def sampled_average_load(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each house's average load from a saved sample of 500 of its readings."""
    return save_load_sample(
        stored_readings(spark, folder), new_scratch_path(spark, "load-sample")
    )


def _read_load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return energy.filter_by_property(stored_readings(spark, folder), LOAD)
