"""Queries that benchmark the analyses and summarise logged run times and result documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs import performance, sweep
from wattline.operators import distributions, result_documents, runs
from wattline.queries.shared_sql import box_sql, summary_sql
from wattline.session import new_scratch_path
from wattline.sources.tables import (
    experiment_configs,
    result_files,
    run_records,
    stored_readings,
)

_RUNS_CTE = """
    records AS (SELECT DISTINCT * FROM run_records),
    timed AS (SELECT * FROM records WHERE success AND execution_time IS NOT NULL)"""

_DOCUMENT_TIMES_CTE = r"""
    documents AS (
        SELECT file_name, CASE WHEN json_valid(file_text) THEN file_text END AS body
        FROM result_files WHERE ends_with(file_name, '_results.json')),
    listed AS (
        SELECT file_name, generate_subscripts(times, 1)::INTEGER AS run_no,
               replace(regexp_replace(file_name, '\.json$', ''), '_results', '') AS experiment,
               coalesce(body ->> '$.parameters.M', body ->> '$.config.M')::INTEGER AS m,
               coalesce(body ->> '$.parameters.R', body ->> '$.config.R')::INTEGER AS r,
               TRY_CAST(unnest(times) AS DOUBLE) AS execution_time
        FROM (SELECT *, json_extract(body, '$.execution_times[*]') AS times FROM documents)
        WHERE list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                           [json_type(entry) FOR entry IN times])),
    document_times AS (SELECT * FROM listed WHERE execution_time IS NOT NULL)"""


def partition_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark both analyses under three partition configurations, ten iterations each."""
    return sweep.partition_sweep(
        stored_readings(spark, folder), new_scratch_path(spark, "sweep")
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, stddev, min, max and exact p90/p95/p99 of run times per experiment."""
    return runs.run_summary(run_records(spark, folder))


RUN_SUMMARY_SQL = f"""
    WITH {_RUNS_CTE}
    SELECT experiment, count(*) AS runs, {summary_sql("execution_time")} FROM timed GROUP BY ALL"""


def run_metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each experiment's mean and upper percentiles to one row per metric."""
    return runs.metrics_long(run_summary(spark, folder))


RUN_METRICS_LONG_SQL = f"""
    SELECT experiment, unnest(['mean', 'p90', 'p95', 'p99']) AS metric,
           unnest([mean, p90, p95, p99]) AS value
    FROM ({RUN_SUMMARY_SQL})"""


def run_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics of run times per sweep and experiment."""
    successful_runs = runs.successful_runs(run_records(spark, folder))
    return distributions.box_stats(
        successful_runs, runs.SERIES_KEY, "execution_time", list_outliers=True
    )


RUN_BOX_STATS_SQL = f"WITH {_RUNS_CTE}" + box_sql(
    "timed",
    "sweep_id, experiment",
    "execution_time",
    "coalesce(list(x ORDER BY x) FILTER (is_outlier), []) AS outliers",
)


def run_time_ecdf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the empirical CDF of each experiment's run times."""
    successful_runs = runs.successful_runs(run_records(spark, folder))
    return distributions.ecdf(successful_runs, ["experiment"], "execution_time")


RUN_TIME_ECDF_SQL = f"""
    WITH {_RUNS_CTE}
    SELECT experiment,
           row_number() OVER (PARTITION BY experiment ORDER BY execution_time) AS row_no,
           execution_time, row_no / count(*) OVER (PARTITION BY experiment) AS cdf
    FROM timed"""


def mean_by_config(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's mean run time with its display label."""
    return runs.mean_by_config(run_records(spark, folder))


MEAN_BY_CONFIG_SQL = f"""
    WITH {_RUNS_CTE}
    SELECT experiment, avg(execution_time) AS mean, printf('%.1fs', mean) AS label
    FROM timed GROUP BY experiment"""


def rank_configs_per_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each sweep's configs by median run time, with slowdown relative to the fastest."""
    return runs.rank_configs_per_sweep(run_records(spark, folder))


RANK_CONFIGS_PER_SWEEP_SQL = f"""
    WITH {_RUNS_CTE}
    SELECT *, (row_number() OVER w)::INTEGER AS place,
           median_time / nullif(first(median_time) OVER w, 0) AS slowdown
    FROM (SELECT sweep_id, experiment, count(*) AS runs, median(execution_time) AS median_time
          FROM timed GROUP BY ALL)
    WINDOW w AS (PARTITION BY sweep_id ORDER BY median_time, experiment)"""


def config_speed_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test each pair of partition configs for a statistically significant run time difference."""
    return runs.speed_significance(run_records(spark, folder))


CONFIG_SPEED_SIGNIFICANCE_SQL = f"""
    WITH {_RUNS_CTE}, contests AS (
        SELECT sweep_id, a.experiment AS experiment_a, b.experiment AS experiment_b,
               count(*) AS pairs, sum(sign(b.execution_time - a.execution_time) + 1) / 2 AS wins
        FROM timed a JOIN timed b USING (sweep_id) WHERE a.experiment < b.experiment GROUP BY ALL),
    ties AS (
        SELECT contests.*, execution_time, count(*) AS t FROM contests JOIN timed USING (sweep_id)
        WHERE experiment IN (experiment_a, experiment_b) GROUP BY ALL),
    spreads AS (
        SELECT sweep_id, experiment_a, experiment_b, pairs, wins,
               sum(t) + 1 - sum(t * t * t - t) / (sum(t) * (sum(t) - 1)) AS factor
        FROM ties GROUP BY ALL)
    SELECT experiment_a, experiment_b, count(*) AS sweeps, sum(pairs)::BIGINT AS comparisons,
           sum(wins) / comparisons AS win_share,
           (sum(wins) - comparisons / 2) / nullif(sqrt(sum(pairs * factor) / 12), 0) AS z_score
    FROM spreads GROUP BY experiment_a, experiment_b"""


def config_run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile configs with runs to find missing, incomplete, failing or unplanned experiments."""
    return runs.config_run_coverage(
        experiment_configs(spark, folder), run_records(spark, folder)
    )


CONFIG_RUN_COVERAGE_SQL = f"""
    WITH {_RUNS_CTE}, plans AS (
        SELECT experiment_name AS experiment, count(*) AS files, max(iterations) AS planned
        FROM experiment_configs WHERE experiment_name IS NOT NULL GROUP BY ALL),
    series AS (
        SELECT sweep_id, experiment, count(*) AS n, count(*) FILTER (NOT success) AS failed
        FROM records GROUP BY ALL)
    SELECT experiment, coalesce(files, 0) AS config_files, planned AS planned_iterations,
           count(sweep_id) AS sweeps, coalesce(sum(n), 0)::BIGINT AS runs,
           coalesce(sum(failed), 0)::BIGINT AS failed_runs,
           CASE WHEN planned IS NOT NULL THEN count(*) FILTER (n < planned) END AS short_sweeps,
           sum(failed) / sum(n) AS failure_rate
    FROM plans FULL JOIN series USING (experiment) GROUP BY experiment, files, planned"""


def write_run_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Save one nested JSON document per sweep and experiment, and read them back flattened."""
    output_path = new_scratch_path(spark, "run-documents")
    return performance.save_run_documents(
        run_records(spark, folder), output_path
    ).select(
        *runs.SERIES_KEY,
        F.col("config.M").alias("m"),
        F.col("config.R").alias("r"),
        "execution_times",
        "detailed_results",
        "summary.*",
    )


WRITE_RUN_DOCUMENTS_SQL = f"""
    WITH {_RUNS_CTE}
    SELECT sweep_id, experiment, max(m) AS m, max(r) AS r,
           coalesce(list(t ORDER BY iteration) FILTER (t IS NOT NULL), []) AS execution_times,
           list(struct_pack(iteration, execution_time, load_count, work_count, success, error)
                ORDER BY iteration) AS detailed_results, {summary_sql("t")}
    FROM (SELECT *, CASE WHEN success THEN execution_time END AS t FROM records) GROUP BY ALL"""


def scan_run_results(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the run times from all valid result documents into one table."""
    documents = result_documents.parse_documents(result_files(spark, folder))
    return result_documents.document_times(documents)


SCAN_RUN_RESULTS_SQL = f"WITH {_DOCUMENT_TIMES_CTE} SELECT * FROM document_times"


def performance_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each result document's run times and save the summary as CSV."""
    output_path = new_scratch_path(spark, "summary-report")
    return performance.summary_report(result_files(spark, folder), output_path)


PERFORMANCE_SUMMARY_REPORT_SQL = f"""
    WITH {_DOCUMENT_TIMES_CTE}
    SELECT file_name, experiment, {summary_sql("execution_time")}
    FROM document_times GROUP BY ALL"""


def performance_table_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build a formatted comparison table of all result documents and save it with chart data."""
    output_path = new_scratch_path(spark, "table-report")
    return performance.table_report(result_files(spark, folder), output_path)


PERFORMANCE_TABLE_REPORT_SQL = f"""
    WITH {_DOCUMENT_TIMES_CTE}
    SELECT file_name, experiment AS configuration, m, r,
           {", ".join(f"printf('%.2f', {name}) AS {name}" for name in runs.REPORT_HEADINGS)}
    FROM (SELECT file_name, experiment, m, r, {summary_sql("execution_time")}
          FROM document_times GROUP BY ALL)"""
