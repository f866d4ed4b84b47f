"""Statistics over the log of timed runs. Experiment names are case- and whitespace-sensitive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.binding import bind
from wattline.functions.numbers import format_decimals
from wattline.functions.samples import UPPER_PERCENTILES, array_summary
from wattline.operators.distributions import summarize
from wattline.plans.lookups import Lookup, salt
from wattline.plans.ordering import number_rows
from wattline.plans.quantiles import percentile_of_ranks, rank_values
from wattline.session import checkpoint

SERIES_KEY = ("sweep_id", "experiment")
RUN_DETAILS = (
    "iteration",
    "execution_time",
    "load_count",
    "work_count",
    "success",
    "error",
)

# Report heading for each statistic, in display order.
REPORT_HEADINGS = {
    "mean": "Mean (s)",
    "std_dev": "Std Dev (s)",
    "p90": "P90 (s)",
    "p95": "P95 (s)",
    "p99": "P99 (s)",
    "min": "Min (s)",
    "max": "Max (s)",
}


def successful_runs(records: DataFrame) -> DataFrame:
    """Return the deduplicated successful runs that have an execution time."""
    timed_runs = records.filter(F.col("success") & F.col("execution_time").isNotNull())
    return timed_runs.drop("success", "error").distinct()


def run_summary(records: DataFrame) -> DataFrame:
    """Return the number of successful ``runs`` and execution time statistics per experiment."""
    return summarize(
        successful_runs(records), ["experiment"], "execution_time", count_as="runs"
    )


def metrics_long(summary: DataFrame, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Unpivot a summary's mean and upper percentiles into ``metric`` and ``value`` columns."""
    return summary.unpivot(list(by), ["mean", *UPPER_PERCENTILES], "metric", "value")


def mean_by_config(records: DataFrame) -> DataFrame:
    """Return each experiment's ``mean`` execution time and its chart label."""
    by_experiment = successful_runs(records).groupBy("experiment")
    return with_mean_label(by_experiment.agg(F.avg("execution_time").alias("mean")))


def with_mean_label(means: DataFrame) -> DataFrame:
    """Add a chart ``label`` for the ``mean``, such as ``6.8s``."""
    return means.withColumn("label", F.concat(format_decimals("mean", 1), F.lit("s")))


def format_summary(summary: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Select ``leading_cols``, then the statistics in report order as two-decimal strings."""
    return summary.select(
        *leading_cols, *(format_decimals(s, 2).alias(s) for s in REPORT_HEADINGS)
    )


def run_documents(records: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Build one nested document per series of iterations.

    Each contains the ``config``, the ``execution_times`` of the successful runs, all runs as
    ``detailed_results``, and a ``summary`` of the times. Both arrays are sorted by iteration.
    Each series must be small enough to fit in a single row.
    """
    timed_runs = F.filter(
        "detailed_results",
        lambda run: run["success"] & run["execution_time"].isNotNull(),
    )
    config = F.struct(
        F.max("m").alias("M"), F.max("r").alias("R"), F.col("experiment").alias("name")
    )
    return (
        records.distinct()
        .groupBy(*by)
        .agg(
            config.alias("config"),
            F.sort_array(F.collect_list(F.struct(*RUN_DETAILS))).alias(
                "detailed_results"
            ),
        )
        .withColumn("execution_times", timed_runs["execution_time"])
        .withColumn("summary", bind(F.sort_array("execution_times"), array_summary))
        .select(*by, "config", "execution_times", "detailed_results", "summary")
    )


def rank_configs_per_sweep(records: DataFrame) -> DataFrame:
    """Rank each sweep's experiments by median time, with ``slowdown`` relative to the fastest."""
    medians = (
        rank_values(successful_runs(records), SERIES_KEY, "execution_time")
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("equal").alias("runs"), percentile_of_ranks(0.5).alias("median_time")
        )
    )
    # Unlike a per-sweep window, a global sort distributes a large sweep across partitions.
    ordered = number_rows(medians, ["sweep_id", "median_time", "experiment"]).rows
    best_per_sweep = ordered.groupBy("sweep_id").agg(
        F.min("position").alias("best_position"),
        F.min("median_time").alias("best_time"),
    )
    return (
        Lookup(best_per_sweep, ["sweep_id"])
        .attach(ordered, salt("experiment"))
        .select(
            *medians.columns,
            (F.col("position") - F.col("best_position") + 1).cast("int").alias("place"),
            F.try_divide("median_time", "best_time").alias("slowdown"),
        )
    )


def speed_significance(records: DataFrame) -> DataFrame:
    """Test whether ``experiment_a`` is faster, for each pair of experiments sharing a sweep.

    Uses a tie-corrected Mann-Whitney U test stratified by sweep, so runs are only compared within
    a sweep. ``win_share`` is the fraction of ``comparisons`` won by ``experiment_a``, with ties
    counting as half. ``z_score`` is null if all comparisons tie. Wins are derived from rank sums,
    which avoids a pairwise join of runs.
    """
    runs = checkpoint(successful_runs(records).select(*SERIES_KEY, "execution_time"))
    current = F.col("experiment")
    other = F.col("rival")
    pair_key = ("experiment_a", "experiment_b")
    experiments = Lookup(
        runs.select("sweep_id", current.alias("rival")).distinct(), ["sweep_id"]
    )
    runs_by_pair = (
        experiments.attach(runs, salt("experiment", "execution_time"))
        .filter(current != other)
        .withColumns(
            dict(zip(pair_key, (F.least(current, other), F.greatest(current, other))))
        )
    )
    ranks = rank_values(
        runs_by_pair,
        ["sweep_id", *pair_key],
        "execution_time",
        F.count_if(current > other).alias("of_b"),
    )
    sweep_stats = ranks.groupBy("sweep_id", *pair_key).agg(
        F.sum("equal").alias("n"),
        F.sum("of_b").alias("b"),
        F.sum(F.col("of_b") * (F.col("below") + F.col("equal") / 2)).alias("beaten_by"),
        F.sum(F.pow("equal", 3)).alias("tie_cubes"),
    )
    n, n_b = F.col("n"), F.col("b")
    comparisons = F.sum((n - n_b) * n_b)
    u_statistic = F.sum(F.col("beaten_by") - n_b / 2 * n_b)
    variance = F.sum(
        (n - n_b) * n_b * (F.pow(n, 3) - F.col("tie_cubes")) / n / (n - 1) / 12
    )
    return sweep_stats.groupBy(*pair_key).agg(
        F.count("*").alias("sweeps"),
        comparisons.alias("comparisons"),
        (u_statistic / comparisons).alias("win_share"),
        F.try_divide(u_statistic - comparisons / 2, F.sqrt(variance)).alias("z_score"),
    )


def config_run_coverage(configs: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each experiment's planned and logged runs, counting incomplete sweeps and failures."""
    config_lookup = Lookup(
        configs.filter(F.col("experiment_name").isNotNull())
        .groupBy(F.col("experiment_name").alias("experiment"))
        .agg(
            F.count("*").alias("config_files"),
            F.max("iterations").alias("planned_iterations"),
        ),
        ["experiment"],
    )
    run_counts = (
        records.select(*SERIES_KEY, "iteration", "success")
        .distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~F.col("success")).alias("failed_runs"),
        )
    )
    planned_iterations = F.max("planned_iterations")
    incomplete_sweeps = F.count_if(F.col("runs") < F.col("planned_iterations"))
    return (
        config_lookup.attach(run_counts, salt("sweep_id"), "left")
        .unionByName(config_lookup.table, allowMissingColumns=True)
        .groupBy("experiment")
        .agg(
            F.zeroifnull(F.max("config_files")).alias("config_files"),
            planned_iterations.alias("planned_iterations"),
            F.count("sweep_id").alias("sweeps"),
            F.zeroifnull(F.sum("runs")).alias("runs"),
            F.zeroifnull(F.sum("failed_runs")).alias("failed_runs"),
            F.when(planned_iterations.isNotNull(), incomplete_sweeps).alias(
                "short_sweeps"
            ),
            F.try_divide(F.sum("failed_runs"), F.sum("runs")).alias("failure_rate"),
        )
    )
