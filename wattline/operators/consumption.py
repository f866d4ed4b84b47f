"""Actual energy consumption at plug, household and fleet level, and appliance usage sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import DAY, day_start
from wattline.functions.numbers import safe_ratio
from wattline.operators.series import (
    MAX_GAP_SECONDS,
    change_since_previous,
    load_series,
    seconds_since_previous,
    with_previous_reading,
    work_series,
)
from wattline.plans.lookups import salt
from wattline.plans.ordering import top_n_per_group, with_sequence
from wattline.plans.quantiles import percentile_of_ranks, rank_values
from wattline.plans.sequences import BIGINT_SPANS, find_runs, with_running_aggregate
from wattline.plans.sizing import estimate_task_count
from wattline.schema import HOUSEHOLD_KEY, PLUG_KEY

# Minimum load, in watts, at which an appliance is considered on.
ON_LOAD_THRESHOLD = 20.0


def counter_increment() -> Column:
    """Return the increase since the previous reading: 0 on a decrease, null for a first reading."""
    return F.when(change_since_previous() < 0, 0.0).otherwise(change_since_previous())


def seconds_held() -> Column:
    """Return the capped duration of the previous load, or null for a first reading."""
    gap = seconds_since_previous()
    return F.when(gap > MAX_GAP_SECONDS, MAX_GAP_SECONDS).otherwise(gap)


def watt_seconds_held() -> Column:
    """Return the energy drawn by the previous load over `seconds_held`."""
    return F.col("previous_value").cast("double") * seconds_held()


def cumulative_work(readings: DataFrame) -> DataFrame:
    """Compute a fleet-wide running total of counter increments in timestamp order."""
    increments = with_previous_reading(work_series(readings)).select(
        *PLUG_KEY, "timestamp", F.zeroifnull(counter_increment()).alias("increment")
    )
    ordered = with_sequence(increments, ["timestamp", *PLUG_KEY], "sequence")
    running_totals = with_running_aggregate(
        ordered, "total", F.sum, F.col("increment"), [], "sequence", BIGINT_SPANS
    )
    return running_totals.select(
        *increments.columns, F.col("total").cast("float").alias("cumulative_work")
    )


def daily_energy_per_household(readings: DataFrame) -> DataFrame:
    """Sum counter increments and count resets per household and day.

    Each increment is attributed to the day of the later of its two readings.
    """
    daily_plug_totals = (
        with_previous_reading(work_series(readings))
        .filter(F.col("previous_timestamp").isNotNull())
        .groupBy(*PLUG_KEY, day_start("timestamp").alias("day_start"))
        .agg(
            F.sum(counter_increment()).alias("energy_kwh"),
            F.count_if(change_since_previous() < 0).alias("resets"),
        )
    )
    return daily_plug_totals.groupBy(*HOUSEHOLD_KEY, "day_start").agg(
        F.sum("energy_kwh").alias("energy_kwh"),
        F.sum("resets").alias("resets"),
        F.count("*").alias("plugs"),
    )


def top_plugs_per_house(readings: DataFrame, n: int = 3) -> DataFrame:
    """Return each house's top ``n`` plugs by energy, with their ``share`` of the house total."""
    plug_totals = (
        with_previous_reading(work_series(readings))
        .groupBy(*PLUG_KEY)
        .agg(F.zeroifnull(F.sum(counter_increment())).alias("energy_kwh"))
    )
    house_totals = plug_totals.groupBy("house_id").agg(
        F.sum("energy_kwh").alias("house_kwh")
    )
    order_by = [F.desc("energy_kwh"), "household_id", "plug_id"]
    top_plugs = top_n_per_group(
        plug_totals, ["house_id"], order_by, n, salt("household_id", "plug_id")
    )
    share = F.try_divide("energy_kwh", "house_kwh").alias("share")
    return top_plugs.join(house_totals, "house_id").select(
        "house_id", "place", "household_id", "plug_id", "energy_kwh", share
    )


def work_bias_per_house(readings: DataFrame) -> DataFrame:
    """Reconcile each house's sum of maximum counter values with its actual energy consumption.

    ``energy_kwh = greatest_work - starting_work + hidden_by_resets``: counters do not start at
    zero, and after a reset they accumulate energy that is not reflected in their maximum.
    """
    is_first = F.col("previous_timestamp").isNull()
    plug_stats = (
        with_previous_reading(work_series(readings))
        .groupBy(*PLUG_KEY)
        .agg(
            F.max("value").alias("greatest_work"),
            F.max(F.when(is_first, F.col("value"))).alias("starting_work"),
            F.zeroifnull(F.sum(counter_increment())).alias("energy_kwh"),
            F.count_if(change_since_previous() < 0).alias("resets"),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in plug_stats.columns if name not in PLUG_KEY
    )
    reset_correction = F.col("energy_kwh") - (
        F.col("greatest_work") - F.col("starting_work")
    )
    return (
        plug_stats.groupBy("house_id")
        .agg(*sum_exprs)
        .withColumn("hidden_by_resets", reset_correction)
    )


def time_weighted_load_per_plug(readings: DataFrame) -> DataFrame:
    """Compute each plug's time-weighted average load, which is not biased by bursts of readings."""
    covered_seconds = F.zeroifnull(F.sum(seconds_held()))
    return (
        with_previous_reading(load_series(readings))
        .groupBy(*PLUG_KEY)
        .agg(
            covered_seconds.alias("covered_seconds"),
            F.try_divide(F.sum(watt_seconds_held()), covered_seconds).alias(
                "weighted_load"
            ),
        )
    )


def standby_load_per_household(
    readings: DataFrame, percentile: float = 0.1
) -> DataFrame:
    """Estimate each household's standby load by summing a low percentile of each plug's load."""
    plug_stats = (
        rank_values(load_series(readings), PLUG_KEY, "value")
        .groupBy(*PLUG_KEY)
        .agg(
            percentile_of_ranks(percentile).alias("standby"),
            F.max("group_mean").alias("mean"),
        )
    )
    return (
        plug_stats.groupBy(*HOUSEHOLD_KEY)
        .agg(
            F.count("*").alias("plugs"),
            F.sum("standby").alias("standby_load"),
            F.sum("mean").alias("average_load"),
        )
        .withColumn("standby_share", safe_ratio("standby_load", "average_load"))
    )


def usage_sessions(
    readings: DataFrame, on_threshold: float = ON_LOAD_THRESHOLD
) -> DataFrame:
    """Sessionize appliance usage. A reading below ``on_threshold`` or a long gap ends a session."""
    is_on = F.col("value") >= on_threshold
    series = load_series(readings)
    num_tasks = estimate_task_count(readings)
    runs = find_runs(
        series, PLUG_KEY, "timestamp", "value", is_on, DAY, MAX_GAP_SECONDS, num_tasks
    )
    return runs.filter("state").select(
        *PLUG_KEY,
        F.col("run_start").alias("session_start"),
        F.col("run_end").alias("session_end"),
        F.col("row_count").alias("readings"),
        (F.col("total") / F.col("row_count")).alias("mean_load"),
        F.col("peak").alias("peak_load"),
    )
