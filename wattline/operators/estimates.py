"""Low-cost approximate aggregates with known error bounds, using mergeable sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.clock import day_start, hour_start
from wattline.functions.lots import hash_uniform, is_sample_candidate
from wattline.operators.energy import filter_by_property
from wattline.plans.lookups import Lookup, join_null_safe, salt
from wattline.plans.pruning import drop_null_rows
from wattline.schema import LOAD, PLUG_KEY

# Sketch sizes. They give a rank error of 0.05%, a relative error of 0.8% in a distinct count, and
# an error of at most 0.2% of all rows in a house's count.
_KLL_SIZE = 6_000
_HLL_PRECISION = 14
_TRACKED_HOUSES = 2_000


def approx_load_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate daily fleet-wide load percentiles using KLL sketches."""
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    return (
        drop_null_rows(_non_null_loads(readings), "timestamp")
        .select(day_start("timestamp").alias("day_start"), "value", _merge_group())
        .groupBy("day_start", "merge_group")
        .agg(F.kll_sketch_agg_float("value", _KLL_SIZE).alias("sketch"))
        .groupBy("day_start")
        .agg(F.kll_merge_agg_float("sketch", _KLL_SIZE).alias("sketch"))
        .select(
            "day_start",
            F.kll_sketch_get_n_float("sketch").alias("readings"),
            F.posexplode(F.kll_sketch_get_quantile_float("sketch", fractions)).alias(
                "i", "value"
            ),
        )
        .select(
            "day_start",
            F.lit(list(percentiles))[F.col("i")].alias("p"),
            "readings",
            F.col("value").cast("double").alias("estimate"),
        )
    )


def approx_active_plugs(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting plugs per hour, per day and overall.

    The readings are scanned once to build hourly HyperLogLog sketches, which are then rolled up.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*PLUG_KEY), _HLL_PRECISION)
    merge_exprs = (
        F.sum("readings").alias("readings"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    hourly = (
        drop_null_rows(readings, *PLUG_KEY, "timestamp")
        .select(
            hour_start("timestamp").alias("period_start"), *PLUG_KEY, _merge_group()
        )
        .groupBy("period_start", "merge_group")
        .agg(F.count("*").alias("readings"), sketch.alias("sketch"))
        .groupBy("period_start")
        .agg(*merge_exprs)
    )
    daily = hourly.groupBy(day_start("period_start").alias("period_start")).agg(
        *merge_exprs
    )
    overall = daily.agg(F.lit(None).cast("bigint").alias("period_start"), *merge_exprs)

    def estimate(level: str, sketches: DataFrame) -> DataFrame:
        return sketches.select(
            F.lit(level).alias("level"),
            "period_start",
            F.zeroifnull("readings").alias("readings"),
            F.hll_sketch_estimate("sketch").alias("active_plugs"),
        )

    return (
        estimate("hour", hourly)
        .union(estimate("day", daily))
        .union(estimate("all", overall))
    )


def approx_busiest_houses(readings: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return houses estimated to have at least ``min_share`` of the rows with a ``house_id``."""
    if not 0.005 <= min_share <= 1:
        raise ValueError(f"The share must lie between 0.005 and 1, not {min_share}.")
    max_tracked = F.lit(_TRACKED_HOUSES)
    sketch = F.call_function("approx_top_k_accumulate", F.col("house_id"), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_houses = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    return (
        drop_null_rows(readings, "house_id")
        .select("house_id", _merge_group())
        .groupBy("merge_group")
        .agg(F.count("*").alias("total"), sketch.alias("sketch"))
        .groupBy(
            F.lit("fleet")
        )  # Unlike a global aggregate, this returns no rows for empty input.
        .agg(F.sum("total").alias("total"), merged_sketch.alias("sketch"))
        .select("total", F.inline(top_houses).alias("house_id", "estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("total") * min_share)
        .drop("total")
    )


def sample_load_per_house(
    stored: DataFrame, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample each house's load readings uniformly, without replacement.

    Deterministic for a given seed. Only pre-filtered candidate rows are shuffled.
    """
    loads = _non_null_loads(stored)
    sample_key = hash_uniform("id", "shard", seed=seed)
    row_number = F.row_number().over(
        Window.partitionBy("house_id").orderBy(sample_key, "id", "shard")
    )
    return (
        Lookup(_load_counts(stored), ["house_id"])
        .attach(loads, salt("id"))
        .filter(is_sample_candidate(sample_key, sample_size, F.col("readings")))
        .withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
        .select(*stored.columns)
    )


def sampled_average_load(stored: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the load reading count, sample size and sample mean for each house."""
    sample_stats = sample.groupBy("house_id").agg(
        F.count("*").alias("sampled"), F.avg("value").alias("estimated_load")
    )
    return join_null_safe(_load_counts(stored), sample_stats, ["house_id"])


def _load_counts(readings: DataFrame) -> DataFrame:
    return (
        _non_null_loads(readings)
        .groupBy("house_id")
        .agg(F.count("*").alias("readings"))
    )


def _non_null_loads(readings: DataFrame) -> DataFrame:
    return filter_by_property(readings, LOAD).filter(F.col("value").isNotNull())


def _merge_group() -> Column:
    """Return a grouping key for pre-merging per-task sketches in batches of 1,024 scan tasks."""
    return F.shiftright(F.spark_partition_id(), 10).alias("merge_group")
