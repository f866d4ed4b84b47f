"""Hourly load curves per plug and house, with peak, profile and forecast aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.clock import (
    DAY,
    HOUR,
    HOURS_PER_DAY,
    day_start,
    hour_of_day,
    hour_start,
    is_weekend,
)
from wattline.functions.numbers import safe_ratio
from wattline.functions.samples import array_percentile, array_sum
from wattline.operators.series import load_by_hour, load_series
from wattline.plans.lookups import Lookup, salt
from wattline.plans.quantiles import exact_percentiles
from wattline.schema import PLUG_KEY
from wattline.session import checkpoint

# Loads within this tolerance (in watts) of the maximum tie for the peak.
PEAK_TOLERANCE = 0.000001


def hourly_plug_load(readings: DataFrame) -> DataFrame:
    """Return the mean ``plug_load`` per plug for each hour with readings."""
    return load_by_hour(readings).agg(F.avg("value").alias("plug_load"))


def hourly_house_load(readings: DataFrame) -> DataFrame:
    """Sum hourly plug means per house, weighting plugs equally regardless of reporting rate."""
    return (
        hourly_plug_load(readings)
        .groupBy("house_id", "hour_start")
        .agg(F.sum("plug_load").alias("house_load"), F.count("*").alias("plugs"))
    )


def daily_peak_per_house(readings: DataFrame) -> DataFrame:
    """Return peak hour, peak load, mean load and load factor (mean / peak) per house and day."""
    peaks = _daily_peaks(hourly_house_load(readings), ["house_id"], "house_load")
    return peaks.drop("peak_hour_load").withColumn(
        "load_factor", safe_ratio("mean_load", "peak_load")
    )


def fleet_peak_contribution(readings: DataFrame) -> DataFrame:
    """Return each house's load and share of the total during the fleet's daily peak hour."""
    house_loads = checkpoint(hourly_house_load(readings).drop("plugs"))
    fleet_loads = house_loads.groupBy("hour_start").agg(
        F.sum("house_load").alias("fleet_load")
    )
    peaks = _daily_peaks(fleet_loads, [], "fleet_load").select(
        "day_start", "peak_hour_start", F.col("peak_hour_load").alias("fleet_load")
    )
    return (
        Lookup(peaks, ["peak_hour_start"])
        .attach(
            house_loads.withColumnRenamed("hour_start", "peak_hour_start"),
            salt("house_id"),
        )
        .select("day_start", "house_id", "peak_hour_start", "house_load", "fleet_load")
        .withColumn("share", safe_ratio("house_load", "fleet_load"))
    )


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Return each house's mean load by hour of day, separately for weekdays and weekends."""
    return (
        hourly_house_load(readings)
        .groupBy(
            "house_id",
            is_weekend("hour_start").alias("is_weekend"),
            hour_of_day("hour_start").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("days"), F.avg("house_load").alias("mean_load"))
    )


def daily_shapes(
    df: DataFrame, by: Sequence[str], time_col: str, load_col: str
) -> DataFrame:
    """Compute each group's ``shape``: its 24 mean loads by hour of day, normalized to sum to 1.

    Groups with a missing hour of day or a non-positive total are dropped.
    """
    hourly_means = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))
    return (
        df.groupBy(*by, hour_of_day(time_col).alias("hour_of_day"))
        .agg(F.avg(load_col).alias("mean"))
        .groupBy(*by)
        .agg(hourly_means["mean"].alias("means"))
        .withColumn("total", array_sum(F.col("means")))
        .filter((F.size("means") == HOURS_PER_DAY) & (F.col("total") > 0))
        .select(
            *by, F.transform("means", lambda mean: mean / F.col("total")).alias("shape")
        )
    )


def high_load_plug_share(readings: DataFrame) -> DataFrame:
    """Return the share of plugs whose median load exceeds the fleet median, per house and hour."""
    # The collected array is bounded: a plug has at most 3,600 values per hour.
    plug_hours = checkpoint(
        load_series(readings)
        .groupBy(*PLUG_KEY, hour_start("timestamp").alias("hour_start"))
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
    )
    values = plug_hours.select("hour_start", F.explode("values").alias("value"))
    fleet_medians = exact_percentiles(
        values, ["hour_start"], "value", {"fleet_median": 0.5}
    )
    is_high = array_percentile(F.col("values"), 0.5) > F.col("fleet_median")
    return (
        Lookup(fleet_medians, ["hour_start"])
        .attach(plug_hours, salt(*PLUG_KEY))
        .groupBy("house_id", "hour_start", "fleet_median")
        .agg(F.count("*").alias("plugs"), F.count_if(is_high).alias("high_plugs"))
        .withColumn("share", F.col("high_plugs") / F.col("plugs"))
    )


def median_load_forecast(
    readings: DataFrame, hours_ahead: int = 2, history_days: int = 7
) -> DataFrame:
    """Forecast each house's load as the mean of its current load and its historical median.

    The median is taken over the target hour of the preceding days. With no history, the forecast
    falls back to the current load. ``actual_load`` is null if the target hour has no readings.
    """

    def tag_hour(target: Column, is_actual: bool) -> Column:
        return F.struct(
            target.alias("target_hour_start"), F.lit(is_actual).alias("is_actual")
        )

    hour = F.col("hour_start")
    load = F.col("house_load")
    targets = F.inline(
        F.array(tag_hour(hour, True), tag_hour(hour + hours_ahead * HOUR, False))
    )
    tagged_loads = hourly_house_load(readings).select("house_id", "house_load", targets)

    # Each window partition grows by only two rows per day, regardless of house size.
    hour_window = Window.partitionBy("house_id", "hour_of_day").orderBy(
        "target_hour_start"
    )
    actual = F.when(F.col("is_actual"), load)
    history = F.collect_list(actual).over(
        hour_window.rangeBetween(-history_days * DAY, -DAY)
    )
    historical_median = array_percentile(F.col("history"), 0.5)
    return (
        tagged_loads.withColumn("hour_of_day", hour_of_day("target_hour_start"))
        .withColumns(
            {
                "history": F.sort_array(history),
                "actual_load": F.max(actual).over(hour_window.rangeBetween(0, 0)),
            }
        )
        .filter(~F.col("is_actual"))
        .select(
            "house_id",
            "target_hour_start",
            F.size("history").alias("history_days"),
            F.coalesce((load + historical_median) / 2, load).alias("forecast_load"),
            "actual_load",
        )
    )


def _daily_peaks(
    hourly_loads: DataFrame, by: Sequence[str], load_col: str
) -> DataFrame:
    """Find the earliest peak hour per group and day. Window partitions have at most 24 rows."""
    day_window = Window.partitionBy(*by, "day_start")
    peak_hour = F.when(
        F.col("peak_load") - F.col(load_col) <= PEAK_TOLERANCE, F.col("hour_start")
    )
    return (
        hourly_loads.withColumn("day_start", day_start("hour_start"))
        .withColumn("peak_load", F.max(load_col).over(day_window))
        .groupBy(*by, "day_start")
        .agg(
            F.min(peak_hour).alias("peak_hour_start"),
            F.min_by(load_col, peak_hour).alias("peak_hour_load"),
            F.max(load_col).alias("peak_load"),
            F.avg(load_col).alias("mean_load"),
        )
    )
