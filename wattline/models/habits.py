"""Hour-of-day load profiles for plugs or houses, shared by several models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.binding import bind
from wattline.functions.clock import HOURS_PER_DAY, hour_of_day

# Pseudo-count of the all-day statistics added to every hour. This smooths hours with few
# observations and fills in those with none.
PRIOR_WEIGHT = 0.5


def fit_load_profiles(
    df: DataFrame, by: Sequence[str], time_col: str, load_col: str
) -> DataFrame:
    """Compute each group's ``overall_mean`` and three arrays indexed by hour of day.

    The arrays hold the smoothed mean load (``usual``), its ``variance`` and the effective sample
    size (``weight``).
    """
    group_window = Window.partitionBy(*by)
    count = F.col("count")
    mean = F.col("mean")
    variance = F.col("variance")
    overall_mean = F.col("overall_mean")
    overall_variance = F.col("overall_variance")

    def weighted_mean(stat: Column) -> Column:
        return F.sum(stat * count).over(group_window) / F.sum(count).over(group_window)

    def smooth(stat: Column, prior: Column) -> Column:
        return (stat * count + prior * PRIOR_WEIGHT) / (count + PRIOR_WEIGHT)

    def collect_by_hour(stat: Column, default: Column) -> Column:
        stat_by_hour = F.map_from_entries(F.collect_list(F.struct("hour_of_day", stat)))
        hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
        return bind(
            stat_by_hour,
            lambda m: F.transform(hours, lambda h: F.coalesce(m[h], default)),
        )

    return (
        df.groupBy(*by, hour_of_day(time_col).alias("hour_of_day"))
        .agg(
            F.count(load_col).alias("count"),
            F.avg(load_col).alias("mean"),
            F.var_pop(load_col).alias("variance"),
        )
        .filter(count > 0)
        .withColumn("overall_mean", weighted_mean(mean))
        .withColumn(
            "overall_variance", weighted_mean(variance + (mean - overall_mean) ** 2)
        )
        .groupBy(*by, "overall_mean", "overall_variance")
        .agg(
            collect_by_hour(smooth(mean, overall_mean), overall_mean).alias("usual"),
            collect_by_hour(smooth(variance, overall_variance), overall_variance).alias(
                "variance"
            ),
            collect_by_hour(count + PRIOR_WEIGHT, F.lit(PRIOR_WEIGHT)).alias("weight"),
        )
        .drop("overall_variance")
    )


def profile_value_at(profile_col: str, time_col: Column | str) -> Column:
    """Return the element of a `fit_load_profiles` array for the hour of day of ``time_col``."""
    return F.col(profile_col)[hour_of_day(time_col)]
