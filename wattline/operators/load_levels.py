"""Iterative estimates of each plug's load levels: sigma-clipped mean and idle/active clusters."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import day_start
from wattline.operators.series import load_series
from wattline.plans.refinement import (
    MAX_COLLECTED_VALUES,
    RefinementRule,
    SplitStats,
    refine,
)
from wattline.schema import PLUG_KEY

# Tolerance that prevents floating-point error from clipping a constant series.
_CLIP_SLACK = 0.000001


def clipped_average_load(
    readings: DataFrame,
    deviations: float = 4.0,
    max_clips: int = 10,
    max_gathered: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Compute each plug's mean load after iteratively removing outliers (sigma clipping).

    Also returns the number of ``rounds`` that removed values, and the ``removed`` and
    ``remaining`` counts.
    """

    def build_state(
        low: Column, high: Column, rounds: Column, stats: SplitStats, done: Column
    ) -> Column:
        return F.struct(
            low.alias("low"),
            high.alias("high"),
            rounds.alias("rounds"),
            stats.other_count.alias("removed"),
            stats.count.alias("remaining"),
            stats.mean.alias("clipped_load"),
            done.alias("done"),
        )

    def update_state(state: Column, stats: SplitStats) -> Column:
        margin = deviations * stats.std_dev + _CLIP_SLACK
        return build_state(
            low=F.greatest(state["low"], stats.mean - margin),
            high=F.least(state["high"], stats.mean + margin),
            rounds=state["rounds"] + (stats.other_count > state["removed"]).cast("int"),
            stats=stats,
            done=stats.count == state["remaining"],
        )

    # The first pass computes unclipped statistics; later passes apply the previous pass's bounds.
    rule = RefinementRule(
        start=build_state(
            F.lit(-math.inf),
            F.lit(math.inf),
            F.lit(0),
            _empty_split_stats(),
            F.lit(False),
        ),
        selects=lambda state, value: value.between(state["low"], state["high"]),
        step=update_state,
        max_passes=max_clips + 1,
    )
    return _refine_loads(readings, rule, max_gathered).select(
        *PLUG_KEY, "rounds", "removed", "remaining", "clipped_load"
    )


def plug_power_levels(
    readings: DataFrame, max_splits: int = 20, max_gathered: int = MAX_COLLECTED_VALUES
) -> DataFrame:
    """Estimate each plug's idle and active levels and the threshold between them (k-means, k=2).

    Plugs with only one distinct value are excluded.
    """

    def build_state(stats: SplitStats, threshold: Column, done: Column) -> Column:
        return F.struct(
            stats.count.alias("low_count"),
            stats.other_count.alias("high_count"),
            stats.mean.alias("low_level"),
            stats.other_mean.alias("high_level"),
            threshold.alias("threshold"),
            done.alias("done"),
        )

    def update_state(state: Column, stats: SplitStats) -> Column:
        midpoint = F.coalesce(
            (stats.mean + stats.other_mean) / 2, stats.mean, stats.other_mean
        )
        return build_state(stats, midpoint, done=stats.count == state["low_count"])

    # The first pass assigns all values to the low cluster, initializing the threshold to the mean.
    rule = RefinementRule(
        start=build_state(_empty_split_stats(), F.lit(math.inf), F.lit(False)),
        selects=lambda state, value: value <= state["threshold"],
        step=update_state,
        max_passes=max_splits + 1,
    )
    high_share = F.col("high_count") / (F.col("low_count") + F.col("high_count"))
    return (
        _refine_loads(readings, rule, max_gathered)
        .filter((F.col("low_count") > 0) & (F.col("high_count") > 0))
        .select(
            *PLUG_KEY,
            "low_level",
            "high_level",
            "threshold",
            high_share.alias("high_share")
        )
    )


def _empty_split_stats() -> SplitStats:
    zero = F.lit(0).cast("bigint")
    null = F.lit(None).cast("double")
    return SplitStats(
        count=zero, mean=null, std_dev=null, other_count=zero, other_mean=null
    )


def _refine_loads(
    readings: DataFrame, rule: RefinementRule, max_gathered: int
) -> DataFrame:
    series = load_series(readings)
    states = refine(
        series, PLUG_KEY, "value", day_start("timestamp"), rule, max_gathered
    )
    return states.select(*PLUG_KEY, F.inline(F.array("state")))
