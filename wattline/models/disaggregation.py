"""Disaggregate a household's hourly total into plug loads, so that one meter could replace many.

Each plug's estimate starts at its expected load for that hour of day. The residual against the total
is allocated in proportion to the plugs' variances, which is the expected split if their loads are
independent and normal. Negative estimates are then clipped and the rest rescaled to the total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import day_start
from wattline.models.evaluation import save_evaluation
from wattline.models.habits import profile_value_at, fit_load_profiles
from wattline.operators.load_curves import hourly_plug_load
from wattline.plans.lookups import Lookup, salt
from wattline.schema import HOUSEHOLD_KEY, PLUG_KEY
from wattline.session import checkpoint

_HOUSEHOLD_HOUR_KEY = (*HOUSEHOLD_KEY, "hour_start")

# Lets plugs with zero variance or zero expected load still receive a share if no other plug can.
_EPSILON = 1e-6


def disaggregate(hourly_loads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate each ``plug_load`` using only the household total and the plugs' load profiles.

    Plugs without a profile are dropped. ``baseline`` is the plug's mean training load.
    """
    expected = Lookup(profiles, PLUG_KEY).attach(hourly_loads, day_start("hour_start"))
    expected = expected.withColumns(
        {name: profile_value_at(name, "hour_start") for name in ("usual", "variance")}
    )
    variance = F.col("variance") + _EPSILON
    with_totals = _with_household_hour_sums(
        expected, total=F.col("plug_load"), usuals=F.col("usual"), spread=variance
    )

    residual_share = (F.col("total") - F.col("usuals")) * variance / F.col("spread")
    raw_estimates = with_totals.withColumn(
        "claim", F.greatest(F.col("usual") + residual_share, F.lit(_EPSILON))
    )
    return _with_household_hour_sums(raw_estimates, claims=F.col("claim")).select(
        *PLUG_KEY,
        "hour_start",
        F.col("plug_load").alias("actual_load"),
        (F.col("total") * F.col("claim") / F.col("claims")).alias("estimated_load"),
        F.col("overall_mean").alias("baseline"),
    )


def train_and_test(readings: DataFrame, cutoff: int, folder: str) -> DataFrame:
    """Fit plug load profiles on the hours before ``cutoff`` and disaggregate the remaining hours.

    Writes the ``predictions`` and their ``errors`` under ``folder``.
    """
    hourly_loads = checkpoint(hourly_plug_load(readings))
    is_training = F.col("hour_start") < cutoff
    profiles = fit_load_profiles(
        hourly_loads.filter(is_training), PLUG_KEY, "hour_start", "plug_load"
    )
    estimates = disaggregate(hourly_loads.filter(~is_training), profiles)
    return save_evaluation(estimates, "actual_load", "estimated_load", folder)


def _with_household_hour_sums(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add each expression's sum per household and hour, avoiding skew from large households."""
    sums = rows.groupBy(*_HOUSEHOLD_HOUR_KEY).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    return Lookup(sums, _HOUSEHOLD_HOUR_KEY).attach(rows, salt("plug_id"))
