"""Classify the appliance connected to each plug from its load.

Plugs are unlabelled, so each plug's usage pattern is aggregated into a signature and compared with
reference signatures of common appliances. The output includes the signature so that every
classification can be checked manually.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import DAY, HOUR, MINUTE, hour_of_day
from wattline.operators.consumption import ON_LOAD_THRESHOLD, seconds_held
from wattline.operators.series import load_series, with_previous_reading
from wattline.plans.projection import with_columns_once
from wattline.schema import PLUG_KEY


class ApplianceSignature(NamedTuple):
    """Usage features of an appliance. Loads are in W."""

    active_load: float
    idle_load: float
    duty_cycle: float
    minutes_per_use: float
    daytime_share: float


# Typical household appliances. Daytime share is the fraction of running time from 08:00 to 17:00.
APPLIANCES = {
    "lamp": ApplianceSignature(40, 0, 0.20, 120, 0.10),
    "television": ApplianceSignature(110, 3, 0.20, 150, 0.10),
    "fridge": ApplianceSignature(95, 1.5, 0.40, 35, 0.38),
    "computer": ApplianceSignature(180, 3, 0.30, 300, 0.80),
    "washing machine": ApplianceSignature(700, 1, 0.08, 110, 0.80),
    "heater": ApplianceSignature(1100, 0.5, 0.30, 300, 0.20),
    "kettle or cooker": ApplianceSignature(1800, 0, 0.03, 15, 0.40),
}

UNKNOWN = "unknown"
UNUSED = "unused"
ALWAYS_ON = "always-on device"

# Below this duty cycle, the few "on" readings are treated as spikes.
_MIN_DUTY = 0.01
_MAX_DUTY = 0.95
_UNUSED_LOAD = 1.0
_MAX_SIGNATURE_DISTANCE = 4.0


def compute_plug_signatures(
    readings: DataFrame, utc_offset_hours: int = 0
) -> DataFrame:
    """Compute the time-weighted `ApplianceSignature` fields and ``observed_seconds`` per plug."""
    load = F.col("previous_value")
    duration = seconds_held()
    on_duration = F.when(load >= ON_LOAD_THRESHOLD, duration)
    off_duration = F.when(load < ON_LOAD_THRESHOLD, duration)
    local_hour = hour_of_day(F.col("previous_timestamp") + utc_offset_hours * HOUR)
    num_uses = F.greatest(
        F.count_if((load >= ON_LOAD_THRESHOLD) & (F.col("value") < ON_LOAD_THRESHOLD)),
        F.lit(1),
    )
    on_seconds = F.zeroifnull(F.sum(on_duration))
    daytime_seconds = F.zeroifnull(
        F.sum(F.when(local_hour.between(8, 16), on_duration))
    )
    return (
        with_previous_reading(load_series(readings))
        .groupBy(*PLUG_KEY)
        .agg(
            F.zeroifnull(F.sum(duration)).alias("observed_seconds"),
            (F.avg(duration) / MINUTE).alias("minutes_per_reading"),
            # Use the geometric mean because it is robust to spikes.
            F.exp(F.try_divide(F.sum(F.log(load) * on_duration), on_seconds)).alias(
                "active_load"
            ),
            F.try_divide(F.sum(load * off_duration), F.sum(off_duration)).alias(
                "idle_load"
            ),
            F.try_divide(on_seconds, F.sum(duration)).alias("duty_cycle"),
            (F.sum(on_duration) / num_uses / MINUTE).alias("minutes_per_use"),
            F.try_divide(daytime_seconds, on_seconds).alias("daytime_share"),
        )
    )


def classify_appliances(
    readings: DataFrame,
    appliances: Mapping[str, ApplianceSignature] = APPLIANCES,
    utc_offset_hours: int = 0,
) -> DataFrame:
    """Return each plug's most likely ``appliance`` along with its signature.

    A plug observed for less than a day, or with no close match, is classified as unknown. A plug
    that never switches is classified as unused or always on.
    """
    candidates = (
        F.struct(
            _signature_distance(reference).alias("mismatch"), F.lit(name).alias("name")
        )
        for name, reference in appliances.items()
    )
    signatures = compute_plug_signatures(readings, utc_offset_hours)
    never_on = F.col("duty_cycle") < _MIN_DUTY
    appliance = (
        F.when(F.col("observed_seconds") < DAY, UNKNOWN)
        .when(never_on & (F.col("idle_load") < _UNUSED_LOAD), UNUSED)
        .when(never_on | (F.col("duty_cycle") > _MAX_DUTY), ALWAYS_ON)
        .when(F.col("best.mismatch") <= _MAX_SIGNATURE_DISTANCE, F.col("best.name"))
        .otherwise(UNKNOWN)
    )
    return with_columns_once(
        signatures, {"best": F.array_min(F.array(*candidates))}
    ).select(
        *PLUG_KEY,
        appliance.alias("appliance"),
        *ApplianceSignature._fields,
        "observed_seconds"
    )


def _signature_distance(reference: ApplianceSignature) -> Column:
    """Return the distance to ``reference``, scaling features by typical within-class variation."""

    def scaled_log_ratio(
        measured: Column, expected: Column | float, variation_factor: float
    ) -> Column:
        return F.log(measured / expected) / math.log(variation_factor)

    idle_load = F.greatest("idle_load", F.lit(0.0))
    # With sparse readings, a short use appears to last the whole interval and nearby uses merge.
    min_observable_minutes = F.col("minutes_per_reading") / (1 - reference.duty_cycle)
    expected_minutes = F.greatest(
        F.lit(reference.minutes_per_use), min_observable_minutes
    )
    differences = (
        scaled_log_ratio(F.col("active_load"), reference.active_load, 1.7),
        scaled_log_ratio(idle_load + 1, reference.idle_load + 1, 2),
        scaled_log_ratio(F.col("duty_cycle"), reference.duty_cycle, 2),
        scaled_log_ratio(F.col("minutes_per_use"), expected_minutes, 2.5),
        (F.col("daytime_share") - reference.daytime_share) / 0.25,
    )
    return F.sqrt(sum(difference * difference for difference in differences))
