"""Imputation of load readings with a null value.

The estimate is the median of three candidates: the previous non-null value, the next non-null
value, and the plug's profile load for that hour of day. If the neighbours agree, their value is
used. If the appliance switched between them, the profile breaks the tie. The median is robust to
a single spike.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.clock import day_start
from wattline.models.evaluation import save_evaluation
from wattline.models.habits import profile_value_at, fit_load_profiles
from wattline.operators.energy import filter_by_property
from wattline.operators.series import DAY_BLOCKS
from wattline.plans.lookups import Lookup
from wattline.plans.pruning import drop_null_rows
from wattline.plans.sequences import with_running_aggregate
from wattline.schema import LOAD, PLUG_KEY
from wattline.session import checkpoint


def estimate_loads(readings: DataFrame, cutoff: int) -> DataFrame:
    """Compute a leave-one-out ``estimated_value`` for each plug and timestamp with a load reading.

    Load profiles are fitted on data before ``cutoff``. Plugs with no value by then are dropped.
    ``baseline`` is the plug's mean training value.
    """
    loads = checkpoint(
        drop_null_rows(filter_by_property(readings, LOAD), *PLUG_KEY, "timestamp")
        .groupBy(*PLUG_KEY, "timestamp")
        .agg(F.max("value").alias("value"))
    )
    training = loads.filter(F.col("timestamp") < cutoff)
    profiles = Lookup(
        fit_load_profiles(training, PLUG_KEY, "timestamp", "value"), PLUG_KEY
    )

    df = loads.withColumn("time_reversed", -F.col("timestamp"))
    for name, order_col in (("before", "timestamp"), ("after", "time_reversed")):
        non_null_reading = F.when(
            F.col("value").isNotNull(), F.struct(order_col, "value")
        )
        df = with_running_aggregate(
            df,
            name,
            F.max,
            non_null_reading,
            PLUG_KEY,
            order_col,
            DAY_BLOCKS,
            include_current=False,
        )

    profile_load = profile_value_at("usual", "timestamp")
    candidates = F.array(
        F.coalesce("before.value", "after.value", profile_load),
        F.coalesce("after.value", "before.value", profile_load),
        profile_load,
    )
    return profiles.attach(df, day_start("timestamp")).select(
        *loads.columns,
        F.sort_array(candidates)[1].alias("estimated_value"),
        F.col("overall_mean").alias("baseline"),
    )


def train_and_test(readings: DataFrame, cutoff: int, folder: str) -> DataFrame:
    """Impute all missing values and evaluate on the known values from ``cutoff`` onward.

    Writes ``predictions`` and ``errors`` to ``folder``.
    """
    needs_estimate = F.col("value").isNull() | (F.col("timestamp") >= cutoff)
    estimates = estimate_loads(readings, cutoff).filter(needs_estimate)
    return save_evaluation(estimates, "value", "estimated_value", folder)
