"""Hour-ahead load forecasting per house.

A single fleet-wide linear model predicts the change in load from the previous hour. Its features
are the house's profile load for the forecast hour, its profile load for the previous hour and the
previous hour's closing load, each expressed as a difference from the previous hour's load.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.clock import HOUR, day_start
from wattline.models.evaluation import save_evaluation
from wattline.models.habits import profile_value_at, fit_load_profiles
from wattline.operators.series import load_by_hour
from wattline.plans.lookups import Lookup
from wattline.session import checkpoint
from wattline.sources.reports import save_table

_HOUSE_HOUR_KEY = ["house_id", "hour_start"]


@dataclass(frozen=True)
class HouseForecaster:
    """A forecaster that combines per-house daily load profiles with a linear regression."""

    habits: Lookup
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, hourly_loads: DataFrame) -> "HouseForecaster":
        """Fit on the output of `house_hours`. Empty input yields a persistence forecast."""
        profiles = Lookup(
            fit_load_profiles(hourly_loads, ["house_id"], "hour_start", "load"),
            ["house_id"],
        )

        # Exclude each training hour from its own profile mean to avoid target leakage.
        def leave_one_out_mean(load_col: str, timestamp: Column) -> Column:
            weight = profile_value_at("weight", timestamp)
            return (profile_value_at("usual", timestamp) * weight - F.col(load_col)) / (
                weight - 1
            )

        hour = F.col("hour_start")
        training = _with_load_profiles(
            _with_actual_load(_build_forecast_rows(hourly_loads), hourly_loads),
            profiles,
        ).select(
            _features(
                leave_one_out_mean("actual_load", hour),
                leave_one_out_mean("baseline", hour - HOUR),
            ),
            (F.col("actual_load") - F.col("baseline")).alias("label"),
        )
        # An all-zero row keeps the training set non-empty without affecting the fit.
        zero_row = hourly_loads.sparkSession.range(1, numPartitions=1).select(
            array_to_vector(F.array_repeat(F.lit(0.0), 3)), F.lit(0.0)
        )
        regression = LinearRegression(fitIntercept=False, predictionCol="change")
        return cls(profiles, regression.fit(checkpoint(training.union(zero_row))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HouseForecaster":
        profiles = Lookup(spark.read.parquet(f"{path}/habits"), ["house_id"])
        return cls(profiles, LinearRegressionModel.load(f"{path}/regression"))

    def save(self, path: str) -> None:
        save_table(self.habits.table, f"{path}/habits")
        self.regression.write().overwrite().save(f"{path}/regression")

    def predict(self, hourly_loads: DataFrame) -> DataFrame:
        """Return the next hour's ``predicted_load`` and naive ``baseline`` for each input row."""
        hour = F.col("hour_start")
        features = _features(
            profile_value_at("usual", hour), profile_value_at("usual", hour - HOUR)
        )
        forecast_rows = _with_load_profiles(
            _build_forecast_rows(hourly_loads), self.habits
        )
        changes = self.regression.transform(forecast_rows.select("*", features))
        predicted_load = (F.col("baseline") + F.col("change")).alias("predicted_load")
        return changes.select(*_HOUSE_HOUR_KEY, predicted_load, "baseline")


def house_hours(readings: DataFrame) -> DataFrame:
    """Compute ``load`` and ``closing_load`` (from each plug's last reading) per house and hour."""
    return (
        load_by_hour(readings)
        .agg(F.avg("value").alias("mean"), F.max_by("value", "timestamp").alias("last"))
        .groupBy(*_HOUSE_HOUR_KEY)
        .agg(F.sum("mean").alias("load"), F.sum("last").alias("closing_load"))
    )


def train_and_test(readings: DataFrame, cutoff: int, folder: str) -> DataFrame:
    """Train on the hours before ``cutoff`` and evaluate on the rest.

    Writes ``model``, ``predictions`` and ``errors`` to ``folder``.
    """
    hourly_loads = checkpoint(house_hours(readings))
    model = HouseForecaster.fit(hourly_loads.filter(F.col("hour_start") < cutoff))
    model.save(f"{folder}/model")
    predictions = _with_actual_load(
        model.predict(hourly_loads).filter(F.col("hour_start") >= cutoff), hourly_loads
    )
    columns = [*_HOUSE_HOUR_KEY, "actual_load", "predicted_load", "baseline"]
    return save_evaluation(
        predictions.select(*columns), "actual_load", "predicted_load", folder
    )


def _build_forecast_rows(hourly_loads: DataFrame) -> DataFrame:
    shifted = hourly_loads.withColumn("hour_start", F.col("hour_start") + HOUR)
    return shifted.withColumnRenamed("load", "baseline")


def _with_load_profiles(rows: DataFrame, profiles: Lookup) -> DataFrame:
    return profiles.attach(rows, day_start("hour_start"), "left")


def _with_actual_load(rows: DataFrame, hourly_loads: DataFrame) -> DataFrame:
    return rows.join(
        hourly_loads.select(*_HOUSE_HOUR_KEY, F.col("load").alias("actual_load")),
        _HOUSE_HOUR_KEY,
    )


def _features(next_profile_load: Column, previous_profile_load: Column) -> Column:
    """Build a vector of deltas from the previous hour's load, using 0 for a missing profile."""
    predictors = (next_profile_load, previous_profile_load, F.col("closing_load"))
    deltas = (F.zeroifnull(predictor - F.col("baseline")) for predictor in predictors)
    return array_to_vector(F.array(*deltas)).alias("features")
