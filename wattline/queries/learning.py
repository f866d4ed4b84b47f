"""Model queries; predictive models use a chronological train/test split."""

from pyspark.sql import DataFrame, SparkSession

from wattline.models import (
    appliances,
    disaggregation,
    house_forecast,
    imputation,
    load_shapes,
    run_time,
)
from wattline.session import new_scratch_path
from wattline.sources.tables import run_records, stored_readings

TRAINING_CUTOFF = 1_709_942_400  # 9 March 2024, 00:00 UTC


def house_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each house's load one hour ahead for the period after the training cutoff."""
    output_path = new_scratch_path(spark, "house-forecast")
    return house_forecast.train_and_test(
        stored_readings(spark, folder), TRAINING_CUTOFF, output_path
    )


def impute_missing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Impute null load values and predict the known values after the training cutoff."""
    output_path = new_scratch_path(spark, "imputation")
    return imputation.train_and_test(
        stored_readings(spark, folder), TRAINING_CUTOFF, output_path
    )


def disaggregate_household_load(spark: SparkSession, folder: str) -> DataFrame:
    """Disaggregate hourly household load into per-plug estimates after the training cutoff."""
    output_path = new_scratch_path(spark, "disaggregation")
    return disaggregation.train_and_test(
        stored_readings(spark, folder), TRAINING_CUTOFF, output_path
    )


def run_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict run times for the latest sweeps from their configuration and data size."""
    return run_time.train_and_test(
        run_records(spark, folder), new_scratch_path(spark, "run-time")
    )


def load_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each plug to one of six clusters by daily load profile."""
    output_path = new_scratch_path(spark, "load-shapes")
    return load_shapes.cluster_load_shapes(stored_readings(spark, folder), output_path)


def appliance_type_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each plug's appliance type and return the supporting usage features."""
    return appliances.classify_appliances(stored_readings(spark, folder))
