"""Tests that models beat their baselines on held-out data without target leakage."""

import json
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.building import (
    MONDAY,
    list_data_files,
    make_df,
    load,
    collect_sorted_rows,
    make_stored_readings,
)
from wattline.functions.clock import DAY, HOUR, MINUTE
from wattline.models import (
    disaggregation,
    house_forecast,
    imputation,
    load_shapes,
    run_time,
)
from wattline.models.appliances import classify_appliances
from wattline.operators.similarity import similar_houses
from wattline.queries import learning, patterns
from wattline.queries.learning import TRAINING_CUTOFF
from wattline.schema import LOAD, PLUG_KEY
from wattline.sources.tables import run_records, stored_readings


def read_error_metrics(output_dir):
    return json.loads(list_data_files(output_dir / "errors")[0].read_text())


@pytest.fixture(scope="module")
def loads(medium_tables):
    readings = pd.read_parquet(f"{medium_tables}/shard_readings.parquet").dropna()
    deduplicated = (
        readings[readings["property"] == LOAD]
        .groupby([*PLUG_KEY, "timestamp"])["value"]
        .max()
    )
    pdf = deduplicated.astype(float).reset_index()
    return pdf.assign(
        hour=pdf["timestamp"] // HOUR, hour_of_day=pdf["timestamp"] // HOUR % 24
    )


def normalized(hourly_means):
    profiles = hourly_means.unstack().dropna()
    profiles = profiles[profiles.sum(axis=1) > 0]
    return profiles.div(profiles.sum(axis=1), axis=0)


def test_forecast_beats_persistence_baseline_and_can_be_reloaded(
    spark, medium_tables, loads, tmp_path
):
    readings = stored_readings(spark, medium_tables)
    predictions_df = house_forecast.train_and_test(
        readings, TRAINING_CUTOFF, str(tmp_path)
    )
    house_hours = set(zip(loads["house_id"], loads["hour"] * HOUR))
    expected = {
        (h, t)
        for h, t in house_hours
        if t >= TRAINING_CUTOFF and (h, t - HOUR) in house_hours
    }
    assert collect_sorted_rows(predictions_df, "house_id", "hour_start") == sorted(
        expected
    )
    assert (
        read_error_metrics(tmp_path)["model_rmse"]
        < 0.95 * read_error_metrics(tmp_path)["baseline_rmse"]
    )

    model = house_forecast.HouseForecaster.load(spark, f"{tmp_path}/model")
    reloaded_predictions_df = model.predict(house_forecast.house_hours(readings)).drop(
        "baseline"
    )
    assert (
        predictions_df.drop("actual_load").exceptAll(reloaded_predictions_df).isEmpty()
    )


def test_forecast_has_no_target_leakage(spark, small_tables, tmp_path):
    target_hour = TRAINING_CUTOFF + 5 * HOUR
    readings = stored_readings(spark, small_tables)
    perturbed_df = readings.withColumn(
        "value", F.expr(f"if(timestamp < {target_hour}, value, value + 500)")
    )
    predictions = [
        house_forecast.train_and_test(df, TRAINING_CUTOFF, str(tmp_path))
        .where(F.col("hour_start") == target_hour)
        .orderBy("house_id")
        .toPandas()["predicted_load"]
        for df in (readings, perturbed_df)
    ]
    assert len(predictions[0]) and np.allclose(*predictions)


def test_forecast_falls_back_to_persistence_without_training_data(spark, tmp_path):
    readings = make_stored_readings(
        spark, [load(0, 5.0), load(HOUR, 9.0), load(HOUR, None), load(None, 1.0)]
    )
    assert collect_sorted_rows(
        house_forecast.train_and_test(readings, 0, str(tmp_path))
    ) == [(1, HOUR, 9.0, 5.0)]


def test_imputation_beats_plug_mean_baseline(spark, medium_tables, tmp_path):
    readings = stored_readings(spark, medium_tables)
    imputed_pdf = imputation.train_and_test(
        readings, TRAINING_CUTOFF, str(tmp_path)
    ).toPandas()
    assert (
        imputed_pdf["value"].isna().any()
        and imputed_pdf["estimated_value"].notna().all()
    )
    assert (
        read_error_metrics(tmp_path)["model_mae"]
        < 0.5 * read_error_metrics(tmp_path)["baseline_mae"]
    )


def test_imputation_has_no_target_leakage(spark, tmp_path):
    known_plug_rows = [
        load(0, 4.0),
        load(10, None),
        load(DAY, 4.0),
        load(DAY, None),
        load(5 * DAY, 4.0),
    ]
    untrained_plug_rows = [load(5, None, (2, 1, 1)), load(DAY, 1.0, (2, 1, 1))]
    readings = make_stored_readings(
        spark,
        [
            *known_plug_rows,
            load(3 * DAY, 900.0),
            load(3 * DAY, 800.0),
            *untrained_plug_rows,
        ],
    )
    imputed_df = imputation.train_and_test(readings, DAY, str(tmp_path))
    assert collect_sorted_rows(imputed_df, "timestamp", "value", "estimated_value") == [
        (10, None, 4.0),
        (DAY, 4.0, 4.0),
        (3 * DAY, 900.0, 4.0),
        (5 * DAY, 4.0, 900.0),
    ]


def test_disaggregation_preserves_totals_and_beats_plug_mean_baseline(
    spark, medium_tables, tmp_path
):
    readings = stored_readings(spark, medium_tables)
    estimates_pdf = disaggregation.train_and_test(
        readings, TRAINING_CUTOFF, str(tmp_path)
    ).toPandas()
    household_totals = estimates_pdf.groupby(
        ["house_id", "household_id", "hour_start"]
    ).sum()
    assert estimates_pdf["estimated_load"].notna().all()
    assert np.allclose(
        household_totals["estimated_load"],
        household_totals["actual_load"],
        rtol=0,
        atol=1e-6,
    )
    assert (
        read_error_metrics(tmp_path)["model_mae"]
        < 0.5 * read_error_metrics(tmp_path)["baseline_mae"]
    )


def test_disaggregation_uses_only_household_total(spark, tmp_path):
    second_plug, unseen_plug = (1, 1, 2), (1, 1, 3)

    def estimate_plug_loads(first_load, second_load):
        train_rows = [load(0, 0.0), load(0, 0.0, second_plug)]
        test_rows = [
            load(DAY, first_load),
            load(DAY, second_load, second_plug),
            load(DAY, 99.0, unseen_plug),
        ]
        estimates_df = disaggregation.train_and_test(
            make_stored_readings(spark, train_rows + test_rows), DAY, str(tmp_path)
        )
        return collect_sorted_rows(estimates_df, "plug_id", "estimated_load")

    assert (
        estimate_plug_loads(-3.0, 1.0)
        == estimate_plug_loads(0.0, -2.0)
        == [(1, -1.0), (2, -1.0)]
    )


def test_run_time_model_beats_mean_baseline_and_can_be_reloaded(
    spark, medium_tables, tmp_path
):
    records = run_records(spark, medium_tables)
    predictions_df = run_time.train_and_test(records, str(tmp_path))
    sweep_ids = collect_sorted_rows(
        records.where("success").select("sweep_id").distinct()
    )
    assert (
        collect_sorted_rows(predictions_df.select("sweep_id").distinct())
        == sweep_ids[len(sweep_ids) * 4 // 5 :]
    )
    assert (
        read_error_metrics(tmp_path)["model_mae"]
        < 0.5 * read_error_metrics(tmp_path)["baseline_mae"]
    )

    edge_cases = [(0, -1, 0, 1), (2**31 - 1, 2**31 - 1, 2**62, 9)]
    settings_df = make_df(
        spark, edge_cases, "m int, r int, load_count bigint, iteration int"
    )
    reloaded_predictions_df = PipelineModel.load(f"{tmp_path}/model").transform(
        settings_df
    )
    assert np.isfinite(
        collect_sorted_rows(reloaded_predictions_df, "predicted_time")
    ).all()


@pytest.mark.parametrize("sweeps, expected", [(1, []), (2, [(2, pytest.approx(3.0))])])
def test_run_time_model_handles_few_sweeps(
    spark, small_tables, tmp_path, sweeps, expected
):
    rows = [(n + 1, "a", 1, 3.0, 9, 1, 4, 2, True, None) for n in range(sweeps)] * 2
    records = make_df(spark, rows, run_records(spark, small_tables).schema)
    predictions_df = run_time.train_and_test(records, str(tmp_path))
    assert collect_sorted_rows(predictions_df, "sweep_id", "predicted_time") == expected


def test_clustering_converges_and_beats_peak_hour_baseline(spark, medium_tables, loads):
    profiles = normalized(loads.groupby([*PLUG_KEY, "hour_of_day"])["value"].mean())
    profiles = profiles[profiles.min(axis=1) >= 0]
    result_pdf = (
        learning.load_profile_clusters(spark, medium_tables)
        .orderBy(*PLUG_KEY)
        .toPandas()
    )
    assert list(result_pdf[list(PLUG_KEY)].itertuples(index=False, name=None)) == list(
        profiles.index
    )

    cluster_ids = result_pdf["cluster_id"].to_numpy()
    centroids = profiles.groupby(cluster_ids).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert (
        len(centroids) == 6 and (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    )
    assert np.allclose(
        distances[np.arange(len(profiles)), cluster_ids], result_pdf["distance"]
    )
    baseline_residuals = profiles - profiles.groupby(
        profiles.to_numpy().argmax(axis=1) // 4
    ).transform("mean")
    assert (result_pdf["distance"] ** 2).sum() <= (baseline_residuals**2).sum().sum()


def test_empty_clusters_are_filled_and_identical_profiles_share_a_cluster(
    spark, tmp_path
):
    peak_hours = {1: 0, 2: 0, 3: 1, 4: 2}
    rows = [
        load(hour * HOUR, 9.0 if hour == peak_hour else 1.0, (1, 1, plug_id))
        for plug_id, peak_hour in peak_hours.items()
        for hour in range(24)
    ]
    result_df = load_shapes.cluster_load_shapes(
        make_stored_readings(spark, rows), str(tmp_path)
    )
    cluster_by_plug = dict(collect_sorted_rows(result_df, "plug_id", "cluster_id"))
    assert (
        cluster_by_plug[1] == cluster_by_plug[2]
        and len(set(cluster_by_plug.values())) == 3
    )
    assert collect_sorted_rows(spark.read.json(f"{tmp_path}/clusters"), "plugs") == [
        (1,),
        (1,),
        (2,),
    ]


def test_similar_houses_match_brute_force(spark, medium_tables, loads):
    plug_hours = loads.groupby([*PLUG_KEY, "hour", "hour_of_day"])["value"].mean()
    house_hours = plug_hours.groupby(["house_id", "hour", "hour_of_day"]).sum()
    profiles = normalized(house_hours.groupby(["house_id", "hour_of_day"]).mean())
    expected = [
        (house_id, rank, neighbour_id, pytest.approx(distance))
        for house_id, profile in profiles.iterrows()
        for distances in [((profiles.drop(house_id) - profile) ** 2).sum(axis=1) ** 0.5]
        for rank, (neighbour_id, distance) in enumerate(
            distances.nsmallest(3).items(), 1
        )
    ]
    assert (
        collect_sorted_rows(patterns.similar_houses(spark, medium_tables)) == expected
    )


def test_similar_houses_require_complete_positive_daily_profile(spark):
    hourly_loads_by_house = {
        1: [1.0] * 24,
        2: [8.0] * 24,
        3: [1.0] * 23 + [None],
        4: [-1.0] * 24,
        None: [1.0],
    }
    rows = [
        load(hour * HOUR, value, (house_id, 1, 1))
        for house_id, values in hourly_loads_by_house.items()
        for hour, value in enumerate(values)
    ]
    assert collect_sorted_rows(
        similar_houses(make_stored_readings(spark, rows * 2))
    ) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]


# Synthetic load profiles: watts as a function of the hour of day.
APPLIANCE_LOADS = {
    "fridge": lambda hour: 120 if hour % 1.5 < 0.5 else 1,
    "lamp": lambda hour: 30 if 19 <= hour < 22.5 else 0,
    "television": lambda hour: 140 if 18 <= hour < 22 else 4,
    "computer": lambda hour: 220 if 9 <= hour < 17 else 2,
    "heater": lambda hour: 1_500 if hour < 6 else 0,
    "washing machine": lambda hour: 550 if 10 <= hour < 11.5 else 1,
    "kettle or cooker": lambda hour: 2_100 if 7 <= hour % 12 < 7.25 else 0,
    "always-on device": lambda hour: 11,
    "unused": lambda hour: 0,
}


def test_classifies_appliances_from_synthetic_load_profiles(spark):
    rng = random.Random(8)
    rows = [
        load(
            MONDAY + offset,
            load_fn(offset % DAY / HOUR) * rng.uniform(0.9, 1.1),
            (1, 1, plug_id),
        )
        for plug_id, load_fn in enumerate(APPLIANCE_LOADS.values())
        for offset in range(0, 3 * DAY, 5 * MINUTE)
    ]
    rows += [
        load(MONDAY + 1, 4_000.0, (1, 1, plug_id))
        for plug_id in range(len(APPLIANCE_LOADS))
    ]
    rows += [load(MONDAY, 50.0, (1, 1, 99)), load(None, None, (1, 1, 99))]
    predictions = collect_sorted_rows(
        classify_appliances(make_stored_readings(spark, rows)), "plug_id", "appliance"
    )
    assert predictions == [*enumerate(APPLIANCE_LOADS), (99, "unknown")]


def test_classifies_appliances_of_varied_wattage_from_sparse_irregular_readings(spark):
    rng, rows = random.Random(9), []
    for house_id in range(20):
        for plug_id, load_fn in enumerate(APPLIANCE_LOADS.values()):
            scale, offset = rng.uniform(0.75, 1.4), 0
            while (offset := offset + rng.randint(10 * MINUTE, 45 * MINUTE)) < 7 * DAY:
                value = load_fn(offset % DAY / HOUR) * scale * rng.uniform(0.9, 1.1)
                rows.append(load(MONDAY + offset, value, (house_id, 1, plug_id)))
    predictions = collect_sorted_rows(
        classify_appliances(make_stored_readings(spark, rows)), "plug_id", "appliance"
    )
    assert (
        min(predictions.count(expected) for expected in enumerate(APPLIANCE_LOADS))
        >= 17
    )
