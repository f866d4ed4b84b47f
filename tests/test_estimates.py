"""Test that sketch and sampling estimates stay within their documented error bounds."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import MONDAY, load, collect_sorted_rows, make_stored_readings
from wattline.functions.clock import DAY
from wattline.operators import estimates
from wattline.queries import energy
from wattline.schema import LOAD
from wattline.sources.tables import stored_readings


@pytest.fixture(scope="module", params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(tables):
    return pd.read_parquet(f"{tables}/shard_readings.parquet").astype({"value": float})


@pytest.fixture(scope="module")
def loads(readings):
    return readings[readings["property"] == LOAD].dropna(subset="value")


def test_approx_percentiles_are_within_rank_error_bound(spark, tables, loads):
    loads_by_day = dict(list(loads.groupby(loads["timestamp"] // DAY * DAY)["value"]))
    result = energy.approx_load_percentiles(spark, tables).collect()
    assert len(result) == 4 * len(loads_by_day)
    for day, percentile, count, estimate in result:
        assert count == len(loads_by_day[day])
        assert 100 * (loads_by_day[day] < estimate).mean() <= percentile + 0.2
        assert 100 * (loads_by_day[day] <= estimate).mean() >= percentile - 0.2


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    house_id = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 IN (1, 2, 4) THEN -2 ELSE id END"
    )
    constants = {name: F.lit(0) for name in ("household_id", "plug_id", "timestamp")}
    df = spark.range(150_000).withColumns({"house_id": house_id, **constants})
    heavy_hitters = dict(estimates.approx_busiest_houses(df).collect())
    assert heavy_hitters == pytest.approx({-1: 50_000, -2: 3_000}, abs=750)
    for *_, plug_count in estimates.approx_active_plugs(df).collect():
        assert plug_count == pytest.approx(97_002, rel=0.05)


def test_sketches_merge_across_more_than_1000_partitions(spark):
    df = spark.range(30_000, numPartitions=1_030).selectExpr(
        "if(id % 3 = 0, -1, id) AS house_id",
        f"id % 150 * {DAY} AS timestamp",
        "float(id div 150 + 1) AS value",
        f"{LOAD} AS property",
    )
    assert collect_sorted_rows(estimates.approx_busiest_houses(df)) == [
        (-1, pytest.approx(10_000, abs=150))
    ]
    percentiles = collect_sorted_rows(estimates.approx_load_percentiles(df, [50]))
    assert percentiles == [(day * DAY, 50, 200, 100.0) for day in range(150)]


def test_estimates_with_no_valid_rows(spark):
    df = make_stored_readings(
        spark, [load(None, 1.0, (None, 1, 1)), load(MONDAY, None, (None, 1, 1))]
    )
    assert collect_sorted_rows(estimates.approx_active_plugs(df)) == [
        ("all", None, 0, 0)
    ]
    assert estimates.approx_busiest_houses(df).isEmpty()
    assert estimates.approx_load_percentiles(df).isEmpty()


def test_sampled_means_are_exact_or_within_sampling_error(spark, tables, loads):
    loads_by_house = dict(
        list(loads.fillna({"house_id": -1}).groupby("house_id")["value"])
    )
    result = energy.sampled_average_load(spark, tables).fillna(-1).collect()
    outlier_count = 0
    for house_id, count, sample_size, mean in result:
        values = loads_by_house[house_id]
        assert (count, sample_size) == (len(values), min(len(values), 500))
        if sample_size == count:
            assert mean == pytest.approx(values.mean())
        else:
            outlier_count += abs(mean - values.mean()) > 4 * values.std(
                ddof=0
            ) / math.sqrt(500)
    assert len(result) == len(loads_by_house) and outlier_count <= math.ceil(
        0.05 * len(loads_by_house)
    )


def test_sample_depends_on_seed_but_not_row_order(spark, small_tables):
    readings_df = stored_readings(spark, small_tables)

    def collect_sample(df, seed):
        return collect_sorted_rows(
            estimates.sample_load_per_house(df, 20, seed), "id", "shard"
        )

    assert (
        collect_sample(readings_df, 1)
        == collect_sample(readings_df.repartition(7), 1)
        != collect_sample(readings_df, 2)
    )
