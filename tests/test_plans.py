"""Tests comparing skew-safe plans with brute force, using tiny blocks to exercise boundaries."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted_rows
from wattline.plans.components import component_roots
from wattline.plans.correlation import (
    CorrelationThresholds,
    find_correlated_pairs,
    find_spanning_edges,
)
from wattline.plans.lookups import BROADCAST_LIMIT_SETTING, Lookup, salt
from wattline.plans.ordering import top_n_per_group, number_rows, split_contiguous
from wattline.plans.pruning import build_range_filter
from wattline.plans.quantiles import exact_percentiles, rank_values
from wattline.plans.sequences import find_runs, with_previous, with_running_aggregate
from wattline.session import temporary_settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
GROUP_SCHEMA = "key int, time bigint, value double"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    return [
        (key, time, float(rng.choice([0, 0, 0, 1, 5])))
        for key, count in ((None, 40), (1, 300), (2, 1))
        for time in sorted(rng.sample(range(-200, 300), count))
    ]


@pytest.mark.parametrize("spans", [(), (7,), (4, 32)])
def test_with_previous_matches_window_lag(spark, events, spans):
    df = make_df(spark, events, GROUP_SCHEMA)
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*", F.lag("time").over(window), F.lag("value").over(window)
    )
    assert collect_sorted_rows(
        with_previous(df, ["key"], "time", spans)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("combine, include_current", [(F.sum, True), (F.max, False)])
def test_running_aggregate_matches_window_aggregate(
    spark, events, combine, include_current
):
    df = make_df(spark, events, GROUP_SCHEMA)
    window = Window.partitionBy("key").orderBy("time")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    value = F.nullif(F.col("value") * F.col("time"), F.lit(0.0))
    actual_df = with_running_aggregate(
        df, "x", combine, value, ["key"], "time", (4, 32), include_current
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.select("*", combine(value).over(window))
    )


@pytest.mark.parametrize("span, max_gap", [(1, 3), (10, 3), (10, None)])
def test_runs_are_merged_across_block_boundaries(spark, events, span, max_gap):
    expected = []
    for key, time, value in events:
        if (
            expected
            and expected[-1][:2] == [key, value > 0]
            and time - expected[-1][3] <= (max_gap or 999)
        ):
            expected[-1][3:] = (
                time,
                expected[-1][4] + 1,
                expected[-1][5] + value,
                max(expected[-1][6], value),
            )
        else:
            expected.append([key, value > 0, time, time, 1, value, value])
    df = make_df(spark, events, GROUP_SCHEMA)
    actual = find_runs(
        df, ["key"], "time", "value", F.col("value") > 0, span, max_gap
    ).collect()
    assert len(actual) == len(expected)
    assert set(map(tuple, actual)) == set(map(tuple, expected))


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1_000).select((F.col("id") % 3 == 0).alias("hot"), "id")
    with temporary_settings(spark, NO_COALESCING):
        numbered_df, row_count = number_rows(df, ["hot", "id"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [position for *_, position in collect_sorted_rows(numbered_df)] == list(
        range(row_count)
    ) and row_count == 1_000


@pytest.mark.parametrize(
    "count, sizes", [(10, [2, 2, 2, 2, 2]), (13, [2, 2, 2, 2, 5]), (3, [0, 0, 0, 0, 3])]
)
def test_split_contiguous_assigns_remainder_to_last_part(spark, count, sizes):
    expected_positions = [
        (part, index + 1) for part, size in enumerate(sizes, 1) for index in range(size)
    ]
    actual = collect_sorted_rows(split_contiguous(spark.range(count), ["id"], 5))
    assert actual == [
        (row_id, *position) for row_id, position in enumerate(expected_positions)
    ]


def test_top_n_per_group_ranks_across_salt_buckets(spark):
    df = spark.range(500).select((F.col("id") % 2).alias("key"), "id")
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2, salt("id", buckets=7))
    assert collect_sorted_rows(top_df) == [
        (0, 496, 2),
        (0, 498, 1),
        (1, 497, 2),
        (1, 499, 1),
    ]


def test_percentiles_are_exact_for_ties_signs_and_extreme_magnitudes(spark):
    rng = np.random.default_rng(2)
    groups = {
        None: [5e-324, -5e-324, 0.0, -0.0, 1e300, -1e300],
        1: [0.0] * 700 + rng.normal(0, 50, 1_400).tolist(),
        2: (1 + rng.random(50) * 1e-12).tolist(),
        3: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {f"q{n}": p for n, p in enumerate([0, 0.1, 0.37, 0.5, 0.99, 1])}
    actual_df = exact_percentiles(
        make_df(spark, rows, "key int, x double"), ["key"], "x", probabilities
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(actual_df) == expected


def test_rank_values_balances_bins_for_narrow_value_range(spark):
    times_df = spark.range(20_000).select((60 + F.col("id") / 1e6).alias("time"))
    with temporary_settings(spark, NO_COALESCING):
        ranked_df = rank_values(times_df, [], "time")
    bin_sizes = [size for _, size in ranked_df.groupBy("bin").count().collect()]
    assert len(bin_sizes) == 8 and sum(bin_sizes) == 20_000 and max(bin_sizes) < 4_000


@pytest.mark.parametrize("limit, fits", [("2000", True), ("500", False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, fits):
    lookup_df = make_df(spark, [(None, "n"), (1, "x" * 1_000)], "key int, text string")
    df = make_df(spark, [(None, 1), (1, 2), (1, 3), (2, 4)], "key int, n int")
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        lookup = Lookup(lookup_df, ["key"])
    joined_df = lookup.attach(df, salt("n"), "left").select("n", F.length("text"))
    assert lookup.fits_broadcast is fits
    assert collect_sorted_rows(joined_df) == [(1, 1), (2, 1_000), (3, 1_000), (4, None)]


def test_outlier_does_not_widen_range_filter(spark):
    batch_df = make_df(
        spark, [(10,), (12,), (None,), (900,), (2**63 - 1,)], "id bigint"
    )
    filtered_df = spark.range(1_000).filter(
        build_range_filter(batch_df, "id", span=100, margin=1)
    )
    assert [row_id for (row_id,) in collect_sorted_rows(filtered_df)] == [
        9,
        10,
        11,
        12,
        13,
        899,
        900,
        901,
    ]


def test_connected_components_resolve_long_chains(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [(1, *sorted(pair)) for pair in itertools.pairwise(chain)] + [
        (2, 5, 9),
        (2, 7, 8),
    ]
    roots_df = component_roots(
        make_df(spark, edges, "g int, smaller bigint, larger bigint"), ["g"]
    )
    assert collect_sorted_rows(roots_df) == [
        *((1, member, 0) for member in range(1, 40)),
        (2, 8, 7),
        (2, 9, 5),
    ]


@pytest.fixture(scope="module")
def member_series():
    rng = np.random.default_rng(4)
    signals = rng.normal(size=(3, 40))
    series = {
        member: {
            t: float(signals[member % 3, t] + rng.normal(0, 0.6)) for t in range(40)
        }
        for member in range(18)
    }
    for member, samples in series.items():
        series[member] = {
            time: value for time, value in samples.items() if rng.random() < 0.8
        }
    # Add a constant and a near-constant series, each with an outlier at a timestamp unique to it.
    series[18] = {**dict.fromkeys(range(40), 0.1), 99: 5.0}
    series[19] = {**{t: 1 + float(x) * 1e-6 for t, x in enumerate(signals[0])}, 98: 1e6}
    return series


def brute_force_links(series, thresholds):
    for a, b in itertools.combinations(series, 2):
        common_times = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[member][time] for time in common_times] for member in (a, b))
        if (
            len(common_times) >= thresholds.min_common
            and len(set(x)) > 1
            and len(set(y)) > 1
        ):
            if (correlation := np.corrcoef(x, y)[0, 1]) >= thresholds.min_correlation:
                yield (1, a, b, len(common_times), pytest.approx(correlation, abs=1e-9))


@pytest.mark.parametrize("tile_members", [3, 256])
def test_tiled_correlation_matches_brute_force(spark, member_series, tile_members):
    thresholds = CorrelationThresholds(min_correlation=0.7, min_common=24)
    rows = [
        (1, member, list(samples), list(samples.values()))
        for member, samples in member_series.items()
    ]
    series_df = make_df(
        spark, rows, "g int, member bigint, times array<bigint>, values array<double>"
    )
    expected = list(brute_force_links(member_series, thresholds))
    pairs_df = find_correlated_pairs(series_df, ["g"], thresholds, tile_members)
    assert collect_sorted_rows(pairs_df) == expected and any(
        pair[2] == 19 for pair in expected
    )

    spanning_edges_df = find_spanning_edges(series_df, ["g"], thresholds, tile_members)
    assert collect_sorted_rows(
        component_roots(spanning_edges_df, ["g"])
    ) == collect_sorted_rows(component_roots(pairs_df, ["g"]))


def test_correlated_pairs_do_not_cross_groups_in_same_batch(spark):
    rows = [
        (g, member, [1, 2, 3], [1.0, 2.0, 4.0])
        for g in range(300)
        for member in range(g % 4)
    ]
    series_df = make_df(
        spark, rows, "g int, member bigint, times array<bigint>, values array<double>"
    )
    pairs = collect_sorted_rows(
        find_correlated_pairs(series_df, ["g"], CorrelationThresholds(0.9, 3)),
        "g",
        "smaller",
        "larger",
    )
    assert pairs == [
        (g, *pair)
        for g in range(300)
        for pair in itertools.combinations(range(g % 4), 2)
    ]


def make_points_df(spark, vectors):
    return make_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )


def distances_from(vectors, query_index):
    distances = np.sqrt(((vectors - vectors[query_index]) ** 2).sum(axis=1))
    distances[query_index] = np.inf
    return distances
