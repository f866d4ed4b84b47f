"""Similarity analyses: correlated plugs and houses with similar load profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.load_curves import (
    daily_shapes,
    hourly_house_load,
    hourly_plug_load,
)
from wattline.plans.components import component_roots
from wattline.plans.correlation import (
    TILE_MEMBERS,
    CorrelationThresholds,
    find_correlated_pairs,
    find_spanning_edges,
)
from wattline.plans.lookups import Lookup, salt
from wattline.plans.neighbours import PROBES, nearest_neighbours
from wattline.schema import HOUSEHOLD_KEY
from wattline.session import checkpoint

DEFAULT_CORRELATION_THRESHOLDS = CorrelationThresholds(
    min_correlation=0.7, min_common=24
)


def correlated_plug_pairs(
    readings: DataFrame,
    thresholds: CorrelationThresholds = DEFAULT_CORRELATION_THRESHOLDS,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return pairs of plugs in the same household whose hourly loads are correlated."""
    pairs = find_correlated_pairs(
        _hourly_series(readings), HOUSEHOLD_KEY, thresholds, tile_members
    )
    return pairs.withColumnsRenamed(
        {"smaller": "plug_a", "larger": "plug_b", "common": "common_hours"}
    )


def co_switching_plug_groups(
    readings: DataFrame,
    thresholds: CorrelationThresholds = DEFAULT_CORRELATION_THRESHOLDS,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Group plugs by connected component in the graph of correlated pairs.

    Each group is identified by its smallest plug id. An uncorrelated plug forms its own group.
    """
    series = _hourly_series(readings)
    edges = find_spanning_edges(series, HOUSEHOLD_KEY, thresholds, tile_members)
    roots = component_roots(edges, HOUSEHOLD_KEY)
    group_cols = [*HOUSEHOLD_KEY, "root"]
    non_root_counts = Lookup(
        roots.groupBy(*group_cols).agg(F.count("*").alias("followers")), group_cols
    )
    plugs = series.join(roots, [*HOUSEHOLD_KEY, "member"], "left").select(
        *HOUSEHOLD_KEY, "member", F.coalesce("root", "member").alias("root")
    )
    return non_root_counts.attach(plugs, salt("member"), "left").select(
        *HOUSEHOLD_KEY,
        F.col("member").alias("plug_id"),
        F.col("root").alias("group_plug_id"),
        (F.zeroifnull("followers") + 1).alias("group_size"),
    )


def similar_houses(
    readings: DataFrame, peers: int = 3, probes: int = PROBES
) -> DataFrame:
    """Return each house's nearest neighbours by daily load shape."""
    shapes = daily_shapes(
        hourly_house_load(readings), ["house_id"], "hour_start", "house_load"
    )
    points = shapes.select(
        F.col("house_id").alias("id"), F.col("shape").alias("vector")
    )
    return nearest_neighbours(points, peers, probes).select(
        F.col("id").alias("house_id"),
        "place",
        F.col("neighbour").alias("peer_house_id"),
        "distance",
    )


def _hourly_series(readings: DataFrame) -> DataFrame:
    """Collect hourly loads into one row per plug, growing 140 KB a year at any sampling rate."""
    points = F.collect_list(F.struct("hour_start", "plug_load"))
    return checkpoint(
        hourly_plug_load(readings)
        .groupBy(*HOUSEHOLD_KEY, F.col("plug_id").alias("member"))
        .agg(points["hour_start"].alias("times"), points["plug_load"].alias("values"))
    )
