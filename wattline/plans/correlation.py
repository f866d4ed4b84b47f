"""Exact pairwise Pearson correlation within each group, without materialising a row per pair.

Members are hashed into tiles. Each tile pair is compared using matrix multiplication, and only
member pairs that meet the thresholds are returned. Large groups are split across many tile pairs
without skipping any comparison. Tile pairs are hashed into similarly sized batches, so that one
Python call handles many small groups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.plans.lookups import Lookup, salt
from wattline.session import register_module_by_value

register_module_by_value(__name__)

TILE_MEMBERS = 256
_VALUES_PER_BATCH = 200_000

# A variance this small relative to its sum of squares indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-5

# Equal-length arrays keyed by column name.
Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class CorrelationThresholds:
    """Minimum correlation and number of shared timestamps required to link two members."""

    min_correlation: float
    min_common: int


def find_correlated_pairs(
    series: DataFrame,
    group_cols: Sequence[str],
    thresholds: CorrelationThresholds,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return each correlated pair as ``smaller``, ``larger``, ``common`` and ``correlation``.

    ``series`` has one row per bigint ``member`` of each group, with parallel arrays ``times`` and
    ``values``. It is read more than once. Only timestamps shared by both members are compared,
    and a pair is omitted if either member is constant over them.
    """
    output_schema = "smaller bigint, larger bigint, common bigint, correlation double"
    return _map_tile_pairs(
        series, group_cols, thresholds, tile_members, lambda links: links, output_schema
    )


def find_spanning_edges(
    series: DataFrame,
    group_cols: Sequence[str],
    thresholds: CorrelationThresholds,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return edges (``smaller``, ``larger``) with the same connectivity as `find_correlated_pairs`.

    Each tile pair yields at most one edge per member, even if all its members are correlated.
    """
    output_schema = "smaller bigint, larger bigint"
    return _map_tile_pairs(
        series, group_cols, thresholds, tile_members, _to_star_edges, output_schema
    )


def _map_tile_pairs(
    series: DataFrame,
    group_cols: Sequence[str],
    thresholds: CorrelationThresholds,
    tile_members: int,
    postprocess: Callable[[Columns], Columns],
    output_schema: str,
) -> DataFrame:
    tile_pair_key = [*group_cols, "low_tile", "high_tile"]

    def correlate_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(tile_pair_key, ignore_index=True)
        offsets = np.flatnonzero(~batch.duplicated(tile_pair_key))
        members = {name: column.to_numpy() for name, column in batch.items()}
        results = [
            postprocess(
                _correlate_tiles(
                    {name: x[start:end] for name, x in members.items()}, thresholds
                )
            )
            for start, end in pairwise([*offsets, len(batch)])
        ]
        keys = batch.loc[
            np.repeat(offsets, [len(links["smaller"]) for links in results]),
            list(group_cols),
        ]
        return keys.assign(
            **{
                name: np.concatenate([links[name] for links in results])
                for name in results[0]
            }
        )

    eligible = series.where(
        (F.size("times") >= thresholds.min_common)
        & (F.array_min("values") < F.array_max("values"))
    )
    group_sizes = eligible.groupBy(*group_cols).agg(
        F.count("*").alias("members"), F.sum(F.size("times")).alias("cells")
    )
    num_tiles = F.ceil(F.col("members") / tile_members)
    tile_counts = Lookup(
        group_sizes.where(F.col("members") > 1).withColumn("tiles", num_tiles),
        group_cols,
    )
    num_replicated_values = (
        tile_counts.table.agg(F.sum(F.col("cells") * F.col("tiles"))).first()[0] or 0
    )
    return (
        tile_counts.attach(eligible, salt("member"))
        .withColumn("tile", F.pmod(F.xxhash64("member"), "tiles"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low_tile", F.least("tile", "other_tile"))
        .withColumn("high_tile", F.greatest("tile", "other_tile"))
        .withColumn(
            "pack",
            salt(
                *tile_pair_key, buckets=num_replicated_values // _VALUES_PER_BATCH + 1
            ),
        )
        .groupBy("pack")
        .applyInPandas(
            correlate_batch,
            f"{series.select(*group_cols).schema.toNullable().toDDL()}, {output_schema}",
        )
    )


def _correlate_tiles(members: Columns, thresholds: CorrelationThresholds) -> Columns:
    values = _as_matrix(members)
    ids = members["member"]
    left = np.flatnonzero(members["tile"] == members["low_tile"])
    right = np.flatnonzero(members["tile"] == members["high_tile"])
    num_common, correlation = _correlations(
        values[left], values[right], thresholds.min_common
    )
    is_correlated = (num_common >= thresholds.min_common) & (
        correlation >= thresholds.min_correlation
    )
    if np.array_equal(left, right):
        is_correlated = np.triu(is_correlated, 1)
    row, column = np.nonzero(is_correlated)
    left_ids = ids[left[row]]
    right_ids = ids[right[column]]
    return {
        "smaller": np.minimum(left_ids, right_ids),
        "larger": np.maximum(left_ids, right_ids),
        "common": num_common[row, column].astype("int64"),
        "correlation": np.minimum(correlation[row, column], 1.0),
    }


def _as_matrix(members: Columns) -> np.ndarray:
    """Pivot the series into a member-by-timestamp matrix, with NaN for missing values."""
    lengths = [len(member_times) for member_times in members["times"]]
    times, column_indices = np.unique(
        np.concatenate(members["times"]), return_inverse=True
    )
    matrix = np.full((len(lengths), len(times)), np.nan)
    matrix[np.repeat(np.arange(len(lengths)), lengths), column_indices] = (
        np.concatenate(members["values"])
    )
    return matrix


def _correlations(
    left: np.ndarray, right: np.ndarray, min_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared observation count and correlation for each pair of left and right rows."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    x, y = _centre_rows(left), _centre_rows(right)
    num_common = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / num_common
        sq_dev_y = sum_sq_y - sum_y**2 / num_common
        correlation = (x @ y.T - sum_x * sum_y / num_common) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    is_unstable = (sq_dev_x <= _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y <= _CANCELLATION_TOLERANCE * sum_sq_y
    )
    is_unstable &= num_common >= min_common
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[row, is_unstable[row]] = _stable_correlations(
            left[row], right[is_unstable[row]]
        )
    return num_common, correlation


def _stable_correlations(left_row: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
    """Correlate pairs centred on their shared observations; NaN if either side is constant."""
    x = np.where(np.isnan(right_rows), np.nan, left_row)
    y = np.where(np.isnan(left_row), np.nan, right_rows)
    has_variance = (np.nanmin(x, 1) < np.nanmax(x, 1)) & (
        np.nanmin(y, 1) < np.nanmax(y, 1)
    )
    x, y = _centre_rows(x), _centre_rows(y)
    denominator = np.where(
        has_variance, np.sqrt((x * x).sum(1) * (y * y).sum(1)), np.nan
    )
    return (x * y).sum(1) / denominator


def _centre_rows(matrix: np.ndarray) -> np.ndarray:
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def _to_star_edges(links: Columns) -> Columns:
    """Reduce ``links`` to one edge from each non-root member to its component's smallest member."""
    ids, endpoints = np.unique(
        np.append(links["smaller"], links["larger"]), return_inverse=True
    )
    smaller, larger = np.split(endpoints, 2)
    root = np.arange(len(ids))
    while (root[smaller] != root[larger]).any():
        np.minimum.at(root, smaller, root[larger])
        np.minimum.at(root, larger, root[smaller])
        root = root[root]
    is_leaf = ids[root] != ids
    return {"smaller": ids[root][is_leaf], "larger": ids[is_leaf]}
