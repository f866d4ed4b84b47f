"""Filters that support predicate pushdown and data skipping."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import floor_div

_MAX_RANGES = 64
_BIGINT_RANGE = (-(2**63), 2**63 - 1)


def build_range_filter(
    batch: DataFrame, column: str, span: int, margin: int = 0
) -> Column:
    """Build a filter matching at least every integer within ``margin`` of a value in ``batch``.

    The filter consists of a few ranges that Parquet checks against row-group statistics. Values
    roughly ``span`` or more apart get separate ranges, so that a single outlier does not force
    a full table scan.
    """
    bucket_bounds = (
        batch.filter(F.col(column).isNotNull())
        .groupBy(F.pmod(floor_div(column, span), F.lit(_MAX_RANGES)))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    merged: list[list[int]] = []
    for low, high in sorted(row[1:] for row in bucket_bounds):
        if merged and low - merged[-1][1] < span:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    bigint_min, bigint_max = _BIGINT_RANGE
    predicates = (
        F.col(column).between(
            max(low - margin, bigint_min), min(high + margin, bigint_max)
        )
        for low, high in merged
    )
    return reduce(operator.or_, predicates, F.lit(False))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    return df.filter(
        reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
    )
