"""Projections that avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each only once per row.

    Spark pushes filters below a projection by inlining the projected expressions, which would
    re-parse an input line for every reference. Filters on generator output are not pushed down,
    so the computed columns are passed through a single-row generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_once", struct_col).select(
        *df.columns, F.inline(F.array("_once"))
    )
