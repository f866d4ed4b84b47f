"""Bitmap-encoded id sets, where the ``bits`` of each ``word`` represent 64 consecutive ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_id_bitmaps(df: DataFrame) -> DataFrame:
    """Encode each row's ``id`` as a bitmap with a single bit set."""
    return df.select(_word_index().alias("word"), _bit_mask().alias("bits"))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps by word. Nearby and duplicate ids are combined before the shuffle."""
    return bitmaps.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def exclude_ids(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop rows whose ``id`` is set in any of the ``bitmaps``. Rows with a null id are kept."""
    is_set = (_word_index() == F.col("word")) & (
        _bit_mask().bitwiseAND(F.col("bits")) != 0
    )
    return df.join(bitmaps, is_set, "left_anti")


def _word_index() -> Column:
    return F.shiftright("id", 6)


def _bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(id & 63))")
