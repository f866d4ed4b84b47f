"""A bitmap index of previously seen ids, for deduplicating without scanning stored rows.

Each 64-bit word covers 64 consecutive ids. Valid ids fit in 32 bits, so the bitmaps never
exceed 512 MB in total, regardless of the number of readings.
"""

from pyspark.sql import DataFrame, SparkSession

from wattline.plans.bitmaps import to_id_bitmaps, merge_bitmaps, exclude_ids
from wattline.plans.lookups import Lookup
from wattline.plans.pruning import build_range_filter
from wattline.sources.batch_tables import LayeredTable

# 1/64 of the bitmap words needed to cover the valid id range.
_WORD_SPAN = 2**20


class KnownIds:
    """A persistent set of ids, updated incrementally with each batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._bitmaps = LayeredTable(
            spark, path, "word bigint, bits bigint", _merge_and_sort_bitmaps
        )

    def add(self, df: DataFrame, label: str) -> None:
        """Add the ``id`` of each row, unless the batch ``label`` is already committed."""
        self._bitmaps.add(to_id_bitmaps(df), label)

    def has_batch(self, label: str) -> bool:
        return self._bitmaps.has_batch(label)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``id`` is not in the set. Only matching bitmap words are shuffled."""
        if not self._bitmaps.batch_count():
            return df
        word_lookup = Lookup(to_id_bitmaps(df).select("word").distinct(), ["word"])
        pruned_df = self._bitmaps.layers().filter(
            build_range_filter(word_lookup.table, "word", _WORD_SPAN)
        )
        return exclude_ids(df, word_lookup.matching(pruned_df))


def _merge_and_sort_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return merge_bitmaps(bitmaps).sortWithinPartitions("word")
