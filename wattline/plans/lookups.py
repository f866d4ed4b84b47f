"""Skew-resistant joins between a large table and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from wattline.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.wattline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_WORD_BYTES = 8
_CHUNK_COLUMN = "_piece"


class Lookup:
    """A checkpointed lookup table with one row per key and a size-based join strategy.

    The table is broadcast if its estimated size is at most ``spark.wattline.broadcastBytes``.
    Otherwise a salted join distributes the rows of a hot key across many tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.table = checkpoint(table)
        setting = table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        max_bytes = DEFAULT_BROADCAST_BYTES if setting is None else int(setting)
        self.fits_broadcast = _size_in_bytes(self.table) <= max_bytes

    def attach(self, df: DataFrame, chunk_key: Column, how: str = "inner") -> DataFrame:
        """Join the lookup columns onto ``df`` using null-safe key equality.

        ``chunk_key`` is an expression over ``df`` that splits a hot key into task-sized chunks,
        such as the day of a reading. ``how`` must be ``inner`` or ``left``.
        """
        if self.fits_broadcast:
            return join_null_safe(df, F.broadcast(self.table), self.keys, how)
        df = df.withColumn(_CHUNK_COLUMN, chunk_key)
        chunks = df.select(*self.keys, _CHUNK_COLUMN).distinct()
        replicated_lookup = join_null_safe(chunks, self.table, self.keys)
        return join_null_safe(
            df, replicated_lookup, [*self.keys, _CHUNK_COLUMN], how
        ).drop(_CHUNK_COLUMN)

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the lookup. ``df`` is not shuffled if the lookup is broadcast."""
        table = F.broadcast(self.table) if self.fits_broadcast else self.table
        return join_null_safe(df, table, self.keys, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salt(*columns: Column | str, buckets: int = 1024) -> Column:
    """Return a deterministic hash bucket for salting keys whose rows have no natural order."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


def _size_in_bytes(table: DataFrame) -> int:
    row_bytes = sum((_field_bytes(field) for field in table.schema), F.lit(_WORD_BYTES))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _field_bytes(field: StructField) -> Column:
    """Estimate a field's size as one word plus the payload of a string or numeric array."""
    payload_bytes = F.lit(0)
    if isinstance(field.dataType, StringType):
        payload_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, ArrayType):
        payload_bytes = F.array_size(field.name) * _WORD_BYTES
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + _WORD_BYTES
