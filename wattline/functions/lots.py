"""Deterministic hash-based sampling: rows with the lowest hash scores form a uniform sample."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(*key_cols: str, seed: int = 0) -> Column:
    """Hash ``key_cols`` and ``seed`` to a score in [0, 1], independent of row order and retries."""
    return F.xxhash64(F.lit(seed), *key_cols) / 2.0**64 + 0.5


def is_sample_candidate(
    score: Column, sample_size: int, total_rows: Column | int
) -> Column:
    """Return a prefilter that avoids a full sort when selecting the ``sample_size`` lowest scores.

    It keeps about twice as many rows as needed. The probability of keeping too few is below 1e-20.
    """
    return score * total_rows <= 2 * sample_size + 100
