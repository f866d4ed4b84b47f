"""Column expressions over documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
_COPIES_PER_BATCH = 100_000


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key(*extra_cols: Column | str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID."""
    return F.struct(
        document_id(), F.xxhash64(document_text(), *extra_cols).alias("content")
    )


def with_document_key(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select each row's ``key`` and nest the row in a ``document`` struct to avoid name clashes."""
    return documents.select(
        document_key(*extra_cols).alias("key"), F.struct("*").alias("document")
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{NON_SPACE}+")).cast("bigint")


def has_word(text: Column) -> Column:
    return text.rlike(NON_SPACE)


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster built-in ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    remaining = F.col(count_col).cast("bigint")
    step = F.lit(_COPIES_PER_BATCH).cast("bigint")
    batches = F.when(
        remaining > 0, F.sequence(remaining, F.lit(1).cast("bigint"), -step)
    )
    copies = F.array_repeat(F.lit(True), F.least(remaining, step).cast("int"))
    for array_col in (batches, copies):
        df = df.withColumn(count_col, F.explode(array_col))
    return df.drop(count_col)
