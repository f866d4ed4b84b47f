"""Boilerplate removal based on how many distinct sites contain a line.

Raw line frequency is a weak signal, since a single site may repeat its own text any number of
times. Menus, footers and licence notices are better identified by their distinct site count. That
count is estimated with one HyperLogLog sketch per line, and computed exactly when the estimate is
too close to the threshold to be reliable.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.binding import bind
from wattline.llm.columns import (
    document_key,
    document_text,
    has_word,
    with_document_key,
    word_count,
)
from wattline.plans.lookups import Lookup, salt
from wattline.session import checkpoint

_TRIM_CHARS = " \t\v\f\r"
_TRUSTED_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove all occurrences of lines that appear on at least ``min_sites`` distinct sites.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` (before removal), ``removed_lines``
    (zero-based line numbers) and the input row as the struct ``document``.

    Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines are always kept.
    A text with no boilerplate is returned unchanged, even if null; a text that is all boilerplate
    becomes empty. All rows with a null site count as one site. Duplicate rows do not increase the
    site count and are cleaned identically.
    """
    lines = checkpoint(hashed_lines(documents, site))
    boilerplate = Lookup(find_frequent_lines(lines, min_sites, sketch_bits), ["line"])
    removals = (
        boilerplate.attach(lines, salt("key"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )
    text = F.col("document.text")
    removed = F.col("removed")
    return (
        with_document_key(documents)
        .join(removals, "key", "left")
        .select(
            "key.doc_id",
            F.when(removed.isNull(), text)
            .otherwise(_remove_lines(text, removed))
            .alias("text"),
            F.when(text != "", F.size(F.split(text, "\n")))
            .otherwise(0)
            .alias("n_lines"),
            F.coalesce(removed, F.array()).alias("removed_lines"),
            "document",
        )
    )


def cleaned_documents(cleaned: DataFrame, min_article_words: int = 50) -> DataFrame:
    """Return the input rows of `remove_boilerplate` with cleaned text and updated ``n_chars``.

    Documents with no removed lines pass through unchanged, including null or empty texts and
    duplicate rows. A document with no words left is dropped. If it originally had at least
    ``min_article_words``, however, it is treated as a syndicated article, and one unmodified copy
    is kept so that the text stays in the corpus: the row with the smallest ID, nulls last.
    """
    text = F.col("text")
    document = F.col("document")
    unchanged = F.size("removed_lines") == 0
    updated = document.withField("text", text)
    schema = cleaned.schema["document"].dataType
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", F.length(text).cast(schema["n_chars"].dataType)
        )
    retained = F.when(unchanged, F.array(document)).when(
        has_word(text), F.array(updated)
    )

    words_removed = F.when(unchanged | has_word(text), None).otherwise(
        word_count(document["text"])
    )
    sort_key = F.struct(
        F.col("doc_id").isNull(), "doc_id", F.xxhash64(F.to_json(document))
    )
    articles = (
        cleaned.filter(words_removed >= min_article_words)
        .groupBy(F.xxhash64(document["text"]))
        .agg(F.min_by(document, sort_key).alias("document"))
    )
    return cleaned.select(F.inline(retained)).union(articles.select("document.*"))


def hashed_lines(documents: DataFrame, site: Column | str) -> DataFrame:
    """Return each non-blank line's document ``key``, ``line_no``, and hashed ``site`` and ``line``."""
    texts = documents.select(
        document_key().alias("key"),
        F.xxhash64(site).alias("site"),
        document_text().alias("text"),
    )
    numbered = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = texts.select("key", "site", numbered)
    trimmed = F.btrim("line", F.lit(_TRIM_CHARS))
    return lines.filter(trimmed != "").withColumn("line", F.xxhash64(trimmed))


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with the count as ``sites``.

    The count is exact near the threshold and approximate well above it. Each sketch has
    ``2 ** sketch_bits`` registers; smaller sketches save memory but require more exact counts.
    """
    if min_sites < 2:
        raise ValueError(f"Boilerplate needs at least 2 sites, not {min_sites}.")
    tolerance = 1 + _TRUSTED_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    sketches = lines.groupBy("line").agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sketch")
    )
    estimates = sketches.select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    candidates = checkpoint(
        estimates.filter(F.col("sites") >= math.floor(min_sites / tolerance))
    )
    is_confident = F.col("sites") > math.ceil(min_sites * tolerance)

    borderline = Lookup(candidates.filter(~is_confident).select("line"), ["line"])
    exact_counts = (
        borderline.attach(lines, salt("key"))
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
    )
    return candidates.filter(is_confident).unionByName(
        exact_counts.filter(F.col("sites") >= min_sites)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    return bind(F.split(text, "\n"), join_remaining)
