"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None, str | None]

SYLLABLES = "ka lo mi ren tus vé por an il sha do ne"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key document line site size offset draw count score kept bundle place position times cell "
    "fingerprint content spans percent n_tokens removed _piece odd.name"
).split()


def make_corpus(
    spark: SparkSession, rows: Sequence[Row], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, source) tuples.

    If ``clashing`` is true, add ``CONFLICTING_COLUMNS`` to test for column name collisions.
    """
    ids, texts, sources = zip(*rows) if rows else ((), (), ())
    char_counts = [None if text is None else len(text) for text in texts]
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.array(char_counts, pa.int64()),
        }
    )
    extra_columns = [
        F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS if clashing
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def generate_text(seed: int, n_words: int, syllables: str = SYLLABLES) -> str:
    """Generate ``n_words`` random words, grouped into sentences and lines."""
    rng = random.Random(seed)
    parts = syllables.split()
    tokens = ("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))
    delimited = (
        token + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for token in tokens
    )
    return "".join(delimited).strip()


def edge_case_rows() -> list[Row]:
    """Return document rows that cover edge cases.

    Includes nulls in every column, blank, multibyte and very long texts, ties, and duplicate ids
    and rows.
    """
    shared_text = generate_text(1, 90)
    return [
        (1, shared_text, "a"),
        (1, shared_text, "a"),
        (1, generate_text(2, 60), "b"),
        (2, shared_text.upper(), None),
        (3, None, "b"),
        (4, "", None),
        (5, " \t\r\n\x0b\x0c\n", "c"),
        (6, "É é\xa0😀   \x00 İ\x85\x1c K", "c"),
        (7, generate_text(3, 30_000) + "\n" + shared_text, "É"),
        (8, "a" * 20_000, "a"),
        (9, "a" * 300 + " two", "Z"),
        (-5, shared_text.replace("a", "A"), "c"),
        (2**62, "one", "b"),
        (None, shared_text, "b"),
        (None, generate_text(4, 40), None),
        (None, None, None),
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting lists to tuples so they are hashable."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
