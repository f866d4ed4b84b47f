"""Exact document deduplication using content-defined chunking.

Each text is split at content-defined boundaries and each distinct chunk is assigned an ID. The
ordered list of IDs is the text's chunk manifest (the ``recipe`` column). Chunks are shuffled once,
so that those with the same digest can be compared byte by byte. Later shuffles move only manifests,
which are about 1% of the size. Equal manifests guarantee equal texts, even if digests collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.binding import bind
from wattline.llm.columns import document_id, document_text, lower_ascii, repeat_rows
from wattline.plans.lookups import Lookup, salt
from wattline.session import checkpoint

# Matches a sentence or line and its terminator, splitting long ones every 1,024 characters.
_PHRASE = r"[^.\n]{1,1024}+[.\n]?|[.\n]"


def exact_duplicates(
    documents: DataFrame, phrases_per_chunk: int = 16, digest_bits: int = 63
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns ``doc_id``, ``keep_id`` (the group's largest ID), ``group_size`` (its row count),
    ``kept`` (whether ``doc_id`` equals ``keep_id``) and ``content_hash`` (the SHA-256 of the
    lowercased text, as bytes).

    Null and empty texts form one group. A null ID is kept only if its group has no non-null ID.
    Duplicate rows all count toward ``group_size`` and get the same ``kept`` value. The result is
    independent of ``phrases_per_chunk`` and ``digest_bits``.
    """
    chunks = chunk_table(documents, phrases_per_chunk, digest_bits)
    manifests = checkpoint(_build_chunk_manifests(with_chunk_ids(chunks)))
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    duplicates = Lookup(groups.filter(F.col("group_size") > 1), ["recipe"])
    df = repeat_rows(
        duplicates.attach(manifests, salt("doc_id"), "left").drop("recipe"), "copies"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "content_hash",
    )


def content_chunks(text: Column, phrases_per_chunk: int) -> Column:
    """Split ``text`` after each phrase whose hash is a multiple of ``phrases_per_chunk``.

    An edit therefore affects only nearby chunks. Concatenating the chunks reproduces the text, and
    an empty text yields one empty chunk.
    """

    def build_chunks(phrases: Column) -> Column:
        def get_boundary(phrase: Column, index: Column) -> Column:
            return F.when(F.xxhash64(phrase) % phrases_per_chunk == 0, index + 1)

        def split_at(boundaries: Column) -> Column:
            return F.zip_with(
                F.concat(F.array(F.lit(0)), boundaries),
                F.concat(boundaries, F.array(F.size(phrases))),
                lambda start, end: F.array_join(
                    F.slice(phrases, start + 1, end - start), ""
                ),
            )

        boundaries = F.filter(
            F.transform(phrases, get_boundary), lambda end: end < F.size(phrases)
        )
        return bind(boundaries, split_at)

    return bind(F.regexp_extract_all(text, F.lit(_PHRASE), 0), build_chunks)


def chunk_table(
    documents: DataFrame, phrases_per_chunk: int, digest_bits: int
) -> DataFrame:
    """Return each lowercased ``chunk`` with its index (``place``) and non-negative ``digest``."""
    if phrases_per_chunk < 1 or not 1 <= digest_bits <= 63:
        raise ValueError(
            "A chunk needs at least one phrase, and a digest 1 to 63 bits."
        )
    texts = documents.select(document_id(), lower_ascii(document_text()).alias("text"))
    chunks = texts.withColumn("content_hash", F.unhex(F.sha2("text", 256))).select(
        "doc_id",
        "content_hash",
        F.posexplode(content_chunks(F.col("text"), phrases_per_chunk)).alias(
            "place", "chunk"
        ),
    )
    return chunks.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - digest_bits)
    )


def with_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add a ``chunk_id`` that uniquely identifies each chunk's content.

    A digest verified to be collision-free is used as the ID. The rare chunks with colliding digests
    are assigned unique negative IDs.
    """
    contents = chunks.groupBy("digest").agg(F.collect_set("chunk").alias("contents"))
    colliding = contents.filter(F.size("contents") > 1).select(
        F.explode("contents").alias("chunk")
    )
    collision_ids = colliding.withColumn(
        "chunk_id", -1 - F.monotonically_increasing_id()
    )
    resolved = Lookup(collision_ids, ["chunk"]).attach(
        chunks, salt("doc_id", "place"), "left"
    )
    return resolved.withColumn("chunk_id", F.coalesce("chunk_id", "digest"))


def _build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    """Return each distinct document's ordered chunk IDs (``recipe``) and row count (``copies``)."""
    ordered_chunks = F.sort_array(F.collect_set(F.struct("place", "chunk_id")))
    return chunks.groupBy("doc_id", "content_hash").agg(
        ordered_chunks["chunk_id"].alias("recipe"),
        F.count_if(F.col("place") == 0).alias("copies"),
    )
