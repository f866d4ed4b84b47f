"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that
radius intersect. Each distinct fingerprint therefore emits the variants in its ball, and one shuffle
on the variant co-locates all near-duplicate pairs. The number of fingerprints per variant is bounded
by the ball size, however many duplicates a text has, so there is no hot bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattline.functions.binding import array_literal
from wattline.llm.arrays import (
    lower_ascii,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_starts,
    slice_batches,
    split_words,
    encode_with_newlines,
)
from wattline.llm.columns import document_key, document_text, with_document_key
from wattline.plans.components import component_roots
from wattline.plans.lookups import Lookup, salt
from wattline.session import (
    checkpoint,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

HASH_SEED = 42
_SLICE_BYTES = 1024 * 1024
_SHINGLES_PER_BATCH = 2**15


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits, transitively.

    Returns ``doc_id``, ``fingerprint`` (64 bits as bigint), ``component_id`` (the group's smallest
    id), ``kept`` (true for the document with that id) and the row's ``key``.

    Null texts and texts without words have fingerprint zero and are matched normally. Null ids
    sort last, so ``component_id`` is null only if all ids in the group are null. If distinct texts
    share the smallest id, only one is ``kept``; duplicate rows get the same ``kept`` value.
    """
    fingerprints = checkpoint(compute_fingerprints(documents, shingle_words))
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    roots = Lookup(
        component_roots(edges, []).toDF("fingerprint", "root"), ["fingerprint"]
    )
    doc_id = F.col("key.doc_id")
    members = roots.attach(fingerprints, salt("key"), "left").withColumns(
        {
            "root": F.coalesce("root", "fingerprint"),
            "rank": F.struct(doc_id.isNull().alias("is_last"), "key"),
        }
    )
    groups = members.groupBy("root").agg(
        F.min("rank").alias("first"), F.count("*").alias("rows")
    )
    representatives = groups.filter(F.col("rows") > 1).select(
        "root", F.col("first.key").alias("keeper")
    )
    representative_key = F.coalesce("keeper", "key")
    return (
        Lookup(representatives, ["root"])
        .attach(members, salt("key"), "left")
        .select(
            doc_id,
            "fingerprint",
            representative_key["doc_id"].alias("component_id"),
            (representative_key == F.col("key")).alias("kept"),
            "key",
        )
    )


def representative_documents(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return exactly one input row per `near_duplicates` group, even if that row is duplicated."""
    deduplicated = with_document_key(documents).dropDuplicates(["key"])
    return deduplicated.join(groups.filter("kept"), "key", "left_semi").select(
        "document.*"
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``: the bits set in over half its shingle hashes.

    A shingle is a word n-gram, ASCII-lowercased, joined by spaces and hashed with XXH64. Every
    occurrence of a shingle counts, and a text shorter than one shingle is hashed as a whole.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")
    texts = documents.select(document_key().alias("key"), document_text().alias("text"))
    schema = StructType([texts.schema["key"], StructField("fingerprint", LongType())])
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``smaller``, ``larger``) spanning each connected component of near duplicates.

    Fingerprints that share a variant are all near its hub, the smallest fingerprint within half
    the distance of that variant, so each is linked only to the hub. For an odd distance the ball
    radius is rounded up.
    """
    if max_distance < 0:
        raise ValueError(f"A distance cannot be {max_distance}.")
    masks = array_literal(_hamming_ball_masks(radius=(max_distance + 1) // 2), "bigint")
    variants = (
        fingerprints.repartition(get_shuffle_partitions(fingerprints.sparkSession))
        .select("fingerprint", F.explode(masks).alias("mask"))
        .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "mask")
    )
    source = F.col("variant").bitwiseXOR(F.col("mask"))
    hub = F.col("hub")
    hub_candidate = F.when(F.bit_count("mask") <= max_distance // 2, source)
    pairs = (
        variants.withColumn(
            "hub", F.min(hub_candidate).over(Window.partitionBy("variant"))
        )
        .filter(source != hub)
        .select(
            F.least(source, hub).alias("smaller"),
            F.greatest(source, hub).alias("larger"),
        )
    )
    distance = F.bit_count(F.col("smaller").bitwiseXOR(F.col("larger")))
    return pairs.distinct().filter(distance <= max_distance)


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return every signed 64-bit mask with at most ``radius`` bits set."""
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    return [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]


def _fingerprint_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        texts = lower_ascii(encode_with_newlines(batch["text"]))
        words, starts = split_words(texts)
        bounds = np.searchsorted(starts, texts.offsets)
        widths = np.clip(np.diff(bounds), 1, width)
        shingle_counts = np.diff(bounds) - widths + 1
        text_ids = offsets_to_run_ids(lengths_to_offsets(shingle_counts))
        first_words = concat_ranges(bounds[:-1], shingle_counts)

        word_bytes = words.data.tobytes()
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for chunk_start in range(0, len(text_ids), _SHINGLES_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_BATCH)
            chunk_text_ids = text_ids[chunk]
            chunk_first_words = first_words[chunk]
            ends = words.offsets[chunk_first_words + widths[chunk_text_ids]] - 1
            bits = _hash_bits(word_bytes, words.offsets[chunk_first_words], ends)
            text_starts = run_starts(chunk_text_ids)
            bit_counts[chunk_text_ids[text_starts]] += np.add.reduceat(
                bits, text_starts, dtype=np.uint16
            )
        majority_bits = np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1)
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": majority_bits.view(np.int64).ravel()}
        )


def _hash_bits(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of ``data`` and return one row of 64 bits per slice."""
    substrings = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, substrings, repeat(HASH_SEED)), np.uint64
    )
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
