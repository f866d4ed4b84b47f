"""Pack documents into training batches, using length bucketing to minimize padding.

Texts are split into sequences up to a maximum length, and each sequence is padded to its bucket's
upper bound. Dynamic programming over the length histogram finds the bucket boundaries that minimize
padding tokens. Sequences are shuffled within each bucket, and each batch is filled up to its token
budget.
"""

import os
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.functions.binding import array_literal
from wattline.llm.columns import (
    NON_SPACE,
    SPACE,
    document_key,
    document_text,
    word_count,
)
from wattline.llm.offsets import hash_range_bucket, with_offset
from wattline.session import checkpoint

# Maps a text column and a maximum length to an array of (`n_tokens`, `content`) structs.
SequenceSplitter = Callable[[Column, int], Column]


def word_sequences(text: Column, max_length: int) -> Column:
    """Split text on word boundaries. Concatenating the ``content`` chunks restores the text."""
    pattern = rf"\G{SPACE}*+(?:{NON_SPACE}++{SPACE}*+){{1,{max_length}}}+"
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda chunk: F.struct(
            word_count(chunk).cast("int").alias("n_tokens"), chunk.alias("content")
        ),
    )


def subword_sequences(tokenizer_file: str | os.PathLike) -> SequenceSplitter:
    """Build a splitter from a ``tokenizers`` JSON file. Each ``content`` holds token ids."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    sequence_type = pa.struct({"n_tokens": pa.int32(), "content": pa.list_(pa.int32())})

    def split_text(text: Column, max_length: int) -> Column:
        @F.arrow_udf("array<struct<n_tokens: int, content: array<int>>>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()

            def tokenize_and_chunk(raw_text: str) -> list[tuple]:
                ids = tokenizer.encode(raw_text, add_special_tokens=False).ids
                return [(len(chunk), chunk) for chunk in batched(ids, max_length)]

            for texts in batches:
                rows = (tokenize_and_chunk(value.as_py()) for value in texts)
                yield pa.array(rows, pa.list_(sequence_type), size=len(texts))

        return encode(text)

    return split_text


def pack_batches(
    documents: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    cut: SequenceSplitter = word_sequences,
    seed: int = 0,
) -> DataFrame:
    """Pack all document tokens into batches of at most ``batch_tokens``, including padding.

    Returns one row per sequence: ``batch_id`` and ``batch_row`` (both zero-based and contiguous),
    the batch's ``padded_length``, ``doc_id``, ``part`` (the sequence index within its document),
    ``n_tokens`` and ``content``. Only the last batch of each bucket can be partially filled.

    Null texts and texts without tokens produce no sequences. Long texts are split, never truncated.
    Rows with null or duplicate ids are each packed once. Only the length histogram (at most
    ``max_length`` rows) is collected to the driver. The result is independent of partitioning.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "Packing needs a bucket, and a batch with room for the longest sequence."
        )
    texts_df = documents.select(
        document_key().alias("key"), document_text().alias("text")
    )
    parts = F.posexplode(cut(F.col("text"), max_length)).alias("part", "sequence")
    sort_key = F.xxhash64("key", "part", F.lit(seed)).alias("draw")
    sequences_df = texts_df.select("key", parts).select(
        "key.doc_id", "part", "sequence.*", sort_key
    )
    metadata_df = checkpoint(sequences_df.select("n_tokens", "draw"))

    histogram = dict(metadata_df.groupBy("n_tokens").count().collect())
    bucket_ends = optimal_bucket_ends(histogram, buckets)
    bucket_by_length = np.searchsorted(bucket_ends, range(max_length + 1)).tolist()
    bucket_sizes = [0] * len(bucket_ends)
    for length, count in histogram.items():
        bucket_sizes[bucket_by_length[length]] += count
    batch_sizes = [batch_tokens // end for end in bucket_ends]
    batch_counts = (
        -(-size // batch_size) for size, batch_size in zip(bucket_sizes, batch_sizes)
    )

    bucket = array_literal(bucket_by_length, "int")[F.col("n_tokens")]
    padded_length = array_literal(bucket_ends, "int")[bucket]
    first_batch_id = array_literal(list(accumulate(batch_counts, initial=0)), "bigint")[
        bucket
    ]
    batch_size = array_literal(batch_sizes, "int")[bucket]
    hash_bucket = hash_range_bucket(documents.sparkSession, F.col("draw"))
    sort_cols = ["draw", "doc_id", "part"]
    return with_offset(
        sequences_df, bucket, hash_bucket, sort_cols, F.lit(1), metadata_df
    ).select(
        (first_batch_id + F.call_function("div", F.col("offset"), batch_size)).alias(
            "batch_id"
        ),
        (F.col("offset") % batch_size).cast("int").alias("batch_row"),
        padded_length.alias("padded_length"),
        "doc_id",
        "part",
        "n_tokens",
        "content",
    )


def optimal_bucket_ends(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper bounds that minimize total padding.

    ``histogram`` maps each sequence length to its count. Ties are broken in favor of the lower
    boundaries.
    """
    lengths = sorted(histogram)
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # costs[k, n] is the minimum padded token count for the n shortest lengths in up to k buckets.
    costs = np.full((buckets + 1, len(lengths) + 1), np.inf)
    costs[:, 0] = 0
    best_split = np.zeros(costs.shape, int)
    for n, length in enumerate(lengths, start=1):
        candidates = costs[:-1, :n] + (prefix_counts[n] - prefix_counts[:n]) * length
        costs[1:, n], best_split[1:, n] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )

    bucket_ends, n = [], len(lengths)
    while n:
        bucket_ends.append(lengths[n - 1])
        n = best_split[buckets + 1 - len(bucket_ends), n]
    return bucket_ends[::-1]
