"""Corpus-wide token counts and the mapping from tokens to a network's input symbols.

A token is an ASCII-lowercased word with one trailing space. The empty token marks the end of a text.
The most frequent tokens get dedicated symbols. All others are hashed by spelling into a few shared
symbols, within which they are distinguished by their counts.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.arrays import (
    Strings,
    lower_ascii,
    slice_batches,
    split_words,
    encode_with_newlines,
)
from wattline.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

SMOOTHING = 0.5
SLICE_BYTES = 4 * 1024 * 1024
_CANDIDATES_PER_COMMON_TOKEN = 32


class SymbolTable(NamedTuple):
    """Token-to-symbol mapping. End of text is 0; other symbols are ordered by descending ``mass``.

    ``own`` lists the tokens with dedicated symbols. ``numbers`` holds their symbol ids, followed by
    those of the spelling groups. A symbol's mass is the smoothed count of its tokens; a group's
    mass includes one unseen token.
    """

    own: pa.Array
    numbers: np.ndarray
    mass: np.ndarray

    def of(self, tokens: Strings) -> np.ndarray:
        return self.of_ranked(tokens, rank_in(self.own, tokens))

    def of_ranked(self, tokens: Strings, ranks: np.ndarray) -> np.ndarray:
        """Map tokens to symbol ids, given their ranks in any list that starts with ``own``."""
        groups = spelling_groups(tokens, len(self.numbers) - len(self.own))
        return self.numbers[
            np.where(ranks < len(self.own), ranks, len(self.own) + groups)
        ]


class Vocabulary(NamedTuple):
    """Token statistics. ``counts`` has each ``token``'s ``count``; ``common`` ones are in memory too."""

    counts: DataFrame
    total: int
    distinct: int
    common: pa.Array
    common_counts: np.ndarray
    symbols: SymbolTable


def build_vocabulary(
    texts: DataFrame, num_dedicated: int, groups: int, num_common: int
) -> Vocabulary:
    """Count all tokens in ``texts``, collecting only the top ``num_common`` and per-group totals."""
    partial_counts = texts.mapInArrow(
        partial(_count_token_batches, groups),
        "token binary, spelling int, count bigint",
    )
    count = F.col("count")
    per_token = partial_counts.groupBy("token", "spelling")
    counts = checkpoint(per_token.agg(F.sum(count).alias("count")))
    group_totals = np.zeros((groups, 2), np.int64)
    for group, *totals in (
        counts.groupBy("spelling").agg(F.sum(count), F.count("*")).collect()
    ):
        group_totals[group] = totals
    num_tokens, num_distinct = group_totals.sum(axis=0).tolist()

    # Only a limited number of tokens can reach this frequency, which bounds the final sort.
    is_end = F.length("token") == 0
    candidates = counts.filter(
        is_end | (count >= num_tokens / (num_common * _CANDIDATES_PER_COMMON_TOKEN))
    )
    top_tokens = (
        candidates.orderBy(is_end.desc(), count.desc(), "token")
        .limit(num_common)
        .toArrow()
    )
    tokens = pa.array([b""], pa.large_binary())
    top_counts = np.zeros(1, np.int64)
    if num_tokens:
        tokens = Strings.from_arrow(top_tokens["token"]).to_arrow()
        top_counts = top_tokens["count"].to_numpy()

    group_mass = group_totals[:, 0] + SMOOTHING * (group_totals[:, 1] + 1)
    dedicated_mass = top_counts[:num_dedicated] + SMOOTHING
    np.subtract.at(
        group_mass,
        top_tokens["spelling"].to_numpy()[:num_dedicated],
        dedicated_mass[: len(top_tokens)],
    )
    mass = np.concatenate([dedicated_mass, group_mass])
    order = np.append(0, 1 + np.argsort(-mass[1:], kind="stable"))
    symbol_ids = np.argsort(order).astype(np.min_scalar_type(len(order)))
    symbols = SymbolTable(
        pa.concat_arrays([tokens[:num_dedicated]]), symbol_ids, mass[order]
    )
    return Vocabulary(
        counts.drop("spelling"), num_tokens, num_distinct, tokens, top_counts, symbols
    )


def tokenize(texts: pa.Array) -> tuple[Strings, np.ndarray]:
    """Return the tokens of ``texts`` and the offsets at which each text's tokens start."""
    lowercased = lower_ascii(encode_with_newlines(texts))
    words, starts = split_words(lowercased)
    bounds = np.searchsorted(starts, lowercased.offsets)
    token_offsets = np.insert(words.offsets, bounds[1:], words.offsets[bounds[1:]])
    return words._replace(offsets=token_offsets), bounds + np.arange(len(bounds))


def rank_in(known_tokens: pa.Array, tokens: Strings) -> np.ndarray:
    """Return each token's index in ``known_tokens``, or ``len(known_tokens)`` if it is missing."""
    return (
        pc.index_in(tokens.to_arrow(), value_set=known_tokens)
        .fill_null(len(known_tokens))
        .to_numpy()
    )


def spelling_groups(tokens: Strings, groups: int) -> np.ndarray:
    """Bucket tokens by a hash of their last two bytes, which hint at language, role and punctuation."""
    padded = np.append(np.zeros(3, np.uint8), tokens.data)
    ends, lengths = tokens.offsets[1:], tokens.lengths
    last_byte = padded[ends + 1] * (lengths > 1)
    previous_byte = padded[ends] * (lengths > 2)
    is_letter = last_byte >= ord("a")
    hashes = (last_byte.astype(np.uint32) << 8 | previous_byte * is_letter) * np.uint32(
        0x9E3779B1
    )
    return ((hashes >> 16) % np.uint32(groups)).astype(np.int32)


def _count_token_batches(
    groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        tokens, counts = pc.value_counts(
            tokenize(batch["text"])[0].to_arrow()
        ).flatten()
        group_ids = spelling_groups(Strings.from_arrow(tokens), groups)
        yield pa.record_batch(
            {"token": tokens.cast(pa.binary()), "spelling": group_ids, "count": counts}
        )
