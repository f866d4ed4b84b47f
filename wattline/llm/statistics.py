"""Text statistics (counts and ratios) used as features for quality models."""

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from wattline.llm.arrays import (
    Strings,
    dense_ids,
    first_occurrences,
    offsets_to_run_ids,
    slice_batches,
    split_words,
    encode_with_newlines,
)
from wattline.session import register_module_by_value

register_module_by_value(__name__)

# Byte values for each character class. A non-ASCII code point is counted by its leading byte.
_CHARACTERS = {
    "n_lower": string.ascii_lowercase.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_shouts": b"!?",
    "n_stops": b".,;:",
    "n_beyond_ascii": bytes(range(0xC0, 0x100)),
}
_NOT_WORD_CHARACTERS = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_REPEATS_BY_WINDOW = {
    2: "n_repeat_pair_words",
    4: "n_repeat_phrase_words",
    8: "n_repeat_words",
}
_SLICE_BYTES = 256 * 1024

COUNTS = (
    *_CHARACTERS,
    *_REPEATS_BY_WINDOW.values(),
    "word_chars",
    "n_words",
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
    "longest_word",
    "n_lines",
    "n_dup_lines",
)

# Each feature is a (numerator, denominator) pair of counts. A None denominator gives the raw count.
FEATURES = {
    "words": ("n_words", None),
    "longest_word": ("longest_word", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "lower_share": ("n_lower", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "beyond_ascii_share": ("n_beyond_ascii", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeated_pair_share": ("n_repeat_pair_words", "n_words"),
    "repeated_phrase_share": ("n_repeat_phrase_words", "n_words"),
    "repeated_passage_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the exact `COUNTS` per text. Texts must be non-null; empty texts get all zeros.

    ``word_chars`` counts the code points in words, and ``longest_word`` is in bytes. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words inside any 8-word window that occurs more than once.
    ``n_repeat_pair_words`` and ``n_repeat_phrase_words`` do the same for 2- and 4-word windows.
    """
    batches = slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
    batch_counts = [
        _compute_counts(encode_with_newlines(batch["text"])) for batch in batches
    ]
    return {
        name: np.concatenate([counts[name] for counts in batch_counts])
        for name in COUNTS
    }


def feature_matrix(
    counts: Mapping[str, np.ndarray], names: Sequence[str]
) -> np.ndarray:
    """Build a matrix of the named `FEATURES` with one row per text. A 0/0 ratio is 0."""

    def compute_feature(numerator: str, denominator: str | None) -> np.ndarray:
        return counts[numerator] / (
            np.maximum(counts[denominator], 1) if denominator else 1
        )

    return np.column_stack([compute_feature(*FEATURES[name]) for name in names])


def _compute_counts(texts: Strings) -> dict[str, np.ndarray]:
    words, starts = split_words(texts)
    return {
        **_character_counts(texts),
        **_word_counts(words, np.searchsorted(starts, texts.offsets)),
        **_line_counts(texts, starts),
    }


def _character_counts(texts: Strings) -> dict[str, np.ndarray]:
    text_arrays = np.split(texts.data, texts.offsets[1:-1])
    histogram = np.stack([np.bincount(text, minlength=256) for text in text_arrays])

    def count_bytes(values: bytes) -> np.ndarray:
        return histogram[:, list(values)].sum(axis=1)

    counts = {name: count_bytes(values) for name, values in _CHARACTERS.items()}
    return {**counts, "word_chars": texts.lengths - count_bytes(_NOT_WORD_CHARACTERS)}


def _word_counts(words: Strings, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Compute word statistics, using per-text word and window ids to avoid hash collisions."""
    text_ids = offsets_to_run_ids(bounds)
    num_words = bounds[-1]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    def max_per_text(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(bounds) - 1, np.int64)
        np.maximum.at(result, text_ids, values)
        return result

    ids = dense_ids(text_ids * num_words + dense_ids(words.to_arrow()))
    counts = {
        "n_words": np.diff(bounds),
        "n_distinct_words": count_per_text(first_occurrences(ids)),
        "n_top_word": max_per_text(np.bincount(ids)[ids]),
        "n_doubled_words": count_per_text(ids[1:] == ids[:-1]),
        "longest_word": max_per_text(words.lengths - 1),
    }
    # A window's id combines the ids of its two halves. Windows crossing a text boundary are unique.
    for width, name in _REPEATS_BY_WINDOW.items():
        ids = dense_ids(ids[: -width // 2] * num_words + ids[width // 2 :])
        is_repeated = np.bincount(ids)[ids] > 1
        is_covered = np.zeros(num_words, bool)
        for shift in range(width):
            is_covered[shift : shift + len(ids)] |= is_repeated
        counts[name] = count_per_text(is_covered)
    return counts


def _line_counts(texts: Strings, word_starts: np.ndarray) -> dict[str, np.ndarray]:
    lines = texts._replace(
        offsets=np.append(0, np.flatnonzero(texts.data == ord("\n")) + 1)
    )
    text_ids = offsets_to_run_ids(np.searchsorted(lines.offsets, texts.offsets))
    has_word = np.diff(np.searchsorted(word_starts, lines.offsets)) > 0
    is_first = first_occurrences(
        dense_ids(text_ids * len(text_ids) + dense_ids(lines.to_arrow()))
    )
    num_texts = len(texts.offsets) - 1
    return {
        "n_lines": np.bincount(text_ids[has_word], minlength=num_texts),
        "n_dup_lines": np.bincount(text_ids[has_word & ~is_first], minlength=num_texts),
    }
