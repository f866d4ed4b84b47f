"""Minimizer sampling of text, so that identical byte windows always select the same anchor.

Each window selects a shorter substring as its anchor based only on its content, and adjacent
windows usually select the same one. This uses the mod-minimizer of Groot Koerkamp and Pibiri
(2024): find the window's t-mer (short substring) with the smallest hash, and take its offset modulo
the number of candidate anchor positions. About 13 windows of 50 bytes share one 32-byte anchor.
"""

from typing import NamedTuple

import numpy as np

from wattline.llm.arrays import Strings, concat_ranges, run_starts
from wattline.session import register_module_by_value

register_module_by_value(__name__)

MIN_WINDOW = 16
_WORD_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough to pack a position into 16 bits alongside a hash and keep the working set in cache.
_WINDOWS_PER_BATCH = 60_000


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with the anchor's position and hash."""

    start: np.ndarray
    windows: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def find_anchor_runs(texts: Strings, window_size: int) -> AnchorRuns:
    """Find the anchors of all windows fully contained in one of the terminated ``texts``."""
    num_candidates = window_size * 3 // 8 + 1
    tmer_bytes = min(_WORD_BYTES, window_size - 2 * num_candidates + 1)
    multiplier = _MULTIPLIER << np.uint64(8 * (_WORD_BYTES - tmer_bytes))
    words = _sliding_uint64_view(
        np.append(texts.data, np.zeros(window_size + _WORD_BYTES, np.uint8))
    )
    tail_lengths = np.minimum(texts.lengths, window_size)
    crosses_end = np.zeros(len(texts.data), bool)
    crosses_end[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = True

    index = np.arange(_WINDOWS_PER_BATCH + 2 * num_candidates, dtype=np.int32)
    starts, positions = [], []
    for base in range(0, len(texts.data), _WINDOWS_PER_BATCH):
        out_of_bounds = crosses_end[base : base + _WINDOWS_PER_BATCH]
        hashes = (
            words[base : base + len(out_of_bounds) + 2 * num_candidates - 1]
            * multiplier
        )
        packed_keys = hashes.view(np.int32)[1::2] & ~0xFFFF | index[: len(hashes)]
        anchor = _sliding_minima(packed_keys, 2 * num_candidates) & 0xFFFF
        anchor -= (anchor - index[: len(anchor)] >= num_candidates) * np.int32(
            num_candidates
        )
        anchor[out_of_bounds] = -1 - base
        run_offsets = run_starts(anchor)
        starts.append(run_offsets + base)
        positions.append(anchor[run_offsets] + base)

    start = np.concatenate(starts)
    position = np.concatenate(positions)
    run_lengths = np.diff(start, append=len(texts.data))
    is_valid = position >= 0
    hashes = hash_substrings(
        texts.data, position[is_valid], window_size - num_candidates + 1
    )
    return AnchorRuns(
        start[is_valid], run_lengths[is_valid], position[is_valid], hashes
    )


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start. ``length`` must be at least 8."""
    words = _sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES):
        hashes = (hashes ^ words[starts + offset]) * _MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
