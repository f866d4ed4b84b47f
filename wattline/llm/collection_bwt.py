"""External-memory suffix sorting for large collections of short strings.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). Strings are processed column by column, from right to left. Each pass
inserts one more suffix of every string into the collection's Burrows-Wheeler transform (BWT) and
longest common prefix (LCP) array. A pass reads the previous file and writes the next one
sequentially, a page at a time, while computing the insertion positions for the next pass.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from wattline.llm.arrays import Strings, lengths_to_offsets
from wattline.session import register_module_by_value

register_module_by_value(__name__)

MAX_PREFIX = 254
PAGE_ENTRIES = 2**17

# One entry per sorted suffix: its preceding byte (BWT symbol) and its LCP with the previous suffix.
_ENTRY = np.dtype((np.uint16, [("symbol", np.uint8), ("common", np.uint8)]))
_ALL_BYTES = np.arange(256, dtype=np.uint8)


class SuffixOrder(NamedTuple):
    """The inverse suffix array and LCP array of a string collection.

    ``rank`` maps each byte offset to the sorted position of the suffix that starts there.
    ``common`` holds the LCP length between each sorted suffix and its predecessor.
    Empty suffixes sort first, and no common prefix extends past the end of a string.
    """

    rank: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """The suffixes to insert in one pass, sorted by ``place``, and the resulting LCP updates."""

    place: np.ndarray
    string: np.ndarray
    changed_place: np.ndarray
    changed_common: np.ndarray


def sort_suffixes(
    strings: Strings, max_prefix: int, folder: str, page_entries: int = PAGE_ENTRIES
) -> SuffixOrder:
    """Sort the suffixes of non-empty strings, capping LCP lengths at ``max_prefix``.

    Runtime is quadratic in string length. Temporary files are written to a new directory under the
    URI ``folder`` and deleted afterwards.
    """
    # Longer strings start in earlier passes and all finish together, so no sentinel byte is needed.
    by_length = np.argsort(-strings.lengths, kind="stable")
    starts = strings.offsets[by_length]
    lengths = strings.lengths[by_length]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "right")
    empty = np.zeros(0, np.int64)
    pending = _Insertions(empty, empty, empty, empty)
    symbol_counts = np.zeros(256, np.int64)

    with _temp_filesystem(folder) as fs:
        fs.open_output_stream(str(len(active_counts))).close()
        for column in reversed(range(len(active_counts))):
            new_string_ids = np.arange(len(pending.string), active_counts[column])
            pending = _Insertions(
                np.append(new_string_ids, pending.place + active_counts[column]),
                np.append(new_string_ids, pending.string),
                pending.changed_place + active_counts[column],
                pending.changed_common,
            )
            size = active_counts[column] + symbol_counts.sum()
            symbols = strings.data[starts[pending.string] + max(column - 1, 0)]
            symbol_counts += np.bincount(symbols, minlength=256)
            scanner = _InsertionScanner(symbol_counts, max_prefix)
            with fs.open_input_stream(str(column + 1)) as source:
                with fs.open_output_stream(str(column)) as sink:
                    for page, is_new in _merged_pages(
                        source, size, pending, symbols, page_entries
                    ):
                        sink.write(page.view(np.uint8))
                        scanner.add(page, is_new)
            fs.delete_file(str(column + 1))
            if column:
                pending = scanner.insertions(
                    pending.string[np.argsort(symbols, kind="stable")]
                )
        with fs.open_input_stream("0") as final_file:
            entries = np.frombuffer(final_file.read(), _ENTRY)
    rank = _compute_suffix_ranks(
        entries["symbol"], pending.place, starts + lengths, active_counts
    )
    return SuffixOrder(rank, entries["common"])


def _merged_pages(
    source: pa.NativeFile,
    size: int,
    pending: _Insertions,
    symbols: np.ndarray,
    page_entries: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge pending insertions into ``source``, yielding each page and a mask of its new entries."""
    for start in range(0, size, page_entries):
        page = np.zeros(min(page_entries, size - start), _ENTRY)
        inserted = slice(*np.searchsorted(pending.place, [start, start + len(page)]))
        changed = slice(
            *np.searchsorted(pending.changed_place, [start, start + len(page)])
        )
        positions = pending.place[inserted] - start
        is_new = np.zeros(len(page), bool)
        is_new[positions] = True
        existing_bytes = source.read((len(page) - len(positions)) * _ENTRY.itemsize)
        page.view(np.uint16)[~is_new] = np.frombuffer(existing_bytes, np.uint16)
        page["symbol"][positions] = symbols[inserted]
        page["common"][pending.changed_place[changed] - start] = pending.changed_common[
            changed
        ]
        yield page, is_new


class _InsertionScanner:
    """Computes the next pass's insertion positions and LCP updates, one page at a time.

    Suffixes extended by the same symbol keep their relative order. The LCP of two adjacent extended
    suffixes is one plus the minimum LCP between their current positions.
    """

    def __init__(self, symbol_counts: np.ndarray, max_prefix: int) -> None:
        self._next_place = lengths_to_offsets(symbol_counts)[:-1]
        self._max_prefix = max_prefix
        # State carried across pages: each symbol's last entry and the LCP minima between them.
        self._tail = np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, bool)
        self._found = []

    def add(self, page: np.ndarray, is_new: np.ndarray) -> None:
        tail_size = len(self._tail[0])
        columns = zip(self._tail, (page["symbol"], page["common"], is_new))
        symbols, lcp, is_new = (np.concatenate(parts) for parts in columns)
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _ALL_BYTES, sorter=order), len(order)
        )
        present = np.flatnonzero(np.diff(bounds))
        starts = bounds[present]
        ends = bounds[present + 1]
        shift = np.zeros(256, np.int64)
        shift[present] = (
            self._next_place[present] - starts - (order[starts] < tail_size)
        )
        self._next_place[present] = shift[present] + ends

        is_new_sorted = is_new.take(order)
        is_changed = is_new_sorted.copy()
        is_changed[1:] |= is_new_sorted[:-1]
        is_changed[starts] = False
        is_new_sorted[starts[order[starts] < tail_size]] = False
        inserted = np.flatnonzero(is_new_sorted)
        changed = np.flatnonzero(is_changed)
        range_ends = order[changed]
        min_lcp = _range_minima(lcp, order[changed - 1] + 1, range_ends)
        self._found.append(
            (
                inserted + shift[symbols[order[inserted]]],
                changed + shift[symbols[range_ends]],
                np.minimum(min_lcp + 1, self._max_prefix),
            )
        )
        tail_indices = np.sort(order[ends - 1])
        tail_lcp = np.minimum.reduceat(lcp, np.append(0, tail_indices[:-1] + 1))
        self._tail = symbols[tail_indices], tail_lcp, is_new[tail_indices]

    def insertions(self, string_ids: np.ndarray) -> _Insertions:
        """Return the next pass's insertions, positioned relative to the first non-empty suffix."""
        positions, changed_positions, changed_lcp = map(
            np.concatenate, zip(*self._found)
        )
        order = np.argsort(changed_positions, kind="stable")
        positions.sort(kind="stable")
        return _Insertions(
            positions, string_ids, changed_positions[order], changed_lcp[order]
        )


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    level = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << row - 1
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    row_starts = level * len(values)
    right_start = last + 1 - (1 << level)
    return np.minimum(
        table.take(row_starts + first), table.take(row_starts + right_start)
    )


def _compute_suffix_ranks(
    bwt: np.ndarray,
    full_string_positions: np.ndarray,
    ends: np.ndarray,
    active_counts: np.ndarray,
) -> np.ndarray:
    """Rank every suffix by following the LF mapping from each string's end to its start."""
    order = np.argsort(bwt, kind="stable")
    has_symbol = np.ones(len(bwt), bool)
    has_symbol[full_string_positions] = False
    lf_mapping = np.empty(len(bwt), np.uint32)
    lf_mapping[order[has_symbol[order]]] = np.arange(
        len(ends), len(bwt), dtype=np.uint32
    )
    rank = np.empty(len(bwt) - len(ends), np.uint32)
    positions = np.arange(len(ends))
    for length in range(1, len(active_counts)):
        positions = lf_mapping[positions[: active_counts[length]]]
        rank[ends[: len(positions)] - length] = positions
    return rank


@contextmanager
def _temp_filesystem(folder: str) -> Iterator[FileSystem]:
    fs, parent = FileSystem.from_uri(
        quote(folder, safe=":/@").replace("s3a://", "s3://")
    )
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield SubTreeFileSystem(temp_dir, fs)
    finally:
        fs.delete_dir(temp_dir)
