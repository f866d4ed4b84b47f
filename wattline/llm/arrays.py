"""Texts as NumPy arrays, for the operators that compute inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattline.session import register_module_by_value

register_module_by_value(__name__)


class Strings(NamedTuple):
    """Byte strings laid end to end: string ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> "Strings":
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``text_bytes`` of text, to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // text_bytes)
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def encode_with_newlines(texts: pa.Array) -> Strings:
    """The UTF-8 bytes of texts that are not null, with a line feed added to each."""
    return Strings.from_arrow(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"\n", b"")
    )


def lower_ascii(texts: Strings) -> Strings:
    is_upper = texts.data - np.uint8(ord("A")) < 26
    return texts._replace(data=texts.data + is_upper.view(np.uint8) * np.uint8(32))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: Strings) -> tuple[Strings, np.ndarray]:
    """The words of terminated texts, each followed by one space, and where each one starts."""
    space = is_space(texts.data)
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    space[ends] = False
    words = Strings(texts.data[~space], lengths_to_offsets(ends - starts + 1))
    words.data[words.offsets[1:] - 1] = 0x20
    return words, starts


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Number the different values from 0, in the order in which they first occur."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def first_occurrences(ids: np.ndarray) -> np.ndarray:
    """Whether each of some `dense_ids` occurs for the first time."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
