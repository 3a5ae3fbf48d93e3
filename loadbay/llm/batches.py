"""Arrow and numpy helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row costs beyond its text, so that many empty texts also fill a slice.
_ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of ``column``; a longer row comes whole."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in split_ranges_by_size(sizes + _ROW_BYTES, max_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to at most ``limit``, or that hold one item."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        end = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts if they are laid end to end, and last where they all end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets of the values in them. Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection of 64-bit numbers whose output looks random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of some texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    Whatever depends on a word alone need only be computed for ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = lists.flatten().dictionary_encode()
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)
