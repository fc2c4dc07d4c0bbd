"""Represent the texts of an Arrow batch as one contiguous array of UTF-8 bytes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodtape.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_BATCH_BYTES = 2**18


class WordOffsets(NamedTuple):
    """Start and end byte offsets of each word, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_array.cast(pa.binary())

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each position, as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    @cached_property
    def is_in_word(self) -> np.ndarray:
        return (self.data != 0x20) & ((self.data - np.uint8(0x09)) > 0x0D - 0x09)

    def words(self, cut_after: np.ndarray | None = None) -> WordOffsets:
        """Split into words on ASCII whitespace, and after any bytes flagged in ``cut_after``."""
        is_in_word = self.is_in_word
        continues_word = np.zeros(len(is_in_word) + 1, bool)
        continues_word[1:-1] = is_in_word[:-1] & is_in_word[1:]
        if cut_after is not None:
            continues_word[1:-1] &= ~cut_after
        continues_word[self.offsets] = False
        starts = (is_in_word & ~continues_word[:-1]).nonzero()[0]
        ends = (is_in_word & ~continues_word[1:]).nonzero()[0] + 1
        return WordOffsets(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
        hashes = np.empty(len(starts), np.uint64)
        for batch in slice_by_size(ends - starts, _HASH_BATCH_BYTES):
            lengths = ends[batch] - starts[batch]
            hashes[batch] = self._chunk_hashes(starts[batch], lengths)
            long_idx = (lengths > 8).nonzero()[0] + batch.start
            counts = (ends[long_idx] - starts[long_idx] - 1) >> 3
            positions = np.repeat(starts[long_idx], counts) + 8 * concat_ranges(
                1, counts
            )
            tail_hashes = self._chunk_hashes(
                positions, np.repeat(ends[long_idx], counts) - positions
            )
            sums = np.cumsum(tail_hashes)[np.cumsum(counts) - 1]
            hashes[long_idx] += np.diff(sums, prepend=np.uint64(0))
        return hashes

    def _chunk_hashes(
        self, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Hash up to eight bytes at each position, together with the span's remaining length."""
        chunks = self.octets[positions] & _LOW_BYTE_MASKS.take(
            np.minimum(remaining_bytes, 8)
        )
        return mix64(
            chunks + remaining_bytes.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given spans removed.

        Spans must be sorted and disjoint, and must not cross text boundaries.
        """
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``max_bytes`` of ``column``, or one oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
