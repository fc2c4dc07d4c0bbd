"""Vectorized NumPy helpers for processing batches of short rows within a task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers with good bit dispersion: the golden ratio and the two SplitMix64 constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    starts = run_start_mask(*keys).nonzero()[0]
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(keys[0])
    return starts, ends - starts


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of similar total size, each at most ``limit`` plus its last row."""
    offsets = lengths_to_offsets(sizes)
    target_size = offsets[-1] // (offsets[-1] // limit + 1) + 1
    for start, length in zip(*find_runs(offsets[:-1] // target_size)):
        yield slice(int(start), int(start + length))


def rows_to_binary(rows: np.ndarray) -> pa.Array:
    """Convert each row to a single fixed-size Arrow binary value."""
    binary_type = pa.binary(rows.itemsize * math.prod(rows.shape[1:]))
    return pa.Array.from_buffers(
        binary_type, len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]
    )


def distinct(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode in first-seen order; return each code's first index and each row's code."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return run_start_mask(np.maximum.accumulate(codes)).nonzero()[0], codes


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integers by their low 32 bits, at the cost of a plain sort."""
    return np.sort(values << 32 | np.arange(len(values))) & 0xFFFFFFFF


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    For each merged span, return the index of its first input span and its end position.
    """
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = is_start.nonzero()[0]
    return first_indices, np.maximum.reduceat(ends, first_indices)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    for multiplier in _SPLITMIX_MULTIPLIERS:
        values = (values ^ (values >> 31)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of unsigned values in O(log width) passes."""
    if width == 1 or len(values) < width:
        return values if width == 1 else values[:0]
    half, modulus = width // 2, 256**values.itemsize
    half_hashes = rolling_hashes(values, half)
    hashes = (
        half_hashes[:-half] * values.dtype.type(pow(GOLDEN_RATIO_64, half, modulus))
        + half_hashes[half:]
    )
    if width % 2:
        hashes = (
            hashes[:-1] * values.dtype.type(GOLDEN_RATIO_64 % modulus)
            + values[width - 1 :]
        )
    return hashes


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of flattened positions where a window can start and stay within its row."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)
