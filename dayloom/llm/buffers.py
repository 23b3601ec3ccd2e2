"""Utilities for processing Arrow text columns as flat NumPy arrays in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# 2**64 divided by the golden ratio: an odd multiplier with good bit dispersion.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about ``block_bytes`` of ``column`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // block_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and value offsets of a string array without nulls."""
    strings = texts.to_pylist()
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets([len(string) for string in strings])


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` fits within one item."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - width + 1, 0)
    counts = np.column_stack([window_counts, lengths - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), counts)


def window_hashes(values: np.ndarray, width: int, initial_width: int = 1) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` elements, in log(width) passes.

    Each input value represents the ``initial_width`` elements starting at its position.
    """
    hashes = mix_hashes(values.astype(np.uint64) + GOLDEN_RATIO_64)
    for step in doubling_steps(width, initial_width):
        hashes = mix_hashes(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
    return hashes


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes, reading up to eight bytes at a time."""
    size = word_size(width)
    return window_hashes(words(data, size), width, size)


def word_size(width: int) -> int:
    """Return the byte size of the widest integer type that fits in ``width`` bytes."""
    return next(size for size in (8, 4, 2, 1) if size <= width)


def words(data: np.ndarray, size: int) -> np.ndarray:
    """View each sliding window of ``size`` bytes as a little-endian unsigned integer."""
    return sliding_window_view(data, size).view(f"<u{size}")[:, 0]


def doubling_steps(width: int, current_width: int = 1) -> Iterator[int]:
    """Yield the shifts at which to merge windows to grow from ``current_width`` to ``width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place."""
    hashes ^= hashes >> np.uint64(29)
    hashes *= GOLDEN_RATIO_64
    return hashes
