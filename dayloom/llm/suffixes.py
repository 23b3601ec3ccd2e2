"""In-memory suffix arrays for a single task, sorted only to the depth needed to find repeats."""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dayloom.llm.buffers import (
    doubling_steps,
    lengths_to_offsets,
    ranges,
    run_starts,
    word_size,
    words,
)

_SUFFIXES_PER_BATCH = 2**11


def two_stage_sort(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` bytes of each suffix.

    Uses the two-stage sort of Itoh and Tanaka (1999), with the suffix types of Ko and Aluru
    (2003). Only S-type suffixes (those smaller than their successor) are sorted by comparison, and
    are placed at the end of their first byte's bucket. L-type suffixes sort after their successor,
    so their order is induced in one scan over the buckets.
    """
    starts = run_starts(text)
    is_s_type = np.append(text[starts[:-1]] < text[starts[1:]], False)
    s_suffixes = np.flatnonzero(np.repeat(is_s_type, np.diff(starts, append=len(text))))

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[ranges(bucket_offsets[1:] - s_counts, s_counts)] = _sort_by_prefix(
        text, s_suffixes, depth
    )

    next_free = bucket_offsets[:-1].copy()
    suffix_array[next_free[text[-1]]] = len(text) - 1
    next_free[text[-1]] += 1
    prev_byte = np.append(np.int16(-1), text[:-1])
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Within a run of this byte, each pass induces the next suffixes in the same bucket.
        frontier = suffix_array[bucket_offsets[byte] : next_free[byte]]
        while len(frontier := frontier[prev_byte[frontier] == byte] - 1):
            suffix_array[next_free[byte] : next_free[byte] + len(frontier)] = frontier
            next_free[byte] += len(frontier)
        bucket = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        induced = bucket[prev_byte[bucket] > byte] - 1
        counts = np.bincount(text[induced], minlength=256)
        suffix_array[ranges(next_free, counts)] = induced[
            text[induced].argsort(kind="stable")
        ]
        next_free += counts
    return suffix_array


def equal_prefixes(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return whether each ``suffix_array`` entry shares its first ``depth`` bytes with the next.

    Every suffix must be at least ``depth`` bytes long.
    """
    # Adjacent suffixes tend to share leading bytes, so compare the end of each prefix first.
    size = word_size(depth)
    tails = words(text, size)[suffix_array + (depth - size)]
    matches_next = tails[:-1] == tails[1:]
    prefixes = _prefixes(text, depth)
    candidates = np.flatnonzero(matches_next)
    dtype = f"u{math.gcd(depth, 8)}"
    for start in range(0, len(candidates), _SUFFIXES_PER_BATCH):
        batch = candidates[start : start + _SUFFIXES_PER_BATCH]
        left, right = (
            prefixes[suffix_array[indices]].view(dtype)
            for indices in (batch, batch + 1)
        )
        matches_next[batch] = (left == right).reshape(len(batch), -1).all(axis=1)
    return matches_next


def prefix_doubling_sort(
    token_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array over token IDs, sorted by the first ``depth`` tokens of each suffix.

    Uses prefix doubling (Manber and Myers, 1993), which suits large alphabets. Also returns an
    interval ID for each entry. Suffixes with the same first ``depth`` tokens share an ID.
    """
    ranks = token_ids.astype(np.int64) + 1
    for step in list(doubling_steps(depth)) or [0]:
        keys = ranks * (ranks.max() + 1)
        keys[: len(ranks[step:])] += ranks[step:]
        suffix_array = keys.argsort()
        interval_ids = np.cumsum(np.diff(keys[suffix_array], prepend=0) > 0)
        ranks[suffix_array] = interval_ids
    return suffix_array, interval_ids


def _sort_by_prefix(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort the given suffixes by their first ``depth`` bytes.

    Presorting the leading bytes as integers greatly reduces the number of full comparisons.
    """
    position_mask = np.uint64(2 ** len(text).bit_length() - 1)
    leading_bytes = _prefixes(text, 8)[suffixes].view(">u8")
    suffixes = (
        np.sort(leading_bytes & ~position_mask | suffixes.view(np.uint64))
        & position_mask
    ).view(np.int64)
    return suffixes[_prefixes(text, depth)[suffixes].argsort(kind="stable")]


def _prefixes(text: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the first ``width`` bytes of each suffix as a single zero-padded value."""
    return sliding_window_view(np.pad(text, (0, width)), width).view(f"V{width}")[:, 0]
