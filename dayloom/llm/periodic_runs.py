"""Detect and remove periodic word runs, such as the output of a text generator stuck in a loop.

Every word in a run occurs in it several times, so a segment can be split at any word that is less
frequent than that. Splitting makes other words rare, so it repeats until only segments of frequent
words remain, which eliminates ordinary prose. Each remaining segment is then compared with itself
at every lag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.buffers import (
    GOLDEN_RATIO_64,
    blocks,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
    mix_hashes,
)
from dayloom.llm.expressions import SPACE_PATTERN, WORD_PATTERN, null_to_empty

RUN_FIELDS = ("start", "length", "period")

_BLOCK_BYTES = 2**20
# Adversarial input can lose just one word per round. Segments that have not converged after this
# many rounds are scanned as is, which finds the same runs.
_MAX_ROUNDS = 64
# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD = re.compile(rf"{SPACE_PATTERN}*+(?:{WORD_PATTERN}|\Z)")

# Parallel arrays of segment start offsets and lengths.
Segments = tuple[np.ndarray, np.ndarray]


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, and ``text`` with its runs collapsed.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and
    a smallest ``period``. It spans at least ``min_words`` words and ``min_repeats`` periods, and
    cannot be extended in either direction. Runs may overlap and are sorted by start, then period.
    Words after the first period of any run are dropped, and the rest are joined by spaces.

    Null and empty texts have no words, and duplicate rows are preserved. Texts are searched without
    truncation, in memory linear in their length. Other columns are ignored, no shuffle is needed,
    and empty input yields no rows.
    """
    _validate_min_repeats(min_repeats)

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", _BLOCK_BYTES):
            columns = _collapse_text_batch(block["text"], min_words, min_repeats)
            yield pa.record_batch({"doc_id": block["doc_id"], **columns})

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    run_schema = ", ".join(f"{name}: long" for name in RUN_FIELDS)
    null_runs = F.lit(None).cast(f"array<struct<{run_schema}>>").alias("runs")
    output_template = texts.select(
        "doc_id", F.lit(0).cast("long").alias("n_words"), null_runs, "text"
    )
    return texts.mapInArrow(collapse_batches, output_template.schema)


def remove_periodic_repeats(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Remove the words that :func:`collapse_runs` drops from ``text``, keeping all rows and columns.

    Each word is removed with its leading whitespace. All other whitespace is preserved, including
    line and paragraph breaks. Texts without runs, including null and empty ones, are unchanged.
    Texts are searched without truncation, duplicate rows get the same result, no shuffle is needed,
    and empty input yields no rows.
    """
    _validate_min_repeats(min_repeats)

    def clean_block(texts: pa.Array) -> pa.Array:
        runs = _collapse_text_batch(texts.fill_null(""), min_words, min_repeats)["runs"]
        has_runs = pc.greater(runs.value_lengths(), 0)
        cleaned = map(
            _remove_repeats,
            *(column.filter(has_runs).to_pylist() for column in (texts, runs)),
        )
        return pc.replace_with_mask(texts, has_runs, pa.array(cleaned, texts.type))

    @F.arrow_udf("string")
    def clean_batch(texts: pa.Array) -> pa.Array:
        text_blocks = blocks([pa.record_batch({"text": texts})], "text", _BLOCK_BYTES)
        return pa.concat_arrays([clean_block(block["text"]) for block in text_blocks])

    return docs.withColumn("text", clean_batch("text"))


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 3:
        raise ValueError("a run has to repeat its period at least three times")


def _remove_repeats(text: str, runs: list[dict[str, int]]) -> str:
    words = _SPACED_WORD.findall(text)
    keep_mask = np.ones(len(words), bool)
    for run in runs:
        keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return "".join(compress(words, keep_mask))


def _collapse_text_batch(
    texts: pa.Array, min_words: int, min_repeats: int
) -> dict[str, pa.Array]:
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(non_empty)
    offsets = lengths_to_offsets(non_empty)[parts.offsets.to_numpy()]
    tokens = words.dictionary_encode().indices.to_numpy()

    segments = find_frequent_segments(tokens, offsets, min_words, min_repeats)
    detected_runs = np.array(
        list(_lag_scan(tokens, segments, min_words, min_repeats)), np.int64
    )
    start, length, period = detected_runs.reshape(-1, 3).T
    order = np.lexsort((period, start))
    start = start[order]
    length = length[order]
    period = period[order]

    n_bins = len(tokens) + 1
    coverage_deltas = np.bincount(start + period, None, n_bins) - np.bincount(
        start + length, None, n_bins
    )
    keep_mask = coverage_deltas.cumsum()[:-1] == 0
    collapsed = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    run_offsets = start.searchsorted(offsets)
    runs = pa.StructArray.from_arrays(
        [start - offsets[parent_indices(run_offsets)], length, period], RUN_FIELDS
    )
    return {
        "n_words": pa.array(np.diff(offsets)),
        "runs": pa.ListArray.from_arrays(run_offsets, runs),
        "text": pc.binary_join(collapsed, " "),
    }


def find_frequent_segments(
    tokens: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> Segments:
    """Find maximal segments of the texts at ``offsets`` whose word counts all reach ``min_repeats``."""
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    converged = []
    for _ in range(_MAX_ROUNDS):
        starts = starts[lengths >= min_words]
        lengths = lengths[lengths >= min_words]
        if not len(starts):
            break
        positions = ranges(starts, lengths)
        segment = parent_indices(lengths_to_offsets(lengths))
        word_ids = pc.dictionary_encode(
            segment * len(tokens) + tokens[positions]
        ).indices.to_numpy()
        is_rare = np.bincount(word_ids)[word_ids] < min_repeats
        needs_split = np.bincount(segment[is_rare], None, len(starts)) > 0
        converged.append((starts[~needs_split], lengths[~needs_split]))

        remaining = ~is_rare & needs_split[segment]
        positions = positions[remaining]
        boundaries = run_starts(
            positions - np.arange(len(positions)) + segment[remaining]
        )
        starts = positions[boundaries]
        lengths = np.diff(boundaries, append=len(positions))
    starts, lengths = map(np.concatenate, zip(*converged, (starts, lengths)))
    return starts, lengths


def _lag_scan(
    tokens: np.ndarray, segments: Segments, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of every run in the segments.

    Probes inside a run found at a smaller lag are skipped, since they would find the same run (Fine
    and Wilf, 1965). The rest are extended word by word, so hash collisions cause no false positives.
    """
    run_ends = np.zeros(len(tokens), np.int64)
    for pos, lag, width, low, high in _find_run_candidates(
        tokens, segments, min_words, min_repeats, run_ends
    ):
        if run_ends[pos] >= pos + lag + width:
            continue
        start = pos - _common_prefix_length(
            tokens[low:pos][::-1], tokens[low + lag : pos + lag][::-1]
        )
        end = (
            pos
            + lag
            + _common_prefix_length(tokens[pos : high - lag], tokens[pos + lag : high])
        )
        if end >= pos + lag + width and end - start >= max(
            min_words, min_repeats * lag
        ):
            np.maximum(run_ends[start:end], end, out=run_ends[start:end])
            yield start, end - start, lag


def _find_run_candidates(
    tokens: np.ndarray,
    segments: Segments,
    min_words: int,
    min_repeats: int,
    run_ends: np.ndarray,
) -> Iterator[list[int]]:
    """Yield the position, lag, width and segment bounds of each probe with a rolling hash match.

    A probe compares ``width`` words with those ``lag`` positions later. A run matches its shifted
    copy over about two widths, so one probe per width is enough to detect it. Each doubling of the
    lag range therefore takes about as many probes as there are words.
    """
    starts, lengths = segments
    powers = np.full(len(tokens) + 1, GOLDEN_RATIO_64).cumprod()
    sums = np.pad(
        (mix_hashes(tokens.astype(np.uint64) + GOLDEN_RATIO_64) * powers[:-1]).cumsum(),
        (1, 0),
    )
    max_lags, first_lag = lengths // min_repeats, 1
    while first_lag <= max_lags.max(initial=0):
        lag_counts = np.clip(max_lags - first_lag + 1, 0, first_lag)
        segment = parent_indices(lengths_to_offsets(lag_counts))
        lag = ranges(np.full(len(starts), first_lag), lag_counts)
        width = (np.maximum(min_words, min_repeats * lag) - lag + 1) // 2
        probe_counts = (lengths[segment] - lag) // width
        segment, lag, width = (
            np.repeat(values, probe_counts) for values in (segment, lag, width)
        )
        pos = starts[segment] + width * ranges(
            np.zeros_like(probe_counts), probe_counts
        )

        end = pos + lag + width
        hashes_match = (sums[pos + width] - sums[pos]) * powers[lag - 1] == sums[
            end
        ] - sums[pos + lag]
        hits = np.flatnonzero(hashes_match & (run_ends[pos] < end))
        low = starts[segment[hits]]
        size = lengths[segment[hits]]
        yield from np.column_stack(
            [pos[hits], lag[hits], width[hits], low, low + size]
        ).tolist()
        first_lag *= 2


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in time linear in the result."""
    offset, step = 0, 64
    while offset < len(left):
        mismatches = left[offset : offset + step] != right[offset : offset + step]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset, step = offset + step, 2 * step
    return len(left)
