"""Exact substring deduplication: remove all occurrences of long repeats using suffix arrays.

A suffix array over the whole corpus is too large for one task, so suffixes are first partitioned
into buckets that keep those with a long common prefix together. A window is a substring of the
minimum repeat length. Its anchor is its minimizer, the minimum hash of the k-grams inside it.
Equal windows have equal anchors, and adjacent windows usually share one. Spans whose anchor occurs
only once contain no repeats. The rest are shuffled to their anchor's bucket, where a suffix array
compares the actual bytes.

Ranges in this module refer to window start offsets, and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.bloom import bloom_join
from dayloom.llm.buffers import (
    binary_array,
    blocks,
    byte_window_hashes,
    doubling_steps,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
    valid_window_mask,
)
from dayloom.llm.corpus import IDENTITY_COLUMNS, identity
from dayloom.llm.expressions import null_to_empty, runs
from dayloom.llm.suffixes import equal_prefixes, two_stage_sort
from dayloom.operators.keyed import lookup
from dayloom.session import materialize

_RANGE_SCHEMA = "id_hash long, text_hash long, start long, end long"
_BLOCK_BYTES = 2**20
_WINDOWS_PER_BATCH = 2**14
_REGION_BYTES = 2**11
_SPANS_PER_BUCKET = 2**11
_PERIODS_PER_CHUNK = 8
_NARROWING_FACTOR = 12


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, crowd: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are processed as UTF-8 bytes, with null treated as empty. Occurrences may be in the same
    text and may overlap, but never cross text boundaries. Duplicate rows count as repeats. Anchors
    that occur more than ``crowd`` times are treated as hot keys and split further, which affects
    only performance.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and ``end``
    of each maximal removed run) and ``kept`` (the remaining bytes, which may split a multi-byte
    character). Texts are searched in full regardless of length. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        "doc_id", *identity(), null_to_empty("text").cast("binary").alias("data")
    )
    repeats = _find_repeated_ranges(
        texts.drop("doc_id"), min_bytes, max(min_bytes * 3 // 4, 1), crowd
    )
    spans = materialize(_merged(repeats, overhang=min_bytes - 1))
    with_spans = lookup(texts, spans, IDENTITY_COLUMNS).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.select(
        "doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        "spans",
        F.arrow_udf(_remove_spans, "binary")("data", "spans").alias("kept"),
    )


def _find_repeated_ranges(
    texts: DataFrame, width: int, choices: int, crowd: int
) -> DataFrame:
    """Find ranges of repeated windows, anchoring each on the min hash of ``choices`` k-grams."""

    def split_into_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "data", _BLOCK_BYTES):
            yield _stretches(block, width, choices)

    spans = materialize(
        texts.mapInArrow(split_into_spans, f"{_RANGE_SCHEMA}, anchor long")
    )
    # An anchor's partition key (``home``) is one of the regions it occurs in. The spans of a long
    # repeat therefore share a key and are shuffled as one excerpt, without duplicating overlaps.
    region = F.hash(*IDENTITY_COLUMNS, F.expr(f"start div {_REGION_BYTES}"))
    anchors = spans.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min(region).alias("home")
    )
    shared_anchors = materialize(
        anchors.filter("n > 1").withColumn(
            "home", F.when(F.col("n") <= crowd, F.col("home"))
        )
    )
    num_bucketed_spans, num_hot_anchors = shared_anchors.selectExpr(
        "coalesce(sum(if(home IS NULL, 0, n)), 0)", "count_if(home IS NULL)"
    ).first()

    excerpts = materialize(
        _extract_excerpts(texts, bloom_join(spans, shared_anchors, ["anchor"]), width)
    )
    repeats = materialize(
        excerpts.filter("home IS NOT NULL")
        .withColumn(
            "home", F.pmod("home", F.lit(num_bucketed_spans // _SPANS_PER_BUCKET + 1))
        )
        .groupBy("home")
        .applyInArrow(
            lambda bucket: _find_repeats_in_bucket(bucket, width), _RANGE_SCHEMA
        )
    )
    if not num_hot_anchors:
        return repeats
    return repeats.union(
        _find_hot_anchor_repeats(excerpts.filter("home IS NULL"), width, choices, crowd)
    )


def _find_hot_anchor_repeats(
    excerpts: DataFrame, width: int, choices: int, crowd: int
) -> DataFrame:
    """Recursively search the excerpts of hot anchors as a separate corpus, using longer k-grams.

    Two copies of an excerpt are enough to detect a repeat. In the base case, an anchor covers a
    whole window.
    """
    content_hashes = {
        name: F.xxhash64(F.lit(name), "data") for name in IDENTITY_COLUMNS
    }
    distinct_excerpts = materialize(
        excerpts.groupBy("data").count().withColumns(content_hashes)
    )
    if choices == 1:
        relative_ranges = distinct_excerpts.filter("count > 1").selectExpr(
            *IDENTITY_COLUMNS, "0L AS start", "1L AS end"
        )
    else:
        copies = F.explode(
            F.array_repeat("data", F.least("count", F.lit(2)).cast("int"))
        )
        texts = distinct_excerpts.select(*IDENTITY_COLUMNS, copies.alias("data"))
        repeats = _find_repeated_ranges(
            texts, width, max(choices // _NARROWING_FACTOR, 1), crowd
        )
        # Merge first to limit join fan-out: each range is copied to every occurrence of its excerpt.
        relative_ranges = _merged(repeats).select(*IDENTITY_COLUMNS, F.inline("spans"))
    origins = excerpts.select(
        F.struct(*IDENTITY_COLUMNS, "start").alias("origin"), "data"
    )
    return lookup(
        origins.withColumns(content_hashes).drop("data"),
        relative_ranges,
        IDENTITY_COLUMNS,
        "inner",
    ).select(
        *(f"origin.{name}" for name in IDENTITY_COLUMNS),
        *(
            (F.col("origin.start") + F.col(bound)).alias(bound)
            for bound in ("start", "end")
        ),
    )


def _merged(repeats: DataFrame, overhang: int = 0) -> DataFrame:
    """Extend each text's ranges by ``overhang`` and merge overlapping or adjacent ``spans``."""

    def to_span(run: Column) -> Column:
        start = run["first"].start
        end = run["last"].end + overhang
        return F.struct(start.alias("start"), end.alias("end"))

    contiguous_runs = runs("ranges", lambda a, b: b.start <= a.end + overhang)
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        "ranges"
    )
    by_text = repeats.groupBy(*IDENTITY_COLUMNS).agg(sorted_ranges)
    return by_text.select(
        *IDENTITY_COLUMNS, F.transform(contiguous_runs, to_span).alias("spans")
    )


def _extract_excerpts(texts: DataFrame, stretches: DataFrame, width: int) -> DataFrame:
    """Extract the ``data`` covered by each run of adjacent spans with the same ``home`` key."""
    # Duplicate rows have identical spans, so build one deduplicated list and join it to each row.
    by_text = stretches.repartition(*IDENTITY_COLUMNS).distinct()
    sorted_spans = by_text.sortWithinPartitions(*IDENTITY_COLUMNS, "start")
    merged_spans = sorted_spans.mapInArrow(
        lambda batches: map(_merge_adjacent_spans, batches),
        f"{_RANGE_SCHEMA}, home int",
    )
    span_list = F.collect_list(F.struct("start", "end", "home")).alias("runs")
    spans_to_extract = materialize(
        merged_spans.groupBy(*IDENTITY_COLUMNS).agg(span_list)
    )

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            rows = pc.list_parent_indices(batch["runs"]).to_numpy()
            *endpoints, partition_keys = batch["runs"].flatten().flatten()
            starts, ends = (endpoint.to_numpy() for endpoint in endpoints)
            range_batch = _build_range_batch(batch, rows, starts, ends).append_column(
                "home", partition_keys
            )
            sizes = ends - starts + width - 1
            bounds = np.column_stack([starts, starts + sizes]) + offsets[rows, None]
            chunk_starts = run_starts(lengths_to_offsets(sizes)[:-1] // _BLOCK_BYTES)
            for chunk in starmap(slice, pairwise([*chunk_starts, len(rows)])):
                buffer = np.concatenate(
                    [data[start:end] for start, end in bounds[chunk].tolist()]
                )
                excerpts = binary_array(buffer, lengths_to_offsets(sizes[chunk]))
                yield range_batch[chunk].append_column("data", excerpts)

    return bloom_join(texts, spans_to_extract, IDENTITY_COLUMNS).mapInArrow(
        slice_texts, f"{_RANGE_SCHEMA}, home int, data binary"
    )


def _merge_adjacent_spans(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent spans with the same non-null ``home`` key in a sorted batch.

    Consecutive spans of periodic text are not merged, because identical copies are deduplicated
    later.
    """

    def change_mask(*columns: str) -> np.ndarray:
        changed = np.zeros(len(stretches), bool)
        for column in columns:
            changed[run_starts(stretches[column].fill_null(0).to_numpy())] = True
        return changed

    starts = stretches["start"].to_numpy()
    ends = stretches["end"].to_numpy()
    is_hot = stretches["home"].is_null().to_numpy(zero_copy_only=False)
    is_group_start = (
        change_mask(*IDENTITY_COLUMNS, "home")
        | ~change_mask("anchor")
        | (starts != np.roll(ends, 1))
    )
    first_indices, last_indices = _group_bounds(is_group_start | is_hot)
    merged_spans = _build_range_batch(
        stretches, first_indices, starts[first_indices], ends[last_indices]
    )
    return merged_spans.append_column("home", stretches["home"].take(first_indices))


def _stretches(block: pa.RecordBatch, width: int, choices: int) -> pa.RecordBatch:
    """Return spans of consecutive windows that share an anchor position, with the anchor hash.

    Periodic text has the same anchor in every period. Periods after the first are grouped into
    chunks. The first stays separate so the anchor still occurs more than once.
    """
    data, offsets = flatten_bytes(block["data"])
    positions, anchors = _select_anchors(data, width, choices)
    stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([positions, offsets, stops]))
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < stops[rows]
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid]
    rows = rows[is_valid]
    anchors = anchors[np.searchsorted(positions, starts, "right") - 1]

    run_offsets = np.union1d(run_starts(anchors), run_starts(rows))
    periods = ranges(np.zeros_like(run_offsets), np.diff(run_offsets, append=len(rows)))
    first_indices, last_indices = _group_bounds(
        (periods == 0) | ((periods - 1) % min(_PERIODS_PER_CHUNK, choices) == 0)
    )
    rows = rows[first_indices]
    spans = _build_range_batch(
        block,
        rows,
        starts[first_indices] - offsets[rows],
        ends[last_indices] - offsets[rows],
    )
    return spans.append_column(
        "anchor", pa.array(anchors[first_indices].view(np.int64))
    )


def _select_anchors(
    data: np.ndarray, width: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and their anchor hashes."""
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        chunk = data[start : start + _WINDOWS_PER_BATCH + width]
        min_hashes = hashes = byte_window_hashes(chunk, width - choices + 1)
        for step in doubling_steps(choices):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        anchor_changed = (min_hashes[1:] != min_hashes[:-1]) | (
            min_hashes[:-1] == hashes[: len(min_hashes) - 1]
        )
        change_indices = np.flatnonzero(np.append(start == 0, anchor_changed))
        positions.append(start + change_indices)
        anchors.append(min_hashes[change_indices])
    return np.concatenate(positions), np.concatenate(anchors)


def _find_repeats_in_bucket(bucket: pa.Table, width: int) -> pa.Table:
    """Find ranges of repeated windows in a bucket by comparing adjacent suffix array entries.

    Excerpts are dictionary-encoded, so the suffixes of duplicate excerpts are sorted only once.
    """
    excerpts = pa.concat_batches(bucket.to_batches())
    encoded = excerpts["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = flatten_bytes(encoded.dictionary)
    is_valid = valid_window_mask(offsets, width)
    suffix_array = two_stage_sort(data, width)
    suffix_array = suffix_array[is_valid[suffix_array]]
    matches_next = equal_prefixes(data, suffix_array, width)
    is_repeated = is_valid & np.repeat(np.bincount(codes) > 1, np.diff(offsets))
    is_repeated[suffix_array[:-1][matches_next]] = is_repeated[
        suffix_array[1:][matches_next]
    ] = True

    bounds = np.union1d(run_starts(is_repeated), offsets)
    starts, ends = (
        endpoints[is_repeated[bounds[:-1]]] for endpoints in (bounds[:-1], bounds[1:])
    )
    range_offsets = np.searchsorted(starts, offsets)
    counts = np.diff(range_offsets)[codes]
    range_indices = ranges(range_offsets[codes], counts)
    rows = parent_indices(lengths_to_offsets(counts))
    shifts = (excerpts["start"].to_numpy() - offsets[codes])[rows]
    return pa.table(
        _build_range_batch(
            excerpts, rows, starts[range_indices] + shifts, ends[range_indices] + shifts
        )
    )


def _group_bounds(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group, given a mask of group starts."""
    first_indices = np.flatnonzero(is_group_start)
    return first_indices, np.append(first_indices, len(is_group_start))[1:] - 1


def _build_range_batch(
    texts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    keys = {name: texts[name].take(rows) for name in IDENTITY_COLUMNS}
    return pa.record_batch({**keys, "start": starts, "end": ends})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    rows = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        offsets[rows] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_counts = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return binary_array(data[keep_mask], offsets - lengths_to_offsets(removed_counts))
