"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines are within k edits only if deleting at most k characters from each gives a common
variant (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Variants
are hashed and joined, and candidate pairs are verified against their text. Two lossless reductions
keep the join small: identical lines are deduplicated first, and a line is included only if it
shares one of k + 1 segments with another line, as every near-duplicate pair must.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.bloom import bloom_join
from dayloom.llm.buffers import (
    GOLDEN_RATIO_64,
    blocks,
    code_points,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
    mix_hashes,
)
from dayloom.llm.corpus import IDENTITY_COLUMNS, identity, join_findings
from dayloom.operators.keyed import lookup
from dayloom.session import materialize

_NOT_BLANK = r"\S"
_BLOCK_BYTES = 2**18
_VARIANTS_PER_BATCH = 2**18


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` of an earlier line of the input.

    Lines are split on line feeds and ordered by ``doc_id``, then position. An edit inserts,
    deletes or replaces one character. Blank lines are always kept. A line of n characters has about
    ``n ** max_edits`` variants, so values above 1 are only practical for short lines.

    Returns one row per input row with ``doc`` (a struct of the original columns), the deduplicated
    ``text``, ``n_lines``, and ``removed`` (zero-based line numbers). Null text stays null and has
    no lines. Null IDs sort last, and ties are broken by a hash of the text. Rows with the same ID
    and text are treated as one document and get the same result. Lines are never truncated, and any
    two of up to ``max_edits`` characters count as duplicates. Empty input yields no rows.
    """
    removals = materialize(
        _find_duplicate_positions(_explode_lines(docs), max_edits)
        .groupBy(*(f"place.{name}" for name in IDENTITY_COLUMNS))
        .agg(F.array_sort(F.collect_set("place.line_no")).alias("removed"))
    )
    joined = join_findings(docs, removals).select(
        "doc",
        F.split("doc.text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    return joined.select(
        "doc",
        F.array_join(
            F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        "removed",
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Apply :func:`dedup_lines` to ``text`` and drop documents that become blank as a result."""
    deduplicated = dedup_lines(docs, max_edits)
    has_content = (F.size("removed") == 0) | F.col("text").rlike(_NOT_BLANK)
    updated_doc = F.col("doc").withField("text", F.col("text"))
    # A filter would be pushed below the projection and re-split each text once per line.
    return deduplicated.select(F.inline(F.when(has_content, F.array(updated_doc))))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``digest`` and corpus position (``place``)."""

    def with_position(line: Column, line_no: Column) -> Column:
        position = (
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            *IDENTITY_COLUMNS,
            line_no.alias("line_no"),
        )
        return F.struct(line.alias("line"), F.struct(*position).alias("place"))

    return (
        docs.select("doc_id", "text", *identity())
        .select(F.inline(F.transform(F.split("text", "\n"), with_position)))
        .filter(F.col("line").rlike(_NOT_BLANK))
        .withColumn("digest", F.unhex(F.md5("line")))
    )


def _find_duplicate_positions(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of all exact or near duplicates of an earlier line."""
    segmented = lines.select(
        "digest", "place", _segment_keys(max_edits).alias("segments")
    )
    distinct_lines = materialize(
        segmented.groupBy("digest").agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(lines, distinct_lines), max_edits
    )
    # Keep the first occurrence of an exact duplicate; drop every occurrence of a near duplicate.
    duplicates = near_duplicates.unionByName(
        distinct_lines.filter("copies > 1").select(
            "digest", F.col("place").alias("stays")
        ),
        True,
    )
    duplicate_digests = materialize(
        duplicates.groupBy("digest").agg(
            F.when(F.every(F.isnotnull("stays")), F.min("stays")).alias("stays")
        )
    )
    return bloom_join(lines.drop("line"), duplicate_digests, ["digest"]).filter(
        "NOT place <=> stays"
    )


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    One of the shorter line's k + 1 segments is unchanged, and the edits on either side bound how
    far it is shifted in the longer line (Li et al., "Pass-Join", 2011).
    """
    n_segments, keys = max_edits + 1, []
    for length_diff in range(n_segments):
        length = f"bigint(length(line) - {length_diff})"
        for index in range(n_segments):
            start, end = (
                f"({length} * {boundary} div {n_segments})"
                for boundary in (index, index + 1)
            )
            edits_after = max_edits - index
            for shift in range(
                max(-index, length_diff - edits_after),
                min(index, length_diff + edits_after) + 1,
            ):
                segment = (
                    f"substring(line, int({start} + {shift + 1}), int({end} - {start}))"
                )
                keys.append(F.expr(f"xxhash64({length}, {index}, {segment})"))
    return F.array(*keys)


def _find_candidate_lines(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment, with a ``rank`` increasing in corpus order."""
    segments = distinct_lines.select(
        "place", F.explode(F.array_distinct("segments")).alias("segment")
    )
    shared_segments = materialize(
        segments.groupBy("segment").count().filter("count > 1").drop("count")
    )
    positions = materialize(
        bloom_join(segments, shared_segments, ["segment"], "left_semi").select("place")
    )
    candidates = (
        bloom_join(lines, positions, ["place"], "left_semi").distinct().orderBy("place")
    )
    return materialize(
        candidates.withColumn("rank", F.monotonically_increasing_id()).drop("place")
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the digests of candidates within ``max_edits`` of a candidate with a lower rank.

    The edit count implied by a shared variant depends only on the deletion positions (``gaps``).
    Each line is therefore compared only with the earliest line for each set of gaps, which avoids
    an all-pairs comparison.
    """

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "line", _BLOCK_BYTES):
            for rows, hashes, gaps in deletion_variants(block["line"], max_edits):
                ranks = block["rank"].take(rows)
                yield pa.record_batch({"rank": ranks, "variant": hashes, "gaps": gaps})

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), other_lines.to_pylist())
        return pa.array(
            [within_edit_distance(*pair, max_edits) for pair in pairs], pa.bool_()
        )

    texts = candidates.select("rank", "line")
    variants = texts.mapInArrow(
        generate_variants, "rank long, variant long, gaps array<long>"
    )
    variant_flags = variants.groupBy("variant").agg(
        (F.min("rank") < F.max("rank")).alias("shared")
    )
    shared_variants = materialize(variant_flags.filter("shared").select("variant"))
    matches = materialize(
        bloom_join(variants, shared_variants, ["variant"], "left_semi")
    )
    earliest = matches.groupBy("variant", F.col("gaps").alias("other_gaps")).agg(
        F.min("rank").alias("other_rank")
    )
    pairs = (
        lookup(matches, earliest, ["variant"], "inner")
        .filter(
            f"other_rank < rank AND size(array_union(gaps, other_gaps)) <= {max_edits}"
        )
        .select("rank", "other_rank")
        .distinct()
    )
    with_other_line = lookup(
        pairs, texts.toDF("other_rank", "other"), ["other_rank"], "inner"
    )
    line_pairs = lookup(with_other_line, candidates, ["rank"], "inner")
    return line_pairs.filter(is_near_duplicate("line", "other")).select("digest")


def deletion_variants(
    lines: pa.Array, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.ListArray]]:
    """Yield the line indices, hashes and gaps of all variants with at most ``max_edits`` deletions.

    A text's hash is a sum over its characters and their positions. Keeping prefix sums for each
    possible left shift lets a variant be hashed without building the string. Gaps (deletion
    positions) are encoded so that the size of the union of two variants' gaps is the number of
    edits between their lines.
    """
    codes, offsets = code_points(lines)
    positions = np.arange(len(codes)) - offsets[parent_indices(offsets)]
    sums_by_shift = np.zeros((max_edits + 1, len(codes) + 1), np.uint64)
    for shift in range(max_edits + 1):
        terms = ((positions - shift) << 21 | codes).view(np.uint64) + GOLDEN_RATIO_64
        np.cumsum(
            mix_hashes(mix_hashes(mix_hashes(terms))), out=sums_by_shift[shift, 1:]
        )

    def expand(
        rows: np.ndarray,
        prefix_hashes: np.ndarray,
        suffix_starts: np.ndarray,
        gaps: np.ndarray,
    ) -> Iterator:
        """Complete variants hashed up to ``suffix_starts``, with and without further deletions."""
        shift, ends = gaps.shape[1], offsets[rows + 1]
        prefix_sums = sums_by_shift[shift]
        gap_lists = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * shift, gaps.ravel()
        )
        yield rows, (
            prefix_hashes + prefix_sums[ends] - prefix_sums[suffix_starts]
        ).view(np.int64), gap_lists
        if shift == max_edits:
            return
        suffix_lengths = ends - suffix_starts
        batch_starts = run_starts(
            lengths_to_offsets(suffix_lengths)[:-1] // _VARIANTS_PER_BATCH
        )
        for low, high in pairwise([*batch_starts, len(rows)]):
            parent = np.repeat(np.arange(low, high), suffix_lengths[low:high])
            deleted = ranges(suffix_starts[low:high], suffix_lengths[low:high])
            gap = (positions[deleted] - shift) * max_edits
            if shift:
                gap = np.maximum(gap, gaps[parent, -1] + 1)
            next_hashes = (
                prefix_hashes[parent]
                + prefix_sums[deleted]
                - prefix_sums[suffix_starts[parent]]
            )
            yield from expand(
                rows[parent],
                next_hashes,
                deleted + 1,
                np.column_stack([gaps[parent], gap]),
            )

    n_lines = len(lines)
    no_gaps = np.zeros((n_lines, 0), np.int64)
    return expand(
        np.arange(n_lines), np.zeros(n_lines, np.uint64), offsets[:-1], no_gaps
    )


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``, in time linear in the text length."""
    if max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    pos = len(commonprefix([a, b]))
    suffix_pairs = (
        (a[pos + 1 :], b[pos + 1 :]),
        (a[pos + 1 :], b[pos:]),
        (a[pos:], b[pos + 1 :]),
    )
    return any(within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
