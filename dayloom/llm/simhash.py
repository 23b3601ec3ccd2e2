"""Near-duplicate detection with SimHash and an anchor-point similarity join.

Fingerprints follow Charikar (2002). The join follows Afrati et al., "Fuzzy Joins Using MapReduce"
(2012): each distinct fingerprint is replicated to all nearby codewords (anchors) of a covering
code, and only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.buffers import lengths_to_offsets, ranges, run_starts
from dayloom.llm.corpus import IDENTITY_COLUMNS, identity, join_findings
from dayloom.llm.expressions import lower_words
from dayloom.llm.golay import replicate_to_anchors
from dayloom.operators.components import (
    connected_components,
    merge_labels,
    with_component,
)
from dayloom.operators.keyed import lookup
from dayloom.session import materialize

# Matches runs of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TILE_SIZE = 2**21

_PAIRS_PER_BATCH = 2**20


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, the identity columns and a 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    counting duplicates and lowercasing A to Z. A text shorter than ``shingle_words`` is a single
    shingle. A text that is null or has no words gets fingerprint 0.
    """
    words = F.col("words")

    def hash_shingle(pos: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(" ", *(F.get(words, pos + n) for n in range(shingle_words)))
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    hashes = F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )
    tokenized = docs.select(
        "doc_id", *identity(), lower_words("text", WORD_PATTERN).alias("words")
    )
    majority_udf = F.arrow_udf(_majority_bits, "long")
    return tokenized.select(
        "doc_id", *IDENTITY_COLUMNS, majority_udf(hashes).alias("fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Run :func:`compute_fingerprints` and cluster the rows with :func:`group_fingerprints`.

    All shingles are used, regardless of text length. Empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    return group_fingerprints(fingerprints, max_distance, tile_size)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find connected components of materialized rows by ``fingerprint`` Hamming distance.

    Rows are linked if they differ in at most ``max_distance`` bits. Adds ``component``, the
    component's minimum fingerprint, and ``component_id``, its minimum non-null ``doc_id``.
    Fingerprints are deduplicated before the join, and an anchor with more than ``tile_size`` of
    them is split across several tasks.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = _build_edges(distinct.select("fingerprint"), max_distance, tile_size)
    labelled = with_component(
        distinct, "fingerprint", connected_components(edges), "component"
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = lookup(
        labelled.drop("least_id"), component_ids, ["component"], "inner"
    )
    return lookup(fingerprints, assignments, ["fingerprint"], "inner")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each near-duplicate group.

    Rows are returned unchanged. Exact duplicates are reduced to one row, and all texts without
    words form a single group.
    """
    grouped = find_near_duplicates(docs, shingle_words, max_distance)
    rank = F.struct(F.isnull("doc_id"), "doc_id", "text_hash").alias("rank")
    members = materialize(grouped.groupBy("component", *IDENTITY_COLUMNS, rank).count())
    min_ranks = members.groupBy("component").agg(F.min("rank").alias("first"))
    # Join only the affected rows back to the texts: rows to drop and exact duplicates.
    duplicates = materialize(
        lookup(members, min_ranks, ["component"], "inner")
        .filter("rank <> first OR count > 1")
        .select(*IDENTITY_COLUMNS, F.expr("rank = first AS stays"))
    )
    deduplicated = join_findings(docs, duplicates, "left_anti")
    if not (duplicates_to_keep := duplicates.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            join_findings(docs, duplicates_to_keep, "left_semi").dropDuplicates(
                list(IDENTITY_COLUMNS)
            )
        )
    return deduplicated.select("doc.*")


def _majority_bits(lists: pa.Array) -> pa.Array:
    """For each list of hashes, return the bits that are set in more than half of them."""
    hashes = lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy()
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    thresholds = sizes[non_empty] // 2
    fingerprints = np.zeros((len(lists), 8), np.uint8)
    for byte in range(8):
        values = hashes.view(np.uint8)[byte::8].copy()
        for bit in range(8):
            bit_counts = np.add.reduceat(values >> bit & 1, starts, dtype=np.int32)
            fingerprints[non_empty[bit_counts > thresholds], byte] |= 1 << bit
    return pa.array(fingerprints.view(np.int64).ravel())


def _build_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as the full similarity graph."""
    members = replicate_to_anchors(
        fingerprints.repartition("fingerprint"), max_distance
    )
    # At most one row per codeword.
    grids = members.groupBy("anchor").agg(
        F.ceil(F.count_if("resident") / tile_size).alias("height"),
        F.ceil(F.count("*") / tile_size).alias("width"),
    )

    def grid_indices(dim: str) -> Column:
        return F.sequence(F.lit(0), F.col(dim) - 1)

    # Replicate each ``resident`` member (build side) across one row of its anchor's grid and every
    # member (probe side) across one column, so each build/probe pair shares a tile.
    height, width = F.col("height"), F.col("width")
    row, column = (F.pmod(F.xxhash64("fingerprint"), dim) for dim in (height, width))
    with_grid = members.join(F.broadcast(grids.filter("height > 0")), "anchor")
    build_side = with_grid.filter("resident").withColumn(
        "step", F.explode(grid_indices("width"))
    )
    probe_side = with_grid.withColumns(
        {"step": F.explode(grid_indices("height")), "resident": F.lit(False)}
    )
    tiles = build_side.withColumn("tile", row * width + F.col("step")).unionByName(
        probe_side.withColumn("tile", F.col("step") * width + column)
    )
    return (
        tiles.select("anchor", "tile", "resident", "fingerprint")
        .groupBy("anchor", "tile")
        .applyInArrow(
            lambda tile: _build_spanning_edges(tile, max_distance), "a long, b long"
        )
    )


def _build_spanning_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    """Build a spanning forest of a tile's components, with at most one edge per fingerprint."""
    fingerprints, nodes = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    build_indices = nodes[tile["resident"].to_numpy()]
    labels = np.arange(len(fingerprints))
    for a, b in _find_near_pairs(
        fingerprints.view(np.uint64), build_indices, max_distance
    ):
        labels = merge_labels(labels, a, b)
    has_parent = labels != np.arange(len(fingerprints))
    return pa.table(
        {"a": fingerprints[has_parent], "b": fingerprints[labels[has_parent]]}
    )


def _find_near_pairs(
    fingerprints: np.ndarray, build_indices: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (build, probe) indices of fingerprints within ``max_distance``.

    The bits are split round-robin into ``max_distance + 2`` blocks. A matching pair is identical
    in at least two blocks, so sorting and searching the build side on each pair of blocks finds
    all candidates.
    """
    num_blocks = max_distance + 2
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    for mask_a, mask_b in combinations(block_masks, 2):
        keys = fingerprints & np.uint64(mask_a | mask_b)
        build_order = build_indices[np.argsort(keys[build_indices])]
        starts = np.searchsorted(keys[build_order], keys)
        probe_indices = np.flatnonzero(
            keys[build_order].take(starts, mode="clip") == keys
        )
        starts = starts[probe_indices]
        counts = (
            np.searchsorted(keys[build_order], keys[probe_indices], "right") - starts
        )
        batch_starts = run_starts(lengths_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH)
        for low, high in pairwise([*batch_starts, len(probe_indices)]):
            a = build_order[ranges(starts[low:high], counts[low:high])]
            b = np.repeat(probe_indices[low:high], counts[low:high])
            is_match = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            yield a[is_match], b[is_match]
