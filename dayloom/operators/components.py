"""Distributed connected components.

Edges are rewritten until each component is a star centred on its minimum node ID. This uses the
large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), written as aggregations and joins so that no single task has to hold all edges of a
high-degree node. A partition-local merge between iterations greatly reduces the iteration count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.operators.keyed import lookup
from dayloom.session import materialize

NODES_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), nodes_per_merge: int = NODES_PER_MERGE
) -> DataFrame:
    """Label each node with the minimum node ID reachable via the undirected edges ``(a, b)``.

    Node IDs need only be unique within the ``scope`` columns. Returns those columns, ``node`` and
    ``component``. The minimum node of each component is omitted; see :func:`with_component`.
    """
    directed_edges = edges.filter("a <> b").select(
        *scope, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    while True:
        directed_edges = materialize(
            _merge_within_partitions(directed_edges, scope, nodes_per_merge)
        )
        if _has_converged(directed_edges, scope):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges, scope), scope)


def with_component(
    df: DataFrame,
    node: str,
    components: DataFrame,
    name: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add each ``node``'s component ID as the column ``name``, defaulting to the node's own ID."""
    labels = components.select(
        *scope, F.col("node").alias(node), F.col("component").alias(name)
    )
    return lookup(df, labels, [*scope, node]).withColumn(name, F.coalesce(name, node))


def _min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    parents = _min_neighbours(edges, scope).withColumnRenamed("node", "component")
    joined = lookup(edges, parents, [*scope, "component"])
    return joined.select(
        *scope, "node", F.coalesce("least", "component").alias("component")
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    parents = _min_neighbours(edges, scope)
    neighbours = lookup(edges, parents, [*scope, "node"]).filter("component <> least")
    star_edges = parents.unionByName(
        neighbours.select(*scope, F.col("component").alias("node"), "least")
    )
    return star_edges.withColumnRenamed("least", "component").distinct()


def _has_converged(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        *scope, F.expr("stack(2, node, true, component, false) AS (end, upper)")
    )
    degrees = endpoints.groupBy(*scope, "end").agg(
        F.expr("count(*) > 1 AND bool_or(upper) AS open")
    )
    return degrees.filter("open").count() == 0


def _merge_within_partitions(
    edges: DataFrame, scope: Sequence[str], nodes_per_merge: int
) -> DataFrame:
    """Merge each partition's edges into stars in bounded chunks, preserving connectivity."""
    edges_per_merge = max(nodes_per_merge // 2, 1)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= edges_per_merge:
                combined = pa.concat_batches(buffer)
                yield _build_star_edges(combined[:edges_per_merge])
                buffer = [combined[edges_per_merge:]]
        if any(map(len, buffer)):
            yield _build_star_edges(pa.concat_batches(buffer))

    # The rebalance hint co-locates related edges while splitting oversized partitions.
    return edges.hint("rebalance", *(scope or ["node"])).mapInArrow(
        merge_partition, edges.schema
    )


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    *scope, src, dst = edges.columns
    endpoints = [pa.concat_arrays(pair) for pair in (*zip(scope, scope), (src, dst))]
    ranks = np.column_stack(
        [pc.rank(column, tiebreaker="dense") for column in endpoints]
    )
    _, first_index, nodes = np.unique(
        ranks, axis=0, return_index=True, return_inverse=True
    )
    labels = merge_labels(np.arange(len(first_index)), *nodes.reshape(2, -1))
    leaves = np.flatnonzero(labels != np.arange(len(labels)))
    columns = [column.take(first_index[leaves]) for column in endpoints]
    return pa.record_batch(
        [*columns, endpoints[-1].take(first_index[labels[leaves]])], schema=edges.schema
    )


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components joined by the edges ``(src, dst)`` using in-memory union-find.

    ``labels`` maps each node index to its component's minimum node. Returns an updated copy.
    """
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
