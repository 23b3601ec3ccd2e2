"""Refresh summary tables where late-arriving rows can't be handled with a running aggregate."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dayloom.session import materialize, run_in_parallel
from dayloom.sinks.table import Table


def refresh_groups(
    batch_df: DataFrame,
    group_cols: Sequence[str],
    fact_table: Table,
    deduplicate: Callable[[DataFrame], DataFrame],
    summary_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Merge ``batch_df`` into ``fact_table`` and recompute the summary for the affected groups.

    ``deduplicate`` must return one row per fact and be unaffected by repeated rows, like min or max.
    This makes a batch safe to replay, even if only one of the two writes completed.
    Both tables must use the same partitioning. Returns the affected partitions.
    """
    partitions = fact_table.partitions_of(batch_df)
    if not partitions:
        return []
    affected_keys = batch_df.select(*group_cols).distinct()
    existing = fact_table.read(partitions).join(
        affected_keys, list(group_cols), "left_semi"
    )
    merged = materialize(deduplicate(existing.unionByName(batch_df)))
    run_in_parallel(
        batch_df.sparkSession,
        lambda: fact_table.replace_groups(
            affected_keys, group_cols, merged, partitions
        ),
        lambda: summary_table.replace_groups(
            affected_keys, group_cols, aggregate(merged), partitions
        ),
    )
    return partitions
