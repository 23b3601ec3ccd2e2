"""Prune existing rows to those that could match a batch, before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The size limit for broadcasting keys, and the estimated bytes per value excluding string data.
BROADCAST_BYTES = 2**25
_VALUE_BYTES = 16


class BatchBounds:
    """A batch's ``partitions``, key ranges and estimated total key size.

    All are computed in a single pass. :meth:`narrow` reads the batch again.
    """

    def __init__(self, batch_df: DataFrame, key: Sequence[str], partition: Column):
        self._keys = batch_df.select(*key)
        range_columns = {
            name: data_type
            for name, data_type in self._keys.dtypes
            if data_type != "string"
        }
        string_sizes = (
            F.octet_length(name) for name in key if name not in range_columns
        )
        aggregates = {
            "bytes": (F.sum, sum(string_sizes, F.lit(_VALUE_BYTES * len(key))))
        }
        for name in range_columns:
            aggregates |= {f"low_{name}": (F.min, name), f"high_{name}": (F.max, name)}

        partition_stats_df = batch_df.groupBy(partition.alias("partition")).agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            )
        )
        # Collect as strings to preserve dates outside Python's supported year range.
        batch_stats = partition_stats_df.agg(
            F.collect_list("partition").alias("partitions"),
            *(
                agg_fn(name).cast("string").alias(name)
                for name, (agg_fn, _) in aggregates.items()
            ),
        ).first()

        self.partitions: list[str] = batch_stats["partitions"]
        self._is_small = int(batch_stats["bytes"] or 0) <= BROADCAST_BYTES
        self._in_range = F.lit(True)
        for name, data_type in range_columns.items():
            low, high = (
                F.lit(batch_stats[f"{bound}_{name}"]).cast(data_type)
                for bound in ("low", "high")
            )
            self._in_range &= F.col(name).between(low, high)

    def narrow(self, existing_df: DataFrame) -> DataFrame:
        """Filter rows to the batch's key ranges, and to its exact keys if they can be broadcast.

        The range predicates are pushed down to the scan, which skips most of a file sorted by key.
        """
        in_range_df = existing_df.filter(self._in_range)
        keys_df = self._keys
        return (
            in_range_df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
            if self._is_small
            else in_range_df
        )
