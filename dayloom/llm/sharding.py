"""Split rows into contiguous shards of roughly equal byte size using a distributed prefix sum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.llm.expressions import null_to_empty
from dayloom.operators.columns import quote_identifier
from dayloom.session import materialize

_PLACEMENT_COLUMNS = ("size", "shard", "slot")


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.octet_length(null_to_empty("text")).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: str = "doc_id"
) -> DataFrame:
    """Assign rows, in order, to ``num_shards`` contiguous shards of roughly equal total ``size``.

    Each row goes to the shard containing its midpoint, so no shard deviates from the target size by
    more than the largest row, and a row larger than the target can leave a shard empty. Adds or
    replaces the columns ``size``, ``shard`` and ``slot`` (the 0-based index within the shard).

    Nulls sort first, and ties are broken by size and then arbitrarily; each duplicate row gets its
    own slot. A size that is null or below 1 is treated as 1. Long texts are never split, and empty
    input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    # Materialize first, or the sampling in repartitionByRange would compute every size twice.
    sized_df = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.col(order_by).alias("key"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    sort_cols = ("key", "size", "serial")
    partitioned_df = materialize(
        sized_df.repartitionByRange(*sort_cols).withColumn(
            "part", F.spark_partition_id()
        )
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.col("bytes_before") + F.sum("size").over(running_window)
    sharded_df = (
        partitioned_df.join(
            F.broadcast(_compute_partition_offsets(partitioned_df)), "part"
        )
        .withColumn(
            "twice_middle", (2 * end_offset - F.col("size")).cast("decimal(20)")
        )
        .withColumn(
            "shard", F.expr(f"int(twice_middle * {num_shards} div (2 * all_bytes))")
        )
        .withColumn("place", F.col("rows_before") + F.count("*").over(running_window))
    )
    shard_offsets = sharded_df.groupBy("shard").agg(F.min("place").alias("opening"))
    return sharded_df.join(F.broadcast(shard_offsets), "shard").select(
        *(
            f"row.{quote_identifier(name)}"
            for name in df.columns
            if name.lower() not in _PLACEMENT_COLUMNS
        ),
        "size",
        "shard",
        (F.col("place") - F.col("opening")).alias("slot"),
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory, with contiguous slots per file."""
    sharded_df = assign_shards(docs, num_shards, text_size())
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_partition_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return the starting row and byte offsets of each range partition."""
    totals = partitioned_df.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    running_window = Window.orderBy("part")
    return totals.select(
        "part",
        (F.sum("rows").over(running_window) - F.col("rows")).alias("rows_before"),
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("bytes_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
