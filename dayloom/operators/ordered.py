"""Row numbers and running aggregates over groups that are too large for one task.

A regular window processes each group in a single task. These operators first range-partition the
rows evenly by ``(keys, order_by)``, so a large group spans many partitions. The window then runs
within each partition, and subtotals, one row per group and partition, supply the offset from
preceding partitions.

``keys`` must not be null, and ``order_by`` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.session import materialize

_TEMP_COLUMNS = ("_slice", "_earlier_slices", "_earlier_rows", "_whole_group")


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition IDs stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*keys)
    subtotals = partitioned.groupBy(*keys, "_slice").agg(
        agg_func(value).alias("_total")
    )
    offsets = subtotals.select(
        *keys,
        "_slice",
        agg_func("_total")
        .over(group_window.orderBy("_slice").rowsBetween(*preceding))
        .alias("_earlier_slices"),
        agg_func("_total").over(group_window).alias("_whole_group"),
    )
    local_window = (
        Window.partitionBy(*keys, "_slice").orderBy(*order_by).rowsBetween(*preceding)
    )
    joined = partitioned.join(offsets, [*keys, "_slice"], "left")
    return joined.withColumn("_earlier_rows", agg_func(value).over(local_window))


def _prefix_sum() -> Column:
    return F.expr("coalesce(_earlier_slices, 0) + coalesce(_earlier_rows, 0)")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each group, and ``group_size``."""
    scanned = _prefix_scan(df, keys, order_by, F.lit(1), F.sum)
    output_cols = {"position": _prefix_sum() + 1, "group_size": F.col("_whole_group")}
    return scanned.withColumns(output_cols).drop(*_TEMP_COLUMNS)


def sum_before(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add ``sum_before``, the sum of ``value`` over a group's preceding rows, and ``group_sum``."""
    scanned = _prefix_scan(df, keys, order_by, value, F.sum)
    output_cols = {"sum_before": _prefix_sum(), "group_sum": F.col("_whole_group")}
    return scanned.withColumns(output_cols).drop(*_TEMP_COLUMNS)


def max_before(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add ``max_before``, the maximum ``value`` over a group's preceding rows (null if none)."""
    scanned = _prefix_scan(df, keys, order_by, value, F.max)
    running_max = F.greatest("_earlier_slices", "_earlier_rows")
    return scanned.withColumn("max_before", running_max).drop(*_TEMP_COLUMNS)
