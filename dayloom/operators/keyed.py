"""Deduplication by key and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.operators.columns import quote_identifier

_MAX_IN_LIST_SIZE = 1_000
_MAX_BROADCAST_ROWS = 100_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Null keys form their own group.

    This is an aggregation, so each task shuffles at most one row per key, and it works on streams.
    """
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``; see :func:`first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    values_sql = ", ".join(
        quote_identifier(name) for name in df.columns if name not in keys
    )
    deduplicated = df.groupBy(*keys).agg(
        F.expr(
            f"{agg_func}(struct({values_sql}), struct({', '.join(order_by)})) AS _row"
        )
    )
    return deduplicated.selectExpr(
        *(
            quote_identifier(name) if name in keys else f"_row.{quote_identifier(name)}"
            for name in df.columns
        )
    )


def filter_min_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the rows with the minimum ``column`` value for each key, including ties.

    Each group is processed by a single task, so pre-aggregate to a bounded number of rows per key.
    """
    min_value = F.min(column).over(Window.partitionBy(*keys))
    return (
        df.withColumn("_least", min_value)
        .filter(F.col(column) == F.col("_least"))
        .drop("_least")
    )


def semi_join(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value appears in ``keys_df``.

    A small key set becomes an ``IN`` filter, which is pushed below expensive projections and
    enables file skipping. A larger one uses a left semi join.
    """
    values = keys_df.select(column).take(_MAX_IN_LIST_SIZE + 1)
    if len(values) > _MAX_IN_LIST_SIZE:
        return lookup(df, keys_df, [column], "left_semi")
    return df.filter(F.col(column).isin([value for (value,) in values]))


def anti_join(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return the rows that :func:`semi_join` excludes. ``column`` must be non-null on both sides."""
    values = keys_df.select(column).take(_MAX_IN_LIST_SIZE + 1)
    if len(values) > _MAX_IN_LIST_SIZE:
        return lookup(df, keys_df, [column], "left_anti")
    return df.filter(~F.col(column).isin([value for (value,) in values]))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a stored table with narrow rows."""
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small. Otherwise, adaptive query execution splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle, which a
    table that was just grouped by ``on`` does not. A redundant join key forces that shuffle.
    """
    key_fields = [df.schema[name] for name in on]
    if any(key.dataType != lookup_df.schema[key.name].dataType for key in key_fields):
        # Equal values of different types hash differently, so cast both sides to the wider type.
        key_fields = df.select(*on).union(lookup_df.select(*on)).schema
    key_hash = F.hash(
        *(F.col(key.name).cast(key.dataType.simpleString()) for key in key_fields)
    )
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*on, "_route"], how
    )
    return joined.drop("_route")
