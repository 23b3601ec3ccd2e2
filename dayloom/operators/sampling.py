"""Deterministic stratified sampling with an exact sample size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.operators.keyed import lookup


def sample_per_key(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Uniformly sample exactly ``min(n, sample_size)`` rows from each group of n rows.

    Rows are ranked by a hash of the seed and their unique ``id_cols``, and the lowest hashes are
    selected, so the sample is independent of row order and partitioning. A first pass builds a
    log-scale histogram of each group's hashes to find a threshold that covers enough rows. Only
    those rows, at most about twice ``sample_size`` for any group size, are shuffled and ranked.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 1)
    hashed = df.withColumns(
        {"_ticket": row_hash, "_magnitude": F.floor(F.log2(row_hash + 1.0))}
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_magnitude")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = (
        hashed.groupBy(*keys, "_magnitude")
        .count()
        .withColumn(
            "_smaller", F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
        )
        .filter(F.col("_smaller") < sample_size)
        .groupBy(*keys)
        .agg(F.max("_magnitude").alias("_bound"))
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_ticket", *id_cols))
    return (
        lookup(hashed, thresholds, keys, "inner")
        .filter("_magnitude <= _bound")
        .withColumn("_place", rank)
        .filter(F.col("_place") <= sample_size)
        .select(*df.columns)
    )
