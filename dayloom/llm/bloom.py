"""A Bloom filter stored as a bounded-size table, to avoid shuffling rows that cannot match.

The filter has at most :data:`NUM_WORDS` rows regardless of key count, so it is always safe to
broadcast. It has no false negatives; saturation only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.keyed import lookup

NUM_WORDS = 2**18


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add a ``possible`` column that is false only if the join key is absent from ``lookup_df``."""
    word_index, mask = _word_index_and_mask(on)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.withColumn("possible", might_match).drop("_word", "_bits")


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an exact inner or semi join, prefiltering ``df`` with a Bloom filter.

    Intended for joins where few rows of ``df`` match. ``lookup_df`` is scanned twice.
    """
    candidates_df = (
        flag_possible_matches(df, lookup_df, on).filter("possible").drop("possible")
    )
    return lookup(candidates_df, lookup_df, on, how)


def _word_index_and_mask(on: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and the mask of the three bits it sets in that word."""
    key_hash = f"xxhash64({', '.join(on)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return F.expr(f"{key_hash} & {NUM_WORDS - 1}"), F.expr(mask)
