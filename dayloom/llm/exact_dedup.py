"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.bloom import flag_possible_matches
from dayloom.llm.expressions import lower_ascii, null_to_empty
from dayloom.operators.keyed import lookup
from dayloom.session import materialize


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = False,
    prefix_chars: int = 128,
    carry: Column | None = None,
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    A text with a unique length, or a unique length and prefix, cannot be a duplicate. Only the
    remaining candidates are fully hashed, and hashing is map-side, so text is never shuffled.
    ``ignore_case`` lowercases ASCII letters before comparing.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and, if the
    ``carry`` expression is given, its value as ``carried``. Null text is treated as empty, and null
    ids sort lowest. Exactly one row per group is kept, even among identical rows. Texts are
    compared in full regardless of length, and empty input returns no rows.
    """

    def normalize(text: Column) -> Column:
        return lower_ascii(text) if ignore_case else text

    text = null_to_empty("text")
    keyed_docs = docs.select(
        "doc_id",
        "text",
        (F.lit(True) if carry is None else carry).alias("carried"),
        F.octet_length(text).alias("length"),
        F.xxhash64(normalize(F.substring(text, 1, prefix_chars))).alias("prefix"),
    )
    blocking_keys = materialize(keyed_docs.select("length", "prefix"))
    same_length = lookup(
        blocking_keys,
        _find_duplicate_keys(blocking_keys, "length"),
        ["length"],
        "left_semi",
    )
    same_prefix = _find_duplicate_keys(same_length, "length", "prefix")

    hashed = materialize(
        flag_possible_matches(keyed_docs, same_prefix, ["length", "prefix"]).select(
            F.struct("doc_id", F.monotonically_increasing_id().alias("serial")).alias(
                "row"
            ),
            F.when(F.col("possible"), F.unhex(F.sha2(normalize(text), 256))).alias(
                "digest"
            ),
            "carried",
        )
    )
    candidates = hashed.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("row").alias("keeper"), F.count("*").alias("n")
    )
    unique_docs = hashed.filter("digest IS NULL").withColumns(
        {"keeper": F.col("row"), "n": F.lit(1)}
    )
    result = unique_docs.unionByName(
        lookup(candidates, groups, ["digest"], "inner")
    ).select(
        "row.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row.serial") == F.col("keeper.serial")).alias("kept"),
        "carried",
    )
    return result.drop("carried") if carry is None else result


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").drop("count")
