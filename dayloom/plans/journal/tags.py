"""Activity tag reports: mean mood by tag and frequent tag itemsets."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.text import normalize_label
from dayloom.operators.constraints import conform_to_schema
from dayloom.operators.keyed import broadcast_if_small, lookup
from dayloom.plans.journal.entries import (
    TAG_SEPARATOR,
    landed_entries,
    mood_scores,
    split_tags,
)
from dayloom.plans.journal.tables import MOOD, TAG
from dayloom.session import materialize
from dayloom.sources.landing import Landing

MOOD_KEY = MOOD.key_names
VALID_SCORE = "mood_score BETWEEN 1 AND 5"

MIN_SUPPORT = Fraction(5, 1000)
MIN_ENTRIES = 2


class Journal(NamedTuple):
    """Loaded ``entries`` with a valid score, and their ``tags`` as one row per entry and tag."""

    entries: DataFrame
    tags: DataFrame


def scored_entries(clean: DataFrame) -> DataFrame:
    """Return the loaded moods with a score between 1 and 5."""
    return mood_scores(clean).filter(VALID_SCORE)


def scored_journal(clean: DataFrame) -> Journal:
    """Return scored entries and their loaded tags, deduplicated ignoring case and padding."""
    clean = materialize(clean.drop("note_title", "note"))
    entries = scored_entries(clean)
    exploded = clean.select(
        *MOOD_KEY, F.explode(split_tags("activities")).alias("activities")
    )
    conformed = conform_to_schema(exploded, [*MOOD.key, TAG.field("activities")])
    tags = (
        conformed.select(*MOOD_KEY, normalize_label("activities").alias("tag"))
        .filter("tag <> ''")
        .distinct()
    )
    return Journal(entries, lookup(tags, entries, MOOD_KEY, "inner"))


def compare_mood_by_tag(journal: Journal) -> DataFrame:
    """Compute each subject's mean mood for entries with and without each tag."""

    def aggregate_scores(df: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias(f"{prefix}entries"),
            F.sum("mood_score").alias(f"{prefix}score"),
        )

    subject_totals = aggregate_scores(journal.entries, ["subject_id"], "all_")
    return lookup(
        aggregate_scores(journal.tags, ["subject_id", "tag"]),
        subject_totals,
        ["subject_id"],
    ).selectExpr(
        "subject_id",
        "tag",
        "entries",
        "score / entries AS mood_with",
        "try_divide(all_score - score, all_entries - entries) AS mood_without",
    )


def find_frequent_itemsets(
    tags: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Find frequent tag itemsets of any size, with their entry count, subject count and mean mood.

    Itemsets are mined with FP-growth, then matched only against entries containing their rarest
    tag. Infrequent tags are dropped before collecting each entry's tags, to bound basket size.
    """
    tags = materialize(tags)
    tagged_entry_count = tags.select(*MOOD_KEY).distinct().count()
    min_count = max(MIN_ENTRIES, math.ceil(min_support * tagged_entry_count))
    frequent_tags = tags.groupBy("tag").count().filter(F.col("count") >= min_count)
    baskets = materialize(
        lookup(tags, frequent_tags, ["tag"], "left_semi")
        .groupBy(*MOOD_KEY, "mood_score")
        .agg(F.sort_array(F.collect_list("tag")).alias("basket"))
    )
    # Subtract 0.5 so that FPGrowth's internal rounding does not shift the count threshold.
    support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(itemsCol="basket", minSupport=support).fit(baskets).freqItemsets
    itemsets_by_rarest_tag = materialize(
        itemsets.select(
            F.sort_array("items").alias("items"), F.explode("items").alias("tag")
        )
        .join(frequent_tags, "tag")
        .groupBy("items")
        .agg(F.expr("min_by(tag, (count, tag)) AS tag"))
    )
    basket_totals = baskets.groupBy("subject_id", "basket").agg(
        F.count("*").alias("entries"), F.sum("mood_score").alias("score")
    )
    baskets_by_tag = basket_totals.withColumn("tag", F.explode("basket"))
    return (
        lookup(
            baskets_by_tag, broadcast_if_small(itemsets_by_rarest_tag), ["tag"], "inner"
        )
        .filter("size(array_except(items, basket)) = 0")
        .groupBy("items")
        .agg(
            F.sum("entries").alias("entries"),
            F.count_distinct("subject_id").alias("subjects"),
            F.expr("sum(score) / sum(entries) AS mean_mood"),
        )
        .selectExpr(
            f"array_join(items, '{TAG_SEPARATOR}') AS tag_set",
            "size(items) AS set_size",
            "* EXCEPT (items)",
        )
    )


def mood_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's mood with and without each activity tag."""
    return compare_mood_by_tag(scored_journal(landed_entries(Landing(spark, data_dir))))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of activities that are frequently logged together, and their mean mood."""
    return find_frequent_itemsets(
        scored_journal(landed_entries(Landing(spark, data_dir))).tags
    )
