"""Clean journal entries and load them into the mood and tag tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.numbers import parse_integer
from dayloom.functions.text import empty_to_null
from dayloom.functions.times import parse_twelve_hour_timestamp
from dayloom.operators.columns import (
    blanks_to_null,
    drop_sparse_rows,
    union_by_name,
    filter_not_null,
)
from dayloom.operators.constraints import simulate_load, with_rejection_reasons
from dayloom.operators.keyed import first_per_key, lookup
from dayloom.operators.ordered import sum_before
from dayloom.plans.journal.tables import MOOD, TAG
from dayloom.session import map_in_parallel, materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

TEXT_COLUMNS = [
    "full_date",
    "date_text",
    "weekday",
    "time_text",
    "mood",
    "activities",
    "note_title",
    "note",
]
MIN_NON_NULL = 5
TAG_SEPARATOR = " | "

ENTRY_KEY = ("entry_id", "subject_id")
EXPORT_FORMATS = ("csv", "json", "xml")


def drop_sparse_entries(landed: DataFrame) -> DataFrame:
    """Convert blank strings to null and drop entries with too few non-null values."""
    return drop_sparse_rows(
        blanks_to_null(landed, TEXT_COLUMNS), TEXT_COLUMNS, MIN_NON_NULL
    )


def clean_entries(
    entries: DataFrame, passthrough_cols: Sequence[str] = ENTRY_KEY
) -> DataFrame:
    """Parse each entry's timestamp and split a mood like ``4-good`` into score and category."""
    mood_parts = F.split("mood", "-", 2)
    return entries.select(
        *passthrough_cols,
        parse_twelve_hour_timestamp(F.col("full_date"), F.col("time_text")).alias(
            "date_time"
        ),
        parse_integer(mood_parts[0], "int").alias("mood_score"),
        empty_to_null(F.get(mood_parts, 1)).alias("mood_category"),
        "note_title",
        "note",
        "activities",
    )


def split_tags(activities: Column | str) -> Column:
    """Split ``activities`` into an array of raw tags, keeping duplicates and empty strings."""
    return F.split(activities, re.escape(TAG_SEPARATOR))


def stage_moods(
    clean: DataFrame, keys: Sequence[str] = ("subject_id",), order: str = "entry_id"
) -> DataFrame:
    """Deduplicate entries on ``keys`` and timestamp, keeping the first by ``order``.

    If that entry is rejected on load, a later duplicate does not replace it.
    """
    return first_per_key(clean.drop("activities"), [*keys, "date_time"], [order])


def stage_tags(
    clean: DataFrame, keys: Sequence[str] = ("subject_id",), order: str = "entry_id"
) -> DataFrame:
    """Explode entries to one row per tag, with a consecutive 1-based ``id`` within ``keys``."""
    tagged = clean.filter("activities IS NOT NULL").select(
        *keys, order, "date_time", split_tags("activities").alias("tags")
    )
    return (
        sum_before(tagged, keys, [order], F.size("tags"))
        .select("*", F.posexplode("tags"))
        .selectExpr(
            *keys,
            "sum_before + pos + 1 AS id",
            order,
            "date_time",
            "nullif(col, '') AS activities",
        )
    )


def landed_entries(landing: Landing) -> DataFrame:
    """Read and clean the journal entries from the landing zone."""
    return clean_entries(drop_sparse_entries(landing.table("journal_entries")))


def mood_scores(clean: DataFrame) -> DataFrame:
    """Return the keys and scores the mood table would contain after a load."""
    timestamped = filter_not_null(clean.drop("note_title", "note"), "date_time")
    return simulate_load(stage_moods(timestamped), MOOD.only()).drop("mood_category")


def extract(landing: Landing, lake: Lake) -> None:
    """Drop sparse entries and write the rest to the raw zone."""
    lake.raw("journal").overwrite(drop_sparse_entries(landing.table("journal_entries")))


def transform(lake: Lake) -> None:
    """Clean the raw entries, and stage their moods and tags."""
    stage(
        lake, lake.clean("journal").overwrite(clean_entries(lake.raw("journal").read()))
    )


def stage(
    lake: Lake,
    clean: DataFrame,
    keys: Sequence[str] = ("subject_id",),
    order: str = "entry_id",
) -> list[DataFrame]:
    """Write the staged moods and tags, and return them."""
    transforms = {MOOD.name: stage_moods, TAG.name: stage_tags}
    return map_in_parallel(
        lake.spark,
        lambda name: lake.clean(name).overwrite(transforms[name](clean, keys, order)),
        transforms,
    )


def journal_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the journal: parse local 12-hour timestamps and split moods into score and category."""
    clean = landed_entries(Landing(spark, data_dir))
    return Lake(spark, lake_dir).clean("journal").overwrite(clean)


def journal_moods_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the mood table with the first journal entry per subject and timestamp."""
    lake = Lake(spark, lake_dir)
    staged = stage_moods(landed_entries(Landing(spark, data_dir)))
    return lake.load(MOOD, lake.clean(MOOD.name).overwrite(staged))


def journal_tags_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the moods and then their tags, one numbered row per tag, and return the tag table."""
    lake = Lake(spark, lake_dir)
    moods, tags = stage(lake, journal_clean(spark, data_dir, lake.root))
    lake.load(MOOD, moods)
    return lake.load(TAG, tags)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned tags with no parent mood row, with the reason and the parent entry ID."""
    clean = materialize(
        landed_entries(Landing(spark, data_dir)).drop("note_title", "note")
    )
    parents = with_rejection_reasons(stage_moods(clean), MOOD).selectExpr(
        *MOOD.key_names, "entry_id AS parent_entry_id", "reasons = '' AS parent_loaded"
    )
    return (
        lookup(stage_tags(clean), parents, MOOD.key_names)
        .filter("parent_loaded IS NOT TRUE")
        .selectExpr(
            *TAG.key_names,
            "entry_id",
            "date_time",
            "activities",
            "IF(date_time IS NULL, 'no_time', 'parent_rejected') AS reason",
            "parent_entry_id",
        )
    )


def clean_zone_export(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Save the clean journal as CSV, JSON and XML, and read all three back."""
    lake = Lake(spark, lake_dir)
    clean = landed_entries(Landing(spark, data_dir))

    def export(file_format: str) -> DataFrame:
        saved = lake.clean("journal", file_format).overwrite(clean)
        return saved.select(F.lit(file_format).alias("file_format"), "*")

    return union_by_name(map_in_parallel(spark, export, EXPORT_FORMATS))
