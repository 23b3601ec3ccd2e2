"""Streaming aggregation of journal entries into a daily mood table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.functions.times import local_date
from dayloom.operators.constraints import Field, TableSpec, with_rejection_reasons
from dayloom.operators.keyed import first_per_key
from dayloom.plans.health.tables import DAY_KEY
from dayloom.plans.journal.entries import clean_entries, drop_sparse_entries
from dayloom.plans.journal.tables import MOOD
from dayloom.plans.journal.tags import VALID_SCORE
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import by_subject_and_month
from dayloom.sources.landing import Landing
from dayloom.streaming.facts import refresh_groups
from dayloom.streaming.runner import (
    run_available_now,
    for_each_batch,
    read_landed_stream,
)

DAILY_MOODS = TableSpec(
    "live_daily_moods",
    DAY_KEY,
    (
        Field("entries", "bigint"),
        Field("mean_score", "double"),
        Field("min_score", "int"),
        Field("max_score", "int"),
        Field("last_score", "int"),
    ),
    by_subject_and_month("date"),
)

# An invalid first entry is stored with a null score so that it still suppresses later duplicates.
_FIRST_ENTRIES = TableSpec(
    "live_first_entries",
    (*DAY_KEY, Field("date_time", "timestamp")),
    (Field("entry_id", "bigint"), Field("score", "int")),
    by_subject_and_month("date"),
)


def _get_first_entries(entries: DataFrame) -> DataFrame:
    return first_per_key(entries, _FIRST_ENTRIES.key_names, ["entry_id"])


def _aggregate_daily_moods(first_entries: DataFrame) -> DataFrame:
    return (
        first_entries.filter("score IS NOT NULL")
        .groupBy(*DAILY_MOODS.key_names)
        .agg(
            F.count("*").alias("entries"),
            F.avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.max_by("score", "date_time").alias("last_score"),
        )
    )


def maintain_daily_moods(entries: DataFrame, lake: Lake) -> DataStreamWriter:
    """Store the first entry per subject and timestamp, and recompute the days each batch affects."""
    entries_table = lake.table(_FIRST_ENTRIES)
    daily_table = lake.table(DAILY_MOODS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh_groups(
            batch_df,
            DAILY_MOODS.key_names,
            entries_table,
            _get_first_entries,
            daily_table,
            _aggregate_daily_moods,
        )

    validated = with_rejection_reasons(
        clean_entries(drop_sparse_entries(entries)), MOOD
    )
    scored = validated.filter("date_time IS NOT NULL").select(
        *MOOD.key_names,
        local_date("date_time").alias("date"),
        "entry_id",
        F.expr(f"IF(reasons = '' AND {VALID_SCORE}, mood_score, NULL) AS score"),
    )
    return for_each_batch(scored, lake, DAILY_MOODS.name, process_batch)


def stream_journal_moods(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update daily moods as entries arrive, using the first entry per subject and timestamp."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    run_available_now(
        maintain_daily_moods(read_landed_stream(landing, lake, "journal_entries"), lake)
    )
    return lake.table(DAILY_MOODS).read()
