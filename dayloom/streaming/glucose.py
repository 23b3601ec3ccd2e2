"""Streaming detection of high blood glucose episodes from sensor readings.

A late reading can extend, merge or split episodes. To avoid scanning a subject's full history,
episodes are built in two steps. Intraday *segments* of high readings are recomputed only for the
days affected by a batch, then each subject's segments are merged across midnight into episodes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.functions.numbers import parse_double
from dayloom.functions.times import seconds_between
from dayloom.operators.constraints import Field, TableSpec, conform_to_schema
from dayloom.operators.intervals import label_runs
from dayloom.operators.keyed import lookup
from dayloom.plans.health.records import enrich_records, filter_usable_records
from dayloom.plans.health.tables import DAY_KEY
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import (
    BY_SUBJECT_BLOCK,
    by_subject_and_month,
    get_subject_partitions,
)
from dayloom.sources.landing import Landing
from dayloom.streaming.facts import refresh_groups
from dayloom.streaming.runner import (
    run_available_now,
    for_each_batch,
    read_landed_stream,
)

METRIC = "BloodGlucose"
HIGH_GLUCOSE_MMOL = 10.0
MAX_GAP_SECONDS = 1800
MIN_READINGS = 2

_DAY_COLUMNS = ["subject_id", "date"]
_START_FIELD = Field("started_at", "timestamp")
_SUMMARY_FIELDS = (
    Field("ended_at", "timestamp"),
    Field("readings", "int"),
    Field("peak", "double"),
)

EPISODES = TableSpec(
    "live_glucose_episodes",
    (DAY_KEY[0], _START_FIELD),
    _SUMMARY_FIELDS,
    BY_SUBJECT_BLOCK,
)
_READINGS = TableSpec(
    "live_glucose_readings",
    (*DAY_KEY, _START_FIELD),
    (Field("value", "double"),),
    by_subject_and_month("date"),
)
_SEGMENTS = TableSpec(
    "live_glucose_stretches",
    (*DAY_KEY, _START_FIELD),
    (*_SUMMARY_FIELDS, Field("opens_day", "boolean"), Field("closes_day", "boolean")),
    by_subject_and_month("date"),
)


def _max_per_timestamp(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*_READINGS.key_names).agg(F.max("value").alias("value"))


def _is_within_max_gap(previous_time: Column) -> Column:
    return seconds_between(previous_time, "started_at") <= MAX_GAP_SECONDS


def _stretches(readings: DataFrame) -> DataFrame:
    def continues_segment(previous: Callable[[str], Column]) -> Column:
        return (previous("value") > HIGH_GLUCOSE_MMOL) & _is_within_max_gap(
            previous("started_at")
        )

    day_window = Window.partitionBy(*_DAY_COLUMNS).orderBy("started_at")
    boundary_flags = {
        "opens_day": F.lag("value").over(day_window).isNull(),
        "closes_day": F.lead("value").over(day_window).isNull(),
    }
    segments = (
        label_runs(
            readings.withColumns(boundary_flags),
            _DAY_COLUMNS,
            "started_at",
            continues_segment,
        )
        .filter(F.col("value") > HIGH_GLUCOSE_MMOL)
        .groupBy(*_DAY_COLUMNS, "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("started_at").alias("ended_at"),
            F.count("*").alias("readings"),
            F.max("value").alias("peak"),
            *(F.bool_or(flag).alias(flag) for flag in boundary_flags),
        )
    )
    return conform_to_schema(segments, _SEGMENTS.fields)


def _build_episodes(segments: DataFrame) -> DataFrame:
    def continues_episode(previous: Callable[[str], Column]) -> Column:
        return (
            previous("closes_day")
            & F.col("opens_day")
            & _is_within_max_gap(previous("ended_at"))
        )

    # Only segments at a day boundary (at most two per day) need the per-subject window.
    at_boundary = F.expr("opens_day OR closes_day")
    merged = (
        label_runs(
            segments.filter(at_boundary),
            ["subject_id"],
            "started_at",
            continues_episode,
        )
        .groupBy("subject_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("peak").alias("peak"),
        )
    )
    interior = segments.filter(~at_boundary)
    episodes = conform_to_schema(merged, EPISODES.fields).union(
        conform_to_schema(interior, EPISODES.fields)
    )
    return episodes.filter(F.col("readings") >= MIN_READINGS)


def maintain_glucose_episodes(
    records: DataFrame, catalogue: DataFrame, source_ranks: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Update the episodes table from the numeric glucose readings of all ranked sources."""
    readings_table, segments_table, episodes_table = map(
        lake.table, (_READINGS, _SEGMENTS, EPISODES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = refresh_groups(
            batch_df,
            _DAY_COLUMNS,
            readings_table,
            _max_per_timestamp,
            segments_table,
            _stretches,
        )
        subjects = batch_df.select("subject_id").distinct()
        segments = segments_table.read(
            get_subject_partitions(segments_table.dataset, partitions)
        )
        subject_segments = lookup(segments, subjects, ["subject_id"], "left_semi")
        episodes_table.replace_groups(
            subjects, ["subject_id"], _build_episodes(subject_segments)
        )

    readings = (
        enrich_records(filter_usable_records(records, catalogue, [METRIC]))
        .join(source_ranks, "source_name")
        .select(
            "subject_id",
            F.to_date("started_at").alias("date"),
            "started_at",
            parse_double("original_value").alias("value"),
        )
    )
    return for_each_batch(readings.dropna(), lake, EPISODES.name, process_batch)


def stream_glucose_episodes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track each subject's episodes of blood glucose above 10 mmol/L as readings arrive."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    records = read_landed_stream(landing, lake, "health_records")
    lookups = landing.table("metric_catalogue"), landing.table("source_ranks")
    run_available_now(maintain_glucose_episodes(records, *lookups, lake))
    return lake.table(EPISODES).read()
