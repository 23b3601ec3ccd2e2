"""Parse raw sensor samples into typed records and select the best-ranked source for each day."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.numbers import parse_double
from dayloom.functions.text import strip, suffix_after
from dayloom.functions.times import (
    parse_iso_date,
    parse_offset_timestamp,
    parse_wall_clock,
)
from dayloom.operators.columns import drop_sparse_rows, filter_not_null
from dayloom.operators.keyed import semi_join, lookup
from dayloom.operators.sampling import sample_per_key
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

MIN_NON_NULL = 4

RECORD_TEXT_COLUMNS = [
    "source_name",
    "unit",
    "creation_date",
    "start_date",
    "end_date",
    "value_text",
]
SUMMARY_MEASURES = ["active_energy_burned", "apple_exercise_time", "apple_stand_hours"]

_TYPED_COLUMNS = [
    "metric",
    "source_name",
    "created_at",
    "started_at",
    "ended_at",
    "date",
    "hour",
    "original_value",
    "value",
]


def extract_metric_name(record_type: Column | str) -> Column:
    """Extract the metric name, e.g. ``StepCount`` from ``HKQuantityTypeIdentifierStepCount``."""
    return suffix_after(record_type, "Identifier")


def filter_catalogued(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add a ``metric`` column and keep the records whose metric is in the catalogue."""
    return semi_join(
        records.withColumn("metric", extract_metric_name("record_type")),
        catalogue,
        "metric",
    )


def filter_usable_records(
    landed: DataFrame, catalogue: DataFrame, metrics: Sequence[str] = ()
) -> DataFrame:
    """Drop sparse and uncatalogued records, optionally keeping only the given ``metrics``."""
    if metrics:
        # A suffix filter on record_type is pushed down to the Parquet scan, unlike one on metric.
        landed = landed.filter(
            reduce(operator.or_, map(F.col("record_type").endswith, metrics))
        )
        catalogue = catalogue.filter(F.col("metric").isin(*metrics))
    text_columns = ["record_type", "source_version", "device", *RECORD_TEXT_COLUMNS]
    return filter_catalogued(
        drop_sparse_rows(landed, text_columns, MIN_NON_NULL), catalogue
    )


def enrich_records(records: DataFrame) -> DataFrame:
    """Add timestamps, the local date and hour, and a numeric ``value``, and trim ``source_name``.

    ``date`` is the sample's creation date, which keeps a night's sleep on a single date, and
    ``hour`` is its start hour, both in device local time. Categorical or unparseable values default
    to 1.0, so summing event samples gives an event count.
    """
    created = F.col("creation_date")
    started = F.col("start_date")
    return records.withColumns(
        {
            "source_name": strip("source_name"),
            "created_at": parse_offset_timestamp(created),
            "started_at": parse_offset_timestamp(started),
            "ended_at": parse_offset_timestamp(F.col("end_date")),
            "date": F.to_date(parse_wall_clock(created)),
            "hour": F.hour(parse_wall_clock(started)),
            "original_value": F.col("value_text"),
            "value": F.coalesce(parse_double("value_text"), F.lit(1.0)),
        }
    )


def rank_sources(enriched: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``source_rank`` (1 is the highest priority), dropping null dates and unranked sources."""
    return filter_not_null(enriched, "date").join(ranks, "source_name")


def filter_best_source(ranked: DataFrame) -> DataFrame:
    """Keep all records from the best-ranked source for each subject, metric and day."""
    day_keys = ["subject_id", "metric", "date"]
    best_ranks = ranked.groupBy(*day_keys).agg(
        F.min("source_rank").alias("source_rank")
    )
    return lookup(ranked, best_ranks, [*day_keys, "source_rank"], "left_semi")


def cast_summaries(
    summaries: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse the date and three measures of daily watch summaries; invalid values become null."""
    return summaries.select(
        *passthrough_columns,
        parse_iso_date(F.col("date_components")).alias("date"),
        *(parse_double(name).alias(name) for name in SUMMARY_MEASURES),
    )


def landed_records(landing: Landing, *metrics: str) -> DataFrame:
    """Read the usable landed records for ``metrics``, or for all metrics if none are given."""
    return filter_usable_records(
        landing.table("health_records"), landing.table("metric_catalogue"), metrics
    )


def enriched_records(landing: Landing, *metrics: str) -> DataFrame:
    """Return :func:`landed_records` with typed columns added."""
    return enrich_records(landed_records(landing, *metrics))


def ranked_records(landing: Landing, *metrics: str) -> DataFrame:
    """Return the :func:`enriched_records` that have a date and a ranked source."""
    return rank_sources(
        enriched_records(landing, *metrics), landing.table("source_ranks")
    )


def landed_summaries(landing: Landing) -> DataFrame:
    """Read and clean all landed daily summaries."""
    return clean_summaries(landing.table("activity_summaries"))


def clean_summaries(landed: DataFrame) -> DataFrame:
    """Drop sparse daily summaries and cast the rest to typed columns."""
    id_columns = ["summary_id", "subject_id"]
    text_columns = [name for name in landed.columns if name not in id_columns]
    return cast_summaries(
        drop_sparse_rows(landed, text_columns, MIN_NON_NULL), id_columns
    )


def health_records_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps, local date and hour, source and value of each catalogued record."""
    enriched = enriched_records(Landing(spark, data_dir))
    return enriched.select("record_id", "subject_id", *_TYPED_COLUMNS)


def health_best_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the best-ranked source per subject, metric and day to avoid double counting."""
    return filter_best_source(ranked_records(Landing(spark, data_dir))).select(
        "record_id",
        "subject_id",
        "metric",
        "date",
        "hour",
        "source_name",
        "source_rank",
        "value",
    )


def health_route_by_type(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the typed records partitioned by metric and return statistics for each partition.

    To read a single metric, use ``lake.clean("health_records").read(["StepCount"])``.
    """
    dataset = Lake(spark, lake_dir).clean("health_records")
    stored = dataset.overwrite(health_records_enrich(spark, data_dir), F.col("metric"))
    return stored.groupBy("metric").agg(
        F.count("*").alias("records"),
        F.count_distinct("subject_id").alias("subjects"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def health_type_sample(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of at most ``size`` records per metric, for previews."""
    records = enriched_records(Landing(spark, data_dir)).select(
        "record_id", "subject_id", "metric", "source_name", "date", "value"
    )
    return sample_per_key(records, ["metric"], ["record_id"], size, seed)
