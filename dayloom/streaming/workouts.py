"""Streaming ingestion of new workout documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.functions.json_text import leaf_count
from dayloom.operators.constraints import Field, TableSpec, names, text
from dayloom.operators.keyed import first_per_key
from dayloom.plans.workouts import documents
from dayloom.plans.workouts.documents import MIN_LEAF_FIELDS, WORKOUT
from dayloom.plans.workouts.ingest import open_ledger, record_ids
from dayloom.plans.workouts.tables import WORKOUT_KEY
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import BY_SUBJECT_BLOCK
from dayloom.sources.landing import Landing
from dayloom.streaming.runner import (
    run_available_now,
    for_each_batch,
    read_landed_stream,
)

NEW_WORKOUTS = TableSpec(
    "live_workouts",
    WORKOUT_KEY,
    (
        text("activity_name"),
        text("sport_type"),
        Field("start_date", "timestamp"),
        Field("distance", "double"),
        Field("moving_time", "double"),
        text("private_note"),
    ),
    BY_SUBJECT_BLOCK,
)


def maintain_new_workouts(
    responses: DataFrame, initial_ledger: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Store the first document for each workout that is not already in ``initial_ledger``.

    Streaming state holds the response with the lowest ID per workout. A late response with a lower
    ID replaces the stored row, or deletes it if that response is a sparse document.
    """
    table = lake.table(NEW_WORKOUTS)
    ledger = open_ledger(initial_ledger, lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = table.partitions_of(batch_df)
        is_complete = F.col("field_count") >= MIN_LEAF_FIELDS
        table.delete(batch_df.filter(~is_complete))
        table.upsert(batch_df.filter(is_complete).select(*names(NEW_WORKOUTS.fields)))
        ledger_entries = batch_df.selectExpr(
            "subject_id",
            "string(activity_id)",
            "fetched_at AS recorded_at",
            f"IF(field_count >= {MIN_LEAF_FIELDS}, 'stored', 'sparse') AS state",
            "field_count",
        )
        record_ids(
            ledger, ledger_entries.join(ledger.read(partitions), WORKOUT, "left_anti")
        )

    seen_ids = initial_ledger.selectExpr(
        "subject_id", "activity_id AS id_text"
    ).distinct()
    new_responses = (
        documents.with_numeric_ids(responses)
        .withColumn("id_text", F.col("activity_id").cast("string"))
        .join(seen_ids, seen_ids.columns, "left_anti")
    )
    valid_responses = documents.readable_responses(new_responses)
    with_field_count = valid_responses.withColumn(
        "field_count", leaf_count(F.col("body"))
    )
    metadata_cols = ["response_id", "fetched_at", "field_count"]
    cleaned = documents.clean_documents(with_field_count, *metadata_cols)
    cleaned = cleaned.select(*names(NEW_WORKOUTS.fields), *metadata_cols)
    first_responses = first_per_key(cleaned, WORKOUT, ["response_id"])
    return for_each_batch(first_responses, lake, NEW_WORKOUTS.name, process_batch)


def stream_workout_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest new workout documents as they arrive, deduplicating by ID across restarts."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    responses = read_landed_stream(landing, lake, "workout_responses")
    run_available_now(
        maintain_new_workouts(responses, landing.table("workout_ledger"), lake)
    )
    return lake.table(NEW_WORKOUTS).read()
