"""Archive workout documents with all their fields, allowing for upstream schema evolution.

``fields`` is stored as a map. Use :func:`dayloom.operators.flatten.pivot_fields` to get columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.numbers import parse_double
from dayloom.functions.text import empty_to_null
from dayloom.functions.times import format_month
from dayloom.operators.flatten import pivot_fields, flatten_json_fields
from dayloom.operators.keyed import lookup
from dayloom.plans.workouts.documents import full_documents
from dayloom.session import materialize
from dayloom.sinks.dataset import Dataset
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import by_subject_and
from dayloom.sources.landing import Landing

# Metadata columns have an underscore prefix to avoid collisions with document field names.
# The digest lets a workout refetched after an edit be stored alongside its previous version.
DOCUMENT_KEY = ["_subject_id", "_activity_id", "_digest"]
FETCHED_AT_COLUMN = "_fetched_at"
SNAPSHOT_COLUMN = "_snapshot_ts"

_DOCUMENTS_SCHEMA = (
    f"_subject_id bigint, _activity_id string, _digest bigint, {FETCHED_AT_COLUMN} timestamp,"
    " fields map<string,string>"
)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten each document into metadata columns and a ``fields`` map."""
    with_metadata = documents.selectExpr(
        "subject_id AS _subject_id",
        "string(activity_id) AS _activity_id",
        "xxhash64(body) AS _digest",
        f"fetched_at AS {FETCHED_AT_COLUMN}",
        "body",
    )
    return flatten_json_fields(with_metadata, "body").drop("kinds")


def snapshots(lake: Lake) -> Dataset:
    """Return the archive of ingested workout documents, partitioned by subject block and run."""
    return lake.archive("workout_snapshots", "parquet")


def monthly_snapshots(lake: Lake) -> Dataset:
    """Return the archive of landed workout documents, partitioned by month."""
    return lake.archive("workout_months", "parquet")


def snapshot_name(snapshot_ts: Column) -> Column:
    """Format a snapshot timestamp as a partition name, such as ``20240131T221500``."""
    return F.date_format(snapshot_ts, "yyyyMMdd'T'HHmmss")


def by_subject_and_label(label: Column) -> Column:
    """Return an expression that partitions documents by subject block and ``label``."""
    return by_subject_and(label, "_subject_id")


def _landed_fields(landing: Landing) -> DataFrame:
    documents = materialize(full_documents(landing.table("workout_responses")))
    return flatten_documents(documents).withColumn(
        "_month", format_month(FETCHED_AT_COLUMN)
    )


def lake_snapshots(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive each month's new workout documents as a timestamped snapshot and read them back.

    To read a single snapshot, use ``monthly_snapshots(lake).read(["20240131T221500"])``. When a
    month gains documents, its snapshot is replaced by one with a later timestamp.
    """
    documents = materialize(_landed_fields(Landing(spark, data_dir)))
    snapshot_times = documents.groupBy("_month").agg(
        F.max(FETCHED_AT_COLUMN).alias(SNAPSHOT_COLUMN)
    )
    archive = monthly_snapshots(Lake(spark, lake_dir))
    month_prefixes = tuple(
        month.replace("-", "") for month in _distinct_months(documents)
    )
    old_partitions = [
        name for name in archive.partitions() if name.startswith(month_prefixes)
    ]
    snapshot_df = lookup(documents, snapshot_times, ["_month"], "inner").hint(
        "rebalance", "_month"
    )
    archive.replace_partitions(
        snapshot_df.drop("_month"),
        snapshot_name(F.col(SNAPSHOT_COLUMN)),
        old_partitions,
    )

    text_fields = ["name", "sport_type", "start_date"]
    return pivot_fields(archive.read(), [*text_fields, "distance"]).select(
        *(
            F.col(f"_{name}").alias(name)
            for name in ("subject_id", "activity_id", "snapshot_ts")
        ),
        *(empty_to_null(name).alias(name) for name in text_fields),
        parse_double("distance").alias("distance"),
    )


def _distinct_months(documents: DataFrame) -> list[str]:
    return sorted(month for (month,) in documents.select("_month").distinct().collect())


def column_history(raw_df: DataFrame) -> DataFrame:
    """Return each raw field's first monthly batch, batch count, and non-null and null row counts."""
    field_occurrences = raw_df.select(
        format_month(FETCHED_AT_COLUMN).alias("batch"),
        F.explode(F.map_keys("fields")).alias("column_name"),
    )
    history = field_occurrences.groupBy("column_name").agg(
        F.min("batch").alias("first_batch"),
        F.count_distinct("batch").cast("int").alias("batches"),
        F.count("*").alias("filled_rows"),
    )
    total_rows = raw_df.select(F.count("*")).scalar()
    return history.withColumn("null_rows", total_rows - F.col("filled_rows"))


def workout_append_evolving(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append monthly workout batches to a raw table with evolving fields; return its column history.

    Workouts already in the table are skipped, so the job is idempotent.
    """
    table = Lake(spark, lake_dir).raw("workouts")
    if not table.exists():
        table.clear(_DOCUMENTS_SCHEMA)
    new_documents = _landed_fields(Landing(spark, data_dir)).join(
        table.read(), DOCUMENT_KEY, "left_anti"
    )
    # Sort by month so that each append below reads only the row groups for its batch.
    documents = materialize(
        new_documents.hint("rebalance", "_month").sortWithinPartitions("_month")
    )
    for month in _distinct_months(documents):
        batch = documents.filter(F.col("_month") == month).drop("_month")
        table.append(batch, by_subject_and_label(F.lit(month)))
    return column_history(table.read())
