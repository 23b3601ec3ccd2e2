"""Parse landed detail responses into one typed row per workout; load the event and metrics tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.json_text import has_min_leaves, parse_json_object
from dayloom.functions.numbers import parse_double, parse_rounded_measure, parse_integer
from dayloom.functions.text import empty_to_null, split_camel_case
from dayloom.functions.times import MINUTE, parse_timestamp
from dayloom.operators.columns import with_column_no_pushdown
from dayloom.operators.flatten import explode_fields, flatten_json_fields
from dayloom.operators.keyed import first_per_key, lookup
from dayloom.operators.reconcile import with_differences
from dayloom.operators.sampling import sample_per_key
from dayloom.plans.workouts.tables import EVENT, METRICS
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

WORKOUT = ["subject_id", "activity_id"]
RAW = "workout_documents"

MIN_LEAF_FIELDS = 20

# The source API reports martial arts under its generic sport type.
SPORT_RENAMES = {"Workout": "Martial Arts"}

# Numeric document fields and their unit conversion divisors.
MEASURES = {
    "distance": 1,
    "moving_time": MINUTE,
    "elapsed_time": MINUTE,
    "average_speed": 1,
    "max_speed": 1,
    "elev_high": 1,
    "elev_low": 1,
    "average_cadence": 1,
    "average_heartrate": 1,
    "max_heartrate": 1,
    "calories": 1,
    "suffer_score": 1,
}

_TEXT_FIELDS = [
    "external_id",
    "device_name",
    "name",
    "sport_type",
    "start_date",
    "private_note",
]
_DOCUMENT_SCHEMA = (
    "struct<gear: struct<name: string>, map: struct<polyline: string>, "
    + ", ".join(f"{name}: string" for name in (*_TEXT_FIELDS, *MEASURES))
    + ">"
)


def is_json_object(body: Column) -> Column:
    """Return whether ``body`` is a well-formed JSON object."""
    return parse_json_object(body).isNotNull()


def readable_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses whose body is a well-formed JSON object."""
    return _with_readable_flag(responses).filter("readable").drop("readable")


def _with_readable_flag(responses: DataFrame) -> DataFrame:
    successful = responses.filter("http_status = 200")
    return with_column_no_pushdown(
        successful, "readable", is_json_object(F.col("body"))
    )


def first_documents(responses: DataFrame) -> DataFrame:
    """Return the first valid response for each workout. Later edits are ignored."""
    valid_responses = readable_responses(responses).select(
        *WORKOUT, "response_id", "fetched_at", "body"
    )
    return first_per_key(valid_responses, WORKOUT, ["response_id"])


def with_numeric_ids(responses: DataFrame) -> DataFrame:
    """Parse ``activity_id`` as an integer and drop responses where parsing fails."""
    parsed = responses.withColumn("activity_id", parse_integer(F.col("activity_id")))
    return parsed.filter("activity_id IS NOT NULL")


def is_full_document(body: Column) -> Column:
    """Return whether a document has enough leaf fields to be a full workout rather than a stub."""
    return has_min_leaves(body, MIN_LEAF_FIELDS)


def full_documents(responses: DataFrame) -> DataFrame:
    """Select each workout's first document, then filter out stubs."""
    return first_documents(with_numeric_ids(responses)).filter(
        is_full_document(F.col("body"))
    )


def clean_documents(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse documents into normalised sport names, durations in minutes and two-decimal measures.

    ``elapsed_seconds`` preserves the source duration for time-based joins.
    """

    def get_text_field(path: str) -> Column:
        return empty_to_null(f"document.{path}")

    sport = get_text_field("sport_type")
    for old, new in SPORT_RENAMES.items():
        sport = F.when(sport == old, new).otherwise(sport)
    return with_column_no_pushdown(
        documents, "document", parse_json_object(F.col("body"), _DOCUMENT_SCHEMA)
    ).select(
        *WORKOUT,
        get_text_field("external_id").alias("external_id"),
        get_text_field("device_name").alias("device_name"),
        get_text_field("gear.name").alias("gear_name"),
        get_text_field("name").alias("activity_name"),
        split_camel_case(sport).alias("sport_type"),
        parse_timestamp("document.start_date").alias("start_date"),
        *(
            parse_rounded_measure(F.col(f"document.{name}"), divisor).alias(name)
            for name, divisor in MEASURES.items()
        ),
        get_text_field("private_note").alias("private_note"),
        get_text_field("map.polyline").alias("map_polyline"),
        parse_double("document.elapsed_time").alias("elapsed_seconds"),
        *passthrough_columns,
    )


def clean_workouts(landing: Landing) -> DataFrame:
    """Return one cleaned row per workout in the landing zone."""
    return clean_documents(full_documents(landing.table("workout_responses")))


def extract(landing: Landing, lake: Lake) -> None:
    """Run :func:`store_documents` on all responses in the landing zone."""
    store_documents(landing.table("workout_responses"), lake)


def store_documents(responses: DataFrame, lake: Lake) -> None:
    """Write full documents to the raw zone and quarantine malformed responses.

    Each body is parsed once. Deduplication runs on IDs, which are then joined back to the bodies.
    """
    flagged_ids = materialize(
        _with_readable_flag(responses).select(*WORKOUT, "response_id", "readable")
    )
    valid_ids = with_numeric_ids(flagged_ids.filter("readable"))
    first_ids = valid_ids.groupBy(*WORKOUT).agg(
        F.min("response_id").alias("response_id")
    )

    def get_responses(ids: DataFrame) -> DataFrame:
        return lookup(responses, ids, ["response_id"], "left_semi").dropDuplicates(
            ["response_id"]
        )

    documents = with_numeric_ids(get_responses(first_ids)).filter(
        is_full_document(F.col("body"))
    )
    malformed = get_responses(flagged_ids.filter("NOT readable"))
    reason = F.lit("not a well-formed JSON object")
    lake.overwrite_all(
        {
            lake.raw(RAW): documents.drop("attempt", "http_status"),
            lake.quarantine("workout_responses"): malformed.withColumn(
                "reason", reason
            ),
        }
    )


def transform(lake: Lake) -> DataFrame:
    """Clean the raw workouts, write them to the clean zone, and return them."""
    cleaned = clean_documents(lake.raw(RAW).read())
    return lake.clean("workouts").overwrite(cleaned.drop("elapsed_seconds"))


def workout_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean all workout documents into one typed table and quarantine malformed responses."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    extract(landing, lake)
    return transform(lake)


def workout_tables_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the workout event table, then its dependent metrics table, and return their join."""
    lake = Lake(spark, lake_dir)
    cleaned = workout_clean(spark, data_dir, lake.root)
    events = lake.load(EVENT, cleaned)
    return events.join(lake.load(METRICS, cleaned), WORKOUT)


def post_load_spot_check(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    size: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Load workouts and reconcile a random sample of ``size`` per subject with the clean zone."""
    lake = Lake(spark, lake_dir)
    loaded = workout_tables_load(spark, data_dir, lake.root)
    sample = sample_per_key(
        lake.clean("workouts").read(), ["subject_id"], WORKOUT, size, seed
    )
    compared = with_differences(
        sample, loaded, WORKOUT, EVENT.value_names + METRICS.value_names
    )
    return compared.selectExpr(
        *WORKOUT, "differing_fields", "differing_fields <=> 0 AS matches"
    )


def workout_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten workout documents into one row per field, with its normalised dotted path and value."""
    documents = materialize(
        first_documents(Landing(spark, data_dir).table("workout_responses"))
    )
    return explode_fields(flatten_json_fields(documents, "body"), *WORKOUT)
