"""Extract records, summaries and workouts from full XML exports and load the health tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.text import first_match, suffix_after
from dayloom.operators.columns import union_by_name
from dayloom.operators.constraints import TableSpec
from dayloom.operators.keyed import lookup
from dayloom.plans.health import loads, records
from dayloom.plans.health.tables import table_group
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.documents import get_unreadable_documents, readable
from dayloom.sources.inbox import extract_subject_id
from dayloom.sources.landing import Landing
from dayloom.sources.xml_exports import (
    read_elements,
    read_elements_with_children,
    read_paths,
)
from dayloom.sources.xml_files import read_split_elements

RECORD, SUMMARY = "Record", "ActivitySummary"

# For each element tag, a mapping from output column name to XML attribute name.
ATTRIBUTES = {
    RECORD: {
        "record_type": "type",
        "source_name": "sourceName",
        "unit": "unit",
        "creation_date": "creationDate",
        "start_date": "startDate",
        "end_date": "endDate",
        "value_text": "value",
    },
    SUMMARY: {
        "date_components": "dateComponents",
        "active_energy_burned": "activeEnergyBurned",
        "apple_exercise_time": "appleExerciseTime",
        "apple_stand_hours": "appleStandHours",
    },
    "Workout": {
        "activity_type": "workoutActivityType",
        "duration": "duration",
        "source_name": "sourceName",
        "start_date": "startDate",
        "end_date": "endDate",
    },
}

EXPORT_KEY = ["subject_id", "exported_at", "export_id"]
RAW_RECORDS = "health_export_records"
RAW_SUMMARIES = "health_export_summaries"


def export_table_specs(lake: Lake) -> list[TableSpec]:
    """Return the staged health table specs, with rows versioned by their source export."""
    specs = loads.staged_tables(lake)
    return [
        spec.versioned_by(exported_at="timestamp", export_id="bigint") for spec in specs
    ]


def read_exports(exports: DataFrame, *tags: str) -> DataFrame:
    """Parse elements from landed exports, setting ``problem`` for each malformed export."""
    return read_elements(exports, "xml_text", tags, _attribute_mapping(tags))


def parse_exports(landing: Landing, lake: Lake, *tags: str) -> DataFrame:
    """Parse every landed export once, quarantine malformed ones, and return the elements."""
    return _quarantine_malformed(
        materialize(read_exports(landing.spread("health_exports"), *tags)), lake
    )


def parse_export_files(inbox: str, lake: Lake, *tags: str) -> DataFrame:
    """Parse ``<inbox>/<subject_id>/*.xml`` files of any size, as in :func:`parse_exports`.

    ``export_id`` is the file name's numeric suffix, falling back to a hash of its folder and name.
    """
    parsed = read_split_elements(lake.spark, inbox, tags, _attribute_mapping(tags))
    file_number = first_match("path", r"(\d+)\.xml\z").try_cast("bigint")
    key_columns = {
        "subject_id": extract_subject_id("path"),
        "exported_at": F.col("changed_at"),
        "export_id": F.coalesce(
            file_number, F.xxhash64(F.substring_index("path", "/", -2))
        ),
    }
    return _quarantine_malformed(
        parsed.withColumns(key_columns).filter("subject_id IS NOT NULL"), lake
    )


def _attribute_mapping(tags: Sequence[str]) -> dict[str, str]:
    return {column: name for tag in tags for column, name in ATTRIBUTES[tag].items()}


def _quarantine_malformed(parsed: DataFrame, lake: Lake) -> DataFrame:
    lake.quarantine("health_exports").overwrite(
        get_unreadable_documents(parsed, EXPORT_KEY)
    )
    return readable(parsed)


def _filter_populated_elements(elements: DataFrame, tag: str) -> DataFrame:
    return elements.filter(
        (F.col("tag") == tag) & (F.col("attribute_count") >= records.MIN_NON_NULL)
    )


def extract_raw_records(elements: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Extract catalogued records from ``elements`` as raw strings, dropping sparse rows."""
    record_no = F.col("element_no").alias("record_no")
    columns = [
        "export_id",
        record_no,
        "subject_id",
        "exported_at",
        "metric",
        *records.RECORD_TEXT_COLUMNS,
    ]
    return records.filter_catalogued(
        _filter_populated_elements(elements, RECORD), catalogue
    ).select(*columns)


def extract_raw_summaries(elements: DataFrame) -> DataFrame:
    """Extract typed daily summaries from ``elements``, dropping sparse rows."""
    summaries = _filter_populated_elements(elements, SUMMARY).withColumnRenamed(
        "element_no", "summary_no"
    )
    return records.cast_summaries(
        summaries, ["export_id", "summary_no", "subject_id", "exported_at"]
    )


def store_raw(elements: DataFrame, landing: Landing, lake: Lake) -> None:
    """Overwrite the raw records and summaries with those extracted from ``elements``."""
    lake.overwrite_all(
        {
            lake.raw(RAW_RECORDS): extract_raw_records(
                elements, landing.table("metric_catalogue")
            ),
            lake.raw(RAW_SUMMARIES): extract_raw_summaries(elements),
        }
    )


def extract(landing: Landing, lake: Lake) -> None:
    """Write the records and summaries of all landed exports to the raw zone."""
    store_raw(parse_exports(landing, lake, RECORD, SUMMARY), landing, lake)


def transform(landing: Landing, lake: Lake) -> None:
    """Stage the health tables. Exports overlap, so each one is aggregated separately."""
    raw, summaries = (lake.raw(name).read() for name in (RAW_RECORDS, RAW_SUMMARIES))
    loads.stage_all(
        landing, lake, lambda _: raw, summaries, EXPORT_KEY, "record_no", "summary_no"
    )


def load_elements(elements: DataFrame, landing: Landing, lake: Lake) -> None:
    """Load the health tables from parsed elements, using the latest export per day or hour."""
    store_raw(elements, landing, lake)
    transform(landing, lake)
    loads.load_staged(lake, export_table_specs(lake))


def record_history(raw: DataFrame, valid_exports: DataFrame) -> DataFrame:
    """Deduplicate records across each subject's exports and track which exports contain them.

    Identical rows within an export are numbered by ``occurrence``, so samples that were really
    recorded twice are preserved while a repeated export adds no rows.
    """
    dedup_keys = ["subject_id", "metric", *records.RECORD_TEXT_COLUMNS]
    export_order = ("exported_at", "export_id")
    occurrence_window = Window.partitionBy("export_id", *dedup_keys).orderBy(
        "record_no"
    )
    history = (
        raw.withColumn("occurrence", F.row_number().over(occurrence_window))
        .groupBy(*dedup_keys, "occurrence")
        .agg(
            F.min(F.struct(*export_order, "record_no")).alias("first"),
            F.max(F.struct(*export_order)).export_id.alias("last_export_id"),
            F.count("*").cast("int").alias("exports"),
        )
    )
    latest = valid_exports.groupBy("subject_id").agg(
        F.max(F.struct(*export_order)).alias("latest")
    )
    return lookup(history, latest, ["subject_id"], "inner").select(
        "first.export_id",
        "first.record_no",
        *dedup_keys,
        "occurrence",
        "last_export_id",
        "exports",
        F.expr("last_export_id = latest.export_id AS still_present"),
    )


def health_export_extract(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Extract the catalogued sensor records of all XML exports into the raw zone as strings."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    return _extract_records(landing, lake).drop("exported_at")


def _extract_records(landing: Landing, lake: Lake) -> DataFrame:
    elements = parse_exports(landing, lake, RECORD)
    return lake.raw(RAW_RECORDS).overwrite(
        extract_raw_records(elements, landing.table("metric_catalogue"))
    )


def health_record_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build each subject's deduplicated record history, flagging records in the latest export."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    raw = _extract_records(landing, lake)
    malformed = lake.quarantine("health_exports").read()
    valid_exports = landing.table("health_exports").join(
        malformed, "export_id", "left_anti"
    )
    return lake.clean("health_record_history").overwrite(
        record_history(raw, valid_exports)
    )


def health_export_summaries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Extract typed daily activity summaries from all XML exports into the raw zone."""
    lake = Lake(spark, lake_dir)
    elements = parse_exports(Landing(spark, data_dir), lake, SUMMARY)
    return (
        lake.raw(RAW_SUMMARIES)
        .overwrite(extract_raw_summaries(elements))
        .drop("exported_at")
    )


def health_export_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the nine health tables from XML exports and return all their measures in long format.

    ``hour`` is -1 for the daily tables.
    """
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    load_elements(parse_exports(landing, lake, RECORD, SUMMARY), landing, lake)

    def read_measures(spec: TableSpec) -> DataFrame:
        group_expr = f"'{table_group(spec)}' AS table_group"
        return loads.measure_rows(
            spec, lake.table(spec).read(), group_expr, "export_id"
        )

    return union_by_name(map(read_measures, export_table_specs(lake))).select(
        "subject_id", "table_group", "date", "hour", "column_name", "value", "export_id"
    )


def health_workout_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per workout in the XML exports, with its last note and last route."""
    exports = Landing(spark, data_dir).spread("health_exports").drop("exported_at")
    workouts = readable(read_elements_with_children(exports, "xml_text", "Workout"))

    def last_child_expr(tag: str) -> str:
        return f"try_element_at(filter(children, child -> child.tag = '{tag}'), -1)"

    attributes = F.col("attributes")
    flattened = workouts.select(
        "export_id",
        F.col("element_no").alias("workout_no"),
        "subject_id",
        *(
            attributes[name].alias(column)
            for column, name in ATTRIBUTES["Workout"].items()
        ),
        F.expr(f"{last_child_expr('WorkoutNote')}.text AS workout_note"),
        F.expr(f"{last_child_expr('WorkoutRoute')}.xml AS route_xml"),
    )
    paths = F.xpath("route_xml", F.lit("/*/FileReference[last()]/@path"))
    return flattened.withColumn("route_path", F.get(paths, 0))


def xml_structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the structure of the XML exports: element paths, attributes and child tags."""
    exports = Landing(spark, data_dir).spread("health_exports").select("xml_text")
    paths = readable(read_paths(exports, "xml_text"))
    # Explode to one row per name so the collected sets are bounded by the number of distinct names.
    exploded = paths.select(
        "path", "elements", F.posexplode_outer(F.arrays_zip("attributes", "child_tags"))
    )
    first_row_filter = "FILTER (WHERE coalesce(pos, 0) = 0)"
    return exploded.groupBy("path", suffix_after("path", "/").alias("tag")).agg(
        F.expr("sort_array(collect_set(col.attributes)) AS attributes"),
        F.expr("sort_array(collect_set(col.child_tags)) AS child_tags"),
        F.expr(f"sum(elements) {first_row_filter} AS elements"),
        F.expr(f"count(*) {first_row_filter} AS documents"),
    )
