"""The landing zone: the twelve Parquet tables that hold all raw source data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from dayloom.filesystem import FileSystem
from dayloom.session import configure

SCHEMAS = {
    "health_records": (
        "record_id bigint, subject_id bigint, landed_at timestamp, record_type string,"
        " source_name string, source_version string, device string, unit string,"
        " creation_date string, start_date string, end_date string, value_text string"
    ),
    "activity_summaries": (
        "summary_id bigint, subject_id bigint, date_components string,"
        " active_energy_burned string, active_energy_burned_goal string,"
        " active_energy_burned_unit string, apple_exercise_time string,"
        " apple_exercise_time_goal string, apple_stand_hours string, apple_stand_hours_goal string"
    ),
    "health_exports": "export_id bigint, subject_id bigint, exported_at timestamp, xml_text string",
    "metric_catalogue": (
        "metric string, grain string, agg_kind string, output_column string, table_group string"
    ),
    "source_ranks": "source_name string, source_rank int",
    "api_pages": (
        "response_id bigint, subject_id bigint, feed string, sync_no int, page_no int,"
        " attempt int, page_token string, http_status int, fetched_at timestamp, body string"
    ),
    "workout_responses": (
        "response_id bigint, subject_id bigint, activity_id string, attempt int, http_status int,"
        " fetched_at timestamp, body string"
    ),
    "workout_ledger": "subject_id bigint, activity_id string, recorded_at timestamp",
    "video_history": (
        "history_id bigint, subject_id bigint, exported_at timestamp, html_text string"
    ),
    "journal_entries": (
        "entry_id bigint, subject_id bigint, full_date string, date_text string, weekday string,"
        " time_text string, mood string, activities string, note_title string, note string"
    ),
    "spend_rows": (
        "row_id bigint, subject_id bigint, export_no int, exported_at timestamp,"
        " transaction_id bigint, category_a string, category_b string, outlet string,"
        " description string, amount double, date_text string, period_label string"
    ),
    "sheet_files": (
        "file_id bigint, subject_id bigint, file_name string, landed_at timestamp,"
        " file_bytes binary"
    ),
}

# The column that holds each row's source file URI when reading specific files.
FILE_COLUMN = "_file"

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


class Landing:
    """The landing tables at ``<folder>/<name>.parquet``, each a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def files(self, name: str, uris: Sequence[str]) -> DataFrame:
        """Read specific files of a table, adding each row's file URI as :data:`FILE_COLUMN`."""
        paths = (_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        return df.selectExpr("*", f"_metadata.file_path AS {FILE_COLUMN}")

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioned so that costly parsing is parallel even for one small file.

        A table that is already large enough to use the whole cluster is not shuffled.
        """
        df, path = self.table(name), self.path(name)
        cores = self.spark.sparkContext.defaultParallelism
        usage = FileSystem(self.spark, path).usage(path)
        num_partitions = min(cores, usage.bytes // _MIN_BYTES_PER_TASK)
        if num_partitions <= usage.files or 2 * usage.bytes >= cores * _ROW_GROUP_BYTES:
            return df
        return df.repartition(num_partitions, df.columns[0])

    def create(self, name: str, seed_rows: Sequence[tuple] = ()) -> None:
        """Create a table with optional seed rows if it does not exist."""
        path = self.path(name)
        if not FileSystem(self.spark, path).exists(path):
            self.spark.createDataFrame(list(seed_rows), SCHEMAS[name]).repartition(
                1
            ).write.parquet(path)
