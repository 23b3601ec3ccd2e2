"""Ingest export files from an inbox laid out as ``<subject_id>/<file>`` into the landing zone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.text import first_match
from dayloom.operators.ordered import with_row_number
from dayloom.session import map_in_parallel, materialize
from dayloom.sinks.dataset import Dataset
from dayloom.sources.landing import Landing


class FileKind(NamedTuple):
    """A table's ``files`` glob, and the SQL for its ``identity`` and ``content`` columns."""

    files: str
    identity: tuple[str, ...]
    content: tuple[str, ...]


_TEXT_SQL = "make_valid_utf8(string(content))"
_SHEET_NAME_SQL = "IF(endswith(path, '.csv'), 'journal.csv', 'spend.xlsm')"
_FILE_STEM_SQL = "substring_index(substring_index(path, '/', -1), '.', 1)"

FILE_KINDS = {
    "health_exports": FileKind(
        "*.xml", ("changed_at AS exported_at",), (f"{_TEXT_SQL} AS xml_text",)
    ),
    "video_history": FileKind(
        "*.html", ("changed_at AS exported_at",), (f"{_TEXT_SQL} AS html_text",)
    ),
    "sheet_files": FileKind(
        "*.{csv,xlsm,xlsx}",
        ("changed_at AS landed_at", f"{_SHEET_NAME_SQL} AS file_name"),
        ("content AS file_bytes",),
    ),
    "workout_responses": FileKind(
        "*.json",
        ("changed_at AS fetched_at", f"{_FILE_STEM_SQL} AS activity_id"),
        ("1 AS attempt", "200 AS http_status", f"{_TEXT_SQL} AS body"),
    ),
}


def extract_subject_id(path: Column | str) -> Column:
    """Return the subject ID from a file's parent directory name, or null if it is not an ID."""
    return first_match(path, r"/(\d+)/[^/]+\z").try_cast("bigint")


def land_files(inbox: str, landing: Landing) -> dict[str, int]:
    """Append new inbox files to their landing tables, and return the file count per table.

    Reruns are idempotent. Files with a previously seen path, modification time and size are
    skipped. The rest are ingested unless a row with the same subject, time and content exists.
    """
    counts = map_in_parallel(
        landing.spark, lambda table: _land_table(inbox, landing, table), FILE_KINDS
    )
    return dict(zip(FILE_KINDS, counts))


def _land_table(inbox: str, landing: Landing, table: str) -> int:
    kind = FILE_KINDS[table]
    reader = landing.spark.read.options(
        pathGlobFilter=kind.files, recursiveFileLookup=True
    )
    files = reader.format("binaryFile").load(inbox)
    files = files.withColumnRenamed("modificationTime", "changed_at")
    landing.create(table)
    existing = landing.table(table)

    listing = files.drop("content")
    seen = Dataset(landing.spark, f"{landing.folder}/seen_files/{table}")
    unseen = materialize(
        listing.join(seen.read(schema=listing.schema), listing.columns, "left_anti")
    )
    min_changed_at = unseen.selectExpr("min(unix_micros(changed_at))").first()[0]
    if min_changed_at is None:
        return 0

    candidates = (
        files.filter(f"changed_at >= timestamp_micros({min_changed_at})")
        .withColumn("subject_id", extract_subject_id("path"))
        .filter("subject_id IS NOT NULL")
        .selectExpr("path", "changed_at", "subject_id", *kind.identity, *kind.content)
    )
    key_columns = ["subject_id", *files.selectExpr(*kind.identity).columns]
    digest = F.sha2(existing.columns[-1], 256).alias("digest")
    new_files = (
        candidates.select("path", "changed_at", *key_columns, digest)
        .join(unseen, "path", "left_semi")
        .join(
            existing.select(*key_columns, digest), [*key_columns, "digest"], "left_anti"
        )
    )
    ids = assign_next_ids(materialize(new_files), ["changed_at", "path"], existing)
    ids = materialize(ids.select("path", existing.columns[0]))
    if count := ids.count():
        candidates.join(ids, "path").select(*existing.columns).write.parquet(
            landing.path(table), "append"
        )
    seen.append(unseen)
    return count


def assign_next_ids(
    df: DataFrame, order_by: list[str], existing: DataFrame
) -> DataFrame:
    """Assign IDs in ``order_by`` order, continuing from the first column of ``existing``."""
    id_column = existing.columns[0]
    max_id = existing.agg(F.max(id_column)).first()[0] or 0
    return with_row_number(df, [], order_by).withColumn(
        id_column, F.col("position") + max_id
    )
