"""Erase subjects' data from every dataset in a lake and verify the erasure.

Affected partitions are rewritten without the subjects' rows, which leaves the old rows in
superseded folders. This library only deletes superseded folders created by the same run. Any others
are reported, and the erasure fails until the lake's retention job has deleted them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayloom.filesystem import FileSystem
from dayloom.operators.columns import union_by_name
from dayloom.plans.warehouse import validation
from dayloom.plans.warehouse.run import WarehouseRun
from dayloom.plans.warehouse.tables import tables_of
from dayloom.session import map_in_parallel, materialize
from dayloom.sinks.dataset import Dataset, stored_folder, stored_partition
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

# Columns that identify a row's subject. Datasets with neither contain only aggregates.
_SUBJECT_ID_COLUMNS = ("subject_id", "_subject_id")
# Streaming state directories, whose rows cannot be queried or rewritten.
_STREAM_STATE_DIRS = ("checkpoints", "followed")


class ErasureIncomplete(RuntimeError):
    """Raised when rows of erased subjects remain, or may remain, in ``folders``."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            "\n".join(["rows of the erased people may remain in:", *folders])
        )
        self.folders = folders


class _RowLocation(NamedTuple):
    """A folder and its count of matching rows. ``partition`` is null for superseded folders."""

    path: str
    partition: str | None
    folder: str
    rows: int


def erase_subjects(lake: Lake, subject_ids: Iterable[int]) -> dict[str, int]:
    """Delete all rows for ``subject_ids`` from a lake and return the deleted count per dataset.

    Child tables are processed first. Every dataset is then rescanned, including superseded folders,
    and :class:`ErasureIncomplete` is raised if any rows remain. Duplicate and unknown IDs have no
    effect, and an interrupted erasure is safe to retry. The ``erasures`` log records the counts but
    not the IDs. The landing zone is not modified.
    """
    id_literals = ", ".join(
        f"{subject_id:d}L" for subject_id in sorted(set(subject_ids))
    )
    if not id_literals:
        return {}
    predicates = {
        dataset: F.expr(f"{column} IN ({id_literals})")
        for dataset in lake.datasets()
        for column in _SUBJECT_ID_COLUMNS
        if column in _last_schema(dataset).names
    }
    locations = _locate_subject_rows(lake, predicates)
    partitions = defaultdict(set)
    deleted_counts = Counter()
    for location in (loc for loc in locations if loc.partition is not None):
        partitions[location.path].add(location.partition)
        deleted_counts[location.path.removeprefix(f"{lake.root}/")] += location.rows

    tables = {table.dataset.path: table for table in map(lake.table, tables_of(lake))}
    datasets_by_level = defaultdict(list)
    for dataset in (
        ds for ds in predicates if any(ds.path == loc.path for loc in locations)
    ):
        datasets_by_level[
            tables[dataset.path].spec.ancestors if dataset.path in tables else 0
        ].append(dataset)

    def delete_subject_rows(dataset: Dataset) -> None:
        dataset.delete(predicates[dataset], partitions.get(dataset.path, ()))
        if dataset.path in tables:
            tables[dataset.path].refresh_sql_name()
        dataset.remove_own_superseded()

    for level in sorted(datasets_by_level, reverse=True):
        map_in_parallel(lake.spark, delete_subject_rows, datasets_by_level[level])
    if deleted_counts:
        lake.log("erasures").add(removed_rows=deleted_counts)

    remaining_folders = (
        {location.folder for location in _locate_subject_rows(lake, predicates)}
        if locations
        else set()
    )
    remaining_folders.update(
        filter(
            FileSystem(lake.spark, lake.root).exists,
            map(lake.folder, _STREAM_STATE_DIRS),
        )
    )
    if remaining_folders:
        raise ErasureIncomplete(sorted(remaining_folders))
    return dict(deleted_counts)


def _last_schema(dataset: Dataset) -> StructType:
    """Return the dataset's current schema, or its previous schema if it was dropped."""
    return dataset.schema() or dataset.at(dataset.version() - 1).schema()


def _locate_subject_rows(
    lake: Lake, predicates: Mapping[Dataset, Column]
) -> list[_RowLocation]:
    """Return one location per folder with matching rows. Only the subject ID column is read."""

    def scan_dataset(dataset: Dataset) -> DataFrame:
        schema = _last_schema(dataset)
        path = F.lit(dataset.path).alias("path")
        scans = [(dataset.read(schema=schema), stored_partition())]
        if dataset.superseded_folders():
            scans.append((dataset.read_superseded(schema), F.lit(None).cast("string")))
        return union_by_name(
            df.filter(predicates[dataset])
            .select(path, partition, stored_folder())
            .toDF(*location_columns)
            for df, partition in scans
        )

    location_columns = _RowLocation._fields[:-1]
    match_dfs = map_in_parallel(lake.spark, scan_dataset, predicates)
    folder_counts = (
        union_by_name(match_dfs).groupBy(*location_columns).count().collect()
        if match_dfs
        else []
    )
    return [_RowLocation(*row) for row in folder_counts]


def warehouse_erase_people(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    people: Sequence[int] | None = None,
) -> DataFrame:
    """Load the warehouse from files, erase subjects, and report all row counts before and after.

    ``people`` lists the subject IDs to erase and defaults to the subject with the most loaded rows.
    """
    lake = Lake(spark, lake_dir)
    group_keys = ["table_name", "subject_id"]
    WarehouseRun(Landing(spark, data_dir), lake, from_files=True).run()

    def count_loaded_rows(count_column: str) -> DataFrame:
        df = validation.per_table(
            lake, lambda spec: lake.table(spec).read()[["subject_id"]]
        )
        return df.groupBy(*group_keys).agg(F.count("*").alias(count_column))

    counts_before = materialize(count_loaded_rows("rows_before"))
    if people is None:
        totals = counts_before.groupBy("subject_id").agg(
            F.sum("rows_before").alias("rows")
        )
        people = [
            subject_id
            for subject_id, _ in totals.orderBy(F.desc("rows"), "subject_id").take(1)
        ]
    erase_subjects(lake, people)
    return counts_before.join(
        count_loaded_rows("rows_after"), group_keys, "left"
    ).select(
        *group_keys,
        F.col("subject_id").isin(*people).alias("erased"),
        "rows_before",
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
    )
