"""Versioned datasets with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import copy
import json
from collections.abc import Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayloom.filesystem import FileSystem, ManagedDirectory, unescape_uri
from dayloom.sinks.formats import read_files, write_files

Folders = dict[str, list[str]]

_WRITE = "write"
_PARTITION = "part"
_UNPARTITIONED = ""


class Dataset:
    """A dataset that is updated by writing a new folder and then committing a manifest.

    Overwriting in place would lose data if the job failed midway, and isn't possible while that
    data is being read. Instead, every write is a regular Spark write to a new folder, followed
    by a versioned manifest in ``_current`` that lists each partition's folders. Old folders remain;
    :meth:`superseded_folders` lists those a retention job may delete. Supports one writer at a time.

    New folders are tracked in ``written_dirs``, which datasets in the same run may share.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        written_dirs: dict[str, ManagedDirectory] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._written = {} if written_dirs is None else written_dirs
        self._files = FileSystem(spark, path)
        self._pointers = f"{path}/_current"
        self._pinned: int | None = None
        self._order: Sequence[str] = ()
        self._options: dict[str, bool] = {}

    def exists(self) -> bool:
        return self.schema() is not None

    def version(self) -> int:
        """Return the number of commits, or the pinned version for a snapshot."""
        return (
            self._files.count(self._pointers, "*.json")
            if self._pinned is None
            else self._pinned
        )

    def at(self, version: int | None = None) -> Dataset:
        """Return a snapshot for reading, pinned to ``version`` (the current one by default)."""
        snapshot = copy.copy(self)
        snapshot._pinned = self.version() if version is None else version
        return snapshot

    def sorted_by(self, columns: Sequence[str]) -> Dataset:
        """Return a copy whose partitioned writes sort each file by ``columns``."""
        dataset = copy.copy(self)
        dataset._order = columns
        return dataset

    def without_dictionaries(self, columns: Sequence[str]) -> Dataset:
        """Return a copy that writes high-cardinality ``columns`` without dictionary encoding."""
        dataset = copy.copy(self)
        dataset._options = {
            f"parquet.enable.dictionary#{name}": False for name in columns
        }
        return dataset

    def schema(self) -> StructType | None:
        return self._current()[0]

    def stored_format(self) -> str | None:
        """Return the file format of the last write, or None if there hasn't been one."""
        return (
            self._pointer().get("format", self.file_format) if self.version() else None
        )

    def layout(self) -> Folders:
        """Return each partition's folders, oldest first."""
        return self._current()[1]

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self.layout())

    def folders(self) -> list[str]:
        """Return the paths of the current data folders, for external tools to read."""
        return self._paths(self.layout())

    def read(
        self,
        partitions: Collection[str] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current rows, pruning the file listing to ``partitions`` if given.

        A missing dataset reads as empty if ``schema`` is given, and raises otherwise.
        """
        stored_schema, folders = self._current()
        if schema is None and stored_schema is None:
            raise FileNotFoundError(f"no dataset has been written to {self.path}")
        paths = self._paths(folders, partitions)
        return read_files(self.spark, paths, self.file_format, schema or stored_schema)

    def read_folders(self, folders: Folders) -> DataFrame:
        """Read a subset of the folders in :meth:`layout`."""
        return read_files(
            self.spark, self._paths(folders), self.file_format, self.schema()
        )

    def clear(self, schema: StructType | str) -> None:
        """Commit an empty version with ``schema``, creating the dataset if needed."""
        self._publish(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema, {}
        )

    def drop(self) -> None:
        """Mark the dataset as dropped if it exists."""
        if self.exists():
            self._publish(None, {})

    def overwrite(self, df: DataFrame, partition_by: Column | None = None) -> DataFrame:
        """Replace all rows and return the result, read back from storage."""
        self._publish(df.schema, self._write(df, partition_by))
        return self.read()

    def replace_partitions(
        self, df: DataFrame, partition_by: Column | None, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite only the partitions that are present in ``df`` or listed in ``emptied``."""
        new_folders = self._write(df, partition_by)
        schema, folders = self._current()
        retained_folders = {
            name: folders[name] for name in folders.keys() - set(emptied)
        }
        self._publish(_merge_schemas(schema, df.schema), retained_folders | new_folders)

    def append(self, df: DataFrame, partition_by: Column | None = None) -> None:
        """Append rows, adding any new columns to the schema. These are null in existing rows.

        Appending an empty DataFrame to an existing dataset commits nothing.
        """
        new_folders = self._write(
            df, F.lit("all") if partition_by is None else partition_by
        )
        schema, folders = self._current()
        if new_folders or schema is None:
            updated_folders = {
                name: folders.get(name, []) + new_folders[name] for name in new_folders
            }
            self._publish(_merge_schemas(schema, df.schema), folders | updated_folders)

    def replace_folders(
        self, old_folders: Folders, df: DataFrame, partition_by: Column
    ) -> None:
        """Replace ``old_folders`` with the rows of ``df`` in one atomic commit."""
        new_folders = self._write(df, partition_by)
        schema, folders = self._current()
        for name in old_folders.keys() | new_folders.keys():
            retained_folders = [
                path
                for path in folders.get(name, ())
                if path not in old_folders.get(name, ())
            ]
            folders[name] = retained_folders + new_folders.get(name, [])
        self._publish(schema, {name: paths for name, paths in folders.items() if paths})

    def delete(self, condition: Column, partitions: Collection[str]) -> None:
        """Rewrite ``partitions`` without the rows for which ``condition`` is true."""
        unpartitioned = {_UNPARTITIONED} & set(partitions)
        for targets, partition_by in (
            (unpartitioned, None),
            (set(partitions) - unpartitioned, stored_partition()),
        ):
            if targets:
                retained_df = self.read(targets).filter(~condition.eqNullSafe(True))
                self.replace_partitions(retained_df, partition_by, emptied=targets)

    def superseded_folders(self) -> list[str]:
        """Return the unreferenced folders left by earlier or incomplete writes."""
        active_folders = {
            folder for paths in self.layout().values() for folder in paths
        }
        active_writes = {folder.split("/")[0] for folder in active_folders}
        partition_folders = {
            f"{write_dir}/{name}"
            for write_dir in active_writes - active_folders
            for name in self._files.names(f"{self.path}/{write_dir}")
            if name.startswith(_PARTITION)
        }
        unreferenced = sorted(
            self._writes() - active_writes | partition_folders - active_folders
        )
        return [f"{self.path}/{name}" for name in unreferenced]

    def lost_partitions(self, current: Dataset) -> list[str]:
        """Return this snapshot's partitions for which a superseded folder has been deleted."""
        active_paths = set(current.folders())
        return [
            name
            for name, folders in self.layout().items()
            if not all(
                map(
                    self._files.exists, set(self._paths({name: folders})) - active_paths
                )
            )
        ]

    def read_superseded(self, schema: StructType) -> DataFrame:
        """Read the rows that are still in storage but not part of the current version."""
        folders = self.superseded_folders()
        return read_files(
            self.spark, folders, self.file_format, schema, recursiveFileLookup=True
        )

    def remove_own_superseded(self) -> None:
        """Delete only the superseded folders that were written by this run."""
        active_path_parts = [
            folder.partition("/")
            for paths in self.layout().values()
            for folder in paths
        ]
        for write_dir in self._writes():
            managed_dir = self._written.get(f"{self.path}/{write_dir}")
            active_partitions = {
                partition
                for name, _, partition in active_path_parts
                if name == write_dir
            }
            if managed_dir and active_partitions:
                managed_dir.keep_only(active_partitions)
            elif managed_dir:
                managed_dir.remove()

    def _writes(self) -> set[str]:
        return {
            name
            for name in self._files.names(self.path)
            if name.startswith(f"{_WRITE}-")
        }

    def _paths(
        self, folders: Folders, partitions: Collection[str] | None = None
    ) -> list[str]:
        selected = folders if partitions is None else folders.keys() & set(partitions)
        return [
            f"{self.path}/{folder}"
            for name in sorted(selected)
            for folder in folders[name]
        ]

    def _write(self, df: DataFrame, partition_by: Column | None) -> Folders:
        folder = ManagedDirectory(self.spark, self.path, _WRITE)
        self._written[folder.path] = folder
        if partition_by is None:
            write_files(df, folder.path, self.file_format, **self._options)
            return {_UNPARTITIONED: [folder.name]}
        partition_col = _PARTITION
        while partition_col in df.columns:
            partition_col += "_"
        output_df = df.withColumn(partition_col, partition_by.cast("string"))
        if self._order:
            output_df = output_df.sortWithinPartitions(partition_col, *self._order)
        write_files(
            output_df, folder.path, self.file_format, [partition_col], **self._options
        )
        return {
            unquote(name.partition("=")[2]): [f"{folder.name}/{name}"]
            for name in self._files.names(folder.path)
            if name.startswith(f"{partition_col}=")
        }

    def _pointer(self) -> dict[str, Any]:
        version = self.version()
        if not version:
            return {"schema": None, "folders": {}}
        return json.loads(self._files.read_text(f"{self._pointers}/{version:010}.json"))

    def _current(self) -> tuple[StructType | None, Folders]:
        manifest = self._pointer()
        return (
            manifest["schema"] and StructType.fromJson(manifest["schema"]),
            manifest["folders"],
        )

    def _publish(self, schema: StructType | None, folders: Folders) -> None:
        metadata = {"format": self.file_format, "schema": schema and schema.jsonValue()}
        manifest = json.dumps({**metadata, "folders": folders})
        self._files.create_text(
            self._pointers, f"{self.version() + 1:010}.json", manifest
        )


def stored_partition() -> Column:
    """Return each row's partition name. Use directly on the result of :meth:`Dataset.read`."""
    return unescape_uri(
        F.regexp_extract(stored_folder(), f"/{_PARTITION}_*=([^/]*)$", 1)
    )


def stored_folder() -> Column:
    """Return each row's source folder. Use directly on a scan of a dataset's files."""
    return F.regexp_replace(unescape_uri("_metadata.file_path"), "/[^/]*$", "")


def _merge_schemas(existing: StructType | None, incoming: StructType) -> StructType:
    existing_fields = existing.fields if existing else []
    names = {field.name for field in existing_fields}
    return StructType(
        [*existing_fields, *(field for field in incoming if field.name not in names)]
    )
