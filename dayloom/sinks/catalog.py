"""Persistent views that expose a stored table to every Spark session sharing the catalog."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from urllib.parse import unquote

from dayloom.filesystem import FileSystem
from dayloom.operators.columns import quote_identifier
from dayloom.operators.constraints import TableSpec
from dayloom.sinks.dataset import Dataset

# Column comment that identifies key columns in DESCRIBE output.
KEY_COMMENT = "key"

# View property that identifies the underlying dataset.
_OWNER_PROPERTY = "dayloom.dataset"


class CatalogViews:
    """Manage a table's catalog views, one per registered database, each named after the table.

    Databases are registered alongside the table's files, so a job can refresh the views without
    extra configuration. Only views owned by this table are ever replaced or dropped.
    """

    def __init__(self, dataset: Dataset, spec: TableSpec):
        self._dataset = dataset
        self._spec = spec
        self._spark = dataset.spark
        self._files = FileSystem(dataset.spark, dataset.path)
        self._noted = f"{dataset.path}/_views"

    def add(self, database: str) -> None:
        """Register a database to hold a view of this table, creating the database if needed."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database is named by letters, digits and _, not {database!r}"
            )
        database = database.lower()
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
        if self._is_taken(self._view(database)):
            raise ValueError(
                f"{self._view(database)} exists, and is no view of this table"
            )
        if database not in self._files.names(self._noted):
            self._files.create_text(self._noted, database, "")

    def wanted(self) -> list[str]:
        """List the registered views that have a database in this catalog and no name conflict."""
        databases = self._files.names(self._noted)
        existing_databases = (
            name
            for name in databases
            if self._spark.catalog.databaseExists(quote_identifier(name))
        )
        return [
            view
            for view in map(self._view, existing_databases)
            if not self._is_taken(view)
        ]

    def define(self, view: str, query: str | None) -> None:
        """Create or replace a view listed by :meth:`wanted`, or drop it if ``query`` is None."""
        if query is None:
            self._spark.sql(f"DROP VIEW IF EXISTS {view}")
            return
        key_columns = (
            f"{name} COMMENT '{KEY_COMMENT}'" for name in self._spec.key_names
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({', '.join([*key_columns, *self._spec.value_names])})"
            f" TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self._owner()}') AS {query}"
        )

    def relation(self, partitions: Collection[str], schema: str) -> str:
        """Build a SQL relation over the given partitions' files. Missing columns read as null."""
        layout = self._dataset.layout()
        folders = [
            folder for name in sorted(partitions) for folder in layout.get(name, ())
        ]
        escaped_paths = (
            re.sub("[,}]", r"\\\g<0>", path)
            for path in (self._declared(schema), *folders)
        )
        return "parquet." + quote_identifier(
            f"{unquote(self._owner())}/{{{','.join(escaped_paths)}}}"
        )

    def _declared(self, schema: str) -> str:
        """Ensure that an empty Parquet file with ``schema`` exists, and return its folder name.

        SQL can't specify a schema when querying files directly. Spark infers it from the first file
        by name, so this folder is named to sort before the table's data folders. The alternative,
        schema merging, would open every file in the table on every query.
        """
        name = f"columns-{hashlib.sha256(schema.encode()).hexdigest()[:16]}"
        folder = f"{self._dataset.path}/{name}"
        if not self._files.count(folder, "*.parquet"):
            self._dataset.read((), schema).write.mode("append").parquet(folder)
        return name

    def _view(self, database: str) -> str:
        return f"{quote_identifier(database)}.{quote_identifier(self._spec.name)}"

    def _owner(self) -> str:
        return self._files.uri(self._dataset.path).replace("'", "%27")

    def _is_taken(self, view: str) -> bool:
        if not self._spark.catalog.tableExists(view):
            return False
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {view}").collect())
        return properties.get(_OWNER_PROPERTY) != self._owner()
