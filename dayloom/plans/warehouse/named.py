"""Register warehouse tables as Spark SQL views."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.columns import union_by_name
from dayloom.operators.constraints import TableSpec, group_by_dependency_level
from dayloom.plans.spend.tables import SPEND
from dayloom.plans.warehouse.run import WarehouseRun
from dayloom.plans.warehouse.tables import tables_of
from dayloom.session import map_in_parallel, materialize, run_in_parallel
from dayloom.sinks.catalog import KEY_COMMENT
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import Table
from dayloom.sources.landing import Landing

_COLUMN_KEY = ["table_name", "column_name"]
_COLUMN_METADATA_SCHEMA = pa.schema(
    {**dict.fromkeys([*_COLUMN_KEY, "data_type"], pa.string()), "is_key": pa.bool_()}
)


class ViewRegistry:
    """Registers a lake's existing tables as session views without reading or copying data.

    The views can be queried with ``spark.sql``. Each points to one committed table version and is
    updated whenever a job in this session creates, loads or drops the table. Changes from other
    sessions become visible after :meth:`refresh`, which :meth:`sql` calls automatically.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.refresh()

    def refresh(self) -> None:
        map_in_parallel(self.lake.spark, Table.name_in_sql, self._tables().values())

    def sql(self, query: str, **params: Any) -> DataFrame:
        """Refresh the views and run a query, binding ``params`` to its ``:name`` markers."""
        self.refresh()
        return self.lake.spark.sql(query, params)

    def names(self) -> list[str]:
        """Return the names of the tables registered in Spark SQL."""
        return list(filter(self.lake.spark.catalog.tableExists, self._tables()))

    def create(self) -> None:
        """Create any missing tables with no rows."""
        map_in_parallel(self.lake.spark, Table.create, self._tables().values())

    def drop(self, name: str) -> None:
        """Drop a table and its view, if the table exists."""
        self._tables()[name].drop()

    def upsert_from(self, source_lake: Lake) -> None:
        """Upsert all rows of another lake's tables, parents before children."""

        def upsert_table(spec: TableSpec) -> None:
            self.lake.load(replace(spec, order=()), source_lake.table(spec).read())

        for level_specs in group_by_dependency_level(tables_of(source_lake)):
            map_in_parallel(self.lake.spark, upsert_table, level_specs)

    def profile(self) -> DataFrame:
        """Query the views for each column's type, key flag, and total, non-null and distinct counts.

        Each table is scanned once, and all values are counted in a single shuffle.
        """
        spark, column_metadata = self.lake.spark, []
        unpivot_queries = [
            "SELECT '' AS table_name, '' AS column_name, '' AS value WHERE false"
        ]
        for name in self.names():
            columns = spark.sql(f"DESCRIBE {name}").collect()
            column_metadata += [
                (name, *name_and_type, comment == KEY_COMMENT)
                for *name_and_type, comment in columns
            ]
            stack_args = ", ".join(
                f"'{column}', string({column})" for column, *_ in columns
            )
            unpivot_queries.append(
                f"SELECT '{name}', stack({len(columns)}, {stack_args}) FROM {name}"
            )
        value_counts = (
            spark.sql(" UNION ALL ".join(unpivot_queries))
            .groupBy(*_COLUMN_KEY, "value")
            .count()
        )
        column_stats = value_counts.groupBy(*_COLUMN_KEY).agg(
            F.expr("sum(count) AS table_rows"),
            F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS filled_rows"),
            F.expr("count(value) AS distinct_values"),
        )
        metadata_table = pa.Table.from_struct_array(
            pa.array(column_metadata, pa.struct(_COLUMN_METADATA_SCHEMA))
        )
        return (
            spark.createDataFrame(metadata_table)
            .join(column_stats, _COLUMN_KEY, "left")
            .fillna(0)
        )

    def _tables(self) -> dict[str, Table]:
        return {spec.name: self.lake.table(spec) for spec in tables_of(self.lake)}


def name_in_catalog(lake: Lake, database: str) -> list[str]:
    """Register all tables as persistent views in ``database`` and return the existing tables' names.

    Unlike :class:`ViewRegistry` views, these need no setup in the sessions that query them.
    The view for a missing table is created on its first load.
    """
    tables = [lake.table(spec) for spec in tables_of(lake)]
    for table in tables:
        table.name_in_catalog(database)
    return [table.spec.name for table in tables if table.dataset.exists()]


def warehouse_sql_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Profile the tables through their views after each stage: create, load, upsert and drop one.

    The upserted rows come from a separate file-based load. The views stay registered after the job.
    """
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    file_lake = Lake(spark)
    registry, profiles = ViewRegistry(lake), []
    runs = WarehouseRun(landing, lake), WarehouseRun(
        landing, file_lake, from_files=True
    )
    stages = {
        "created": registry.create,
        "loaded": lambda: run_in_parallel(spark, *(run.run for run in runs)),
        "upserted": lambda: registry.upsert_from(file_lake),
        "dropped": lambda: registry.drop(SPEND.name),
    }
    for stage, step in stages.items():
        step()
        profiles.append(
            materialize(registry.profile().selectExpr(f"'{stage}' AS stage", "*"))
        )
    return union_by_name(profiles)
