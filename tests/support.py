"""Shared test helpers for loading sample data, building landing zones and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from dayloom.sources.landing import SCHEMAS

LOOKUPS = ("metric_catalogue", "source_ranks")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def land(folder: Path, table_name: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Append one Parquet file to a landing table. Missing columns are written as null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), file)


def sample_rows(scale: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()


def land_empty_zone(folder: Path) -> None:
    for table_name in SCHEMAS:
        land(
            folder,
            table_name,
            sample_rows("sf0.001", table_name) if table_name in LOOKUPS else [],
        )


def expected_rows(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory and return the result."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting columns. Timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def diff_results(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> str:
    """Return a diff summary (empty on a match), ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    actual_sorted = collect_sorted_rows(actual)
    expected_sorted = collect_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_sorted, expected_sorted)
        if not all(map(_values_match, *pair))
    ]
    if mismatches or len(actual_sorted) != len(expected_sorted):
        return f"{len(actual_sorted)} rows, expected {len(expected_sorted)}; first unequal: {mismatches[:2]}"
    return ""


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1]
        for row in collect_sorted_rows(
            df.select("place", column_fn(df.value).alias("result"))
        )
    ]


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


# Disable partition coalescing and auto-broadcast so small inputs use many tasks and shuffle joins.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
