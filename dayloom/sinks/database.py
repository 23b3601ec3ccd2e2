"""Read and write relational database tables over JDBC.

Executors write a batch to a staging table in parallel, and one set-based statement merges it, so
the batch is applied atomically. Reads are partitioned by primary key quantiles, which gives even
ranges and can split a single subject's rows. Supports Derby and MySQL URLs.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import pairwise

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.constraints import (
    Field,
    TableSpec,
    conform_to_schema,
    names,
    group_by_dependency_level,
    rejected_rows,
    latest_accepted_rows,
    with_rejection_reasons,
)
from dayloom.operators.merge import ADDED, UNCHANGED, UPDATED, with_change_type
from dayloom.session import map_in_parallel, materialize
from dayloom.sinks.dialects import (
    ATTEMPT,
    DIALECTS,
    TASK,
    digests,
    key_range,
    literal,
    primary_key,
)
from dayloom.sinks.lake import Lake

URL_SETTING = "spark.dayloom.jdbcUrl"


class Database:
    """The database at a JDBC ``url``, with at most ``connections`` connections per table.

    Reads use one connection per ``rows_per_connection`` rows, up to that limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        rows_per_connection: int = 10_000,
    ):
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"unsupported database {dialect_name!r}; use one of {sorted(DIALECTS)}"
            )
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.rows_per_connection = rows_per_connection
        self._dialect = DIALECTS[dialect_name]

    @classmethod
    def of(cls, spark: SparkSession) -> Database:
        """Return the database at ``spark.dayloom.jdbcUrl``, or an embedded one if it is unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database, visible only to this process. Local mode only."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"executors can't reach an embedded database; set {URL_SETTING}"
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(spark, f"jdbc:derby:memory:dayloom{uuid.uuid4().hex};create=true")

    def exists(self, table_name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table_name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_name
            )
            return metadata.getTables(
                connection.getCatalog(), None, identifier, None
            ).next()

    def create(self, spec: TableSpec) -> None:
        """Create a table and its keys if it doesn't exist, creating its parent table first."""
        if spec.parent:
            self.create(spec.parent)
        if not self.exists(spec.name):
            self._execute(self._dialect.create(spec))

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        """Upsert rows, which must conform to the table schema and be unique by key."""
        self.create(spec)
        with self._staging() as staging:
            attempt_ids = self._write(_with_digests(df, digests(spec)), staging)
            self._execute(self._dialect.merge(spec, staging, attempt_ids))

    def load(self, staged: Mapping[TableSpec, DataFrame], lake: Lake) -> None:
        """Load staged rows in dependency order, upserting only new and changed rows.

        Only database rows matching the staged keys or their parent keys are read. Rejected rows,
        such as those with an out-of-range year, are quarantined in the lake. Row counts are
        recorded in the lake's ``database_loads`` log.
        """
        for spec in staged:
            self.create(spec)
        for level in group_by_dependency_level(staged):
            self._load_siblings({spec: staged[spec] for spec in level}, lake)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the full table in parallel. Raises if it is unreachable or missing."""
        return self._read(spec, spec.name, self.key_ranges(spec))

    def read_keys(
        self, lookups: Sequence[tuple[TableSpec, DataFrame]]
    ) -> list[DataFrame]:
        """For each ``(spec, df)`` pair, read only the table rows whose keys appear in ``df``.

        The keys are staged in the database, which joins them to the table using its index.
        """

        def fetch(request: tuple[TableSpec, DataFrame, str | None]) -> DataFrame:
            spec, df, staging = request
            if staging is None:
                return self.spark.read.schema(spec.schema).parquet()
            keys_df = (
                conform_to_schema(df, spec.key)
                .dropna()
                .filter(~_year_out_of_range(spec.key))
            )
            key_fields = primary_key(spec)
            key_digests = {
                field: column
                for field, column in digests(spec).items()
                if field in key_fields
            }
            attempt_ids = self._write(
                _with_digests(keys_df, key_digests)
                .select(*names(key_fields))
                .distinct(),
                staging,
            )
            source = self._dialect.rows_with_keys(spec, staging, attempt_ids)
            return materialize(self._read(spec, source, self.key_ranges(spec, staging)))

        # Create staging tables up front: some databases deadlock on DDL concurrent with queries.
        with ExitStack() as stack:
            requests = []
            for spec, df in lookups:
                staging = None
                if self._key_at(spec, spec.name, (), 0):
                    staging = stack.enter_context(self._staging())
                    self._execute(self._dialect.create_keys(spec, staging))
                requests.append((spec, df, staging))
            return map_in_parallel(self.spark, fetch, requests)

    def key_ranges(
        self, spec: TableSpec, table_name: str | None = None
    ) -> list[list[str]]:
        """Return predicates that split a table into even key ranges, one range per connection.

        The boundaries are found in a single pass over the primary key index.
        """
        table_name = table_name or spec.name
        row_count = int(self._first_row(f"SELECT COUNT(*) FROM {table_name}")[0])
        stride = max(math.ceil(row_count / self.connections), self.rows_per_connection)
        bounds = [()]
        while len(bounds) * stride < row_count and (
            bound := self._key_at(spec, table_name, bounds[-1], stride)
        ):
            bounds.append(bound)
        unique_bounds = dict.fromkeys(map(tuple, bounds))
        columns = [self._dialect.name(field.name) for field in primary_key(spec)]
        return [
            key_range(columns, *endpoints)
            for endpoints in pairwise([*unique_bounds, ()])
        ]

    def _load_siblings(self, staged: Mapping[TableSpec, DataFrame], lake: Lake) -> None:
        child_specs = [spec for spec in staged if spec.parent]
        parent_dfs = self.read_keys(
            [(spec.parent, staged[spec]) for spec in child_specs]
        )
        parents = dict(zip(child_specs, parent_dfs))

        def validate_and_deduplicate(spec: TableSpec) -> DataFrame:
            rules = {"year_out_of_range": _year_out_of_range(spec.fields)}
            validated_df = with_rejection_reasons(
                staged[spec], spec, parents.get(spec), rules
            )
            lake.quarantine(f"{spec.name}_database").overwrite(
                rejected_rows(validated_df)
            )
            return conform_to_schema(
                latest_accepted_rows(validated_df, spec), spec.fields
            )

        batches = dict(
            zip(staged, map_in_parallel(self.spark, validate_and_deduplicate, staged))
        )
        existing = dict(zip(staged, self.read_keys(list(batches.items()))))

        def detect_changes(spec: TableSpec) -> tuple[DataFrame, dict[str, int]]:
            changes_df = materialize(
                with_change_type(batches[spec], existing[spec], spec.key_names)
            )
            counts = dict(changes_df.groupBy("change").count().collect())
            return changes_df, dict.fromkeys((ADDED, UPDATED, UNCHANGED), 0) | counts

        for spec, (changes_df, counts) in zip(
            staged, map_in_parallel(self.spark, detect_changes, staged)
        ):
            if counts[ADDED] or counts[UPDATED]:
                self.upsert(
                    spec, changes_df.filter(F.col("change") != UNCHANGED).drop("change")
                )
            lake.log("database_loads").add(table_name=spec.name, **counts)

    def _key_at(
        self, spec: TableSpec, table: str, start: Sequence[str], offset: int
    ) -> list[str]:
        """Return the primary key ``offset`` rows after ``start`` as SQL literals, or [] if none."""
        key_fields = primary_key(spec)
        dialect = self._dialect
        columns = [dialect.name(field.name) for field in key_fields]
        # A separate bound on the leading column lets even a simple planner use an index seek.
        (seek_predicate,) = key_range(columns[:1], start[:1], ())
        row = self._first_row(
            f"SELECT {dialect.names(key_fields)} FROM {table}"
            f" WHERE {seek_predicate} AND ({' OR '.join(key_range(columns, start, ()))})"
            f" ORDER BY {dialect.names(key_fields)} {dialect.row_at.format(offset)}"
        )
        return [literal(field, value) for field, value in zip(key_fields, row)]

    def _read(
        self, spec: TableSpec, source: str, ranges: Sequence[Sequence[str]]
    ) -> DataFrame:
        # coalesce merges adjacent partitions evenly, so pad all ranges to the same predicate count.
        max_predicates = max(map(len, ranges))
        predicates = [
            predicate
            for group in ranges
            for predicate in (*group, *["1 = 0"] * (max_predicates - len(group)))
        ]
        df = self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self.properties
        )
        typed_df = df.selectExpr(
            *(f"CAST({f.name} AS {f.data_type})" for f in spec.fields)
        )
        return typed_df.coalesce(len(ranges))

    def _write(self, df: DataFrame, table_name: str) -> list[str]:
        """Write rows to a staging table and return one attempt ID per task for deduplication.

        A task commits atomically, but its retry writes duplicates if the executor is then lost.
        """

        @F.arrow_udf(ATTEMPT.data_type)
        def get_attempt_id(task_ids: pa.Array) -> pa.Array:
            return pa.repeat(TaskContext.get().taskAttemptId(), len(task_ids))

        tagged_df = df.coalesce(self.connections).withColumn(
            TASK.name, F.spark_partition_id()
        )
        writer = tagged_df.withColumn(
            ATTEMPT.name, get_attempt_id.asNondeterministic()(TASK.name)
        ).write
        writer.option("batchsize", 10_000).jdbc(
            self.url, table_name, "append", self.properties
        )
        return self._first_column(self._dialect.first_attempts(table_name))

    @contextmanager
    def _staging(self) -> Iterator[str]:
        """Yield a unique staging table name, and drop the table on exit if it was created."""
        name = f"staging_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            if self.exists(name):
                self._execute(f"DROP TABLE {name}")

    def _first_row(self, query: str) -> list[str]:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            column_count = result.getMetaData().getColumnCount() if result.next() else 0
            return [result.getString(index + 1) for index in range(column_count)]

    def _first_column(self, query: str) -> list[str]:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            return [result.getString(1) for _ in iter(result.next, False)]

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _with_digests(df: DataFrame, source_columns: Mapping[Field, str]) -> DataFrame:
    return df.withColumns(
        {field.name: F.sha2(column, 256) for field, column in source_columns.items()}
    )


def _year_out_of_range(fields: Sequence[Field]) -> Column:
    """Flag rows with a date or timestamp outside the database's supported years, 1 to 9999."""
    years = [
        F.year(field.name)
        for field in fields
        if field.data_type in ("date", "timestamp")
    ]
    return F.exists(F.array(*years), lambda year: ~year.between(1, 9999))
