"""Define the data lake layout and load staged rows into its tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dayloom.filesystem import FileSystem, ManagedDirectory
from dayloom.operators.constraints import (
    TableSpec,
    conform_to_schema,
    rejected_rows,
    latest_accepted_rows,
    with_rejection_reasons,
)
from dayloom.operators.merge import OUTDATED, UNCHANGED, UPDATED
from dayloom.session import (
    configure,
    new_scratch_path,
    map_in_parallel,
    materialize,
    run_in_parallel,
)
from dayloom.sinks.dataset import Dataset
from dayloom.sinks.log import Log
from dayloom.sinks.table import Table


class Lake:
    """All zones under one root folder; by default a new one inside ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "lake")
        self._written: dict[str, ManagedDirectory] = {}

    def folder(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def dataset(self, *parts: str, file_format: str = "parquet") -> Dataset:
        return Dataset(self.spark, self.folder(*parts), file_format, self._written)

    def datasets(self, *parts: str) -> Iterator[Dataset]:
        """Recursively yield every dataset ever written under a folder, by default the lake root."""
        fs = FileSystem(self.spark, self.root)
        folder = self.folder(*parts)
        if file_format := self.dataset(*parts).stored_format():
            yield self.dataset(*parts, file_format=file_format)
        elif parts[-1:] != ("logs",):
            for name in fs.names(folder):
                if fs.is_folder(f"{folder}/{name}"):
                    yield from self.datasets(*parts, name)

    def raw(self, name: str) -> Dataset:
        """Return the dataset of unprocessed rows extracted from a source."""
        return self.dataset("raw", name)

    def clean(self, name: str, file_format: str = "parquet") -> Dataset:
        """Return the dataset of typed and transformed rows, ready to be loaded."""
        folder = name if file_format == "parquet" else f"{name}.{file_format}"
        return self.dataset("clean", folder, file_format=file_format)

    def archive(self, name: str, file_format: str = "csv") -> Dataset:
        """Return an archive dataset, grouped by source (``name`` up to the first underscore)."""
        return self.dataset(
            "archive", name.split("_")[0], name, file_format=file_format
        )

    def quarantine(self, name: str) -> Dataset:
        """Return the dataset of rows or documents rejected by the latest run, with reasons."""
        return self.dataset("quarantine", name)

    def report(self, name: str) -> Dataset:
        return self.dataset("reports", name)

    def progress(self, job: str, name: str) -> Dataset:
        """Return the dataset that persists a recurring job's state between runs."""
        return self.dataset("progress", job, name)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.dataset("tables", spec.name), spec)

    def log(self, *name: str) -> Log:
        return Log(self.spark, self.folder("logs", *name))

    def overwrite_all(self, outputs: Mapping[Dataset, DataFrame]) -> list[DataFrame]:
        """Overwrite datasets in parallel and return the results, read back from storage."""
        return map_in_parallel(
            self.spark, lambda dataset: dataset.overwrite(outputs[dataset]), outputs
        )

    def check(
        self,
        spec: TableSpec,
        staged_df: DataFrame,
        rules: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add each row's rejection ``reasons``, checking against the current parent table."""
        parent_df = self.table(spec.parent).read() if spec.parent else None
        return with_rejection_reasons(staged_df, spec, parent_df, rules)

    def load(
        self,
        spec: TableSpec,
        staged_df: DataFrame,
        rules: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Load a materialized ``staged_df`` into a table, created if missing, and return the table.

        Rows that violate a constraint or one of the caller's ``rules`` are quarantined. The latest
        valid row per key is conformed to the schema and upserted. Counts are recorded in the
        ``loads`` log, including how many values were clamped or truncated.
        """
        table = self.table(spec)
        quarantine = self.quarantine(spec.name)
        table.create()
        validated_df = self.check(spec, staged_df, rules)
        if spec.parent:
            validated_df = materialize(validated_df)
        latest_df = latest_accepted_rows(validated_df, spec)
        # Observe counts in the stage that writes the rows, where a retried task is counted once.
        input_observation = latest_observation = Observation()
        observed_df = validated_df.observe(
            input_observation, *_count_aggregates(spec, "reasons = ''")
        )
        if spec.order:
            latest_observation = Observation()
            latest_df = materialize(
                latest_df.observe(latest_observation, *_count_aggregates(spec, "true"))
            )

        _, change_counts = run_in_parallel(
            self.spark,
            lambda: quarantine.overwrite(rejected_rows(observed_df)),
            lambda: table.upsert(conform_to_schema(latest_df, spec.fields)),
        )
        input_metrics = input_observation.get
        latest_metrics = latest_observation.get
        matched_counts = {
            change: change_counts[change] for change in (UPDATED, UNCHANGED, OUTDATED)
        }
        self.log("loads").add(
            table_name=spec.name,
            staged=input_metrics["_rows"],
            rejected=input_metrics["_rows"] - input_metrics["_accepted"],
            overflows={
                name: latest_metrics[name]
                for name in spec.value_names
                if latest_metrics.get(name)
            },
            added=latest_metrics["_accepted"] - sum(matched_counts.values()),
            **matched_counts,
        )
        return table.read()


class RunLake(Lake):
    """A run-scoped view of a lake. Tables and logs are shared; other zones are isolated per run."""

    def __init__(self, lake: Lake, run_id: str):
        super().__init__(lake.spark, lake.root)
        self.run_id = run_id
        self._written = lake._written

    def folder(self, *parts: str) -> str:
        is_shared = parts[:1] in (("tables",), ("logs",))
        return super().folder(*(() if is_shared else ("runs", self.run_id)), *parts)


def _count_aggregates(spec: TableSpec, accepted_sql: str) -> list[Column]:
    """Build aggregates counting all rows, accepted rows, and accepted overflows per column."""
    conditions = {"_rows": "true", "_accepted": accepted_sql} | {
        field.name: f"{accepted_sql} AND {field.overflows()}"
        for field in spec.values
        if field.overflow_kind
    }
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
