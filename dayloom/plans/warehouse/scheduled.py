"""Scheduled incremental loads of all five sources into a persistent warehouse.

Each run extracts only the inputs that are due and caches their rows. For the affected subjects
only, it writes the cached rows that are still relevant to run-scoped zones and processes them with
the same stages as a file-based load. The result matches a full reload of everything ingested so
far, but only changed rows are written.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.numbers import parse_integer
from dayloom.operators.columns import union_by_name
from dayloom.operators.constraints import (
    TableSpec,
    conform_to_schema,
    latest_accepted_rows,
)
from dayloom.operators.keyed import last_per_key, lookup
from dayloom.operators.merge import ADDED, UPDATED
from dayloom.plans.health import exports
from dayloom.plans.journal import uploads
from dayloom.plans.spend import workbooks
from dayloom.plans.video import activity as video
from dayloom.plans.video.tables import ACTIVITY
from dayloom.plans.warehouse import cached, validation
from dayloom.plans.warehouse.copies import ExtractCache, format_run_id
from dayloom.plans.warehouse.publishing import as_text
from dayloom.plans.warehouse.run import StagedRun
from dayloom.plans.warehouse.stages import Stage, Stages
from dayloom.plans.warehouse.tables import file_tables_of, staged_dataset, tables_of
from dayloom.plans.workouts import documents as workouts
from dayloom.plans.workouts.tables import EVENT, METRICS
from dayloom.session import map_in_parallel, run_in_parallel
from dayloom.sinks.growing import append_run, get_run_partitions
from dayloom.sinks.lake import Lake, RunLake
from dayloom.sinks.table import get_subject_partitions
from dayloom.sources.arrivals import PendingArrivals
from dayloom.sources.landing import FILE_COLUMN, Landing

# Times of the three runs, as hour offsets from the latest landing time.
REPLAY_OFFSET_HOURS = (-72, -25, 23)

CHANGES = "changes"

_EPOCH = datetime.fromtimestamp(0, UTC)


class ScheduledRun(StagedRun):
    """An incremental run scheduled at ``now``. Rerunning it executes only the unfinished work.

    Its raw and clean zones, quarantines and reports are stored in ``lake``, a :class:`RunLake`.
    """

    def __init__(self, landing: Landing, warehouse: Lake, now: datetime):
        self.landing = landing
        self.warehouse = warehouse
        self.now = now.astimezone(UTC)
        self.copies = {
            source.name: ExtractCache(source, warehouse)
            for source in cached.sources(landing)
        }
        self._answers = warehouse.dataset("copies", "workouts", "workout_responses")
        self._schedule = warehouse.log("schedule")
        lake = RunLake(warehouse, format_run_id(now))
        super().__init__(lake, lake.run_id, self._stages(lake))

    def run(self, stop_before: Collection[str] = ()) -> bool:
        """Resume the previous run if it was interrupted, then execute this one."""
        if self._versions_before() is None:
            if last_run := next(self._schedule.newest_first(), None):
                last_run_time = datetime.fromisoformat(last_run["time"])
                if last_run_time > self.now:
                    raise ValueError(
                        f"the warehouse has already had a later run, at {last_run_time}"
                    )
                ScheduledRun(self.landing, self.warehouse, last_run_time).run()
            tables = [self.warehouse.table(spec) for spec in tables_of(self.warehouse)]
            for table in tables:
                table.create()
            versions = {table.spec.name: table.dataset.version() for table in tables}
            self._schedule.add(run_id=self.run_id, time=self.now, versions=versions)
        return super().run(stop_before)

    def changes(self) -> DataFrame:
        """Return the rows the completed run inserted or updated, as of the end of that run."""
        return self.lake.report(CHANGES).read()

    def _stages(self, lake: Lake) -> Stages:
        def build_source_stages(
            name: str,
            extract: Callable,
            serve: Callable,
            raw_name: str,
            **downstream: Callable,
        ) -> list[Stage]:
            """Build a source's stages. ``downstream`` steps run only if its raw dataset exists."""

            def run_if_raw_exists(step: Callable) -> None:
                if lake.raw(raw_name).exists():
                    step()

            steps = {"extract": extract, "serve": serve}
            steps |= {
                step: partial(run_if_raw_exists, action)
                for step, action in downstream.items()
            }
            return [Stage(f"{name}.{step}", action) for step, action in steps.items()]

        def build_file_stages(
            name: str, raw_name: str, **downstream: Callable
        ) -> list[Stage]:
            ingest_steps = partial(self._extract, name), partial(
                self._serve_files, name
            )
            return build_source_stages(name, *ingest_steps, raw_name, **downstream)

        source_stages = [
            build_file_stages(
                "health",
                exports.RAW_RECORDS,
                transform=partial(exports.transform, self.landing, lake),
                load=lambda: self._load(*exports.export_table_specs(lake)),
            ),
            build_file_stages(
                "journal",
                uploads.RAW,
                transform=partial(uploads.transform, lake),
                load_moods=partial(self._load, uploads.UPLOADED_MOOD),
                load_tags=partial(self._load, uploads.UPLOADED_TAG),
            ),
            build_file_stages(
                "spend",
                workbooks.RAW,
                transform=partial(workbooks.transform, lake),
                load=partial(self._load, workbooks.UPLOADED_SPEND),
            ),
            build_source_stages(
                "workouts",
                self._take_answers,
                self._serve_answers,
                workouts.RAW,
                transform=partial(workouts.transform, lake),
                load_events=partial(self._load, EVENT),
                load_metrics=partial(self._load, METRICS),
            ),
            build_source_stages(
                "video",
                partial(self._extract, "history", "feeds"),
                self._serve_video,
                "video_history",
                transform=partial(video.transform, lake),
                merge=partial(video.merge, lake),
                load=partial(self._load, ACTIVITY),
            ),
        ]
        return Stages(source_stages, Stage("validate", self._report))

    def _extract(self, *sources: str) -> None:
        caches = (self.copies[name] for name in sources)
        map_in_parallel(
            self.lake.spark, lambda cache: cache.extract(self.landing, self.now), caches
        )

    def _inputs_of_people(self, *sources: str) -> list[DataFrame] | None:
        """Return each source's valid inputs for subjects with a new valid input in any of them.

        New inputs that could not be read are quarantined.
        """
        caches = [self.copies[name] for name in sources]
        blocks = {
            block for cache in caches for block in cache.blocks_of_run(self.run_id)
        }
        if not blocks:
            return None
        ingested_inputs = [cache.taken(blocks) for cache in caches]
        new_inputs = union_by_name(ingested_inputs).filter(
            F.col("run_id") == self.run_id
        )
        failed_inputs = new_inputs.filter("reason IS NOT NULL").select(
            *cached.RUN_KEY, "reason"
        )
        self.lake.quarantine("_".join([*sources, "inputs"])).overwrite(failed_inputs)
        affected_subjects = (
            new_inputs.filter("reason IS NULL").select("subject_id").distinct()
        )
        valid_inputs = (inputs.filter("reason IS NULL") for inputs in ingested_inputs)
        return [
            lookup(inputs, affected_subjects, ["subject_id"], "left_semi")
            for inputs in valid_inputs
        ]

    def _serve_files(self, source: str) -> None:
        for inputs in self._inputs_of_people(source) or ():
            # Newer files overwrite older files' rows, but a tag may reference an older file's mood.
            if source != "journal":
                new_inputs = inputs.filter(F.col("run_id") == self.run_id)
                cutoffs = new_inputs.groupBy("subject_id").agg(
                    F.min("run_at").alias("first_new")
                )
                inputs = lookup(inputs, cutoffs, ["subject_id"]).filter(
                    "run_at >= first_new"
                )
            self.copies[source].serve(inputs, self.lake)

    def _serve_video(self) -> None:
        """Stage both history and feeds, since new input in either can change any of a subject's rows."""
        if inputs := self._inputs_of_people("history", "feeds"):
            histories, syncs = inputs
            latest_syncs = last_per_key(syncs, cached.CACHE_KEY, ["input_id"])
            run_in_parallel(
                self.lake.spark,
                partial(self.copies["history"].serve, histories, self.lake),
                partial(self.copies["feeds"].serve, latest_syncs, self.lake),
            )

    def _take_answers(self) -> None:
        checkpoint = self.warehouse.progress("workout_copies", "files")
        arrivals = PendingArrivals(
            self.landing, "workout_responses", checkpoint, "fetched_at"
        )
        is_due = F.col("fetched_at") <= self.now
        if arrivals.files:
            responses = (
                arrivals.rows.filter(is_due)
                .filter("http_status = 200")
                .drop(FILE_COLUMN)
            )
            append_run(self._answers, responses, self.run_id)
        arrivals.settle(arrivals.rows.filter(~is_due))

    def _serve_answers(self) -> None:
        """Reprocess all responses for workouts with a new one, as earlier responses can arrive late."""

        def read_responses(partitions: Collection[str]) -> DataFrame:
            normalized_id = parse_integer(F.col("activity_id")).cast("string")
            workout_id = F.coalesce(normalized_id, "activity_id")
            return self._answers.read(partitions).withColumn("workout", workout_id)

        if new_partitions := get_run_partitions(self._answers, self.run_id):
            join_keys = ["subject_id", "workout"]
            cached_responses = read_responses(
                get_subject_partitions(self._answers, new_partitions)
            )
            responses = lookup(
                cached_responses,
                read_responses(new_partitions).select(*join_keys).distinct(),
                join_keys,
                "left_semi",
            )
            workouts.store_documents(responses.drop("workout"), self.lake)

    def _offered(self, spec: TableSpec) -> tuple[DataFrame, dict[str, Column]]:
        """Return a table's staged rows and any additional validation rules for them."""
        if spec.name == uploads.UPLOADED_TAG.name:
            return uploads.offered_tags(self.lake)
        return staged_dataset(self.lake, spec).read(), {}

    def _load(self, *specs: TableSpec) -> None:
        def load_table(spec: TableSpec) -> None:
            self.lake.load(spec, *self._offered(spec))

        map_in_parallel(self.lake.spark, load_table, map(_without_lineage, specs))

    def _report(self) -> None:
        """Reconcile the run's rows with the target tables, and record changed rows and their counts."""
        lake = self.lake
        start_versions = self._versions_before()
        specs = [_without_lineage(spec) for spec in file_tables_of(lake)]

        def get_expected_and_actual(spec: TableSpec) -> validation.Sides:
            table = lake.table(spec)
            if not staged_dataset(lake, spec).exists():
                return table.read(()), table.read(())
            expected = conform_to_schema(
                latest_accepted_rows(lake.check(spec, *self._offered(spec)), spec),
                spec.fields,
            )
            return expected, table.find(expected)

        def get_changes(spec: TableSpec) -> DataFrame:
            changed_rows = lake.table(spec).changes_since(
                start_versions.get(spec.name, 0)
            )
            return as_text(spec, changed_rows, F.col("change").alias("outcome"))

        reports = {
            lake.report(CHANGES): validation.per_table(lake, get_changes, specs),
            lake.report(validation.REPORT): validation.reconcile_all(
                lake, get_expected_and_actual, specs
            ),
        }
        changes, _ = lake.overwrite_all(reports)
        counts = {spec.name: dict.fromkeys((ADDED, UPDATED), 0) for spec in specs}
        for table_name, outcome, row_count in (
            changes.groupBy("table_name", "outcome").count().collect()
        ):
            counts[table_name][outcome] = row_count
        lake.log("scheduled_loads").add(run_id=self.run_id, tables=counts)

    def _versions_before(self) -> dict[str, int] | None:
        """Return each table's version when this run first started, or None if it has not started."""
        entries = (
            entry
            for entry in self._schedule.newest_first()
            if entry["run_id"] <= self.run_id
        )
        entry = next(entries, None)
        return entry["versions"] if entry and entry["run_id"] == self.run_id else None


def _without_lineage(spec: TableSpec) -> TableSpec:
    """Return the spec without source file lineage, so reloading an identical row is not a change."""
    return replace(spec, version=())


def latest_landing_time(landing: Landing) -> datetime:
    """Return the latest landing time across all sources, or the Unix epoch if there are no inputs."""
    timestamp_dfs = [
        landing.table("workout_responses").selectExpr("fetched_at AS time")
    ]
    for source in cached.sources(landing):
        inputs = landing.table(source.table).filter(source.only)
        timestamp_dfs.append(inputs.selectExpr(f"{source.time} AS time"))
    (micros,) = (
        union_by_name(timestamp_dfs).selectExpr("max(unix_micros(time))").first()
    )
    return _EPOCH + timedelta(microseconds=micros or 0)


def warehouse_scheduled_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load all five sources into one warehouse in three runs and return each run's changed rows.

    Each run is a separate :class:`ScheduledRun`, and the lake is their only shared state.
    """
    landing = Landing(spark, data_dir)
    root = Lake(spark, lake_dir).root
    last_landed_at = latest_landing_time(landing)
    reports = []
    for run_no, offset_hours in enumerate(REPLAY_OFFSET_HOURS, 1):
        run = ScheduledRun(
            landing, Lake(spark, root), last_landed_at + timedelta(hours=offset_hours)
        )
        run.run()
        reports.append(run.changes().selectExpr(f"{run_no} AS run_no", "*"))
    return union_by_name(reports)
