"""An extract cache that persists between runs, so each input is parsed only once.

Each source stores an index of processed inputs, their rows, and each subject's cache timestamp.
While a cache entry is fresh, that subject's newer inputs are deferred. Rows become visible only once
the index references the extraction that wrote them, so an interrupted extract is safe to rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.operators.keyed import lookup
from dayloom.plans.video.feeds import CACHE_TTL_SECONDS
from dayloom.plans.warehouse.cached import RUN_KEY, CACHE_KEY, Source
from dayloom.session import map_in_parallel, materialize
from dayloom.sinks.dataset import Dataset
from dayloom.sinks.growing import append_run, get_run_partitions
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import (
    by_subject_and,
    rebalance_for_write,
    get_subject_partitions,
    collect_subject_blocks,
)
from dayloom.sources.arrivals import PendingArrivals
from dayloom.sources.landing import FILE_COLUMN, Landing

CACHE_TTL = timedelta(seconds=CACHE_TTL_SECONDS)

_CACHE_TIMES_SCHEMA = "subject_id bigint, dataset string, copied_at timestamp"
_INPUTS_SCHEMA = (
    "subject_id bigint, dataset string, input_id bigint, run_at timestamp, reason string,"
    " run_id string, extraction string"
)


def format_run_id(now: datetime) -> str:
    """Format the run time as a UTC run id that sorts chronologically."""
    return now.astimezone(UTC).strftime("%Y%m%dT%H%M%S.%f")


class ExtractCache:
    """A lake-backed cache of one source's extracted inputs."""

    def __init__(self, source: Source, lake: Lake, ttl: timedelta = CACHE_TTL):
        self.source = source
        self.lake = lake
        self.fresh_for = ttl
        self._files, self._inputs, self._times = (
            lake.progress(f"{source.name}_copies", name)
            for name in ("files", "inputs", "times")
        )

    def times(self) -> DataFrame:
        """Return the last refresh time (``copied_at``) for each subject and dataset."""
        return self._times.read(schema=_CACHE_TIMES_SCHEMA)

    def taken(self, blocks: Collection[str] | None = None) -> DataFrame:
        """Return the processed inputs, each with its ``run_id`` and any failure ``reason``."""
        partitions = (
            None if blocks is None else get_subject_partitions(self._inputs, blocks)
        )
        return self._inputs.read(partitions, _INPUTS_SCHEMA)

    def blocks_of_run(self, run_id: str) -> list[str]:
        """Return the subject blocks with inputs processed by the latest run, ``run_id``."""
        return [
            name.partition("_")[0] for name in get_run_partitions(self._inputs, run_id)
        ]

    def extract(self, landing: Landing, now: datetime) -> None:
        """Process the inputs landed by ``now``, deferring those whose cache entry is still fresh.

        All other entries are timestamped ``now``. A dataset has no entry until an input succeeds.
        Each sync is processed once, as a unit; late-arriving pages are left to the next sync.
        """
        source = self.source
        arrivals = PendingArrivals(landing, source.table, self._files, source.time)
        landed = arrivals.rows.filter(source.only)
        is_fresh = F.col("copied_at") > now - self.fresh_for
        deferred = None
        if arrivals.files or not self._inputs.exists():
            candidates = materialize(source.runs_in(landed))
            unprocessed = candidates.join(
                self.taken(collect_subject_blocks(candidates)), RUN_KEY, "left_anti"
            )
            is_due = (F.col("run_at") <= now) & F.isnull("copied_at")
            pending_runs = materialize(
                lookup(unprocessed, self.times().filter(is_fresh), CACHE_KEY)
            )
            due_runs = pending_runs.filter(is_due).drop("copied_at")
            if not (self._inputs.exists() and due_runs.isEmpty()):
                self._take(landed.drop(FILE_COLUMN), due_runs, format_run_id(now))
            deferred = source.of_runs(landed, pending_runs.filter(~is_due))

        new_partitions = get_run_partitions(self._inputs, format_run_id(now))
        if new_partitions or not self.times().filter(~is_fresh).isEmpty():
            succeeded = (
                self._inputs.read(new_partitions, _INPUTS_SCHEMA)
                .filter("reason IS NULL")
                .select(*CACHE_KEY)
            )
            cache_entries = self.times().join(succeeded.distinct(), CACHE_KEY, "full")
            refreshed_at = F.when(is_fresh, F.col("copied_at")).otherwise(F.lit(now))
            self._times.overwrite(cache_entries.withColumn("copied_at", refreshed_at))
        arrivals.settle(deferred)

    def serve(self, inputs: DataFrame, target_lake: Lake) -> None:
        """Write the cached rows of ``inputs`` (from :meth:`taken`) to the target's raw tables."""
        inputs = materialize(inputs)
        partition_labels = inputs.select(by_subject_and(F.col("run_id"))).distinct()
        partitions = [label for (label,) in partition_labels.collect()]

        def write_raw_table(cached: Dataset) -> None:
            df = lookup(
                cached.read(partitions), inputs, [*RUN_KEY, "extraction"], "left_semi"
            )
            raw_table = target_lake.raw(cached.path.rpartition("/")[2])
            raw_table.overwrite(df.drop("dataset", "input_id", "extraction"))

        map_in_parallel(
            self.lake.spark,
            write_raw_table,
            self.lake.datasets("copies", self.source.name),
        )

    def _take(self, landed: DataFrame, due_runs: DataFrame, run_id: str) -> None:
        source = self.source
        partition_label = by_subject_and(F.lit(run_id))
        extraction_id = F.lit(uuid.uuid4().hex).alias("extraction")
        tables, failures = source.extract(landed, due_runs)

        def append_to_cache(table: str) -> None:
            df = source.keyed(tables[table]).select("*", extraction_id)
            self.lake.dataset("copies", source.name, table).append(
                rebalance_for_write(df), partition_label
            )

        map_in_parallel(self.lake.spark, append_to_cache, tables)
        index_entries = due_runs.join(failures, RUN_KEY, "left").withColumn(
            "run_id", F.lit(run_id)
        )
        append_run(self._inputs, index_entries.select("*", extraction_id), run_id)
