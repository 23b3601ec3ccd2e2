"""Cached extracts that reuse a fresh snapshot instead of rereading a subject's source.

Each input (an export, upload or feed sync) is one run. Whether a run must read its input depends
on whether earlier runs failed, so runs are first planned assuming no failures and only the inputs
that plan needs are read. A subject's remaining inputs are read only if one of those fails.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.operators.columns import union_by_name
from dayloom.operators.keyed import last_per_key, lookup
from dayloom.plans.health import exports
from dayloom.plans.journal import uploads
from dayloom.plans.spend import workbooks
from dayloom.plans.video import feeds, history
from dayloom.session import map_in_parallel, materialize
from dayloom.sinks.lake import Lake
from dayloom.sources import pages
from dayloom.sources.documents import get_unreadable_documents, readable
from dayloom.sources.landing import Landing

CACHE_KEY = ["subject_id", "dataset"]
RUN_KEY = [*CACHE_KEY, "input_id"]

_ORDER = ["run_at", "input_id"]


class ExtractResult(NamedTuple):
    """Extracted rows by raw table name, and any failed inputs with their ``reason``."""

    tables: Mapping[str, DataFrame]
    failures: DataFrame | None = None


class Source(NamedTuple):
    """An input source: a landing ``table``, the row filter ``only`` and a ``read`` function.

    ``dataset`` and ``input_id`` are SQL expressions valid on both the inputs and the extracted rows.
    """

    name: str
    table: str
    dataset: str
    input_id: str
    time: str
    read: Callable[[DataFrame], ExtractResult]
    only: str = "true"

    def keyed(self, df: DataFrame) -> DataFrame:
        key_exprs = (
            f"{self.dataset} AS dataset",
            f"bigint({self.input_id}) AS input_id",
        )
        return df.selectExpr("*", *key_exprs)

    def of_runs(self, df: DataFrame, runs: DataFrame) -> DataFrame:
        return lookup(self.keyed(df), runs, RUN_KEY, "left_semi").drop(
            "dataset", "input_id"
        )

    def runs_in(self, inputs: DataFrame) -> DataFrame:
        """Return one row per input, with its latest arrival time as ``run_at``."""
        return (
            self.keyed(inputs).groupBy(*RUN_KEY).agg(F.max(self.time).alias("run_at"))
        )

    def extract(self, inputs: DataFrame, runs: DataFrame) -> ExtractResult:
        """Read the inputs for the given runs, returning any failures keyed by run."""
        tables, failures = self.read(self.of_runs(inputs, runs))
        if failures is None:
            return ExtractResult(
                tables, runs.limit(0).selectExpr(*RUN_KEY, "string(NULL) AS reason")
            )
        return ExtractResult(tables, self.keyed(failures).select(*RUN_KEY, "reason"))


def sources(landing: Landing) -> list[Source]:
    """Return the four file sources and the video feed source."""

    def read_health(inputs: DataFrame) -> ExtractResult:
        parsed = materialize(
            exports.read_exports(inputs, exports.RECORD, exports.SUMMARY)
        )
        elements = readable(parsed)
        catalogue = landing.table("metric_catalogue")
        tables = {
            exports.RAW_RECORDS: exports.extract_raw_records(elements, catalogue),
            exports.RAW_SUMMARIES: exports.extract_raw_summaries(elements),
        }
        return ExtractResult(
            tables, get_unreadable_documents(parsed, exports.EXPORT_KEY)
        )

    def read_history(inputs: DataFrame) -> ExtractResult:
        return ExtractResult({"video_history": history.extract_events(inputs)})

    def read_journals(inputs: DataFrame) -> ExtractResult:
        return ExtractResult({uploads.RAW: uploads.read_uploads(inputs)})

    def read_spending(inputs: DataFrame) -> ExtractResult:
        sheets = workbooks.read_workbooks(inputs)
        tables = {workbooks.RAW: workbooks.type_cells(readable(sheets))}
        return ExtractResult(
            tables, get_unreadable_documents(sheets, ["subject_id", "file_id"])
        )

    def read_feeds(inputs: DataFrame) -> ExtractResult:
        metadata = feeds.parse_page_metadata(inputs)
        outcomes = materialize(pages.compute_sync_outcomes(inputs, metadata))
        is_complete = F.col("status") == pages.COMPLETE
        items = materialize(
            feeds.extract_feed_items(
                pages.get_sync_pages(metadata, outcomes.filter(is_complete)), inputs
            )
        )
        tables = {
            f"video_{feed}": items.filter(F.col("feed") == feed)
            for feed in feeds.VIDEO_FEEDS
        }
        reason = F.expr("coalesce('no answer for page ' || missing_page, 'no items')")
        return ExtractResult(
            tables, outcomes.filter(~is_complete).withColumn("reason", reason)
        )

    def make_upload_source(
        name: str, file_name: str, read: Callable[[DataFrame], ExtractResult]
    ) -> Source:
        file_filter = f"file_name = '{file_name}'"
        return Source(
            name, "sheet_files", f"'{name}'", "file_id", "landed_at", read, file_filter
        )

    feed_filter = f"feed IN {feeds.VIDEO_FEEDS}"
    return [
        Source(
            "health",
            "health_exports",
            "'health'",
            "export_id",
            "exported_at",
            read_health,
        ),
        Source(
            "history",
            "video_history",
            "'history'",
            "history_id",
            "exported_at",
            read_history,
        ),
        make_upload_source("journal", uploads.FILE_NAME, read_journals),
        make_upload_source("spend", workbooks.FILE_NAME, read_spending),
        Source(
            "feeds",
            "api_pages",
            "feed",
            "sync_no",
            "fetched_at",
            read_feeds,
            feed_filter,
        ),
    ]


def replay_runs(
    runs: DataFrame, ttl_seconds: int = feeds.CACHE_TTL_SECONDS
) -> DataFrame:
    """Add each run's ``outcome`` and ``served_id``, given its input's failure ``reason``, if any.

    A run reuses the latest snapshot while it is fresh, without resetting the TTL. Otherwise it
    fails or creates a new snapshot. Only the first readable run per timestamp can create one.
    """

    def is_fresh(snapshot: Column, run_at: Column) -> Column:
        return (
            F.unix_micros(run_at) - F.unix_micros(snapshot.run_at) < ttl_seconds * 10**6
        )

    def append_on_cache_miss(acc: Column, run: Column) -> Column:
        is_cache_hit = is_fresh(F.try_element_at(acc, F.lit(-1)), run.run_at)
        return F.when(is_cache_hit, acc).otherwise(F.array_append(acc, run))

    readable_runs = (
        runs.filter("reason IS NULL")
        .groupBy(*CACHE_KEY, "run_at")
        .agg(F.min("input_id").alias("input_id"))
        .groupBy(*CACHE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*_ORDER))).alias("runs"))
    )
    new_snapshot = F.explode(
        F.aggregate("runs", F.slice("runs", 1, 0), append_on_cache_miss)
    ).alias("copy")
    snapshots = readable_runs.select(*CACHE_KEY, new_snapshot).withColumn(
        "input_id", F.col("copy.input_id")
    )
    latest_snapshot = F.last("copy", True).over(
        Window.partitionBy(*CACHE_KEY).orderBy(*_ORDER)
    )
    snapshot = F.col("copy")
    return (
        runs.join(snapshots, RUN_KEY, "left")
        .withColumn("copy", latest_snapshot)
        .withColumn(
            "served_id", F.when(is_fresh(snapshot, F.col("run_at")), snapshot.input_id)
        )
        .selectExpr(
            *RUN_KEY,
            "run_at",
            "CASE WHEN served_id = input_id THEN 'extracted'"
            " WHEN served_id IS NULL THEN 'failed' ELSE 'reused' END AS outcome",
            "served_id",
            "reason",
        )
    )


def run_source(source: Source, landing: Landing, lake: Lake) -> DataFrame:
    """Store a source's snapshots, write each subject's latest to the raw zone, and report runs."""
    extract_runs = partial(
        source.extract, landing.spread(source.table).filter(source.only)
    )
    runs = source.runs_in(landing.table(source.table).filter(source.only))
    plan = materialize(
        replay_runs(runs.withColumn("reason", F.lit(None).cast("string")))
    )
    results = [extract_runs(plan.filter("outcome = 'extracted'"))]
    if not results[0].failures.isEmpty():
        skipped_runs = plan.filter("outcome = 'reused'")
        results.append(
            extract_runs(
                lookup(skipped_runs, results[0].failures, CACHE_KEY, "left_semi")
            )
        )
        failures = union_by_name(result.failures for result in results)
        plan = materialize(
            replay_runs(plan.select(*runs.columns).join(failures, RUN_KEY, "left"))
        )

    extracted = plan.filter("outcome = 'extracted'").select(*runs.columns)
    latest_extracted = last_per_key(extracted, CACHE_KEY, _ORDER)

    def write_snapshots(table: str) -> DataFrame:
        df = source.keyed(union_by_name(result.tables[table] for result in results))
        snapshots = lake.raw(f"{table}_copies").overwrite(
            lookup(df, extracted, RUN_KEY, "inner")
        )
        latest_snapshots = lookup(snapshots, latest_extracted, RUN_KEY, "left_semi")
        lake.raw(table).overwrite(latest_snapshots.drop("dataset", *_ORDER))
        return snapshots.select(*CACHE_KEY, F.col("input_id").alias("served_id"))

    snapshot_keys = union_by_name(
        map_in_parallel(lake.spark, write_snapshots, results[0].tables)
    )
    row_counts = snapshot_keys.groupBy(*snapshot_keys.columns).agg(
        F.count("*").alias("served_rows")
    )
    return lookup(plan, row_counts, snapshot_keys.columns).select(
        *plan.columns, "served_rows"
    )


def cached_extract_runs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the file and feed extracts for each input, reusing snapshots less than 48 hours old.

    This replays all landed inputs from an empty cache; :mod:`dayloom.plans.warehouse.copies`
    persists the cache between runs. Later stages of a file-based load read the resulting raw tables.
    """
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    reports = map_in_parallel(
        spark, lambda source: run_source(source, landing, lake), sources(landing)
    )
    runs = lake.report("extract_runs").overwrite(
        union_by_name(reports).fillna(0, "served_rows")
    )
    lake.report("extract_failures").overwrite(
        runs.filter("outcome = 'failed'")[[*RUN_KEY, "reason"]]
    )
    return runs.drop("reason")
