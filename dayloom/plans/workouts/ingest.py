"""Incremental workout ingestion: list ids, fetch the unseen ones, and record them in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayloom.functions.json_text import parse_json_array, leaf_count
from dayloom.operators.columns import union_by_name
from dayloom.operators.keyed import lookup
from dayloom.plans.workouts import archive
from dayloom.plans.workouts.documents import (
    MIN_LEAF_FIELDS,
    WORKOUT,
    is_json_object,
    readable_responses,
)
from dayloom.session import materialize, run_in_parallel
from dayloom.sinks.dataset import Dataset
from dayloom.sinks.growing import append_and_compact
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import (
    BY_SUBJECT_BLOCK,
    rebalance_for_write,
    get_subject_partitions,
    replace_subject_rows,
    collect_subject_blocks,
)
from dayloom.sources import pages
from dayloom.sources.arrivals import PendingArrivals
from dayloom.sources.landing import FILE_COLUMN, Landing
from dayloom.sources.services import (
    NOT_FOUND,
    OK,
    RATE_LIMITED,
    TOKEN_EXPIRED,
    RetryPolicy,
    Service,
    fetch_each,
)

WORKOUT_FEED = "activities"

_RETRYABLE_STATUSES = f"({RATE_LIMITED}, {TOKEN_EXPIRED})"
_RETRY_LATER_CONDITION = "outcome NOT IN ('fetched', 'missing')"
_SYNCS = "workout_syncs"
_FAILURES = "workout_fetch_failures"
_FAILURES_SCHEMA = (
    "subject_id bigint, activity_id string, outcome string, calls int, last_status int,"
    " wait_seconds int"
)
_SUBJECTS_SCHEMA = "subject_id bigint"


def parse_listing_calls(responses: DataFrame) -> DataFrame:
    """Return the calls to the workout feed, with each valid body parsed into an ``ids`` array."""
    ids = parse_json_array(F.col("body"), "struct<id: string>").id.alias("ids")
    call_columns = [
        *pages.SYNC_KEY,
        "page_no",
        "response_id",
        "http_status",
        "fetched_at",
    ]
    return responses.filter(F.col("feed") == WORKOUT_FEED).select(*call_columns, ids)


def collect_listings(calls: DataFrame) -> pages.Feeds:
    """Return the sync outcomes and the ids on each page of the listing calls.

    An empty listing is valid and means that all workouts were deleted.
    """
    successful_pages = materialize(
        pages.get_successful_pages(calls, F.col("ids")).withColumns(
            {
                "entries": F.size("content"),
                "is_last": F.size("content") < pages.PAGE_SIZE,
            }
        )
    )
    syncs = pages.compute_sync_outcomes(calls, successful_pages)
    successful_syncs = syncs.filter(F.col("status") != pages.FAILED)
    return pages.Feeds(
        syncs, pages.get_latest_pages(successful_pages, successful_syncs)
    )


def _extract_listed_ids(listings: DataFrame) -> DataFrame:
    ids = listings.withColumn("activity_id", F.explode(F.array_compact("content")))
    return ids.groupBy(*WORKOUT, "sync_no").agg(F.min("page_no").alias("first_page"))


def list_ids(landing: Landing, lake: Lake) -> DataFrame:
    """Return workout ids from each subject's latest successful sync, and report all outcomes."""
    syncs, listings = collect_listings(parse_listing_calls(landing.table("api_pages")))
    listed_ids, _ = run_in_parallel(
        lake.spark,
        lambda: materialize(_extract_listed_ids(listings)),
        lambda: lake.report(_SYNCS).overwrite(
            rebalance_for_write(syncs), F.expr(BY_SUBJECT_BLOCK)
        ),
    )
    return listed_ids


def replay_recorded_calls(
    requests: DataFrame, responses: DataFrame, policy: RetryPolicy
) -> DataFrame:
    """Reproduce the output of :func:`fetch_each` by replaying the landed responses in order.

    This lets a backfill run without consuming the rate limit. Calls are counted from ids and
    statuses alone, and only the final response's body is joined back in.
    """
    statuses = responses.select(*WORKOUT, "response_id", "http_status")
    attempts = materialize(lookup(requests, statuses.distinct(), WORKOUT))
    terminal_id_sql = (
        f"min(response_id) FILTER (WHERE http_status NOT IN {_RETRYABLE_STATUSES})"
    )
    last_ids = attempts.groupBy(*WORKOUT).agg(
        F.expr(f"coalesce({terminal_id_sql}, max(response_id)) AS last_id")
    )
    replayed = lookup(attempts, last_ids, WORKOUT, "inner").filter(
        "response_id > last_id IS NOT TRUE"
    )
    wait_seconds = (
        F.count_if(F.col("http_status") == RATE_LIMITED) * policy.rate_limit_seconds
    )
    call_stats = replayed.groupBy(*WORKOUT).agg(
        F.count("response_id").cast("int").alias("calls"),
        wait_seconds.cast("int").alias("wait_seconds"),
        F.max_by("http_status", "response_id").alias("last_status"),
        F.max("response_id").alias("response_id"),
    )
    response_key = [*WORKOUT, "response_id"]
    bodies = responses.filter(F.col("http_status") == OK).select(*response_key, "body")
    return (
        call_stats.join(bodies, response_key, "left")
        .dropDuplicates(response_key)
        .drop("response_id")
    )


def fetch_documents(
    requests: DataFrame,
    source: DataFrame | Service,
    policy: RetryPolicy | None = None,
    callers: int | None = None,
) -> DataFrame:
    """Fetch the requested workouts, returning each one's ``outcome``, call stats and any ``body``.

    ``source`` is a service or a DataFrame of landed responses, which are replayed without waiting.
    ``callers`` is the number of tasks that call the service concurrently. The result is
    materialized, so reading it again does not repeat any calls.
    """
    policy = policy or RetryPolicy()
    if isinstance(source, DataFrame):
        results = replay_recorded_calls(requests, source, policy)
    else:
        partitioned_requests = (
            requests.repartition(callers, *WORKOUT) if callers else requests
        )
        results = fetch_each(partitioned_requests, WORKOUT, source, policy)
    status = F.col("last_status")
    outcome = (
        F.when(
            status == OK,
            F.when(is_json_object(F.col("body")), "fetched").otherwise("unreadable"),
        )
        .when(status == NOT_FOUND, "missing")
        .when(~status.isin(RATE_LIMITED, TOKEN_EXPIRED), "failed")
        .otherwise("unanswered")
    )
    result_columns = (
        outcome.alias("outcome"),
        "calls",
        "last_status",
        "wait_seconds",
        "body",
    )
    body = F.expr("IF(outcome = 'fetched', body, NULL)")
    return materialize(
        results.select(*WORKOUT, *result_columns).withColumn("body", body)
    )


def fetch_unseen(
    landing: Landing,
    lake: Lake,
    seen_ids: DataFrame,
    service: Service | None = None,
    policy: RetryPolicy | None = None,
    callers: int | None = None,
) -> DataFrame:
    """Fetch all listed workouts that are not in ``seen_ids``, and report failures."""
    listed_ids = list_ids(landing, lake).select(*WORKOUT)
    requests = listed_ids.join(
        seen_ids.select(*WORKOUT).distinct(), WORKOUT, "left_anti"
    )
    source = service or landing.table("workout_responses")
    results = fetch_documents(requests, source, policy, callers)
    lake.report(_FAILURES).overwrite(
        rebalance_for_write(_failures(results)), F.expr(BY_SUBJECT_BLOCK)
    )
    return results


def _failures(results: DataFrame) -> DataFrame:
    return results.filter("outcome <> 'fetched'").drop("body")


def open_ledger(landed_ledger: DataFrame, lake: Lake) -> Dataset:
    """Return the lake's ledger of seen workout ids, seeded from ``landed_ledger`` on first use."""
    ledger = lake.raw("workout_ledger")
    if not ledger.exists():
        record_ids(
            ledger,
            landed_ledger.selectExpr(
                "*", "'known' AS state", "int(NULL) AS field_count"
            ),
        )
    return ledger


def record_ids(ledger: Dataset, entries: DataFrame) -> None:
    """Append entries to the ledger, partitioned so that deleting ids rewrites little data."""
    append_and_compact(ledger, entries)


def workout_list_ids(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List each subject's workout ids from their latest sync with no missing pages."""
    return list_ids(Landing(spark, data_dir), Lake(spark, lake_dir))


def workout_detail_fetch(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    service: Service | None = None,
    policy: RetryPolicy | None = None,
    callers: int | None = None,
) -> DataFrame:
    """Fetch every listed workout not in the ledger, retrying on rate limits and expired tokens."""
    landing = Landing(spark, data_dir)
    seen_ids = landing.table("workout_ledger")
    return fetch_unseen(
        landing, Lake(spark, lake_dir), seen_ids, service, policy, callers
    )


def workout_incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    service: Service | None = None,
    policy: RetryPolicy | None = None,
    callers: int | None = None,
) -> DataFrame:
    """Archive and append the documents of unseen workouts, record their ids, and return the ledger.

    Ids whose fetch failed are not recorded. Use :class:`IncrementalIngest` directly to ingest
    without reading the ledger back.
    """
    ingest = IncrementalIngest(
        Landing(spark, data_dir), Lake(spark, lake_dir), service, policy, callers
    )
    ingest.take_new()
    return ingest.ledger.read().select(*WORKOUT, "state", "field_count").distinct()


class IncrementalIngest:
    """A single incremental run, whose cost scales with the data landed since the previous run.

    Each landed file is indexed once: the lake stores the ids listed in its pages and the workouts
    it has responses for. A run then processes only the subjects affected by new files, and reads
    only their ledger and archive partitions. Ids are recorded after the documents are written, and
    files are marked as processed last, so a run interrupted at any point is safe to restart.
    """

    def __init__(
        self,
        landing: Landing,
        lake: Lake,
        service: Service | None = None,
        policy: RetryPolicy | None = None,
        callers: int | None = None,
    ):
        def get_pending_arrivals(name: str) -> PendingArrivals:
            return PendingArrivals(landing, name, _progress_dataset(lake, name))

        self.landing, self.lake = landing, lake
        self.service = service
        self.policy = policy
        self.callers = callers
        self._calls = _progress_dataset(lake, "calls")
        self._answer_files = _progress_dataset(lake, "answer_files")
        self._forgetful = _progress_dataset(lake, "forgotten")
        self._failed = lake.report(_FAILURES)
        self.ledger, self._pages, self._answers = run_in_parallel(
            lake.spark,
            lambda: open_ledger(landing.table("workout_ledger"), lake),
            lambda: get_pending_arrivals("api_pages"),
            lambda: get_pending_arrivals("workout_responses"),
        )

    def take_new(self) -> None:
        """Fetch, store and record the listed workouts that are not in the ledger.

        With a ``service``, every previously failed id is retried. Without one, landed responses
        are replayed, and a failed id is retried only when a new response for it lands.
        """
        spark = self.lake.spark
        new_files = self._pages.files or self._answers.files
        if not (new_files or self.service or self._forgetful.partitions()):
            return
        calls = parse_listing_calls(self._pages.rows)
        response_index = self._answers.rows[[*WORKOUT, FILE_COLUMN]]
        subject_sources = [
            calls,
            response_index,
            self._forgetful.read(schema=_SUBJECTS_SCHEMA),
        ]
        if self.service:
            subject_sources.append(
                self._failed.read(schema=_FAILURES_SCHEMA).filter(
                    _RETRY_LATER_CONDITION
                )
            )

        def get_subjects_and_blocks() -> tuple[DataFrame, list[str]]:
            subjects = materialize(
                union_by_name(df[["subject_id"]] for df in subject_sources).distinct()
            )
            return subjects, collect_subject_blocks(subjects)

        (subjects, blocks), *_ = run_in_parallel(
            spark,
            get_subjects_and_blocks,
            lambda: self._pages.files and append_and_compact(self._calls, calls),
            lambda: self._answers.files
            and append_and_compact(self._answer_files, response_index.distinct()),
        )
        if blocks:
            self._take_from(subjects, blocks, calls.schema)
        if self._forgetful.partitions():
            self._forgetful.clear(_SUBJECTS_SCHEMA)
        run_in_parallel(spark, self._pages.settle, self._answers.settle)

    def _take_from(
        self, subjects: DataFrame, blocks: list[str], call_schema: StructType
    ) -> None:
        def read_subject_rows(dataset: Dataset, schema: StructType | str) -> DataFrame:
            return lookup(
                dataset.read(blocks, schema), subjects, ["subject_id"], "left_semi"
            )

        calls = read_subject_rows(self._calls, call_schema)
        syncs, listings = collect_listings(calls)
        prior_failures = read_subject_rows(self._failed, _FAILURES_SCHEMA).filter(
            "false" if self.service else _RETRY_LATER_CONDITION
        )
        deferred = prior_failures.join(self._answers.rows, WORKOUT, "left_anti")
        unseen_ids = _extract_listed_ids(listings)[WORKOUT].join(
            self.ledger.read(blocks), WORKOUT, "left_anti"
        )

        def fetch() -> DataFrame:
            requests = materialize(unseen_ids.join(deferred, WORKOUT, "left_anti"))
            source = self.service or self._landed_answers(requests, blocks)
            return fetch_documents(requests, source, self.policy, self.callers)

        # Take the run timestamp from the listing so that it stays the same after a restart.
        results, (listed_at,), _ = run_in_parallel(
            self.lake.spark,
            fetch,
            calls.selectExpr("max(unix_micros(fetched_at))").first,
            lambda: replace_subject_rows(
                self.lake.report(_SYNCS), subjects, blocks, syncs
            ),
        )
        completed = results.filter(f"NOT {_RETRY_LATER_CONDITION}")
        failures = deferred.unionByName(_failures(results))
        completed_blocks, _ = run_in_parallel(
            self.lake.spark,
            lambda: collect_subject_blocks(completed),
            lambda: replace_subject_rows(self._failed, subjects, blocks, failures),
        )
        if completed_blocks:
            timestamped = completed.withColumn(
                "fetched_at", F.timestamp_micros(F.lit(listed_at))
            )
            self._store(
                timestamped.withColumn("field_count", leaf_count(F.col("body"))),
                completed_blocks,
            )

    def _landed_answers(self, requests: DataFrame, blocks: list[str]) -> DataFrame:
        """Read only the landed files that contain a response to at least one of the requests."""
        index = self._answer_files.read(
            blocks, f"{_SUBJECTS_SCHEMA}, activity_id string, {FILE_COLUMN} string"
        )
        files = (
            index.join(requests, WORKOUT, "left_semi")
            .select(FILE_COLUMN)
            .distinct()
            .collect()
        )
        return self.landing.files("workout_responses", [file for (file,) in files])

    def _store(self, results: DataFrame, blocks: list[str]) -> None:
        has_min_fields = F.col("field_count") >= MIN_LEAF_FIELDS
        flattened = materialize(
            archive.flatten_documents(results.filter(has_min_fields))
        )
        snapshot = flattened.withColumn(
            archive.SNAPSHOT_COLUMN, F.col(archive.FETCHED_AT_COLUMN)
        )
        run_in_parallel(
            self.lake.spark,
            lambda: _append_missing(archive.snapshots(self.lake), snapshot, blocks),
            lambda: _append_missing(self.lake.raw("workouts"), flattened, blocks),
        )
        state = (
            F.when(has_min_fields, "stored")
            .when(~has_min_fields, "sparse")
            .otherwise("missing")
            .alias("state")
        )
        recorded_at = F.col("fetched_at").alias("recorded_at")
        record_ids(
            self.ledger, results.select(*WORKOUT, recorded_at, state, "field_count")
        )


def _progress_dataset(lake: Lake, name: str) -> Dataset:
    return lake.progress("workout_ingest", name)


def _append_missing(dataset: Dataset, documents: DataFrame, blocks: list[str]) -> None:
    if dataset.exists():
        existing = dataset.read(get_subject_partitions(dataset, blocks))
        documents = documents.join(existing, archive.DOCUMENT_KEY, "left_anti")
    partition = archive.by_subject_and_label(
        archive.snapshot_name(F.col(archive.FETCHED_AT_COLUMN))
    )
    dataset.append(rebalance_for_write(documents, partition), partition)


def find_edited_workouts(responses: DataFrame) -> DataFrame:
    """Return the workouts for which the service returned at least two distinct documents."""
    digests = readable_responses(responses).select(
        *WORKOUT, F.sha2("body", 256).alias("digest")
    )
    edit_flags = digests.groupBy(*WORKOUT).agg(
        F.expr("min(digest) <> max(digest) AS edited")
    )
    return edit_flags.filter("edited").select(*WORKOUT)


def delete_ledger_ids(lake: Lake, ledger: Dataset, workouts: DataFrame) -> int:
    """Delete all ledger rows for the given workouts, and return the number of rows deleted.

    The next run reprocesses the affected subjects even if no new data has landed for them.
    """
    block = F.expr(f"string({BY_SUBJECT_BLOCK})")
    matched_rows = lookup(
        ledger.read(collect_subject_blocks(workouts)), workouts, WORKOUT, "left_semi"
    )
    deleted_per_block = dict(matched_rows.groupBy(block).count().collect())
    if deleted_per_block:
        append_and_compact(
            _progress_dataset(lake, "forgotten"),
            matched_rows.select("subject_id").distinct(),
        )
        remaining_rows = lookup(
            ledger.read(deleted_per_block), workouts, WORKOUT, "left_anti"
        )
        ledger.replace_partitions(remaining_rows, block, emptied=deleted_per_block)
    return sum(deleted_per_block.values())


def ledger_forget_ids(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Delete edited workouts from the ledger so that the next run fetches them again."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    ledger = open_ledger(landing.table("workout_ledger"), lake)
    edited_workouts = materialize(
        find_edited_workouts(landing.table("workout_responses"))
    )
    lake.log("workout_ledger").add(
        removed_rows=delete_ledger_ids(lake, ledger, edited_workouts)
    )
    return (
        ledger.read()
        .groupBy(*WORKOUT)
        .agg(
            F.count("*").alias("occurrences"),
            F.min("recorded_at").alias("first_recorded_at"),
        )
    )
