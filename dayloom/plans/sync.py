"""Fetch from the live workout and video APIs into the landing zone for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.plans.workouts.documents import WORKOUT, readable_responses
from dayloom.plans.workouts.ingest import WORKOUT_FEED, fetch_unseen, open_ledger
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.inbox import assign_next_ids
from dayloom.sources.landing import Landing
from dayloom.sources.pages import FEED_KEY, SYNC_KEY
from dayloom.sources.services import RetryPolicy, Service, paginate_feeds

API_CONCURRENCY = 8


def next_syncs(landed: DataFrame, new_feeds: DataFrame | None = None) -> DataFrame:
    """Return the next ``sync_no`` for each subject and feed in ``landed`` or ``new_feeds``."""
    known_syncs = landed.select(*SYNC_KEY)
    if new_feeds is not None:
        known_syncs = known_syncs.union(new_feeds.select(*FEED_KEY, F.lit(0)))
    return known_syncs.groupBy(*FEED_KEY).agg(F.expr("max(sync_no) + 1 AS sync_no"))


def sync_feeds(
    syncs: DataFrame,
    landed: DataFrame,
    output_dir: str,
    service: Service,
    policy: RetryPolicy | None = None,
    concurrency: int = API_CONCURRENCY,
) -> DataFrame:
    """Fetch the feeds in ``syncs``, append all responses to ``output_dir``, and return them.

    Rows are written as Parquet with the schema of ``landed`` and continue its response ID sequence.
    ``concurrency`` tasks run in parallel, each paginating one feed at a time, because each page
    request depends on the previous response. Feeds are partitioned by subject so that no two tasks
    refresh the same token.
    """
    partitioned_syncs = syncs.repartition(
        concurrency, "subject_id"
    ).sortWithinPartitions(*FEED_KEY)
    responses = paginate_feeds(
        partitioned_syncs, [WORKOUT_FEED], service, policy or RetryPolicy()
    )
    return _append_responses(
        materialize(responses), [*SYNC_KEY, "page_no", "attempt"], landed, output_dir
    )


def sync_workouts(
    landing: Landing,
    lake: Lake,
    service: Service,
    policy: RetryPolicy | None = None,
    concurrency: int = API_CONCURRENCY,
) -> DataFrame:
    """Fetch listed workouts not yet in the landing zone or ledger, and append the responses."""
    landed = landing.table("workout_responses")
    ledger = open_ledger(landing.table("workout_ledger"), lake).read()
    seen = ledger.select(*WORKOUT).union(readable_responses(landed).select(*WORKOUT))
    responses = (
        fetch_unseen(landing, lake, seen, service, policy, concurrency)
        .filter("calls > 0")
        .withColumnsRenamed({"calls": "attempt", "last_status": "http_status"})
        .withColumn("fetched_at", F.current_timestamp())
    )
    return _append_responses(
        responses, WORKOUT, landed, landing.path("workout_responses")
    )


def _append_responses(
    responses: DataFrame, order: list[str], landed: DataFrame, output_dir: str
) -> DataFrame:
    rows = assign_next_ids(responses, order, landed).select(*landed.columns)
    rows.write.mode("append").parquet(output_dir)
    return rows
