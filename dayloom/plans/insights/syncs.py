"""Sync status report for the paginated feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.plans.video.feeds import collect_feeds, feed_responses
from dayloom.plans.workouts.ingest import collect_listings, parse_listing_calls
from dayloom.session import run_in_parallel
from dayloom.sources.landing import Landing


def feed_sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed sync's status (complete, empty or failed) and the page where it ended."""
    landing = Landing(spark, data_dir)
    workouts, videos = run_in_parallel(
        spark,
        lambda: collect_listings(parse_listing_calls(landing.table("api_pages"))),
        lambda: collect_feeds(feed_responses(landing)),
    )
    return workouts.syncs.union(videos.syncs)
