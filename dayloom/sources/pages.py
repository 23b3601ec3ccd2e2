"""Reassemble landed responses from paginated APIs, handling retries and incomplete syncs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.columns import filter_not_null
from dayloom.operators.keyed import first_per_key, last_per_key, lookup

FEED_KEY = ["subject_id", "feed"]
SYNC_KEY = [*FEED_KEY, "sync_no"]

PAGE_SIZE = 50
MAX_LINKED_PAGES = 200

COMPLETE = "complete"
EMPTY = "empty"
FAILED = "failed"


class Feeds(NamedTuple):
    """The outcomes of all ``syncs``, and the ``pages`` of each feed's latest usable sync."""

    syncs: DataFrame
    pages: DataFrame


def get_successful_pages(responses: DataFrame, content: Column) -> DataFrame:
    """Return each page's first successful response whose body parses to a non-null ``content``."""
    parsed = responses.filter("http_status = 200 AND page_no >= 1").select(
        *SYNC_KEY, "page_no", "response_id", "fetched_at", content.alias("content")
    )
    return first_per_key(
        filter_not_null(parsed, "content"), [*SYNC_KEY, "page_no"], ["response_id"]
    )


def compute_sync_outcomes(
    responses: DataFrame, successful_pages: DataFrame
) -> DataFrame:
    """Return one row per sync with its ``status`` and either ``last_page`` or ``missing_page``.

    ``successful_pages`` provides each page's ``is_last`` flag and number of ``entries``.
    Page 1 is always expected, as is the page after each successful one. A sync has failed if an
    expected page is missing and no earlier page is marked as last. This takes two aggregations
    regardless of the number of pages.
    """
    expected_pages = responses.selectExpr(*SYNC_KEY, "1L AS page_no").union(
        successful_pages.selectExpr(*SYNC_KEY, "page_no + 1L")
    )
    pages = (
        successful_pages.select(*SYNC_KEY, "page_no", "is_last", "entries")
        .unionByName(expected_pages, allowMissingColumns=True)
        .groupBy(*SYNC_KEY, "page_no")
        .agg(F.max("is_last").alias("is_last"), F.max("entries").alias("entries"))
    )
    sync_stats = pages.groupBy(*SYNC_KEY).agg(
        F.expr("min(page_no) FILTER (WHERE is_last IS NULL) AS gap"),
        F.expr("min(page_no) FILTER (WHERE is_last) AS end"),
        F.expr("min(page_no) FILTER (WHERE entries > 0) AS filled"),
    )
    return sync_stats.selectExpr(
        *SYNC_KEY,
        f"IF(end < gap, IF(filled <= end, '{COMPLETE}', '{EMPTY}'), '{FAILED}') AS status",
        "int(IF(end < gap, end, NULL)) AS last_page",
        "int(IF(end < gap, NULL, gap)) AS missing_page",
    )


def get_latest_pages(pages: DataFrame, usable_syncs: DataFrame) -> DataFrame:
    """Return the pages of each feed's latest sync in ``usable_syncs``, up to its last page."""
    latest = last_per_key(
        usable_syncs.select(*SYNC_KEY, "last_page"), FEED_KEY, ["sync_no"]
    )
    return get_sync_pages(pages, latest)


def get_sync_pages(pages: DataFrame, syncs: DataFrame) -> DataFrame:
    """Return the pages of the given syncs, up to the last page of each."""
    last_pages = syncs.select(*SYNC_KEY, "last_page")
    return (
        lookup(pages, last_pages, SYNC_KEY, "inner")
        .filter("page_no <= last_page")
        .drop("last_page")
    )
