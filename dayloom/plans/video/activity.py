"""Merge the history exports and API feeds into one activity log and load the activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.times import format_iso_timestamp
from dayloom.operators.columns import union_by_name
from dayloom.operators.constraints import simulate_load, names
from dayloom.operators.keyed import last_per_key, lookup
from dayloom.plans.video import feeds, history
from dayloom.plans.video.tables import ACTIVITY
from dayloom.session import map_in_parallel, materialize, run_in_parallel
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing


def enrich_log(log: DataFrame, likes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Enrich history rows with the titles, descriptions and thumbnails found only in the feeds.

    A liked video takes its title from its first like and its description from the last. Channels
    are joined on title, because history rows may have no other channel identifier.
    """
    content_key = ["subject_id", "content_id"]
    channel_key = ["subject_id", "channel_title"]
    detail_cols = ["channel_desc", "channel_thumbnail"]
    content_lookup = likes.groupBy(*content_key).agg(
        F.min_by(F.struct("content_title"), "item_no").alias("first_like"),
        F.max_by("content_desc", "item_no").alias("content_desc"),
    )
    channel_lookup = last_per_key(
        subscriptions.select(*channel_key, "item_no", *detail_cols),
        channel_key,
        ["item_no"],
    )
    enriched = lookup(
        log.drop("content_desc", *detail_cols), content_lookup, content_key
    )
    enriched = lookup(enriched, channel_lookup.drop("item_no"), channel_key)
    title = F.expr(
        "IF(activity_type = 'Liked' AND first_like IS NOT NULL,"
        " first_like.content_title, content_title)"
    )
    return enriched.withColumn("content_title", title).drop("first_like")


def drop_overlapping_events(*sources: DataFrame) -> list[DataFrame]:
    """Anti-join each source after the first against all earlier ones on subject and timestamp."""
    join_key = ["subject_id", "published_at"]
    return [
        lookup(
            source,
            union_by_name(
                earlier.select(*join_key) for earlier in sources[:index]
            ).distinct(),
            join_key,
            "left_anti",
        )
        for index, source in enumerate(sources)
        if index
    ]


def merge_activity(
    log: DataFrame, likes: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Union the enriched log with feed-only events, including an ``id`` and ordering columns."""
    sources = (log, likes, subscriptions)
    merged = union_by_name([enrich_log(*sources), *drop_overlapping_events(*sources)])
    event_id = F.concat(
        "activity_type",
        format_iso_timestamp("published_at"),
        F.concat_ws("", "content_id", "channel_id"),
    )
    return merged.withColumn("id", event_id).select(
        *names(ACTIVITY.fields), *ACTIVITY.order
    )


def clean_sources(landing: Landing) -> list[DataFrame]:
    """Return the cleaned history log, likes and subscriptions, parsing each only once."""

    def read_feeds() -> list[DataFrame]:
        items = materialize(
            feeds.landed_items(landing, feeds.LIKES, feeds.SUBSCRIPTIONS)
        )
        return [feeds.clean_likes(items), feeds.clean_subscriptions(items)]

    def read_history() -> DataFrame:
        return materialize(history.build_activity_log(history.landed_events(landing)))

    log, feed_dfs = run_in_parallel(landing.spark, read_history, read_feeds)
    return [log, *feed_dfs]


def activity_table(landing: Landing, *columns: str) -> DataFrame:
    """Simulate a load of the activity table and return its keys, timestamps and ``columns``."""
    return simulate_load(
        merge_activity(*clean_sources(landing)), ACTIVITY.only(*columns)
    )


def _stage_activity(lake: Lake, sources: list[DataFrame]) -> DataFrame:
    # orderBy samples its input, so materialize first to avoid computing the merge twice.
    sorted_activity = materialize(merge_activity(*sources)).orderBy(
        "subject_id", F.desc("published_at"), *ACTIVITY.order
    )
    return lake.clean(ACTIVITY.name).overwrite(sorted_activity)


def extract(landing: Landing, lake: Lake) -> None:
    """Extract the feeds and the history in parallel, as they are independent."""
    map_in_parallel(
        lake.spark, lambda source: source.extract(landing, lake), (feeds, history)
    )


def transform(lake: Lake) -> None:
    """Clean the raw feeds and the raw history."""
    map_in_parallel(lake.spark, lambda source: source.transform(lake), (feeds, history))


def merge(lake: Lake) -> None:
    """Merge the three clean sources and stage the result, sorted newest first per subject."""
    sources = ("history", feeds.LIKES, feeds.SUBSCRIPTIONS)
    _stage_activity(lake, [lake.clean(f"video_{source}").read() for source in sources])


def video_activity_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich the history log from the feeds, add feed-only events, and assign each row an id."""
    staged = _stage_activity(
        Lake(spark, lake_dir), clean_sources(Landing(spark, data_dir))
    )
    return staged.drop(*ACTIVITY.order)


def video_activity_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the video activity table from feeds and history, deduplicating overlapping exports."""
    lake = Lake(spark, lake_dir)
    merged = merge_activity(*clean_sources(Landing(spark, data_dir)))
    # The target table does not preserve row order, so skip the sort when staging.
    return lake.load(ACTIVITY, lake.clean(ACTIVITY.name).overwrite(merged))
