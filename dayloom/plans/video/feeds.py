"""Extract the likes, subscriptions and channels feeds from token-paginated API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.json_text import has_min_leaves, parse_json_object
from dayloom.functions.links import VideoSite
from dayloom.functions.text import defang_urls, empty_to_null, escape_formula
from dayloom.functions.times import HOUR, parse_timestamp, seconds_between
from dayloom.operators.columns import (
    flatten_structs,
    normalize_columns,
    quote_identifier,
    union_by_name,
)
from dayloom.operators.constraints import Field, TableSpec, text
from dayloom.operators.flatten import (
    explode_fields,
    find_name_collisions,
    flatten_json_paths_fast,
    normalize_field_names,
)
from dayloom.operators.keyed import lookup
from dayloom.session import map_in_parallel, materialize, run_in_parallel
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import BY_SUBJECT_BLOCK, Table
from dayloom.sources import pages
from dayloom.sources.landing import Landing
from dayloom.sources.pages import FEED_KEY, SYNC_KEY, Feeds

LIKES = "likes"
SUBSCRIPTIONS = "subs"
CHANNELS = "channels"
VIDEO_FEEDS = (LIKES, SUBSCRIPTIONS, CHANNELS)

MIN_LEAF_FIELDS = 5
CACHE_TTL_SECONDS = 48 * HOUR

# Thumbnail sizes, largest first.
THUMBNAIL_SIZES = ("maxres", "standard", "high", "medium", "default")

_PAGE_SCHEMA = "struct<nextPageToken: string, items: array<struct<kind: string>>>"
_ITEM_SCHEMA = (
    "struct<kind: string, id: string, snippet: struct<publishedAt: string, title: string,"
    " description: string, resourceId: struct<videoId: string, channelId: string>,"
    " videoOwnerChannelId: string, videoOwnerChannelTitle: string, thumbnails: struct<"
    + ", ".join(f"{size}: struct<url: string, width: int>" for size in THUMBNAIL_SIZES)
    + ">>>"
)
_ARCHIVE = TableSpec(
    "video_items",
    (Field("subject_id", "bigint"), text("feed"), Field("item_no", "int")),
    (
        Field("sync_no", "int"),
        Field("fields", "map<string,string>"),
        Field("kinds", "array<string>"),
    ),
    BY_SUBJECT_BLOCK,
)


def parse_page_metadata(responses: DataFrame) -> DataFrame:
    """Return each successful page's ``entries`` count and ``is_last`` flag, without its body."""
    within_limit = responses.filter(F.col("page_no") <= pages.MAX_LINKED_PAGES)
    return materialize(
        pages.get_successful_pages(
            within_limit, parse_json_object(F.col("body"), _PAGE_SCHEMA)
        ).selectExpr(
            *SYNC_KEY,
            "page_no",
            "response_id",
            "fetched_at",
            "coalesce(array_size(content.items), 0) AS entries",
            f"page_no = {pages.MAX_LINKED_PAGES} OR coalesce(content.nextPageToken, '') = ''"
            " AS is_last",
        )
    )


def collect_feeds(responses: DataFrame) -> Feeds:
    """Find the pages of each subject's latest complete feed syncs, without shuffling bodies."""
    metadata = parse_page_metadata(responses)
    syncs = pages.compute_sync_outcomes(responses, metadata)
    return Feeds(
        syncs,
        pages.get_latest_pages(
            metadata, syncs.filter(F.col("status") == pages.COMPLETE)
        ),
    )


def extract_feed_items(
    feed_pages: DataFrame, responses: DataFrame, all_fields: bool = False
) -> DataFrame:
    """Return one numbered, flattened row per non-stub item, with its description sanitized.

    Fields used by downstream tables become columns. ``all_fields`` adds every field of the item,
    in the format returned by :func:`dayloom.operators.flatten.flatten_json_paths`.
    """
    # A sync has at most 200 pages, so every window partition is small.
    page_window = Window.partitionBy(*SYNC_KEY).orderBy("page_no")
    offset = F.sum("entries").over(page_window) - F.col("entries")
    bodies = responses.filter("http_status = 200").select("response_id", "body")
    items = (
        bodies.join(
            feed_pages.select(*SYNC_KEY, "response_id", offset.alias("before")),
            "response_id",
        )
        .dropDuplicates(["response_id"])
        .select(
            *SYNC_KEY,
            "before",
            F.posexplode(F.from_json("body", "items array<string>").items),
        )
        .filter(
            F.col("col").startswith("{") & has_min_leaves(F.col("col"), MIN_LEAF_FIELDS)
        )
        .withColumn("item", parse_json_object(F.col("col"), _ITEM_SCHEMA))
        .selectExpr(
            *FEED_KEY,
            "int(before + pos + 1) AS item_no",
            "sync_no",
            "item.*",
            "col AS json",
        )
    )
    flattened = normalize_columns(flatten_structs(items))
    flattened = flattened.withColumn(
        "snippet.description", _sanitize_description(_snippet("description"))
    )
    if all_fields:
        sanitized_fields = F.transform_values("fields", _sanitize_field)
        flattened = flatten_json_paths_fast(flattened, "json").withColumn(
            "fields", sanitized_fields
        )
    return flattened.drop("json")


def _sanitize_description(description: Column) -> Column:
    return escape_formula(defang_urls(description))


def _sanitize_field(path: Column, value: Column) -> Column:
    return F.when(
        path == "/snippet/description", _sanitize_description(value)
    ).otherwise(value)


def _snippet(path: str) -> Column:
    return F.col(quote_identifier(f"snippet.{path}"))


def _text(path: str) -> Column:
    return empty_to_null(_snippet(path))


def _best_thumbnail() -> Column:
    return F.coalesce(*(_text(f"thumbnails.{size}.url") for size in THUMBNAIL_SIZES))


def _to_activity_rows(
    items: DataFrame, feed: str, activity_type: str, **columns: Column
) -> DataFrame:
    return items.filter(F.col("feed") == feed).select(
        "subject_id",
        "item_no",
        F.lit("API").alias("source"),
        F.lit(activity_type).alias("activity_type"),
        parse_timestamp(_snippet("published_at")).alias("published_at"),
        *(column.alias(name) for name, column in columns.items()),
    )


def clean_likes(items: DataFrame) -> DataFrame:
    """Convert the likes feed's items to activity rows."""
    site = VideoSite.of(items.sparkSession)
    content_id = _text("resource_id.video_id")
    channel_id = _text("video_owner_channel_id")
    return _to_activity_rows(
        items,
        LIKES,
        "Liked",
        content_id=content_id,
        content_title=_text("title"),
        content_desc=_text("description"),
        content_url=site.content_url(content_id),
        content_thumbnail=_best_thumbnail(),
        channel_id=channel_id,
        channel_title=_text("video_owner_channel_title"),
        channel_url=site.channel_url(channel_id),
    )


def clean_subscriptions(items: DataFrame) -> DataFrame:
    """Convert the subscriptions feed's items to activity rows."""
    channel_id = _text("resource_id.channel_id")
    return _to_activity_rows(
        items,
        SUBSCRIPTIONS,
        "Subscribed",
        channel_id=channel_id,
        channel_title=_text("title"),
        channel_desc=_text("description"),
        channel_url=VideoSite.of(items.sparkSession).channel_url(channel_id),
        channel_thumbnail=_best_thumbnail(),
    )


def feed_responses(landing: Landing, *feeds: str) -> DataFrame:
    """Return the landed responses for the given feeds, defaulting to all video feeds."""
    return landing.table("api_pages").filter(
        F.col("feed").isin(*(feeds or VIDEO_FEEDS))
    )


def landed_items(landing: Landing, *feeds: str) -> DataFrame:
    """Extract the items of the given feeds, defaulting to all video feeds."""
    responses = feed_responses(landing, *feeds)
    return extract_feed_items(collect_feeds(responses).pages, responses)


def feed_archive(lake: Lake, feed: str) -> Table:
    """Return the archive of each subject's latest complete snapshot, with item fields by path."""
    return Table(lake.archive(f"video_{feed}", "parquet"), _ARCHIVE)


def extract(landing: Landing, lake: Lake) -> DataFrame:
    """Report every sync's outcome, and write each feed to its raw table and archive.

    If a subject's feed has no complete sync, its archived snapshot is left unchanged.
    """
    responses = feed_responses(landing)
    feeds = collect_feeds(responses)
    items = materialize(extract_feed_items(feeds.pages, responses, all_fields=True))

    def write_feed(feed: str) -> None:
        feed_items, feed_pages = (
            df.filter(F.col("feed") == feed) for df in (items, feeds.pages)
        )
        run_in_parallel(
            lake.spark,
            lambda: lake.raw(f"video_{feed}").overwrite(
                feed_items.drop("fields", "kinds")
            ),
            lambda: feed_archive(lake, feed).replace_groups(
                feed_pages, FEED_KEY, feed_items
            ),
        )

    run_in_parallel(
        lake.spark,
        lambda: lake.report("video_syncs").overwrite(feeds.syncs),
        lambda: map_in_parallel(lake.spark, write_feed, VIDEO_FEEDS),
    )
    return items


def transform(lake: Lake) -> None:
    """Clean the raw likes and subscriptions."""
    cleaners = {
        f"video_{LIKES}": clean_likes,
        f"video_{SUBSCRIPTIONS}": clean_subscriptions,
    }
    lake.overwrite_all(
        {
            lake.clean(name): clean(lake.raw(name).read())
            for name, clean in cleaners.items()
        }
    )


def video_api_extract(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Extract items from each subject's latest complete likes, subscriptions and channels syncs."""
    return extract(Landing(spark, data_dir), Lake(spark, lake_dir)).select(
        *FEED_KEY,
        "item_no",
        "sync_no",
        _snippet("published_at").alias("published_text"),
        _snippet("title").alias("title"),
        _snippet("description").alias("description"),
    )


def video_feed_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive all video feed item fields, including unused ones, and return one row per field.

    Fields whose normalized names collide within an item are all returned and reported as collisions.
    """
    lake = Lake(spark, lake_dir)
    extract(Landing(spark, data_dir), lake)
    archived = union_by_name(feed_archive(lake, feed).read() for feed in VIDEO_FEEDS)
    lake.report("video_field_clashes").overwrite(
        find_name_collisions(archived, *FEED_KEY, "item_no")
    )
    return explode_fields(
        normalize_field_names(archived, strict=False), *SYNC_KEY, "item_no"
    ).select(
        *FEED_KEY,
        "item_no",
        "column_name",
        "sync_no",
        "kind",
        "text_value",
        "number_value",
    )


def video_likes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Convert the likes feed to clean activity rows, with URLs and the largest thumbnail."""
    likes = clean_likes(landed_items(Landing(spark, data_dir), LIKES))
    return Lake(spark, lake_dir).clean(f"video_{LIKES}").overwrite(likes)


def video_subscriptions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Convert the subscriptions feed to clean activity rows, with URLs and thumbnails."""
    subscriptions = clean_subscriptions(
        landed_items(Landing(spark, data_dir), SUBSCRIPTIONS)
    )
    return (
        Lake(spark, lake_dir).clean(f"video_{SUBSCRIPTIONS}").overwrite(subscriptions)
    )


def store_feed_snapshots(responses: DataFrame, lake: Lake) -> None:
    """Store each feed's latest complete snapshot and the time its last page was fetched."""
    snapshot_pages = materialize(collect_feeds(responses).pages)
    lake.raw("video_copy_items").overwrite(
        extract_feed_items(snapshot_pages, responses)
    )
    snapshot_times = snapshot_pages.groupBy(*SYNC_KEY).agg(
        F.max("fetched_at").alias("snapshot_ts")
    )
    lake.raw("video_copies").overwrite(snapshot_times)


def get_snapshot_ages(
    lake: Lake, now: Column, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Return the stored snapshots with their ``age_seconds`` and a TTL-based ``fresh`` flag."""
    snapshots = lake.raw("video_copies").read()
    with_age = snapshots.withColumn("age_seconds", seconds_between("snapshot_ts", now))
    return with_age.withColumn("fresh", F.col("age_seconds") < ttl_seconds)


def read_fresh_items(
    lake: Lake, now: Column, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Read the items of unexpired snapshots, which can be reused without an API call."""
    fresh_snapshots = get_snapshot_ages(lake, now, ttl_seconds).filter("fresh")
    return lookup(
        lake.raw("video_copy_items").read(), fresh_snapshots, SYNC_KEY, "left_semi"
    )


def fresh_snapshots(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report whether each subject's video feed snapshots can be reused or must be refetched.

    Ages are measured from the latest landed response, not the wall clock, to be reproducible.
    """
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    responses = feed_responses(landing)
    store_feed_snapshots(responses, lake)
    now = landing.table("api_pages").select(F.max("fetched_at")).scalar()
    item_counts = (
        read_fresh_items(lake, now)
        .groupBy(*FEED_KEY)
        .agg(F.count("*").alias("served_items"))
    )
    return (
        responses.select(*FEED_KEY)
        .distinct()
        .join(get_snapshot_ages(lake, now), FEED_KEY, "left")
        .join(item_counts, FEED_KEY, "left")
        .fillna({"fresh": False, "served_items": 0})
    )
