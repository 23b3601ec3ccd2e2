"""Parse the HTML history exports, which include dislikes, votes and saves missing from the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.links import VideoSite, extract_channel_id, extract_content_id
from dayloom.functions.text import decode_entities, empty_to_null, first_match, strip
from dayloom.functions.times import parse_timestamp
from dayloom.plans.video.tables import ACTIVITY
from dayloom.session import materialize, run_in_parallel
from dayloom.sinks.lake import Lake
from dayloom.sources import html_cells
from dayloom.sources.landing import Landing

# CSS class of the div that contains a single event.
CELL_CLASS = "content-cell mdl-cell mdl-cell--6-col mdl-typography--body-1"

# Leading verbs of the supported event types.
VERBS = ("Liked", "Disliked", "Subscribed", "Voted", "Saved")

CELL_KEY = ["history_id", "cell_no", "subject_id"]


def extract_cells(histories: DataFrame) -> DataFrame:
    """Return one row per event cell in the given history exports, regardless of verb."""
    return html_cells.read_cells(histories.drop("exported_at"), "html_text", CELL_CLASS)


def _extract_verb(text: Column | str) -> Column:
    return first_match(text, f"^({'|'.join(VERBS)})")


def parse_events(cells: DataFrame) -> DataFrame:
    """Extract each cell's timestamp text, last content link and last channel link.

    ``activity_type`` is the cell's verb, or null if the verb is not in :data:`VERBS`.
    """
    site = VideoSite.of(cells.sparkSession)

    def get_link_title(link_col: str) -> Column:
        text = empty_to_null(strip(f"{link_col}.text"))
        return F.when(~text.startswith("http"), text)

    def get_last_link(links: Column) -> Column:
        return F.try_element_at(links, F.lit(-1))

    parsed = html_cells.parse_cell_html(cells, "cell").withColumns(
        {
            "channel": get_last_link(
                F.filter("links", lambda link: site.is_channel_url(link.url))
            ),
            "content": get_last_link(
                F.filter("links", lambda link: ~site.is_channel_url(link.url))
            ),
        }
    )
    return parsed.select(
        *CELL_KEY,
        _extract_verb(strip("text")).alias("activity_type"),
        empty_to_null(strip("trailing_text")).alias("published_text"),
        get_link_title("content").alias("content_title"),
        empty_to_null("content.url").alias("content_url"),
        get_link_title("channel").alias("channel_title"),
        empty_to_null("channel.url").alias("channel_url"),
    )


def wanted(events: DataFrame) -> DataFrame:
    """Filter to supported events, those whose verb is in :data:`VERBS`."""
    return events.filter("activity_type IS NOT NULL")


def build_activity_log(events: DataFrame) -> DataFrame:
    """Map history events to the activity table schema, deriving timestamps, ids and thumbnails."""
    content_id = extract_content_id("content_url")
    null_string = F.lit(None).cast("string")
    return events.withColumns(
        {
            "source": F.lit("HTML"),
            "published_at": parse_timestamp("published_text"),
            "content_id": content_id,
            "content_thumbnail": VideoSite.of(events.sparkSession).thumbnail_url(
                content_id
            ),
            "channel_id": extract_channel_id("channel_url"),
            "content_desc": null_string,
            "channel_desc": null_string,
            "channel_thumbnail": null_string,
        }
    ).select(*CELL_KEY, *ACTIVITY.value_names)


def extract_events(histories: DataFrame) -> DataFrame:
    """Extract supported events from the given history exports."""
    return wanted(parse_events(extract_cells(histories)))


def landed_events(landing: Landing) -> DataFrame:
    """Extract supported events from all landed history exports."""
    return extract_events(landing.spread("video_history"))


def extract(landing: Landing, lake: Lake) -> DataFrame:
    """Write supported events to the raw zone and the archive, and log how many were dropped."""
    events = materialize(parse_events(extract_cells(landing.spread("video_history"))))
    raw_events, _, dropped_count = run_in_parallel(
        lake.spark,
        lambda: lake.raw("video_history").overwrite(wanted(events)),
        lambda: lake.archive("video_history").overwrite(wanted(events)),
        events.filter("activity_type IS NULL").count,
    )
    lake.log("video_history").add(dropped_cells=dropped_count)
    return raw_events


def transform(lake: Lake) -> None:
    """Transform the raw events into the clean activity log."""
    lake.clean("video_history").overwrite(
        build_activity_log(lake.raw("video_history").read())
    )


def video_history_extract(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Extract likes, dislikes, subscriptions, votes and saves from all HTML history exports."""
    return extract(Landing(spark, data_dir), Lake(spark, lake_dir))


def video_history_log(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a clean activity log with timestamps, ids and thumbnails from the history exports."""
    log = build_activity_log(landed_events(Landing(spark, data_dir)))
    return Lake(spark, lake_dir).clean("video_history").overwrite(log)


def history_verb_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history cells by leading text, showing which event types are kept or dropped."""
    cells = extract_cells(Landing(spark, data_dir).spread("video_history"))
    raw_counts = cells.groupBy(
        "subject_id", html_cells.leading_text("cell").alias("lead")
    ).count()
    return (
        raw_counts.withColumn("lead_text", strip(decode_entities(F.array("lead"))[0]))
        .groupBy("lead_text")
        .agg(
            F.sum("count").alias("cells"),
            F.count_distinct("subject_id").alias("subjects"),
        )
        .withColumn("kept", _extract_verb("lead_text").isNotNull())
    )
