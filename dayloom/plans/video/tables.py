"""Schema and partitioning of the video activity table."""

from __future__ import annotations

from dayloom.operators.constraints import Field, TableSpec, text
from dayloom.sinks.table import by_subject_and_month

# The id includes the event timestamp, so the key determines the month partition.
ACTIVITY = TableSpec(
    "video_activity",
    (Field("subject_id", "bigint"), text("id")),
    (
        text("source", 10),
        text("activity_type", 12),
        Field("published_at", "timestamp", required=True),
        text("content_id", 20),
        text("content_title"),
        text("content_desc"),
        text("content_url", 255),
        text("content_thumbnail", 255),
        text("channel_id", 30),
        text("channel_title", 60),
        text("channel_desc"),
        text("channel_url", 255),
        text("channel_thumbnail", 255),
    ),
    by_subject_and_month("published_at"),
    order=("history_id", "cell_no", "item_no"),
)
