"""Table specs for journal moods and tags."""

from __future__ import annotations

from dayloom.operators.constraints import Field, TableSpec, text, unsigned_field
from dayloom.sinks.table import BY_SUBJECT_BLOCK, by_subject_and_month

MOOD = TableSpec(
    "journal_mood",
    (Field("subject_id", "bigint"), Field("date_time", "timestamp")),
    (
        unsigned_field("mood_score", 8, required=True),
        text("mood_category", 20, required=True),
        text("note_title"),
        text("note"),
    ),
    by_subject_and_month("date_time"),
)
TAG = TableSpec(
    "journal_activity",
    (Field("subject_id", "bigint"), Field("id", "bigint")),
    (Field("date_time", "timestamp", required=True), text("activities", 50)),
    BY_SUBJECT_BLOCK,
    parent=MOOD,
)
