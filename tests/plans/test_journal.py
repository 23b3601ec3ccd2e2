import csv
import io

import pytest

from dayloom.functions.text import normalize_name
from dayloom.plans.journal import entries
from dayloom.plans.journal.tables import TAG
from tests.builders import entry, with_sequential_ids
from tests.support import at, land, collect_sorted_rows, sample_rows

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def sample_records():
    """Parse sample uploads with csv.reader in landing order, keeping rows with 5+ non-empty fields."""
    records = []
    files = (
        row
        for row in sample_rows(SCALE, "sheet_files")
        if row["file_name"] == "journal.csv"
    )
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        buffer = io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
        header, *rows = filter(None, csv.reader(buffer))
        for record_no, row in enumerate(rows, 1):
            fields = dict(zip(map(normalize_name, header), row))
            if sum(map(bool, row)) >= 5:
                values = (
                    fields.get(name.removesuffix("_text")) or None
                    for name in entries.TEXT_COLUMNS
                )
                records.append(
                    (file["file_id"], record_no, file["subject_id"], *values)
                )
    return records


def test_mood_is_loaded_from_first_entry_and_tags_from_all_entries(
    spark, landing, lake
):
    journal_entries = [
        entry("2024-06-01", "3:04 pm", "4-good", "walk |  | walk"),
        entry("2024-06-01", "3:04 pm", "2-bad", "work"),
        entry("2024-06-02", "1:00 pm", "good", "lost"),
        entry("2024-06-02", "1:00 pm", "3-meh", "lost too"),
        entry("2024-06-03", "13:00", "3-meh", "untimed"),
        entry("2024-10-27", "1:30 am", "300 - so-so", "x" * 60),
    ]
    land(landing, "journal_entries", with_sequential_ids("entry_id", journal_entries))
    data_dir = str(landing)
    moods_df = entries.journal_moods_load(spark, data_dir, lake.root)
    assert collect_sorted_rows(
        moods_df, "date_time", "mood_score", "mood_category"
    ) == [
        (at("2024-06-01 14:04"), 4, "good"),
        (at("2024-10-27 00:30"), 255, " so-so"),
    ]
    assert collect_sorted_rows(
        entries.journal_tags_load(spark, data_dir, lake.root), "id", "activities"
    ) == [
        (1, "walk"),
        (2, None),
        (3, "walk"),
        (4, "work"),
        (8, "x" * 50),
    ]
    assert collect_sorted_rows(
        entries.foreign_key_orphans(spark, data_dir), "id", "reason", "parent_entry_id"
    ) == [
        (5, "parent_rejected", 3),
        (6, "parent_rejected", 3),
        (7, "no_time", None),
    ]
    assert collect_sorted_rows(lake.quarantine(TAG.name).read(), "id") == [
        (5,),
        (6,),
        (7,),
    ]
