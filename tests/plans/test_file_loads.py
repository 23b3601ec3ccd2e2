"""Test the jobs that ingest export files: the full load, publishing and cached extracts."""

import pytest

from dayloom.plans.health import exports
from dayloom.plans.warehouse.cached import cached_extract_runs
from tests import builders
from tests.builders import (
    health_export,
    journal,
    with_sequential_ids,
    page,
    sheet,
    upload,
)
from tests.support import land, land_empty_zone, collect_sorted_rows


@pytest.fixture(scope="module")
def zone(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("files")
    land_empty_zone(landing_dir)
    health_exports = [
        health_export("2024-06-02", (10, 5), (11, 6)),
        health_export("2024-06-03", (10, 70000)),
        health_export("2024-06-04", (10, 9), whole=False),
    ]
    uploads = [
        sheet("2024-06-02", (1, 1), (2, 2)),
        sheet("2024-06-03", (2, 0.5), (None, 3)),
        upload("spend.xlsm", b"not a workbook"),
        journal("2024-06-02", "4-good", "unscored"),
    ]
    land(
        landing_dir, "health_exports", with_sequential_ids("export_id", health_exports)
    )
    land(landing_dir, "sheet_files", with_sequential_ids("file_id", uploads))
    land(
        landing_dir,
        "spend_rows",
        with_sequential_ids("row_id", [*map(builders.spend_line, (1, 2, 3))]),
    )
    return str(landing_dir)


def test_unexpired_cache_is_reused_and_failed_run_preserves_cache(spark, landing, lake):
    health_exports = [
        health_export("2024-06-01 00:00", (10, 1), whole=False),
        health_export("2024-06-01 01:00", (10, 2), (11, 2)),
        health_export("2024-06-02 01:00", (10, 3), whole=False),
        health_export("2024-06-03 00:59", (10, 4)),
        health_export("2024-06-03 01:00", (10, 5)),
        health_export("2024-06-09 00:00", (10, 6), whole=False),
    ]
    payload = {"items": [builders.feed_item("time", "title", "description")] * 3}
    api_pages = [
        page("likes", 1, {}),
        page("likes", 1, payload, sync_no=2),
        page("subs", 1, payload, 500),
    ]
    uploads = [
        sheet("2024-06-01"),
        journal("2024-06-01", "4-good"),
        sheet("2024-06-02", (1, 1)),
    ]
    land(landing, "health_exports", with_sequential_ids("export_id", health_exports))
    land(landing, "api_pages", with_sequential_ids("response_id", api_pages))
    land(landing, "sheet_files", with_sequential_ids("file_id", uploads))
    land(
        landing,
        "video_history",
        with_sequential_ids("history_id", [builders.history("Liked", "Seen")] * 2),
    )
    runs_df = cached_extract_runs(spark, str(landing), lake.root)
    assert collect_sorted_rows(runs_df.drop("subject_id", "run_at")) == [
        ("health", 1, "failed", None, 0),
        ("health", 2, "extracted", 2, 2),
        ("health", 3, "reused", 2, 2),
        ("health", 4, "reused", 2, 2),
        ("health", 5, "extracted", 5, 1),
        ("health", 6, "failed", None, 0),
        ("history", 1, "extracted", 1, 1),
        ("history", 2, "reused", 1, 1),
        ("journal", 2, "extracted", 2, 1),
        ("likes", 1, "failed", None, 0),
        ("likes", 2, "extracted", 2, 3),
        ("spend", 1, "extracted", 1, 0),
        ("spend", 3, "reused", 1, 0),
        ("subs", 1, "failed", None, 0),
    ]
    assert collect_sorted_rows(lake.raw(exports.RAW_RECORDS).read(), "value_text") == [
        ("5",)
    ]
    assert lake.report("extract_failures").read().dropna().count() == 4


def test_record_history_deduplicates_across_overlapping_exports(spark, landing):
    health_exports = [
        health_export("2024-06-03", (11, 2), (10, 1)),
        health_export("2024-06-02", (10, 1), (10, 1)),
        health_export("2024-06-04", (12, 3), whole=False),
        {**health_export("2024-06-02", (10, 4)), "subject_id": 2},
        {**health_export("2024-06-03"), "subject_id": 2},
    ]
    land(landing, "health_exports", with_sequential_ids("export_id", health_exports))
    history_df = exports.health_record_history(spark, str(landing))
    assert collect_sorted_rows(
        history_df, "export_id", "record_no", *history_df.columns[-5:]
    ) == [
        (1, 1, "2", 1, 1, 1, True),
        (2, 1, "1", 1, 1, 2, True),
        (2, 2, "1", 2, 2, 1, False),
        (4, 1, "4", 1, 4, 1, False),
    ]
