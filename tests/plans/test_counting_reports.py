"""Test the count, source selection and grouping reports against hand-computed results."""

from dayloom.plans.health.quality import health_type_counts
from dayloom.plans.health.records import health_best_source
from dayloom.plans.video.channels import channel_identity_groups
from dayloom.plans.video.history import history_verb_counts
from tests.builders import (
    LANDED_AT,
    PHONE,
    WATCH,
    feed_item,
    history,
    with_sequential_ids,
    page,
    sample,
)
from tests.support import land, collect_sorted_rows


def test_type_counts_report_rows_distinct_subjects_and_distinct_trimmed_sources(
    spark, landing
):
    sources = [WATCH, f"\xa0{WATCH}\t", WATCH.lower(), None]
    records = [
        sample("StepCount", 1, "06-01 10:00", source=source) for source in sources
    ]
    records.append({**records[0], "subject_id": 2})
    record_types = ["StepCount", "IdentifierAIdentifierB", None]
    records += [{"landed_at": LANDED_AT, "record_type": name} for name in record_types]
    land(landing, "health_records", with_sequential_ids("record_id", records))
    assert collect_sorted_rows(health_type_counts(spark, str(landing))) == [
        ("HKQuantityTypeIdentifierStepCount", "StepCount", True, 5, 2, 2),
        ("IdentifierAIdentifierB", "B", False, 1, 1, 0),
        ("StepCount", "StepCount", True, 1, 1, 0),
    ]


def test_best_source_is_selected_per_subject_metric_and_day(spark, landing):
    def make_step_record(time, source, **overrides):
        return sample("StepCount", 1, time, source=source, **overrides)

    retained_records = [
        *[make_step_record("06-01 10:00", f" {WATCH}")] * 2,
        make_step_record("06-02 11:00", PHONE),
        make_step_record("06-01 11:00", PHONE, subject_id=2),
        sample("HeartRate", 60, "06-01 11:00", source=PHONE),
    ]
    dropped_records = [
        make_step_record("06-01 11:00", PHONE),
        make_step_record("06-03 11:00", WATCH.lower()),
        make_step_record(None, WATCH),
    ]
    land(
        landing,
        "health_records",
        with_sequential_ids("record_id", retained_records + dropped_records),
    )
    result_df = health_best_source(spark, str(landing))
    assert collect_sorted_rows(result_df, "record_id", "source_rank") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 2),
    ]


def test_history_verbs_are_unescaped_trimmed_and_counted_case_sensitively(
    spark, landing
):
    cells = [
        "Liked&nbsp;<a>x</a>",
        " Lik&#101;d<br>",
        "liked",
        "<a>Liked</a>",
        "Saved &amp; seen",
    ]
    histories = [history(*cells), {**history("Liked"), "subject_id": 2}]
    land(landing, "video_history", with_sequential_ids("history_id", histories))
    assert collect_sorted_rows(history_verb_counts(spark, str(landing))) == [
        ("", 1, 1, False),
        ("Liked", 3, 2, True),
        ("Saved & seen", 1, 1, True),
        ("liked", 1, 1, False),
    ]


def test_channels_are_grouped_transitively_by_title_across_subjects_and_sources(
    spark, landing
):
    def make_cell(channel_id, title):
        return f'Subscribed <a href="https://www.video.example/channel/{channel_id}">{title}</a><br>'

    channel_titles = [
        ("b", "One"),
        ("b", "One"),
        ("c", "One"),
        ("c", "Two"),
        ("d", "two"),
    ]
    land(
        landing,
        "video_history",
        with_sequential_ids(
            "history_id", [history(*(make_cell(*pair) for pair in channel_titles))]
        ),
    )
    item = feed_item("time", "Two", "text", resourceId={"channelId": "Z"})
    subscriptions = page("subs", 1, {"items": [item]}, subject_id=2)
    land(landing, "api_pages", with_sequential_ids("response_id", [subscriptions]))
    assert collect_sorted_rows(channel_identity_groups(spark, str(landing))) == [
        *((channel_id, "Z", 3, 2) for channel_id in "Zbc"),
        ("d", "d", 1, 1),
    ]
