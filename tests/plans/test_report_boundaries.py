"""Boundary-condition tests for the reports, checked against hand-computed values."""

from datetime import date, timedelta

import pytest

from dayloom.jobs import all_jobs
from dayloom.sources.landing import SCHEMAS
from tests.builders import (
    PHONE,
    WATCH,
    entry,
    with_sequential_ids,
    response,
    sample,
    spend_line,
    workout_body,
)
from tests.support import at, land, collect_sorted_rows


def june(day):
    return date(2024, 5, 31) + timedelta(day)


def daily_samples(metric, values):
    return [
        sample(metric, value, f"{june(day):%m-%d} 10:00")
        for day, value in values.items()
    ]


def workouts(*documents):
    return [
        response(
            n,
            workout_body(
                start_date=f"2024-06-{start}:00Z", sport_type="Run", **metrics
            ),
        )
        for n, (start, metrics) in enumerate(documents, 1)
    ]


def mood_entries(*scores_and_tags):
    days = enumerate(scores_and_tags, 1)
    return [
        entry(str(june(day)), "1:00 pm", f"{score}-x", tags)
        for day, (score, tags) in days
    ]


@pytest.fixture
def report(spark, landing):
    def run_report(job_name, **tables):
        for table, rows in tables.items():
            land(landing, table, with_sequential_ids(SCHEMAS[table].split()[0], rows))
        return collect_sorted_rows(
            all_jobs()[job_name](spark, str(landing)).drop("subject_id")
        )

    return run_report


def test_source_coverage_counts_each_record_in_one_of_four_categories(report):
    days = {
        WATCH: ["06-01", "06-01", None],
        PHONE: ["06-01"],
        "Toy": ["06-01", "06-02"],
    }
    records = [
        sample("StepCount", 1, day and f"{day} 10:00", source=source, unit="count")
        for source in days
        for day in days[source]
    ]
    assert report("source_coverage", health_records=records) == [
        ("StepCount", PHONE, 1, 0, 0, 0, 1, 0, 0),
        ("StepCount", "Toy", 2, 0, 2, 0, 0, 0, 1),
        ("StepCount", WATCH, 3, 1, 0, 2, 0, 1, 0),
    ]


def test_source_agreement_compares_shared_days_and_handles_large_values(report):
    records = daily_samples("StepCount", {1: 5e12, 2: 1})
    records.append(sample("StepCount", 2e12, "06-01 09:00", source=PHONE))
    assert report("source_agreement", health_records=records) == [
        ("StepCount", PHONE, WATCH, 1, 2e12, 5e12, 3e12)
    ]


def test_late_record_report_uses_48_hour_threshold_and_lower_median(report):
    records = [
        sample(
            "HeartRate",
            1,
            start,
            created="06-02 00:10",
            landed_at=at(f"2024-06-03 {landed}"),
        )
        for start, landed in (("06-01 23:50", "23:10"), ("06-02 00:11", "23:11"))
    ]
    expected = ("HeartRate", "2024-06", 2, 1, -60, 1200, 1)
    assert report("late_record_report", health_records=records) == [expected]


def test_rolling_averages_use_calendar_day_windows(report):
    records = daily_samples("StepCount", {1: 10, 7: 20, 8: 60, 29: 40})
    assert report("step_trends", health_records=records) == [
        (june(1), 10, 10, 10, 1, None),
        (june(7), 20, 15, 15, 2, None),
        (june(8), 60, 40, 30, 3, 50),
        (june(29), 40, 40, 40, 3, None),
    ]


def test_streak_ends_below_step_goal_or_on_missing_day(report):
    records = daily_samples(
        "StepCount", {1: 10000, 2: 9999, 3: 10001, 4: 10000, 6: 20000}
    )
    assert report("step_goal_streaks", health_records=records) == [
        (june(1), june(1), 1, 10000, 2),
        (june(3), june(4), 2, 20001, 1),
        (june(6), june(6), 1, 20000, 3),
    ]


def test_resting_hr_alert_requires_seven_baseline_days_and_eight_bpm_increase(report):
    rates = {1: 50, 2: 51, 3: 52, 4: 53, 5: 54, 6: 55, 7: 90, 8: 60.99, 29: 61, 32: 99}
    alerts = report(
        "resting_hr_alerts", health_records=daily_samples("RestingHeartRate", rates)
    )
    assert alerts == [(june(29), 61, 53, 8, 8)]


def test_weeks_start_on_local_monday_and_missing_weeks_count_as_zero(report):
    responses = workouts(
        ("09T22:59", {"distance": 5}), ("09T23:00", {"distance": 7}), ("24T10:00", {})
    )
    assert report("workout_weekly_volume", workout_responses=responses) == [
        ("Run", june(3), 1, 5, 0, 5, 5),
        ("Run", june(10), 1, 7, 0, 2, 12),
        ("Run", june(24), 1, 0, 0, 0, 12),
    ]


def test_personal_bests_exclude_ties(report):
    responses = workouts(
        *(("01T10:00", {"distance": metres}) for metres in (0, 5, 5, 4, 6))
    )
    start = at("2024-06-01 10:00")
    assert report("workout_personal_bests", workout_responses=responses) == [
        (2, "distance", "Run", start, 5, None, None),
        (5, "distance", "Run", start, 6, 5, 2),
    ]


def test_fitness_and_fatigue_decay_on_rest_days(report):
    responses = workouts(
        *[("01T10:00", {"suffer_score": 21})] * 2, ("03T10:00", {"suffer_score": 84})
    )
    assert report("training_load", workout_responses=responses) == [
        (june(1), 42, 1, 6),
        (june(2), 0, pytest.approx(41 / 42), pytest.approx(36 / 7)),
        (june(3), 84, pytest.approx(1681 / 1764 + 2), pytest.approx(216 / 49 + 12)),
    ]


def test_mood_by_tag_deduplicates_case_insensitively_and_skips_invalid_scores(report):
    entries = mood_entries(
        (5, "Walk |  walk "), (2, "walk | tea"), (1, None), (6, "tea")
    )
    assert report("mood_by_tag", journal_entries=entries) == [
        ("tea", 1, 2, 3),
        ("walk", 2, 3.5, 1),
    ]


def test_frequent_tag_sets_require_at_least_two_entries(report):
    entries = mood_entries((5, "b | a | c"), (2, "A | b"), (2, "b"))
    assert report("frequent_tag_sets", journal_entries=entries) == [
        ("a", 1, 2, 1, 3.5),
        ("a | b", 2, 2, 1, 3.5),
        ("b", 1, 3, 1, 3),
    ]


def test_mood_entries_join_to_sleep_within_24_hours_of_waking(report):
    night = sample("SleepAnalysis", "SleepAnalysisInBed", "06-01 00:00", "06-01 07:00")
    times = [(1, "6:59"), (1, "7:00"), (2, "7:00"), (2, "7:01")]
    entries = [entry(str(june(day)), f"{time} am", "3-x") for day, time in times]
    joined_rows = report(
        "mood_after_sleep", health_records=[night], journal_entries=entries
    )
    unmatched = (None, None, None)
    assert [row[2:] for row in joined_rows] == [
        unmatched,
        (june(1), 7, 0),
        (june(1), 7, 86400),
        unmatched,
    ]


def test_correlation_requires_three_days_and_nonzero_variance(report):
    records = daily_samples("StepCount", {1: 10, 2: 30, 3: 20})
    records += daily_samples("RestingHeartRate", {1: 50, 2: 50, 4: 50})
    lines = [spend_line(n, date_text=str(june(n))) for n in (1, 2)]
    entries = mood_entries((1, None), (2, None), (3, None), (5, None))
    tables = {
        "health_records": records,
        "journal_entries": entries,
        "spend_rows": lines,
    }
    assert report("mood_correlations", **tables) == [
        ("avg_resting_hr", 3, None),
        ("steps", 3, 0.5),
    ]


def test_overview_joins_do_not_fan_out(report):
    responses = workouts(
        *((f"01T{time}", {"moving_time": 60}) for time in ("09:00", "22:59", "23:00"))
    )
    lines = [spend_line(1, 2.0), spend_line(2, 3.0), spend_line(3, None)]
    tables = {
        "workout_responses": responses,
        "spend_rows": lines,
        "journal_entries": mood_entries((4, None)),
    }
    assert report(
        "person_day_overview",
        health_records=daily_samples("StepCount", {1: 9}),
        **tables,
    ) == [
        (june(1), 9, None, None, 2, 2, 4, 5, 0),
        (june(2), None, None, None, 1, 1, None, None, 0),
    ]


def test_spend_rollup_separates_refunds_and_totals_each_level(report):
    lines = [
        spend_line(1, 3.0),
        spend_line(2, -2.0),
        spend_line(3, 1.0, category_b="Milk"),
    ]
    lines.append(spend_line(4, None, date_text="2024-07-01"))
    levels = [(0, "*", "*"), (1, "Food", "*"), (2, "Food", "Bread")]
    assert report("spend_monthly_rollup", spend_rows=lines) == [
        *(("2024-06", *level, 3, 4, 2, 1) for level in levels[:2]),
        ("2024-06", 2, "Food", "Bread", 2, 3, 2, 0.75),
        ("2024-06", 2, "Food", "Milk", 1, 1, 0, 0.25),
        *(("2024-07", *level, 1, 0, 0, None) for level in levels),
    ]


def test_recurring_spend_requires_interval_of_26_to_35_days(report):
    days = {" Gym": [1, 1, 27], "GYM": [62, 98], "Club": [1, 26, 56]}
    payments = [(outlet, str(june(day))) for outlet in days for day in days[outlet]]
    lines = [
        spend_line(n, outlet=name, date_text=day)
        for n, (name, day) in enumerate(payments)
    ]
    assert report("spend_recurring", spend_rows=lines) == [
        ("gym", 1, june(1), june(62), 3)
    ]


def test_key_is_valid_only_without_nulls_duplicates_or_zeros(report):
    ids = {1: [1, 2], 2: [1, 1], 3: [0, 1], 4: [None, 1]}
    lines = [
        spend_line(txn_id, export_no=export_no)
        for export_no in ids
        for txn_id in ids[export_no]
    ]
    profile = report("spend_key_profile", spend_rows=lines)
    assert [(*row[:3], *row[-4:]) for row in profile] == [
        (1, 2, 2, 2, 2, 1, True),
        (2, 2, 2, 2, 1, 1, False),
        (3, 2, 2, 2, 2, 0, False),
        (4, 2, 1, 1, 1, 1, False),
    ]
