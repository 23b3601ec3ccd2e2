import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dayloom.jobs import all_jobs, sql_for
from dayloom.sinks.table import Table
from dayloom.streaming.runner import BATCH_BYTES_SETTING
from tests.builders import (
    PHONE,
    entry,
    with_sequential_ids,
    response,
    sample,
    spend_line,
    workout_body,
)
from tests.support import (
    at,
    diff_results,
    expected_rows,
    land,
    collect_sorted_rows,
    sample_dir,
    sample_rows,
    override_settings,
)

STREAMED_TABLES = {
    "stream_hourly_steps": ["health_records"],
    "stream_glucose_episodes": ["health_records"],
    "stream_journal_moods": ["journal_entries"],
    "stream_spend_upsert": ["spend_rows"],
    "stream_workout_ingest": ["workout_responses"],
    "stream_api_errors": ["api_pages", "workout_responses"],
}


@pytest.fixture
def run(spark, landing, lake):
    return lambda name: all_jobs()[name](spark, str(landing), lake.root)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_correct_after_out_of_order_input_crash_and_replay(
    run, landing, lake, monkeypatch, name
):
    def land_half(offset):
        for table in STREAMED_TABLES[name]:
            rows = sample_rows("sf0.01", table)
            random.Random(7).shuffle(rows)
            land(landing, table, rows[offset::2])

    def fail_after(write_fn):
        def wrapper(*args):
            write_fn(*args)
            raise InterruptedError

        return wrapper

    land(landing, "workout_ledger", sample_rows("sf0.01", "workout_ledger"))
    land_half(0)
    assert not diff_results(run(name), expected_rows(sql_for(name), str(landing)))

    land_half(1)
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        for method in ("rewrite", "upsert"):
            patcher.setattr(Table, method, fail_after(getattr(Table, method)))
        run(name)
    result_df = run(name)
    assert not diff_results(result_df, expected_rows(sql_for(name), str(landing)))

    if name == "stream_spend_upsert":
        rejects = expected_rows(sql_for("spend_rejects"), str(landing))
        assert collect_sorted_rows(
            lake.quarantine("live_spend").read(), "row_id"
        ) == collect_sorted_rows(rejects, "row_id")
    if name == "stream_workout_ingest":
        ledger_df = lake.raw("workout_ledger").read().filter("state <> 'known'")
        ledger_keys = collect_sorted_rows(
            ledger_df.selectExpr("subject_id", "bigint(activity_id)")
        )
        assert len(ledger_keys) == len(set(ledger_keys))
        assert set(ledger_keys) >= set(
            collect_sorted_rows(result_df, "subject_id", "activity_id")
        )


def test_higher_priority_source_overrides_day_even_without_hourly_rows(run, landing):
    batches = [
        [sample("StepCount", 10, f"06-0{day} 09:00", source=PHONE) for day in (1, 2)],
        [
            sample("StepCount", 5, "06-01 12:00"),
            sample("StepCount", 5, None, "06-02 12:00"),
        ],
        [sample("StepCount", 10, f"06-0{day} 10:00", source=PHONE) for day in (1, 2)],
    ]
    for batch_no, records in enumerate(batches):
        land(
            landing,
            "health_records",
            with_sequential_ids("record_id", records, 10 * batch_no),
        )
        steps_df = run("stream_hourly_steps")
    assert collect_sorted_rows(steps_df, "hour", "step_count", "source_rank") == [
        (12, 5, 1)
    ]


def test_late_readings_merge_and_split_episodes_across_midnight(run, landing):
    def ingest_readings(first_id, *readings):
        records = [
            sample("BloodGlucose", value, f"07-01 {time}") for time, value in readings
        ]
        land(
            landing,
            "health_records",
            with_sequential_ids("record_id", records, first_id),
        )
        return collect_sorted_rows(
            run("stream_glucose_episodes"), "started_at", "readings", "peak"
        )

    first_start = at("2024-06-30 23:10")
    second_start = at("2024-07-01 00:20")
    initial_episodes = [(first_start, 2, 12.0), (second_start, 2, 11.0)]
    assert (
        ingest_readings(1, ("00:10", 11), ("00:30", 12), ("01:20", 11), ("01:50", 11))
        == initial_episodes
    )
    assert ingest_readings(10, ("00:50", 5), ("00:50", 14)) == [(first_start, 5, 14.0)]
    assert ingest_readings(20, ("01:05", 10)) == [
        (first_start, 3, 14.0),
        (second_start, 2, 11.0),
    ]


def test_late_arriving_earlier_stub_retracts_workout(run, landing):
    land(
        landing,
        "workout_responses",
        with_sequential_ids("response_id", [response(1, workout_body())], 9),
    )
    assert run("stream_workout_ingest").count() == 1
    land(
        landing,
        "workout_responses",
        with_sequential_ids("response_id", [response(1, "{}")], 2),
    )
    assert run("stream_workout_ingest").count() == 0


def test_single_file_source_is_reprocessed_when_it_grows(spark, tmp_path, lake):
    spend_rows = pq.read_table(f"{sample_dir('sf0.001')}/spend_rows.parquet")
    for landed_rows in (spend_rows[::2], spend_rows):
        pq.write_table(landed_rows, tmp_path / "spend_rows.parquet")
        result_df = all_jobs()["stream_spend_upsert"](spark, str(tmp_path), lake.root)
    assert not diff_results(
        result_df, expected_rows(sql_for("stream_spend_upsert"), str(tmp_path))
    )


def test_micro_batch_size_is_limited_by_bytes(spark, run, landing, tmp_path):
    for n in range(1, 7):
        land(landing, "spend_rows", with_sequential_ids("row_id", [spend_line(n)], n))
    with override_settings(spark, {BATCH_BYTES_SETTING: 1}):
        assert run("stream_spend_upsert").count() == 6
    commit_files = list(tmp_path.glob("lake/checkpoints/live_spend/commits/[0-9]*"))
    assert len(commit_files) == len(list(landing.glob("spend_rows.parquet/*")))


@pytest.mark.parametrize(
    ("name", "row_at"),
    [
        ("stream_hourly_steps", lambda n: sample("StepCount", 5, f"06-01 10:{n}")),
        (
            "stream_glucose_episodes",
            lambda n: sample("BloodGlucose", 12, f"06-01 10:{n}"),
        ),
        ("stream_journal_moods", lambda n: entry("2024-06-01", f"1:{n} pm", "4-good")),
        ("stream_spend_upsert", spend_line),
    ],
)
def test_late_row_reads_and_writes_only_its_subject_partition(
    run, landing, monkeypatch, name, row_at
):
    (table,) = STREAMED_TABLES[name]
    id_column = {"health_records": "record_id", "journal_entries": "entry_id"}.get(
        table, "row_id"
    )
    subject_ids = [partition * 1024 + n for partition in range(10) for n in range(20)]
    rows = [
        {**row_at(minute), "subject_id": subject_id}
        for subject_id in subject_ids
        for minute in (10, 20)
    ]
    land(landing, table, with_sequential_ids(id_column, rows))
    files_before = set(run(name).inputFiles())

    def read_spy(self, *args):
        df = original_read(self, *args)
        file_counts.append(sum(self.dataset.path in file for file in df.inputFiles()))
        return df

    original_read, file_counts = Table.read, []
    monkeypatch.setattr(Table, "read", read_spy)
    land(landing, table, with_sequential_ids(id_column, [row_at(30)], len(rows) + 1))
    files_after = set(run(name).inputFiles())
    appends_file = name == "stream_spend_upsert"
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        10,
        10 + appends_file,
        1,
    )
    assert set(file_counts[:-1]) == {1}
