import re
from collections import Counter
from decimal import Decimal

import pytest

from dayloom.jobs import sql_for
from dayloom.operators.flatten import pivot_fields
from dayloom.plans.workouts import archive, documents, ingest
from dayloom.sinks.dataset import Dataset
from dayloom.sources.landing import Landing
from dayloom.sources.services import ServiceResponse, RetryPolicy
from tests.builders import (
    LANDED_AT,
    id_page,
    with_sequential_ids,
    page,
    response,
    workout_body,
)
from tests.support import at, expected_rows, land, collect_sorted_rows, sample_dir

FULL_PAGE = range(1, 51)


def test_sync_is_complete_only_with_contiguous_pages_ending_in_partial_page(
    spark, landing, lake
):
    syncs = {
        1: [id_page(1, [7, 7, None]), id_page(2, [8])],
        2: [id_page(1, FULL_PAGE), id_page(2, range(51, 101)), id_page(3, [])],
        3: [
            id_page(1, FULL_PAGE),
            id_page(2, [], http_status=429),
            id_page(2, range(50, 76)),
        ],
        4: [id_page(1, [], http_status=500)],
        5: [
            id_page(1, [1]),
            id_page(1, FULL_PAGE, sync_no=2),
            id_page(3, [], sync_no=2),
        ],
        6: [id_page(1, [1]), id_page(1, [], sync_no=2)],
        7: [id_page(1, FULL_PAGE), page("activities", 2, '[{"id": 51}')],
    }
    pages = [
        {**row, "subject_id": subject}
        for subject, rows in syncs.items()
        for row in rows
    ]
    land(landing, "api_pages", with_sequential_ids("response_id", pages))
    listed_df = ingest.workout_list_ids(spark, str(landing), lake.root)
    assert dict(collect_sorted_rows(listed_df.groupBy("subject_id").count())) == {
        1: 1,
        2: 100,
        3: 75,
        5: 1,
    }
    failed_df = lake.report("workout_syncs").read().filter("status = 'failed'")
    assert collect_sorted_rows(failed_df, "subject_id", "missing_page") == [
        (4, 1),
        (5, 2),
        (7, 2),
    ]


@pytest.fixture
def listed(landing):
    """Return a landing path with seven listed workouts, the first already in the ledger."""
    land(
        landing,
        "api_pages",
        with_sequential_ids("response_id", [id_page(1, range(1, 8))]),
    )
    ledger_row = {"subject_id": 1, "activity_id": "1", "recorded_at": LANDED_AT}
    land(landing, "workout_ledger", [ledger_row, ledger_row])
    responses = with_sequential_ids(
        "response_id",
        [
            response(1, workout_body()),
            response(2, http_status=429),
            response(2, http_status=401),
            response(2, workout_body(sportType="Run")),
            response(2, workout_body(sportType="Edited")),
            response(3, '{"id": 3, "gear": {}}'),
            response(4, http_status=404),
            response(5, http_status=500),
            response(5, workout_body()),
            response(6, http_status=429),
            response(7, "[]"),
        ],
    )
    land(landing, "workout_responses", responses + responses[1:2])
    return str(landing)


def test_fetch_retries_each_id_until_terminal_response(spark, listed):
    fetched_df = ingest.workout_detail_fetch(spark, listed).drop("subject_id", "body")
    assert collect_sorted_rows(fetched_df) == [
        ("2", "fetched", 3, 200, 900),
        ("3", "fetched", 1, 200, 0),
        ("4", "missing", 1, 404, 0),
        ("5", "failed", 1, 500, 0),
        ("6", "unanswered", 1, 429, 900),
        ("7", "unreadable", 1, 200, 0),
    ]


def test_custom_service_is_called_once_and_only_for_new_ids(spark, listed, tmp_path):
    call_log = tmp_path / "calls"

    def log_event(event):
        with call_log.open("a") as log:
            log.write(f"{event}\n")

    def fake_service(request):
        log_event(f"get {request['activity_id']}")
        return [ServiceResponse(429), ServiceResponse(401), ServiceResponse(200, "{}")]

    policy = RetryPolicy(
        lambda seconds: log_event(f"wait {seconds}"), lambda _: log_event("refresh")
    )
    fetched_df = ingest.workout_detail_fetch(
        spark, listed, service=fake_service, policy=policy, callers=2
    )
    assert fetched_df.count() == fetched_df.filter("outcome = 'fetched'").count() == 6
    expected = {f"get {n}": 1 for n in range(2, 8)} | {"wait 900": 6, "refresh": 6}
    assert Counter(call_log.read_text().splitlines()) == expected


@pytest.mark.parametrize(
    "stop_at", ["workout_snapshots", "raw/workouts", "raw/workout_ledger"]
)
def test_ingest_is_restartable_after_failure_at_any_stage(
    spark, listed, lake, monkeypatch, stop_at
):
    original_append = Dataset.append

    def append_or_fail(dataset, *args):
        if (
            dataset.path.endswith(stop_at)
            and lake.report("workout_fetch_failures").exists()
        ):
            raise InterruptedError
        original_append(dataset, *args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Dataset, "append", append_or_fail)
        ingest.workout_incremental_ingest(spark, listed, lake.root)

    ledger_df = ingest.workout_incremental_ingest(spark, listed, lake.root)
    assert collect_sorted_rows(ledger_df.drop("subject_id")) == [
        ("1", "known", None),
        ("2", "stored", 21),
        ("3", "sparse", 1),
        ("4", "missing", None),
    ]
    for sink in (lake.raw("workouts"), archive.snapshots(lake)):
        assert collect_sorted_rows(
            pivot_fields(sink.read()), "_activity_id", "sport_type"
        ) == [("2", "Run")]


def test_ingest_without_new_data_writes_nothing(spark, listed, lake):
    datasets = (
        lake.raw("workouts"),
        lake.raw("workout_ledger"),
        archive.snapshots(lake),
    )
    first_result = collect_sorted_rows(
        ingest.workout_incremental_ingest(spark, listed, lake.root)
    )
    folders = [dataset.folders() for dataset in datasets]
    assert (
        collect_sorted_rows(ingest.workout_incremental_ingest(spark, listed, lake.root))
        == first_result
    )
    assert [dataset.folders() for dataset in datasets] == folders


def test_incremental_ingest_reads_only_new_files_and_affected_subject_partitions(
    spark, listed, landing, lake, opened, monkeypatch
):
    def spy_read(dataset, partitions=None, schema=None):
        df = original_read(dataset, partitions, schema)
        partitions_read.update(re.findall(r"part=(\d+)", " ".join(df.inputFiles())))
        return df

    other_subject = {"subject_id": 1000}
    land(
        landing,
        "api_pages",
        with_sequential_ids("response_id", [id_page(1, [9], **other_subject)], 50),
    )
    responses = [response(9, workout_body(), **other_subject)]
    land(
        landing, "workout_responses", with_sequential_ids("response_id", responses, 50)
    )
    ingest.workout_incremental_ingest(spark, listed, lake.root)

    land(
        landing,
        "api_pages",
        with_sequential_ids("response_id", [id_page(1, range(1, 9), sync_no=2)], 60),
    )
    responses = [response(n, workout_body()) for n in (2, 8)]
    land(
        landing, "workout_responses", with_sequential_ids("response_id", responses, 60)
    )
    opened.clear()
    original_read = Dataset.read
    partitions_read = set()
    with monkeypatch.context() as patched:
        patched.setattr(Dataset, "read", spy_read)
        ingest.IncrementalIngest(Landing(spark, listed), lake).take_new()
    assert (opened, partitions_read) == (
        {"api_pages/0003", "workout_responses/0003"},
        {"0"},
    )
    assert collect_sorted_rows(lake.raw("workouts").read(), "_activity_id") == [
        ("2",),
        ("8",),
        ("9",),
    ]

    land(
        landing,
        "workout_responses",
        with_sequential_ids("response_id", [response(6, workout_body())], 70),
    )
    ledger_df = ingest.workout_incremental_ingest(spark, listed, lake.root)
    assert ("6", "stored") in collect_sorted_rows(ledger_df, "activity_id", "state")
    failures_df = lake.report("workout_fetch_failures").read()
    assert collect_sorted_rows(failures_df, "activity_id", "outcome") == [
        ("5", "failed"),
        ("7", "unreadable"),
    ]


def test_ledger_forget_ids_removes_all_occurrences_and_is_idempotent(
    spark, landing, lake
):
    ledger_rows = [
        {"subject_id": 1, "activity_id": activity_id, "recorded_at": LANDED_AT}
        for activity_id in "1122"
    ]
    land(landing, "workout_ledger", ledger_rows)
    responses = [
        response(1, "{}"),
        response(1, "{ }"),
        response(2, "{}"),
        response(2, "{"),
    ]
    land(landing, "workout_responses", with_sequential_ids("response_id", responses))
    for _ in range(2):
        assert collect_sorted_rows(
            ingest.ledger_forget_ids(spark, str(landing), lake.root)
        ) == [(1, "2", 2, LANDED_AT)]
    assert [
        entry["removed_rows"] for entry in lake.log("workout_ledger").entries()
    ] == [2, 0]


def test_workout_removed_from_ledger_is_reingested_with_edits(spark, listed, lake):
    def fake_service(request):
        return [ServiceResponse(200, workout_body(sportType="Edited"))] * (
            request["activity_id"] == "2"
        )

    ingest.workout_incremental_ingest(spark, listed, lake.root)
    ingest.ledger_forget_ids(spark, listed, lake.root)
    ingest.workout_incremental_ingest(spark, listed, lake.root, fake_service)
    assert collect_sorted_rows(
        pivot_fields(lake.raw("workouts").read()), "sport_type"
    ) == [("Edited",), ("Run",)]


def test_malformed_documents_are_cleaned_or_excluded(spark, landing, lake):
    dirty_body = workout_body(
        sport_type="Workout",
        name="",
        gear="none",
        distance=1.015,
        moving_time=90,
        calories=True,
    )
    responses = [
        response(1, '{"cut'),
        response(1, dirty_body),
        response(2, '{"id": 2}'),
        response(2, workout_body()),
        response("x3", workout_body()),
        response("9" * 20, workout_body()),
    ]
    land(landing, "workout_responses", with_sequential_ids("response_id", responses))
    clean_df = documents.workout_clean(spark, str(landing), lake.root)
    columns = [
        "sport_type",
        "activity_name",
        "gear_name",
        "distance",
        "moving_time",
        "calories",
    ]
    assert collect_sorted_rows(clean_df, *columns) == [
        ("Martial Arts", None, None, 1.02, 1.5, None)
    ]
    assert collect_sorted_rows(lake.quarantine("workout_responses").read(), "body") == [
        ('{"cut',)
    ]


def test_snapshot_overwrites_only_its_own_partition(spark, tmp_path, lake):
    for month in (5, 6, 6):
        batch_dir = tmp_path / f"batch{month}"
        workout_response = response(
            month, workout_body(), fetched_at=at(f"2024-0{month}-02 10:00")
        )
        land(
            batch_dir,
            "workout_responses",
            with_sequential_ids("response_id", [workout_response]),
        )
        history_df = archive.lake_snapshots(spark, str(batch_dir), lake.root)
    assert collect_sorted_rows(history_df, "activity_id") == [("5",), ("6",)]
    may_df = archive.monthly_snapshots(lake).read(["20240502T100000"])
    assert collect_sorted_rows(may_df, "_activity_id") == [("5",)]


def test_month_keeps_single_snapshot_after_new_workout(spark, landing, lake):
    for first_id, days in ((1, ["05-02", "06-02"]), (3, ["06-03"])):
        responses = [
            response(n, workout_body(), fetched_at=at(f"2024-{day}"))
            for n, day in enumerate(days, first_id)
        ]
        land(
            landing,
            "workout_responses",
            with_sequential_ids("response_id", responses, first_id),
        )
        history_df = archive.lake_snapshots(spark, str(landing), lake.root)
    assert collect_sorted_rows(history_df, "activity_id", "snapshot_ts") == [
        ("1", at("2024-05-02")),
        ("2", at("2024-06-03")),
        ("3", at("2024-06-03")),
    ]


def test_workout_append_is_idempotent(spark, lake):
    data_dir = sample_dir("sf0.001")
    first_result = collect_sorted_rows(
        archive.workout_append_evolving(spark, data_dir, lake.root)
    )
    folders = lake.raw("workouts").folders()
    assert (
        collect_sorted_rows(archive.workout_append_evolving(spark, data_dir, lake.root))
        == first_result
    )
    assert lake.raw("workouts").folders() == folders


def test_spot_check_compares_up_to_ten_workouts_per_subject(spark):
    def get_expected_by_key(job_name):
        rows = expected_rows(sql_for(job_name), sample_dir("sf0.01")).to_pylist()
        return {(row["subject_id"], row["activity_id"]): row for row in rows}

    def float_to_decimal(value):
        return Decimal(repr(value)) if isinstance(value, float) else value

    clean = get_expected_by_key("workout_clean")
    loaded = get_expected_by_key("workout_tables_load")
    results = collect_sorted_rows(
        documents.post_load_spot_check(spark, sample_dir("sf0.01"))
    )
    workout_counts = Counter(subject for subject, _ in clean)
    assert Counter(row[0] for row in set(results)) == {
        s: min(n, 10) for s, n in workout_counts.items()
    }
    for subject, activity, mismatch_count, matches in results:
        before, after = clean[subject, activity], loaded[subject, activity]
        assert mismatch_count == sum(
            float_to_decimal(before[column]) != after[column] for column in after
        )
        assert matches == (mismatch_count == 0)
