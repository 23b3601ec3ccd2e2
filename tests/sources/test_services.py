import io
import json
from collections import defaultdict
from urllib.error import HTTPError, URLError

from dayloom.jobs import sql_for
from dayloom.plans.sync import next_syncs, sync_feeds, sync_workouts
from dayloom.plans.workouts.ingest import workout_list_ids
from dayloom.sources.landing import Landing
from dayloom.sources.pages import SYNC_KEY
from dayloom.sources.services import ServiceResponse, HttpService, RetryPolicy
from tests.builders import id_page, with_sequential_ids
from tests.support import (
    diff_results,
    expected_rows,
    land,
    collect_sorted_rows,
    sample_dir,
)


def test_retry_policy_waits_on_rate_limit_and_refreshes_expired_token():
    calls = []
    policy = RetryPolicy(
        calls.append, lambda subject_id: calls.append(f"refresh {subject_id}"), 60
    )
    responses = [
        ServiceResponse(429),
        ServiceResponse(401),
        ServiceResponse(500),
        ServiceResponse(200),
    ]
    assert (
        list(policy.answers(lambda request: responses, {"subject_id": 7}))
        == responses[:3]
    )
    assert calls == [60, "refresh 7"]


def test_http_service_returns_status_and_sends_current_token():
    class FakeResponse(io.BytesIO):
        status = 200

    # The URL and tokens are dummy test values.
    tokens = iter(["old", "new", "new"])
    sent_requests = []
    outcomes = [
        HTTPError("", 401, "", {}, io.BytesIO(b"expired")),
        URLError("down"),
        FakeResponse(b"{}"),
    ]

    def fake_opener(request, timeout):
        sent_requests.append((request.full_url, request.get_header("Authorization")))
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    service = HttpService(
        "https://api.example/{activity_id}".format_map,
        lambda _: next(tokens),
        3,
        opener=fake_opener,
    )
    responses = list(service({"subject_id": 1, "activity_id": 5}))
    assert responses == [
        ServiceResponse(401, "expired"),
        ServiceResponse(503),
        ServiceResponse(200, "{}"),
    ]
    assert sent_requests[:2] == [
        ("https://api.example/5", f"Bearer {token}") for token in ("old", "new")
    ]


def test_sync_feeds_paginates_to_completion_and_lands_responses(spark, landing):
    def fake_service(request):
        page_no = request["page_no"]
        if request["feed"] == "activities":
            yield ServiceResponse(429)
            yield ServiceResponse(
                200, json.dumps([{"id": n} for n in range(50 * (page_no - 1), 75)][:50])
            )
        elif request["feed"] == "likes":
            yield ServiceResponse(
                200, json.dumps({"nextPageToken": f"after {page_no}"})
            )
        else:
            yield ServiceResponse(500)

    land(
        landing,
        "api_pages",
        with_sequential_ids("response_id", [id_page(1, [1])], first=10),
    )
    zone = Landing(spark, str(landing))
    landed_df = zone.table("api_pages")
    new_feeds_df = spark.createDataFrame(
        [(2, "likes"), (2, "subs")], "subject_id long, feed string"
    )
    policy = RetryPolicy(wait=lambda seconds: None)
    syncs_df = next_syncs(landed_df, new_feeds_df)
    pages_df = sync_feeds(
        syncs_df, landed_df, zone.path("api_pages"), fake_service, policy
    )

    assert collect_sorted_rows(pages_df.groupBy("feed", "sync_no").count()) == [
        ("activities", 2, 4),
        ("likes", 1, 200),
        ("subs", 1, 1),
    ]
    assert collect_sorted_rows(pages_df, "response_id") == [
        (n,) for n in range(11, 216)
    ]
    assert collect_sorted_rows(pages_df.filter("page_no = 3"), "page_token") == [
        ("after 2",)
    ]
    assert workout_list_ids(spark, str(landing)).filter("sync_no = 2").count() == 75


def test_sync_workouts_lands_responses_and_retries_only_failures(spark, landing, lake):
    def fake_service(request):
        return [
            (
                ServiceResponse(200, "{}")
                if request["activity_id"] == "1"
                else ServiceResponse(500)
            )
        ]

    land(landing, "api_pages", with_sequential_ids("response_id", [id_page(1, [1, 2])]))
    zone = Landing(spark, str(landing))
    for _ in range(2):
        sync_workouts(zone, lake, fake_service)
    landed_rows = collect_sorted_rows(
        zone.table("workout_responses"), "response_id", "activity_id", "http_status"
    )
    assert landed_rows == [(1, "1", 200), (2, "2", 500), (3, "2", 500)]


def test_replayed_sync_matches_recorded_outcome(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    recorded_responses = defaultdict(list)
    pages = expected_rows(
        "SELECT DISTINCT * FROM api_pages ORDER BY response_id", data_dir
    )
    for row in pages.to_pylist():
        request_key = row["subject_id"], row["feed"], row["sync_no"] + 1, row["page_no"]
        recorded_responses[request_key].append(
            ServiceResponse(row["http_status"], row["body"])
        )

    def replay_service(request):
        return recorded_responses[
            tuple(request[name] for name in (*SYNC_KEY, "page_no"))
        ]

    landed_df = Landing(spark, data_dir).table("api_pages")
    no_wait_policy = RetryPolicy(lambda seconds: None)
    sync_feeds(
        next_syncs(landed_df),
        landed_df,
        f"{tmp_path}/api_pages.parquet",
        replay_service,
        no_wait_policy,
    )
    report_sql = sql_for("feed_sync_report")
    latest_sync_sql = f"""
        SELECT * REPLACE (sync_no + 1 AS sync_no) FROM (
            SELECT * FROM ({report_sql})
            QUALIFY sync_no = max(sync_no) OVER (PARTITION BY subject_id, feed))"""
    assert not diff_results(
        expected_rows(report_sql, str(tmp_path)),
        expected_rows(latest_sync_sql, data_dir),
    )
