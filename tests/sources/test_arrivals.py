import pyarrow.parquet as pq

from dayloom.sources.arrivals import PendingArrivals
from dayloom.sources.landing import Landing
from tests.builders import with_sequential_ids, response
from tests.support import (
    at,
    executed_plan,
    land,
    collect_sorted_rows,
    sample_dir,
    override_settings,
)


def test_file_resumes_from_first_pending_row_until_fully_processed(
    spark, tmp_path, lake
):
    landing_dir = tmp_path / "a zone+1%"
    progress = lake.progress("job", "files")
    for first_id, days in ((1, (1, 2)), (3, (2, 3, 4))):
        rows = [response(1, fetched_at=at(f"2024-06-0{day}")) for day in days]
        land(
            landing_dir,
            "workout_responses",
            with_sequential_ids("response_id", rows, first_id),
        )

    def process_through(day):
        arrivals = PendingArrivals(
            Landing(spark, str(landing_dir)),
            "workout_responses",
            progress,
            "fetched_at",
        )
        pending_ids = [
            response_id
            for (response_id,) in collect_sorted_rows(arrivals.rows, "response_id")
        ]
        arrivals.settle(arrivals.rows.filter(f"fetched_at > '2024-06-0{day}'"))
        return len(arrivals.files), pending_ids, progress.version()

    assert process_through(2) == (2, [1, 2, 3, 4, 5], 1)
    assert process_through(2) == (1, [4, 5], 1)
    assert process_through(9) == (1, [4, 5], 2)
    assert process_through(9) == (0, [], 2)


def test_overwritten_file_is_reprocessed(spark, tmp_path, lake):
    spend_rows = pq.read_table(f"{sample_dir('sf0.001')}/spend_rows.parquet")
    progress = lake.progress("job", "files")
    for landed_rows in (spend_rows[:5], spend_rows[:9]):
        pq.write_table(landed_rows, tmp_path / "spend_rows.parquet")
        arrivals = PendingArrivals(
            Landing(spark, str(tmp_path)), "spend_rows", progress
        )
        assert arrivals.rows.count() == len(landed_rows)
        arrivals.settle()


def test_scan_pushes_down_filter_on_earliest_pending_timestamp(spark, tmp_path, lake):
    rows = [response(1, fetched_at=at(f"2024-06-0{day}")) for day in (1, 2, 3)]
    land(tmp_path, "workout_responses", with_sequential_ids("response_id", rows))
    args = (
        Landing(spark, str(tmp_path)),
        "workout_responses",
        lake.progress("job", "files"),
    )
    first_batch = PendingArrivals(*args, "fetched_at")
    first_batch.settle(first_batch.rows.filter("response_id > 1"))
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        pending_df = PendingArrivals(*args, "fetched_at").rows
        assert "GreaterThanOrEqual(fetched_at,2024-06-02" in executed_plan(pending_df)
    assert collect_sorted_rows(pending_df, "response_id") == [(2,), (3,)]
