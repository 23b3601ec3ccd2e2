import pytest
from pyspark.sql import functions as F

from dayloom.jobs import sql_for
from dayloom.plans.health import incremental
from dayloom.plans.health.tables import STEPS
from dayloom.sinks.dataset import Dataset
from dayloom.sources.landing import Landing
from tests.builders import PHONE, with_sequential_ids, sample
from tests.support import at, expected_rows, land, collect_sorted_rows, sample_dir


def test_final_incremental_state_matches_full_load(spark):
    data_dir = sample_dir("sf0.01")
    history_df = incremental.health_incremental_load(spark, data_dir).filter(
        "value_3 IS NOT NULL"
    )
    full_load = expected_rows(
        f"FROM ({sql_for('health_measures')}) WHERE loaded IS NOT NULL", data_dir
    )
    key_columns = ["subject_id", "date", "hour", "column_name"]
    assert collect_sorted_rows(
        history_df, *key_columns, "value_3"
    ) == collect_sorted_rows(full_load, *key_columns, "loaded")


@pytest.fixture
def late_records(landing):
    def make_step_record(count, time, landed_date, **overrides):
        return sample(
            "StepCount", count, time, landed_at=at(f"2024-{landed_date}"), **overrides
        )

    records = [
        make_step_record(1, "05-01 09:00", "05-02"),
        make_step_record(2, "06-01 09:00", "06-16", source=PHONE),
        make_step_record(3, "06-01 09:00", "06-23", source=PHONE),
        make_step_record(7, "06-01 10:00", "06-30"),
        sample("Uncatalogued", 1, "05-01 09:00", landed_at=at("2024-06-30")),
    ]
    land(landing, "health_records", with_sequential_ids("record_id", records))
    return str(landing)


def test_late_arriving_preferred_source_removes_lower_priority_hourly_rows(
    spark, late_records
):
    history_df = incremental.health_incremental_load(spark, late_records)
    assert collect_sorted_rows(
        history_df, "last_run", "hour", "value_1", "value_2", "value_3"
    ) == [
        (1, 9, 1, 1, 1),
        (3, 9, 2, 5, None),
        (3, 10, None, None, 7),
    ]


def test_run_rewrites_only_affected_partitions_and_is_resumable_and_idempotent(
    spark, late_records, lake, monkeypatch, tmp_path
):
    def run_load(run_no, cutoff):
        incremental.load_incremental(
            Landing(spark, late_records), lake, run_no, F.lit(at(cutoff))
        )
        return lake.table(STEPS).dataset.folders()

    def raise_interrupted(*args):
        raise InterruptedError

    may_folder, june_folder = run_load(1, "2024-06-20")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "append", raise_interrupted)
        run_load(2, "2024-06-25")
    assert [
        folder in (may_folder, june_folder) for folder in run_load(2, "2024-06-25")
    ] == [True, False]
    assert collect_sorted_rows(lake.table(STEPS).read(), "step_count") == [(1,), (5,)]
    files_before_rerun = sorted(tmp_path.glob("lake/**/*"))
    run_load(2, "2024-06-25")
    assert sorted(tmp_path.glob("lake/**/*")) == files_before_rerun


def test_subsequent_run_reads_only_new_files_and_skips_loaded_records(
    spark, landing, lake, opened
):
    first, second = with_sequential_ids(
        "record_id", [sample("StepCount", n, "06-01 09:00") for n in (1, 2)]
    )
    for records in ([first], [first, second]):
        land(landing, "health_records", records)
        opened.clear()
        incremental.load_incremental(Landing(spark, str(landing)), lake, len(records))
    assert opened == {"health_records/0002"}
    assert collect_sorted_rows(lake.table(STEPS).read(), "step_count") == [(3,)]


def test_first_run_materializes_records_once(spark, late_records, lake, monkeypatch):
    def materialize_spy(df):
        materialized_columns.append(df.columns)
        return original_materialize(df)

    original_materialize = incremental.materialize
    materialized_columns = []
    monkeypatch.setattr(incremental, "materialize", materialize_spy)
    incremental.load_incremental(Landing(spark, late_records), lake, 1)
    assert sum("record_id" in columns for columns in materialized_columns) == 1
    assert collect_sorted_rows(lake.table(STEPS).read(), "step_count") == [(1,), (7,)]
