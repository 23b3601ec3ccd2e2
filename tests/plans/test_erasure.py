"""Test subject erasure by reading every data file in the lake directly, without Spark."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dayloom.plans.journal.tables import MOOD, TAG
from dayloom.plans.warehouse.erasure import ErasureIncomplete, erase_subjects
from dayloom.plans.warehouse.named import ViewRegistry
from dayloom.sinks.dataset import Dataset
from dayloom.sinks.lake import Lake
from tests.support import collect_sorted_rows


def subject_ids_in_files(lake):
    rows = []
    for path in Path(lake.root).rglob("part-*"):
        if path.suffix == ".csv":
            with path.open(newline="") as csv_file:
                rows += csv.DictReader(csv_file)
        else:
            rows += pq.ParquetFile(path).read().to_pylist()
    return {int(row.get("subject_id") or row.get("_subject_id") or 0) for row in rows}


def test_erasure_covers_all_dataset_types_child_tables_first_and_is_resumable(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark.newSession(), str(tmp_path / "a lake"))
    subjects_df = lake.spark.range(4).selectExpr(
        "nullif(id, 0) AS subject_id", "'a/b: c+%' AS label"
    )
    moods_df = subjects_df.dropna().selectExpr(
        "subject_id", "timestamp'2024-06-01'", "1", *["''"] * 3
    )
    moods_df = moods_df.toDF(*MOOD.key_names, *MOOD.value_names)
    lake.table(MOOD).upsert(moods_df)
    lake.table(MOOD).upsert(
        moods_df.filter("subject_id > 1").withColumn("mood_score", F.lit(5))
    )
    lake.table(TAG).upsert(
        moods_df.selectExpr("subject_id", "1L AS id", "date_time", "'' activities")
    )
    lake.raw("labelled").overwrite(subjects_df, F.col("label"))
    lake.raw("documents").append(
        subjects_df.withColumnRenamed("subject_id", "_subject_id")
    )
    for _ in range(2):
        lake.archive("sheets").overwrite(subjects_df)
    lake.clean("dropped").overwrite(subjects_df)
    lake.clean("dropped").drop()
    ViewRegistry(lake)

    def fail_on_mood_delete(dataset, *args):
        if dataset.path.endswith(MOOD.name):
            raise InterruptedError
        original_delete(dataset, *args)

    original_delete = Dataset.delete
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "delete", fail_on_mood_delete)
        erase_subjects(lake, [1, 2])
    assert collect_sorted_rows(lake.table(TAG).read(), "subject_id") == [(3,)]
    assert erase_subjects(lake, [1, 2]) == {"tables/journal_mood": 3}
    assert subject_ids_in_files(lake) == {0, 3}
    assert collect_sorted_rows(
        lake.spark.table(MOOD.name), "subject_id", "mood_score"
    ) == [(3, 5)]
    assert collect_sorted_rows(
        lake.raw("labelled").read(["a/b: c+%"]), "subject_id"
    ) == [(None,), (3,)]


def test_erasure_reports_but_does_not_delete_folders_from_previous_run(spark, lake):
    lake.raw("people").overwrite(spark.range(3).toDF("subject_id"))
    (previous_folder,) = lake.raw("people").folders()
    with pytest.raises(ErasureIncomplete) as exc_info:
        erase_subjects(Lake(spark, lake.root), [1])
    assert [folder.removeprefix("file:") for folder in exc_info.value.folders] == [
        previous_folder
    ]
    assert Path(previous_folder).exists()
    assert collect_sorted_rows(lake.raw("people").read()) == [(0,), (2,)]
