"""Tests for compaction of datasets that are appended to on every run."""

import math

import pytest

from dayloom.sinks.dataset import Dataset
from dayloom.sinks.growing import (
    MOST_FOLDERS,
    append_and_compact,
    append_run,
    get_run_partitions,
    select_folders_to_compact,
)
from dayloom.sinks.table import get_subject_partitions
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def fold_early(monkeypatch):
    monkeypatch.setattr("dayloom.sinks.growing.MOST_FOLDERS", 2)


def entries(spark, num_subjects, run_no):
    return spark.range(num_subjects).selectExpr(
        "id AS subject_id", f"{run_no} AS run_no"
    )


def test_year_of_hourly_appends_has_bounded_folder_count_and_write_amplification():
    num_runs = 365 * 24
    folders = []
    sizes = {}
    rewritten_size = 0
    peak_folders = 0
    for name in map(str, range(num_runs)):
        folders.append(name)
        sizes[name] = 1
        if len(folders) > MOST_FOLDERS and (
            to_compact := select_folders_to_compact(folders, sizes)
        ):
            sizes[name] = sum(sizes[folder] for folder in to_compact)
            folders[-len(to_compact) :] = [name]
            rewritten_size += sizes[name]
        peak_folders = max(peak_folders, len(folders))
    assert peak_folders <= math.log2(num_runs) + 1
    assert rewritten_size <= num_runs * math.log2(num_runs)


def test_compaction_merges_small_appends_and_skips_large_initial_folder(
    spark, lake, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    ledger = lake.raw("ledger")
    partition_expr = "concat('a/b: +', subject_id div 128)"
    append_and_compact(ledger, entries(spark, 130, 0), partition_expr)
    initial_layout = ledger.layout()
    append_and_compact(ledger, entries(spark, 2, 1), partition_expr)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Dataset, "replace_folders", raise_interrupted)
        append_and_compact(ledger, entries(spark, 2, 2), partition_expr)
    append_and_compact(
        ledger, entries(spark, 2, 3).selectExpr("*", "'new' AS note"), partition_expr
    )

    layout = ledger.layout()
    assert {name: len(layout[name]) for name in layout} == {"a/b: +0": 2, "a/b: +1": 1}
    assert {name: layout[name][:1] for name in layout} == initial_layout
    appended_rows = [
        (subject, n, "new" if n == 3 else None) for subject in (0, 1) for n in (1, 2, 3)
    ]
    assert collect_sorted_rows(ledger.read()) == sorted(
        [(subject, 0, None) for subject in range(130)] + appended_rows
    )


def test_earlier_runs_compact_into_subject_partition_and_latest_run_stays_readable(
    spark, lake
):
    index = lake.progress("job", "inputs")
    for run_no, num_subjects in enumerate((129, 1, 1)):
        append_run(index, entries(spark, num_subjects, run_no), f"r{run_no}")
    assert index.partitions() == ["0", "0_r2", "1_r0"]
    assert collect_sorted_rows(index.read(get_run_partitions(index, "r2"))) == [(0, 2)]
    partition_rows = collect_sorted_rows(
        index.read(get_subject_partitions(index, ["0_r2"]))
    )
    assert partition_rows == sorted(
        [(0, 1), (0, 2), *((subject, 0) for subject in range(128))]
    )
