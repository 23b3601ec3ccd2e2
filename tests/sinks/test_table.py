import random
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dayloom.operators.constraints import Field, TableSpec, decimal_field, text
from dayloom.sinks.reach import BROADCAST_BYTES
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    executed_plan,
    collect_sorted_rows,
    override_settings,
)

BILLS = TableSpec(
    "bills",
    (Field("id", "bigint"),),
    (text("outlet", 5, required=True), decimal_field("amount", 5, 2)),
    "id div 10",
    order=("line",),
)
NOTES = TableSpec("notes", (Field("note_id", "bigint"),), BILLS.key, "0", parent=BILLS)


def staged(spark, *rows, first_line=1):
    numbered_rows = [(line, *row) for line, row in enumerate(rows, first_line)]
    return spark.createDataFrame(
        numbered_rows, "line int, id bigint, outlet string, amount double"
    )


def test_load_upserts_quarantines_and_logs_counts(spark, lake):
    lake.load(BILLS, staged(spark, (1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)))
    batch = [
        (1, "a", 1.0),
        (2, "b", 9.0),
        (2, "b", None),
        (4, "abcdefg", 1234.5),
        (5, None, 5.0),
    ]
    assert collect_sorted_rows(lake.load(BILLS, staged(spark, *batch))) == [
        (1, "a", 1),
        (2, "b", None),
        (3, "c", 3),
        (4, "abcde", Decimal("999.99")),
    ]
    assert collect_sorted_rows(lake.quarantine("bills").read()) == [
        (5, 5, None, 5.0, "outlet")
    ]
    log_entry = lake.log("loads").entries()[-1]
    expected_counts = {
        "staged": 5,
        "rejected": 1,
        "added": 1,
        "updated": 1,
        "unchanged": 1,
    }
    assert {name: log_entry[name] for name in expected_counts} == expected_counts
    assert log_entry["overflows"] == {"outlet": 1, "amount": 1}


def test_load_logs_counts_for_empty_and_fully_rejected_batches(spark, lake):
    for rows in ([], [(1, None, 1234.5)] * 2):
        staged_df = lake.clean("bills").overwrite(staged(spark, *rows))
        assert collect_sorted_rows(lake.load(BILLS, staged_df)) == []
        log_entry = lake.log("loads").entries()[-1]
        expected_counts = {
            "staged": len(rows),
            "rejected": len(rows),
            "added": 0,
            "overflows": {},
        }
        assert {name: log_entry[name] for name in expected_counts} == expected_counts


def count_written_rows(table):
    """Count the rows in all of a table's Parquet files, including superseded ones."""
    files = Path(table.dataset.path).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def bills(spark, ids, amount):
    df = spark.range(ids.start, ids.stop, ids.step)
    return df.selectExpr(
        "id", "'a' AS outlet", f"CAST({amount} AS decimal(5,2)) AS amount"
    )


def test_sparse_upsert_writes_only_changed_rows(spark, lake):
    table = lake.table(replace(BILLS, partition="id div 12800"))
    table.upsert(bills(spark, range(100_000), 1))
    initial_folders = table.dataset.folders()
    version = table.dataset.version()
    assert table.upsert(bills(spark, range(0, 100_000, 100), 1)) == {"unchanged": 1000}
    assert table.dataset.folders() == initial_folders

    assert table.upsert(bills(spark, range(0, 110_000, 100), "NULL")) == {
        "updated": 1000
    }
    assert count_written_rows(table) == 100_000 + 1100
    assert collect_sorted_rows(table.read().groupBy("amount").count()) == [
        (None, 1100),
        (1, 99_000),
    ]
    change_counts_df = table.changes_since(version).groupBy("change").count()
    assert collect_sorted_rows(change_counts_df) == [("added", 100), ("updated", 1000)]


def test_find_scans_sorted_files_without_shuffling_table(spark, lake):
    table = lake.table(replace(BILLS, partition="id div 5000"))
    table.upsert(bills(spark, range(10_000), 1).orderBy(F.hash("id")))
    for file in Path(table.dataset.path).rglob("*.parquet"):
        ids = pq.read_table(file)["id"].to_pylist()
        assert ids == sorted(ids)

    keys_df = spark.createDataFrame(
        [(4_000,), (4_000,), (None,), (6_000,), (20_000,)], "id bigint"
    )
    with override_settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.maxMetadataStringLength": 1000}
    ):
        matched_df = table.find(keys_df)
        assert collect_sorted_rows(matched_df, "id") == [(4_000,), (6_000,)]
        plan_stages = executed_plan(matched_df).split("Exchange hashpartitioning")
    (scan_stage,) = (stage for stage in plan_stages if "FileScan" in stage)
    assert "BroadcastHashJoin" in scan_stage
    assert "GreaterThanOrEqual(id,4000), LessThanOrEqual(id,20000)" in scan_stage


def test_key_lookup_handles_boundary_values_of_each_type(spark, lake):
    key_fields = (Field("day", "date"), Field("time", "timestamp"), text("name"))
    table = lake.table(TableSpec("odd", key_fields, (Field("n", "int"),), "0"))
    df = spark.sql(
        "SELECT date(day) AS day, timestamp(day || ' 23:59:59.999999') AS time, name, n FROM VALUES"
        " ('0000-01-01', '', 1), ('1582-10-10', repeat('é', 9000), 2), ('+12024-06-01', '😀', 3)"
        " AS given(day, name, n)"
    )
    table.upsert(df)
    assert table.upsert(df) == {"unchanged": 3}
    assert collect_sorted_rows(table.find(df.filter("n = 2")).select("n")) == [(2,)]
    assert table.find(df.limit(0)).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_random_upserts_and_deletes_match_dict_model(
    spark, lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("dayloom.sinks.reach.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("dayloom.sinks.table.MOST_APPENDS", 2)
    table = lake.table(replace(BILLS, partition="id div 100"))
    rng = random.Random(broadcast_bytes)
    table.upsert(bills(spark, range(220), 0))
    expected, snapshots = dict.fromkeys(range(220), 0), {}
    for amount in (1, None, 0, 2, None):
        snapshots[table.dataset.version()] = expected
        ids = range(
            rng.randrange(0, 60, 10), rng.randrange(200, 400), rng.choice([10, 20])
        )
        if amount is None:
            table.delete(bills(spark, ids[::2], 0))
            expected = {key: expected[key] for key in expected.keys() - ids[::2]}
        else:
            table.upsert(bills(spark, ids, amount))
            expected = expected | dict.fromkeys(ids, amount)
    assert dict(collect_sorted_rows(table.read(), "id", "amount")) == expected
    for version, snapshot in snapshots.items():
        assert collect_sorted_rows(
            table.changes_since(version), "id", "amount", "change"
        ) == [
            (key, expected[key], "updated" if key in snapshot else "added")
            for key in sorted(expected)
            if expected[key] != snapshot.get(key)
        ]


def test_small_deltas_are_compacted_and_large_deltas_merge_into_base(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("dayloom.sinks.table.MOST_APPENDS", 2)
    table = lake.table(replace(BILLS, partition="id div 100"))
    expected = {}
    for amount, ids in enumerate(
        [range(200), range(99, 150), range(98, 101), range(99, 102)]
    ):
        table.upsert(bills(spark, ids, amount))
        expected |= dict.fromkeys(ids, amount)
        if not amount:
            initial_layout = table.dataset.layout()
    layout = table.dataset.layout()
    assert {name: len(layout[name]) for name in layout} == {
        "0": 1,
        "0.changes": 1,
        "1": 1,
    }
    assert (layout["0"] == initial_layout["0"], layout["1"] == initial_layout["1"]) == (
        True,
        False,
    )
    assert dict(collect_sorted_rows(table.read(), "id", "amount")) == expected


def test_deleted_key_can_be_reinserted_and_compaction_preserves_columns(spark, lake):
    table = lake.table(BILLS.versioned_by(line="int"))
    table.upsert(bills(spark, range(4), 1).withColumn("line", F.lit(5)))
    table.delete(spark.range(2, 30))
    table.upsert(bills(spark, range(3, 4), 2).withColumn("line", F.lit(1)))
    expected = [(0, 5, "a", 1), (1, 5, "a", 1), (3, 1, "a", 2)]
    assert collect_sorted_rows(table.read()) == expected
    lake.table(BILLS).compact()
    assert collect_sorted_rows(spark.read.parquet(*table.dataset.folders())) == expected


def test_changes_since_vacuumed_version_returns_entire_partition(spark, lake):
    table = lake.table(BILLS)
    table.upsert(bills(spark, range(8, 12), 1))
    table.rewrite(["0"], bills(spark, range(8, 10), 1))
    assert table.changes_since(1).isEmpty()
    table.dataset.remove_own_superseded()
    assert collect_sorted_rows(table.changes_since(1), "id", "change") == [
        (8, "added"),
        (9, "added"),
    ]


def test_older_row_version_does_not_overwrite_newer(spark, lake):
    versioned_spec = BILLS.versioned_by(line="int")
    lake.load(versioned_spec, staged(spark, (1, "new", 1.0), first_line=50))
    loaded_df = lake.load(
        versioned_spec, staged(spark, (1, "old", 1.0), (2, "other", 1.0))
    )
    assert collect_sorted_rows(loaded_df, "id", "line", "outlet") == [
        (1, 50, "new"),
        (2, 2, "other"),
    ]
    assert lake.log("loads").entries()[-1]["outdated"] == 1


def test_load_quarantines_rows_with_missing_parent(spark, lake):
    lake.load(BILLS, staged(spark, (1, "a", 1.0)))
    notes_df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], NOTES.schema)
    assert collect_sorted_rows(lake.load(NOTES, notes_df)) == [(1, 1)]
    assert collect_sorted_rows(
        lake.quarantine("notes").read(), "note_id", "reasons"
    ) == [
        (2, "missing_parent"),
        (3, "missing_parent"),
    ]


def test_replace_groups_can_empty_a_partition(spark, lake):
    table = lake.table(BILLS)
    loaded_df = lake.load(BILLS, staged(spark, (1, "a", 1.0), (11, "b", 2.0)))
    table.replace_groups(loaded_df.filter("id = 11"), ["id"], loaded_df.limit(0))
    assert collect_sorted_rows(table.read(), "id") == [(1,)]
