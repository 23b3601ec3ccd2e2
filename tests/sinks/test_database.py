import itertools
import sqlite3
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dayloom.operators.constraints import Field, TableSpec, decimal_field, text
from dayloom.sinks.database import Database
from tests.support import at, collect_sorted_rows

PARENT = TableSpec(
    "parents",
    (Field("subject_id", "bigint"), text("id")),
    (
        text("name", 3, required=True),
        text("note"),
        decimal_field("amount", 7, 2),
        Field("date", "date"),
    ),
    "0",
)
CHILD = TableSpec(
    "children", PARENT.key, (Field("time", "timestamp"),), "0", parent=PARENT
)


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def test_upsert_round_trips_values_and_updates_existing_rows(spark, database):
    long_note = "caf\xe9\r\n" * 20_000
    unchanged_row = (
        -1,
        "a",
        "\U0001f642" * 3,
        long_note,
        Decimal("-99999.99"),
        date(2024, 3, 31),
    )
    old_row = (2, "b", "old", "note", Decimal("1.50"), date(2024, 1, 1))
    new_rows = [
        (2, "b", "x ", None, None, None),
        (2, "c", "y", " ", Decimal("0.00"), None),
    ]
    database.upsert(
        PARENT, spark.createDataFrame([unchanged_row, old_row], PARENT.schema)
    )
    for _ in range(2):
        database.upsert(
            PARENT, spark.createDataFrame([unchanged_row, *new_rows], PARENT.schema)
        )
        assert collect_sorted_rows(database.read(PARENT)) == [unchanged_row, *new_rows]


def test_parents_load_first_and_rejected_rows_do_not_fail_load(spark, lake, database):
    parents = [(1, "a", "ok", None, None, None), (1, "b", None, None, None, None)]
    children = [(1, "a", at("2024-06-01 10:00")), (1, "b", None)]
    staged = {
        CHILD: spark.createDataFrame(children, CHILD.schema),
        PARENT: spark.createDataFrame(parents, PARENT.schema),
    }
    database.load(staged, lake)
    assert collect_sorted_rows(database.read(CHILD)) == children[:1]
    assert collect_sorted_rows(
        lake.quarantine("children_database").read(), "reasons"
    ) == [("missing_parent",)]


def test_task_retries_after_commit_do_not_duplicate_rows(spark, database, monkeypatch):
    def write_repeatedly(writer, *args):
        for _ in range(3):
            original_jdbc(writer, *args)

    def make_parent_rows(*names):
        return [
            (n, "a", name, f"note {name}", None, None) for n, name in enumerate(names)
        ]

    original_jdbc, database.rows_per_connection = DataFrameWriter.jdbc, 1
    monkeypatch.setattr(DataFrameWriter, "jdbc", write_repeatedly)
    for rows in (make_parent_rows("x", "y"), make_parent_rows("x", "z", "new")):
        batch_df = spark.createDataFrame(rows, PARENT.schema)
        database.upsert(PARENT, batch_df)
        assert collect_sorted_rows(database.read(PARENT)) == rows
    (matched_df,) = database.read_keys([(PARENT, batch_df.filter("subject_id = 1"))])
    assert collect_sorted_rows(matched_df) == rows[1:2]


def test_reading_missing_table_raises(database):
    with pytest.raises(Exception, match="PARENTS|parents"):
        database.read(PARENT)


def test_keys_of_any_length_are_inserted_updated_and_read_back(spark, lake, database):
    keys = ["k" * 10_000, "k" * 10_000 + " ", "K" * 10_000, "\U0001f642" * 40_000, ""]
    for name in ("old", "new"):
        parents = sorted((1, key, name, None, None, None) for key in keys)
        children = [(1, key, None) for key in (keys[0], keys[0] + "k")]
        staged = {PARENT: parents, CHILD: children}
        database.load(
            {s: spark.createDataFrame(staged[s], s.schema) for s in staged}, lake
        )
        assert collect_sorted_rows(database.read(PARENT)) == parents
        assert collect_sorted_rows(database.read(CHILD)) == children[:1]
    load_counts = [
        (entry["added"], entry["updated"])
        for entry in lake.log("database_loads").entries()
    ]
    assert load_counts == [(5, 0), (1, 0), (0, 5), (0, 0)]


def test_read_partitions_are_balanced_under_skew_and_key_lookup_returns_only_matches(
    spark,
):
    key = (
        Field("subject_id", "bigint"),
        Field("date", "date"),
        Field("time", "timestamp"),
    )
    spec = TableSpec("readings", key, (Field("n", "bigint"),), "0")
    df = spark.range(1200).selectExpr(
        "IF(id < 900, 7, id % 40 - 20) AS subject_id",
        "date_add('2024-01-01', int(id div 400)) AS date",
        "timestamp_seconds(id) AS time",
        "id AS n",
    )
    database = Database(spark, Database.embedded(spark).url, rows_per_connection=1)
    database.upsert(spec, df)
    stored = database.read(spec).withColumn("task", F.spark_partition_id()).toArrow()
    assert Counter(stored["task"].to_pylist()) == dict.fromkeys(range(8), 150)
    assert collect_sorted_rows(stored.drop_columns("task")) == collect_sorted_rows(df)

    batch_df = df.filter("n % 100 = 0")
    unmatched_df = batch_df.withColumn(
        "subject_id", F.when(F.col("n") > 0, F.lit(99).cast("long"))
    )
    (matched_df,) = database.read_keys(
        [(spec, batch_df.union(batch_df).union(unmatched_df))]
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(batch_df)
