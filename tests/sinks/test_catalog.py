"""Tests for catalog views queried from Spark sessions that do not use the Lake API."""

import uuid
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from dayloom.cli import main
from dayloom.operators.constraints import Field, TableSpec, text
from dayloom.plans.spend.lines import spend_load
from dayloom.plans.spend.tables import SPEND
from dayloom.plans.warehouse.erasure import ErasureIncomplete, erase_subjects
from dayloom.sinks.lake import Lake
from tests.builders import with_sequential_ids, spend_line
from tests.support import executed_plan, land, collect_sorted_rows

NOTES = TableSpec("notes", (Field("id", "bigint"),), (text("note"),), "id div 10")


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex}"


def notes(spark, values_sql, columns="id, note"):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS given({columns})")


def test_view_reflects_all_table_changes_from_another_session(
    spark, tmp_path, database
):
    root = str(tmp_path / "our lake's, 100%")
    reader = spark.newSession()
    view = f"{database}.notes"
    Lake(spark.newSession(), root).table(NOTES).name_in_catalog(database)
    assert not reader.catalog.tableExists(view)

    table = Lake(spark, root).table(NOTES)
    table.create()
    assert collect_sorted_rows(reader.table(view)) == []
    expected_schema = [("id", "bigint", "key"), ("note", "string", None)]
    assert collect_sorted_rows(reader.sql(f"DESCRIBE {view}")) == expected_schema

    table.upsert(notes(spark, "(1L, 'a'), (2L, 'b'), (11L, 'c')"))
    table.upsert(notes(spark, "(1L, NULL), (2L, 'd'), (3L, 'e'), (21L, 'f')"))
    table.delete(notes(spark, "(2L)", "id"))
    expected = [(1, None), (3, "e"), (11, "c"), (21, "f")]
    assert collect_sorted_rows(reader.table(view)) == expected
    assert (
        executed_plan(reader.table(view).filter("id = 1")).count("EqualTo(id,1)") >= 3
    )

    with pytest.raises(Exception, match="stop"):
        table.rewrite(
            ["0"],
            spark.sql("SELECT id, string(raise_error('stop')) note FROM range(2)"),
        )
    assert collect_sorted_rows(reader.table(view)) == expected
    table.compact()
    assert collect_sorted_rows(reader.table(view)) == expected
    assert "Exchange" not in executed_plan(reader.table(view))

    table.drop()
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        reader.table(view)
    table.create()
    assert collect_sorted_rows(reader.table(view)) == []


def test_added_column_is_null_in_existing_rows(spark, lake, database):
    lake.table(NOTES).upsert(notes(spark, "(1L, 'a')"))
    evolved_table = lake.table(replace(NOTES, values=(*NOTES.values, text("place"))))
    evolved_table.name_in_catalog(database)
    assert collect_sorted_rows(spark.table(f"{database}.notes")) == [(1, "a", None)]
    evolved_table.rewrite(["1"], notes(spark, "(11L, 'b', 'home')", "id, note, place"))
    assert collect_sorted_rows(spark.table(f"{database}.notes")) == [
        (1, "a", None),
        (11, "b", "home"),
    ]


def test_unrelated_view_with_same_name_is_not_modified(spark, lake, database):
    table = lake.table(NOTES)
    table.name_in_catalog(database)
    spark.sql(f"CREATE VIEW {database}.notes AS SELECT 'other' AS owner")
    with pytest.raises(ValueError, match="no view of this table"):
        table.name_in_catalog(database)
    with pytest.raises(ValueError, match="letters, digits"):
        table.name_in_catalog("../elsewhere")
    table.create()
    table.drop()
    assert collect_sorted_rows(spark.table(f"{database}.notes")) == [("other",)]


def test_jobs_refresh_views_registered_via_cli(spark, landing, lake, database, capsys):
    lake.table(SPEND).create()
    main(["catalog", database, "--lake", lake.root])
    assert capsys.readouterr().out.split() == [f"{database}.spend"]

    lines = [{**spend_line(1, 2.0, 1), "subject_id": subject} for subject in (1, 2)]
    land(landing, "spend_rows", with_sequential_ids("row_id", lines))
    spend_load(spark, str(landing), lake.root)
    reader = spark.newSession()
    query = f"SELECT subject_id, amount FROM {database}.spend"
    assert collect_sorted_rows(reader.sql(query)) == [(1, 2), (2, 2)]
    # The load was a separate run, so its superseded folder is left for a retention job to delete.
    with pytest.raises(ErasureIncomplete):
        erase_subjects(lake, [1])
    assert collect_sorted_rows(reader.sql(query)) == [(2, 2)]
