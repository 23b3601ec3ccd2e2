from decimal import Decimal

from dayloom.operators import constraints
from dayloom.operators.constraints import (
    Field,
    TableSpec,
    decimal_field,
    text,
    unsigned_field,
)
from tests.support import collect_sorted_rows

SPEC = TableSpec(
    "bills",
    (Field("id", "bigint"),),
    (
        text("outlet", 3, required=True),
        decimal_field("amount", 5, 2),
        unsigned_field("items", 8),
    ),
    "0",
    order=("line",),
)
STAGED_SCHEMA = "line int, id bigint, outlet string, amount double, items double"


def test_values_conform_to_schema_and_only_truncation_and_clamping_are_overflows(spark):
    staged_df = spark.createDataFrame(
        [
            (1, 1, "\U0001f642" * 3, 1.005, 2.5),
            (2, 2, "ab ", 999.994, -0.49),
            (3, 3, "a", float("nan"), None),
            (4, 4, "\U0001f642" * 4, 999.995, 255.5),
            (5, 5, "a", float("-inf"), -0.5),
        ],
        STAGED_SCHEMA,
    )
    assert collect_sorted_rows(
        constraints.conform_to_schema(staged_df, SPEC.fields)
    ) == [
        (1, "\U0001f642" * 3, Decimal("1.01"), 3),
        (2, "ab ", Decimal("999.99"), 0),
        (3, "a", None, None),
        (4, "\U0001f642" * 3, Decimal("999.99"), 255),
        (5, "a", Decimal("-999.99"), 0),
    ]
    assert collect_sorted_rows(constraints.overflows(staged_df, SPEC, ["id"])) == [
        (4, "amount", "clamped"),
        (4, "items", "clamped"),
        (4, "outlet", "cut"),
        (5, "amount", "clamped"),
        (5, "items", "clamped"),
    ]


def test_load_keeps_latest_accepted_row_and_reports_all_rejection_reasons(spark):
    rows = [(1, 1, "old", 9.0, 1.0), (2, 1, "new", None, 1.0), (3, 1, None, 5.0, 1.0)]
    staged_df = spark.createDataFrame([*rows, (4, None, None, 5.0, 1.0)], STAGED_SCHEMA)
    assert collect_sorted_rows(constraints.simulate_load(staged_df, SPEC)) == [
        (1, "new", None, 1)
    ]
    rejected_df = constraints.rejected_rows(
        constraints.with_rejection_reasons(staged_df, SPEC)
    )
    assert collect_sorted_rows(rejected_df, "line", "reasons") == [
        (3, "outlet"),
        (4, "id,outlet"),
    ]


def test_overflow_candidates_are_all_rows_of_keys_with_an_overflow(spark):
    rows = [
        (1, "long", 1.0),
        (1, "ok", 1.0),
        (2, "ok", None),
        (3, "ok", 1.0),
        (3, "ok", 1e9),
    ]
    staged_df = spark.createDataFrame(
        [(n, *row, None) for n, row in enumerate(rows)], STAGED_SCHEMA
    )
    candidates_df = constraints.find_overflow_candidates(staged_df, SPEC)
    assert collect_sorted_rows(candidates_df, "line") == [(0,), (1,), (3,), (4,)]
    latest_df = constraints.latest_accepted_rows(
        constraints.with_rejection_reasons(candidates_df, SPEC), SPEC
    )
    assert collect_sorted_rows(constraints.overflows(latest_df, SPEC, ["id"])) == [
        (3, "amount", "clamped")
    ]
