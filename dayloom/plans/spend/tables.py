"""Table spec for spending transactions."""

from __future__ import annotations

from dayloom.operators.constraints import Field, TableSpec, decimal_field, text
from dayloom.sinks.table import BY_SUBJECT_BLOCK

# Each export is a full snapshot of the sheet, so keep the last line per key from the latest export.
SPEND = TableSpec(
    "spend",
    (Field("subject_id", "bigint"), Field("transaction_id", "bigint")),
    (
        text("category_a", 50, required=True),
        text("category_b", 50, required=True),
        text("outlet", 50, required=True),
        text("description"),
        decimal_field("amount", 7, 2),
        Field("date", "date", required=True),
        text("period", 8),
    ),
    BY_SUBJECT_BLOCK,
    order=("export_no", "row_id"),
)
