"""Clean spending export lines and load them into the transactions table.

Upserting exports sequentially is equivalent to keeping the last accepted line per transaction,
so all exports are loaded in one pass, regardless of their number or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.times import parse_calendar_date
from dayloom.operators.columns import blanks_to_null, drop_sparse_rows
from dayloom.operators.constraints import simulate_load
from dayloom.operators.keyed import lookup
from dayloom.plans.spend.tables import SPEND
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

SHEET_FIELDS = ["transaction_id", *SPEND.value_names]
EXPORT_KEY = ["subject_id", "export_no"]

MIN_NON_NULL = 3


def clean_lines(landed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert blanks to null, drop lines with too few non-null values, and parse dates."""
    aliased = landed.withColumns(
        {"date": F.col("date_text"), "period": F.col("period_label")}
    )
    populated = drop_sparse_rows(
        blanks_to_null(aliased, SHEET_FIELDS), SHEET_FIELDS, MIN_NON_NULL
    )
    parsed = populated.withColumn("date", parse_calendar_date("date"))
    return parsed.select("row_id", *EXPORT_KEY, *SHEET_FIELDS, *passthrough_cols)


def latest_exports(lines: DataFrame) -> DataFrame:
    """Return the lines from each subject's highest-numbered export."""
    latest = lines.groupBy("subject_id").agg(F.max("export_no").alias("export_no"))
    return lookup(lines, latest, EXPORT_KEY, "left_semi").select(*lines.columns)


def landed_lines(landing: Landing, *passthrough_cols: str) -> DataFrame:
    """Read and clean the spending lines from the landing zone, retaining ``passthrough_cols``."""
    return clean_lines(landing.table("spend_rows"), *passthrough_cols)


def transactions_table(landing: Landing, *optional: str) -> DataFrame:
    """Simulate a transactions load, returning the required and the given ``optional`` columns."""
    return simulate_load(landed_lines(landing), SPEND.only(*optional))


def extract(landing: Landing, lake: Lake) -> None:
    """Snapshot the landed lines to the raw zone so that a resumed run reads the same input."""
    lake.raw(SPEND.name).overwrite(landing.table("spend_rows"))


def transform(lake: Lake) -> None:
    """Clean the raw lines."""
    lake.clean(SPEND.name).overwrite(clean_lines(lake.raw(SPEND.name).read()))


def spend_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the spending lines: drop sparse rows and truncate timestamps to dates."""
    return (
        Lake(spark, lake_dir)
        .clean(SPEND.name)
        .overwrite(landed_lines(Landing(spark, data_dir)))
    )


def spend_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert all spending exports into the transactions table."""
    lake = Lake(spark, lake_dir)
    return lake.load(SPEND, spend_clean(spark, data_dir, lake.root))
