"""Streaming upserts into the transactions table from spending exports arriving in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.operators.constraints import (
    conform_to_schema,
    rejected_rows,
    latest_accepted_rows,
    with_rejection_reasons,
)
from dayloom.plans.spend.lines import clean_lines
from dayloom.plans.spend.tables import SPEND
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing
from dayloom.streaming.runner import (
    run_available_now,
    for_each_batch,
    read_landed_stream,
)

LIVE_SPEND = SPEND.versioned_by(export_no="int", row_id="bigint")

_STREAM = "live_spend"


def maintain_transactions(lines: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert each batch. Rows are versioned by export, so older rows never overwrite newer ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch writes its own quarantine partition, which is overwritten on replay.
        lake.quarantine(_STREAM).replace_partitions(
            rejected_rows(batch_df), F.lit(batch_id)
        )
        latest_rows = conform_to_schema(
            latest_accepted_rows(batch_df, LIVE_SPEND), LIVE_SPEND.fields
        )
        lake.table(LIVE_SPEND).upsert(materialize(latest_rows))

    return for_each_batch(
        with_rejection_reasons(clean_lines(lines), LIVE_SPEND),
        lake,
        _STREAM,
        process_batch,
    )


def stream_spend_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert spending lines as they arrive, handling out-of-order exports."""
    lake = Lake(spark, lake_dir)
    lines = read_landed_stream(Landing(spark, data_dir), lake, "spend_rows")
    run_available_now(maintain_transactions(lines, lake))
    return lake.table(LIVE_SPEND).read().drop("row_id")
