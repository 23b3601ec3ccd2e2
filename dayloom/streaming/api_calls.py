"""Streaming hourly counts of API calls to both services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.operators.constraints import Field, TableSpec
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import by_month
from dayloom.sources.landing import Landing
from dayloom.sources.services import NOT_FOUND, OK, RATE_LIMITED, TOKEN_EXPIRED
from dayloom.streaming.runner import (
    run_available_now,
    for_each_batch,
    read_landed_stream,
)

OUTCOMES = {
    "succeeded": OK,
    "rate_limited": RATE_LIMITED,
    "token_expired": TOKEN_EXPIRED,
    "not_found": NOT_FOUND,
}

HOURLY_CALLS = TableSpec(
    "live_api_calls",
    (Field("feed", "string"), Field("hour_start", "timestamp")),
    tuple(Field(name, "bigint") for name in ("calls", *OUTCOMES, "failed")),
    by_month("hour_start"),
)


def maintain_call_counts(
    pages: DataFrame, details: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Deduplicate responses from both streams and count them by feed, hour and outcome."""
    table = lake.table(HOURLY_CALLS)
    columns = ["response_id", "http_status", "fetched_at"]
    responses = pages.selectExpr("true AS paged", "feed", *columns).union(
        details.selectExpr("false", "'details'", *columns)
    )
    status = F.col("http_status")
    counts = (
        responses.dropDuplicates()
        .groupBy("feed", F.window("fetched_at", "1 hour").start.alias("hour_start"))
        .agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(status == code).alias(name)
                for name, code in OUTCOMES.items()
            ),
            F.count_if(~status.isin(*OUTCOMES.values())).alias("failed"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_groups(batch_df, HOURLY_CALLS.key_names, batch_df)

    return for_each_batch(counts, lake, HOURLY_CALLS.name, process_batch)


def stream_api_errors(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Monitor calls, rate limits and failures per feed and hour as responses arrive."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    streams = (
        read_landed_stream(landing, lake, name)
        for name in ("api_pages", "workout_responses")
    )
    run_available_now(maintain_call_counts(*streams, lake))
    return lake.table(HOURLY_CALLS).read()
