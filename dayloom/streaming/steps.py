"""Streaming aggregation of sensor records into the hourly steps table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.functions.numbers import total_to_decimal, exact_sum
from dayloom.operators.constraints import Field, TableSpec, conform_to_schema
from dayloom.operators.merge import upsert
from dayloom.plans.health.records import (
    enrich_records,
    rank_sources,
    filter_usable_records,
)
from dayloom.plans.health.rollups import HOURLY_MEASURES
from dayloom.plans.health.tables import DAY_KEY, STEPS
from dayloom.session import map_in_parallel
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing
from dayloom.streaming.runner import (
    run_available_now,
    for_each_batch,
    read_landed_stream,
)

_RANK_FIELD = Field("source_rank", "int")
LIVE_STEPS = TableSpec(
    "live_steps", STEPS.key, (*STEPS.values, _RANK_FIELD), STEPS.partition
)

# A day's best-ranked source may have no hourly rows if none of its start times can be parsed.
_DAILY_BEST_SOURCES = TableSpec(
    "live_step_sources", DAY_KEY, (_RANK_FIELD,), STEPS.partition
)


def maintain_hourly_steps(
    records: DataFrame, catalogue: DataFrame, source_ranks: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Sum steps per source and hour, storing only the totals of each day's best-ranked source."""
    steps_table = lake.table(LIVE_STEPS)
    sources_table = lake.table(_DAILY_BEST_SOURCES)
    day_key = _DAILY_BEST_SOURCES.key_names
    source_hour_key = [*LIVE_STEPS.key_names, _RANK_FIELD.name]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = steps_table.partitions_of(batch_df)
        if not partitions:
            return
        candidates = sources_table.read(partitions).union(
            batch_df.select(*day_key, _RANK_FIELD.name)
        )
        best_ranks = candidates.groupBy(*day_key).agg(
            F.min(_RANK_FIELD.name).alias(_RANK_FIELD.name)
        )
        totals = upsert(
            steps_table.read(partitions),
            batch_df.filter("hour IS NOT NULL"),
            source_hour_key,
        )
        writes = {
            steps_table: totals.join(best_ranks, best_ranks.columns, "left_semi"),
            sources_table: best_ranks,
        }
        map_in_parallel(
            lake.spark, lambda table: table.rewrite(partitions, writes[table]), writes
        )

    steps = filter_usable_records(
        records, catalogue, [HOURLY_MEASURES["step_count"].metric]
    )
    totals = (
        rank_sources(enrich_records(steps), source_ranks)
        .groupBy(*source_hour_key)
        .agg(total_to_decimal(exact_sum(F.col("value"))).alias("step_count"))
    )
    return for_each_batch(
        conform_to_schema(totals, LIVE_STEPS.fields),
        lake,
        LIVE_STEPS.name,
        process_batch,
    )


def stream_hourly_steps(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update hourly steps as records arrive, replacing a day when a better-ranked source reports."""
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    records = read_landed_stream(landing, lake, "health_records")
    lookups = landing.table("metric_catalogue"), landing.table("source_ranks")
    run_available_now(maintain_hourly_steps(records, *lookups, lake))
    return lake.table(LIVE_STEPS).read()
