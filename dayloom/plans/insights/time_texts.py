"""Audit of timestamp string parsing across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.json_text import parse_json_object
from dayloom.functions.times import parse_timestamp, detect_timestamp_format
from dayloom.operators.columns import quote_identifier, union_by_name
from dayloom.plans.video.feeds import landed_items
from dayloom.plans.video.history import landed_events
from dayloom.sources.landing import Landing


def parse_time_texts(timestamp_strings: DataFrame) -> DataFrame:
    """Parse each distinct ``time_text`` to a format number and timestamp, both null on failure."""
    parsed = (
        timestamp_strings.dropna()
        .distinct()
        .withColumn("instant", parse_timestamp("time_text"))
    )
    format_id = F.when(F.isnotnull("instant"), detect_timestamp_format("time_text"))
    return parsed.select("time_text", format_id.alias("layout"), "instant")


def time_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every distinct timestamp string in the health, workout and video sources to UTC."""
    landing = Landing(spark, data_dir)
    ok_responses = landing.table("workout_responses").filter("http_status = 200")
    sources = (
        landing.table("health_records").select("creation_date"),
        ok_responses.select(
            parse_json_object(F.col("body"), "struct<start_date: string>").start_date
        ),
        landed_items(landing).select(quote_identifier("snippet.published_at")),
        landed_events(landing).select("published_text"),
    )
    return parse_time_texts(
        union_by_name(source.toDF("time_text") for source in sources)
    )
