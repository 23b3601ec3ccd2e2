"""Video activity reports: top channels, sessions, audiences and channel identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.times import seconds_between
from dayloom.operators.columns import union_by_name
from dayloom.operators.components import connected_components, with_component
from dayloom.operators.intervals import label_runs
from dayloom.operators.keyed import lookup
from dayloom.plans.video.activity import activity_table, clean_sources
from dayloom.session import materialize
from dayloom.sources.landing import Landing

TOP_CHANNELS = 10
SESSION_GAP_SECONDS = 1800


def rank_top_channels(activity: DataFrame, top_n: int = TOP_CHANNELS) -> DataFrame:
    """Rank each subject's most liked channels, using each channel's latest title."""
    channels = (
        activity.filter("channel_id IS NOT NULL")
        .groupBy("subject_id", "channel_id")
        .agg(
            F.expr(
                "min_by(channel_title, (-unix_seconds(published_at), channel_title))"
                " FILTER (WHERE channel_title IS NOT NULL) AS channel_title"
            ),
            F.expr("count_if(activity_type = 'Liked') AS likes"),
            F.expr("count_if(activity_type = 'Disliked') AS dislikes"),
            F.expr("bool_or(activity_type = 'Subscribed') AS subscribed"),
        )
        .filter("likes > 0")
    )
    # Spark pushes the rank limit down, so only each task's top rows are shuffled.
    window = Window.partitionBy("subject_id").orderBy(
        F.desc("likes"), "dislikes", "channel_id"
    )
    ranked = channels.select(
        "subject_id",
        F.row_number().over(window).alias("channel_rank"),
        *channels.columns[1:],
    )
    return ranked.filter(F.col("channel_rank") <= top_n)


def sessionize(
    activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each subject's events into sessions, splitting on gaps longer than ``gap_seconds``.

    Events in the same ``gap_seconds``-wide time bucket always share a session. The window therefore
    runs over buckets instead of events, which bounds its size per subject by the time range.
    """
    bucket_key = ["subject_id", "slot"]
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("likes").alias("likes"),
    ]
    events = activity.selectExpr(
        "subject_id",
        f"floor(unix_seconds(published_at) / {gap_seconds}) AS slot",
        "channel_id",
        "published_at AS started_at",
        "published_at AS ended_at",
        "1 AS events",
        "int(activity_type = 'Liked') AS likes",
    )
    channel_buckets = materialize(
        events.groupBy(*bucket_key, "channel_id").agg(*aggregations)
    )
    session_buckets = label_runs(
        channel_buckets.groupBy(*bucket_key).agg(*aggregations),
        ["subject_id"],
        "slot",
        lambda previous: seconds_between(previous("ended_at"), "started_at")
        <= gap_seconds,
    )
    return (
        lookup(
            channel_buckets,
            session_buckets.select(*bucket_key, "run"),
            bucket_key,
            "inner",
        )
        .groupBy("subject_id", "run")
        .agg(*aggregations, F.count_distinct("channel_id").alias("channels"))
        .drop("run")
    )


def estimate_audiences(activity: DataFrame) -> DataFrame:
    """Count each channel's events and estimate its distinct subjects and videos.

    The HyperLogLog sketches are exact for small channels and take a few kilobytes for the largest.
    """
    return (
        activity.filter("channel_id IS NOT NULL")
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("events"),
            F.expr("hll_sketch_estimate(hll_sketch_agg(subject_id, 13)) AS people"),
            F.expr("hll_sketch_estimate(hll_sketch_agg(content_id, 13)) AS contents"),
        )
    )


def resolve_channel_identities(channels: DataFrame) -> DataFrame:
    """Group channel ids into connected components linked by shared titles.

    Each id is linked only to its title's minimum id, so a common title adds at most one edge per id.
    """
    pairs = materialize(
        channels.select("channel_id", "channel_title").dropna().distinct()
    )
    min_ids = pairs.groupBy("channel_title").agg(F.min("channel_id").alias("b"))
    edges = lookup(
        pairs.withColumnRenamed("channel_id", "a"), min_ids, ["channel_title"], "inner"
    )
    grouped = with_component(
        pairs, "channel_id", connected_components(edges), "group_id"
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("channel_id").alias("group_channels"),
        F.count_distinct("channel_title").alias("group_titles"),
    )
    members = grouped.select("channel_id", "group_id").distinct()
    return lookup(members, sizes, ["group_id"], "inner").select(
        "channel_id", *sizes.columns
    )


def video_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each subject's ten most liked channels, with dislike counts and subscription status."""
    landing = Landing(spark, data_dir)
    return rank_top_channels(
        activity_table(landing, "activity_type", "channel_id", "channel_title")
    )


def video_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each subject's video activity into sessions more than 30 minutes apart."""
    return sessionize(
        activity_table(Landing(spark, data_dir), "activity_type", "channel_id")
    )


def approx_channel_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's distinct subjects and distinct videos across all activity."""
    return estimate_audiences(
        activity_table(Landing(spark, data_dir), "channel_id", "content_id")
    )


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channel ids that could be confused because of shared or changed titles."""
    return resolve_channel_identities(
        union_by_name(clean_sources(Landing(spark, data_dir)))
    )
