"""Recommend channels based on what similar subjects follow.

Scoring every subject against every channel, or counting channel co-occurrences per subject, is
quadratic. Instead, subjects are grouped into a few clusters (the ``taste`` column), channels are
ranked once per cluster, and each subject gets their cluster's top channels, excluding those they
already follow.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.models import training
from dayloom.operators.keyed import lookup
from dayloom.operators.ordered import with_row_number
from dayloom.plans.video.activity import activity_table
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

NAME = "channel_recommendations"

NUM_RECOMMENDATIONS = 10
NUM_CLUSTERS = 16

_FOLLOW_KEYS = ["subject_id", "channel_id"]
_GLOBAL_CLUSTER_ID = -1
_NUM_HASH_FEATURES = 2**14


def extract_follows(activity: DataFrame) -> DataFrame:
    """Return each subject's liked or subscribed channels, flagging the latest 20% ``held_out``."""
    follow_events = activity.filter(
        "activity_type IN ('Liked', 'Subscribed') AND channel_id IS NOT NULL"
    )
    first_follows = follow_events.groupBy(*_FOLLOW_KEYS).agg(
        F.min("published_at").alias("since")
    )
    return training.add_holdout_flag(first_follows, ["since", "channel_id"])


def _cluster_subjects(train_df: DataFrame, lake: Lake) -> DataFrame:
    """Cluster subjects by all their followed channels, hashed into a fixed-size feature space."""
    channel_hash = training.hash_token("channel_id", _NUM_HASH_FEATURES)
    profiles = materialize(
        train_df.groupBy("subject_id").agg(F.collect_set(channel_hash).alias("slots"))
    )
    if profiles.isEmpty():
        return profiles.select("subject_id", F.lit(0).alias("taste"))
    stages = [
        CountVectorizer(inputCol="slots", outputCol="profile"),
        Normalizer(inputCol="profile", outputCol="features"),
        # The block solver fails when there are fewer distinct profiles than clusters.
        KMeans(
            k=NUM_CLUSTERS,
            predictionCol="taste",
            maxIter=15,
            seed=training.SEED,
            solver="row",
        ),
    ]
    model = training.fit_and_save(lake, NAME, stages, profiles)
    return materialize(model.transform(profiles).select("subject_id", "taste"))


def generate_candidates(train_df: DataFrame, lake: Lake) -> DataFrame:
    """Return candidate channels each subject does not follow, with cluster and global ranks.

    For a subject who follows n channels, the top n + 10 of any ranking contain ten new ones. Their
    follows are already numbered 1 to n, so those rows are reused to generate the ranks to look up.
    """
    popularity = train_df.groupBy("channel_id").agg(F.count("*").alias("followers"))
    clusters = _cluster_subjects(train_df, lake)
    cluster_follows = lookup(train_df, clusters, ["subject_id"]).withColumn(
        "taste", F.expr(f"explode(array_compact(array(taste, {_GLOBAL_CLUSTER_ID})))")
    )
    follow_counts = (
        cluster_follows.groupBy("taste", "channel_id")
        .count()
        .join(popularity, "channel_id")
    )
    rankings = with_row_number(
        follow_counts, ["taste"], [F.desc("count"), F.desc("followers"), "channel_id"]
    )

    max_rank_sql = f"position + {NUM_RECOMMENDATIONS}"
    candidate_ranks = cluster_follows.selectExpr(
        "subject_id",
        "taste",
        f"explode(sequence(IF(position = 1, 1, {max_rank_sql}), {max_rank_sql})) AS position",
    )
    return (
        lookup(candidate_ranks, rankings, ["taste", "position"], "inner")
        .groupBy(*_FOLLOW_KEYS)
        .agg(
            F.expr(
                f"min(position) FILTER (WHERE taste <> {_GLOBAL_CLUSTER_ID}) AS taste_place"
            ),
            F.expr(
                f"min(position) FILTER (WHERE taste = {_GLOBAL_CLUSTER_ID}) AS overall_place"
            ),
        )
        .join(train_df, _FOLLOW_KEYS, "left_anti")
    )


def recommend_channels(activity: DataFrame, lake: Lake) -> DataFrame:
    """Recommend channels from earlier follows, flagging matches in the holdout set as ``hit``."""
    follows = materialize(extract_follows(activity))
    candidates = generate_candidates(follows.filter("NOT held_out"), lake).join(
        follows, _FOLLOW_KEYS, "left"
    )
    candidates = materialize(candidates.withColumn("hit", F.isnotnull("held_out")))

    def select_top(*rank_columns: str) -> DataFrame:
        window = Window.partitionBy("subject_id").orderBy(
            *map(F.asc_nulls_last, rank_columns)
        )
        rank = F.row_number().over(window).alias("recommendation_rank")
        ranked = candidates.select("subject_id", rank, "channel_id", "hit")
        return ranked.filter(F.col("recommendation_rank") <= NUM_RECOMMENDATIONS)

    baseline_hits = select_top("overall_place").filter("hit").count()
    metrics = ["count_if(hit) AS hits", f"{baseline_hits}L AS baseline_hits"]
    return training.publish(
        lake, NAME, select_top("taste_place", "overall_place"), metrics
    )


def channel_recommendations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recommend ten new channels per subject, based on all subjects' likes and subscriptions."""
    activity = activity_table(Landing(spark, data_dir), "activity_type", "channel_id")
    return recommend_channels(activity, Lake(spark, lake_dir))
