"""Predict a journal entry's mood from its activities and the day's sleep and steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.times import local_date
from dayloom.models import training
from dayloom.operators.keyed import lookup
from dayloom.plans.insights.overview import (
    DAY_KEY,
    combine_daily_tables,
    steps_and_sleep,
)
from dayloom.plans.journal.entries import landed_entries
from dayloom.plans.journal.tags import MOOD_KEY, Journal, scored_journal
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

NAME = "mood_model"

# A subject's mean mood is smoothed with five pseudo-observations at the scale midpoint. Training
# rows use a leave-one-out mean to avoid target leakage.
_BASELINE_MOOD_SQL = "(known_total - IF(held_out, 0, mood_score) + 5 * 3) / (known_entries - IF(held_out, 0, 1) + 5)"
_NUMERIC_FEATURES = {
    "usual_mood": _BASELINE_MOOD_SQL,
    "sleep_hours": "total_sleep",
    "kilosteps": "steps / 1000",
}


def predict_moods(journal: Journal, daily_health: DataFrame, lake: Lake) -> DataFrame:
    """Train on each subject's earlier entries and predict mood for the latest 20%."""
    entries = materialize(training.add_holdout_flag(journal.entries, ["date_time"]))
    train_entries = entries.filter("NOT held_out")
    subject_stats = lake.report(f"{NAME}_people").overwrite(
        train_entries.groupBy("subject_id").agg(
            F.count("*").alias("known_entries"),
            F.sum("mood_score").alias("known_total"),
        )
    )
    tag_hashes = F.collect_set(training.hash_token("tag"))
    tags = journal.tags.groupBy(*MOOD_KEY).agg(tag_hashes.alias("tags"))
    enriched = entries.join(tags, MOOD_KEY, "left").withColumn(
        "date", local_date("date_time")
    )
    enriched = lookup(
        enriched.join(daily_health, DAY_KEY, "left"), subject_stats, ["subject_id"]
    )
    weekday = training.hash_token(F.date_format("date", "EEEE"))
    tokens = F.array_append(F.coalesce("tags", F.array()), weekday)
    examples = materialize(enriched.withColumn("tokens", tokens))

    train_df = examples.filter("NOT held_out")
    holdout_df = examples.filter("held_out")
    if entries.isEmpty():
        scored = holdout_df.withColumn("prediction", F.lit(3.0))
    else:
        scaler = training.build_robust_scaler(train_df, _NUMERIC_FEATURES)
        stages = [
            scaler,
            *training.build_ridge_stages(list(_NUMERIC_FEATURES), "mood_score"),
        ]
        model = training.fit_and_save(lake, NAME, stages, train_df)
        scored = model.transform(holdout_df)
    predictions = scored.select(
        *MOOD_KEY,
        "mood_score",
        F.expr("least(greatest(prediction, 1), 5) AS predicted_score"),
        train_entries.select(F.avg("mood_score")).scalar().alias("baseline"),
    )
    metrics = [
        "count(*) AS held_out",
        "sqrt(avg(pow(predicted_score - mood_score, 2))) AS rmse",
        "sqrt(avg(pow(baseline - mood_score, 2))) AS baseline_rmse",
    ]
    return training.publish(lake, NAME, predictions, metrics).drop("baseline")


def mood_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict the mood of each subject's latest entries from their tags, sleep and steps."""
    landing = Landing(spark, data_dir)
    journal = scored_journal(landed_entries(landing))
    return predict_moods(
        journal, combine_daily_tables(steps_and_sleep(landing)), Lake(spark, lake_dir)
    )
