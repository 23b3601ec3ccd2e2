"""Mood entries joined to the preceding night's sleep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.times import DAY, seconds_between
from dayloom.operators.keyed import last_per_key
from dayloom.plans.health.trends import sleep_table
from dayloom.plans.journal.entries import landed_entries, mood_scores
from dayloom.plans.journal.tables import MOOD
from dayloom.sources.landing import Landing


def asof_join_sleep(moods: DataFrame, nights: DataFrame) -> DataFrame:
    """Left-join each mood to the subject's latest night that ended in the preceding 24 hours.

    A matching night must end on the mood's UTC date or the day before, so the as-of join runs as
    an equi-join on subject and day, with about two candidate nights per mood.
    """
    wake_date = F.to_date("awake_time")
    candidate_nights = nights.select(
        F.col("subject_id").alias("sleeper_id"),
        F.explode(F.array(wake_date, wake_date + 1)).alias("day"),
        F.col("date").alias("night_date"),
        "awake_time",
        "total_sleep",
    )
    seconds_awake = seconds_between("awake_time", "date_time")
    keys_match = F.expr("sleeper_id = subject_id AND day = to_date(date_time)")
    joined = moods.join(
        candidate_nights, keys_match & seconds_awake.between(0, DAY), "left"
    ).select(
        *MOOD.key_names,
        "mood_score",
        "night_date",
        "total_sleep",
        seconds_awake.alias("seconds_awake"),
        "awake_time",
    )
    return last_per_key(joined, MOOD.key_names, ["awake_time", "night_date"]).drop(
        "awake_time"
    )


def mood_after_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mood entry to the subject's most recent night of sleep."""
    landing = Landing(spark, data_dir)
    moods = mood_scores(landed_entries(landing))
    return asof_join_sleep(moods, sleep_table(landing))
