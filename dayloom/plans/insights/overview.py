"""Daily per-subject overview of all sources, and correlations between mood and other metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.times import local_date
from dayloom.operators.columns import union_by_name
from dayloom.operators.constraints import conform_to_schema
from dayloom.plans.health import trends
from dayloom.plans.journal.entries import landed_entries
from dayloom.plans.journal.tags import scored_entries
from dayloom.plans.spend.lines import transactions_table
from dayloom.plans.video.activity import activity_table
from dayloom.plans.workouts.documents import clean_workouts
from dayloom.plans.workouts.tables import EVENT, METRICS
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

DAY_KEY = ["subject_id", "date"]

MOOD_FACTORS = ["steps", "total_sleep", "avg_resting_hr", "spent"]
MIN_CORRELATED_DAYS = 3


def combine_daily_tables(daily_tables: Iterable[DataFrame]) -> DataFrame:
    """Combine tables with one row per subject and day, using one shuffle and no joins."""
    unioned = union_by_name(daily_tables)
    measures = [name for name in unioned.columns if name not in DAY_KEY]
    days = unioned.groupBy(*DAY_KEY).agg(
        *(F.max(name).alias(name) for name in measures)
    )
    return days.dropna(how="all", subset=measures)


def _aggregate_daily(df: DataFrame, timestamp_col: str, *aggregates: str) -> DataFrame:
    dated = df.filter(f"{timestamp_col} IS NOT NULL").withColumn(
        "date", local_date(timestamp_col)
    )
    return dated.groupBy(*DAY_KEY).agg(*map(F.expr, aggregates))


def steps_and_sleep(landing: Landing) -> list[DataFrame]:
    """Return DataFrames of daily ``steps`` and nightly ``total_sleep`` per subject."""
    return [
        trends.daily_steps(trends.steps_table(landing)),
        trends.sleep_table(landing).select(*DAY_KEY, "total_sleep"),
    ]


def _daily_mood(landing: Landing) -> DataFrame:
    return _aggregate_daily(
        scored_entries(landed_entries(landing)), "date_time", "avg(mood_score) AS mood"
    )


def _daily_spend(landing: Landing) -> DataFrame:
    spent = F.sum("amount").cast("decimal(18,2)").alias("spent")
    return transactions_table(landing, "amount").groupBy(*DAY_KEY).agg(spent)


def _daily_workouts(landing: Landing) -> DataFrame:
    fields = [*EVENT.key, EVENT.field("start_date"), METRICS.field("moving_time")]
    return _aggregate_daily(
        conform_to_schema(clean_workouts(landing), fields),
        "start_date",
        "count(*) AS workouts",
        "CAST(sum(moving_time) AS decimal(18,2)) AS workout_minutes",
    )


def correlations_with_mood(days: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between mood and each factor, per subject.

    Only days with both values are used. The correlation is null if either series is constant.
    """
    factors = [F.col(name).cast("double").alias(name) for name in MOOD_FACTORS]
    pairs = days.unpivot(["subject_id", "mood"], factors, "factor", "value").dropna()
    has_variance = "min(mood) < max(mood) AND min(value) < max(value)"
    pearson = "try_divide(covar_pop(mood, value), stddev_pop(mood) * stddev_pop(value))"
    return (
        pairs.groupBy("subject_id", "factor")
        .agg(
            F.expr("int(count(*)) AS days"),
            F.expr(f"IF({has_variance}, round({pearson}, 6), NULL) AS correlation"),
        )
        .filter(F.col("days") >= MIN_CORRELATED_DAYS)
    )


def person_day_overview(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Combine all five sources into one row per subject and day, for dashboards."""
    landing = Landing(spark, data_dir)
    days = combine_daily_tables(
        [
            *steps_and_sleep(landing),
            trends.resting_heart_rates(landing),
            _daily_workouts(landing),
            _daily_mood(landing),
            _daily_spend(landing),
            _aggregate_daily(
                activity_table(landing), "published_at", "count(*) AS video_events"
            ),
        ]
    )
    overview = days.fillna(0, ["workouts", "video_events"])
    return Lake(spark, lake_dir).report("person_day_overview").overwrite(overview)


def mood_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each subject's daily mood with steps, sleep, resting heart rate and spending."""
    landing = Landing(spark, data_dir)
    heart_rates = trends.resting_heart_rates(landing)
    days = combine_daily_tables(
        [
            *steps_and_sleep(landing),
            heart_rates,
            _daily_mood(landing),
            _daily_spend(landing),
        ]
    )
    return correlations_with_mood(days)
