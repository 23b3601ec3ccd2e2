"""Training reports: volume, personal bests, fitness and fatigue, heart rate and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.times import local_date
from dayloom.operators.intervals import range_join_points, find_overlapping_pairs
from dayloom.operators.keyed import filter_min_per_key
from dayloom.operators.ordered import max_before
from dayloom.plans.health.records import ranked_records
from dayloom.plans.workouts.documents import WORKOUT, clean_workouts
from dayloom.session import materialize
from dayloom.sources.landing import Landing

PERSONAL_BEST_MEASURES = ["distance", "moving_time", "average_speed"]

FITNESS_DAYS = 42
FATIGUE_DAYS = 7

VALID_HEART_RATE_RANGE = (30, 250)
HIGH_INTENSITY_HEART_RATE = 150


def compute_weekly_volume(workouts: DataFrame) -> DataFrame:
    """Total each subject's weeks by sport, with week-over-week change and cumulative distance."""

    def sum_as_decimal(name: str) -> Column:
        return F.expr(f"coalesce(sum(try_cast({name} AS decimal(28,2))), 0) AS {name}")

    weekly_totals = (
        workouts.filter("start_date IS NOT NULL")
        .groupBy(
            "subject_id",
            F.expr("coalesce(sport_type, '(none)') AS sport_type"),
            F.trunc(local_date("start_date"), "week").alias("week_start"),
        )
        .agg(
            F.count("*").alias("workouts"),
            sum_as_decimal("distance"),
            sum_as_decimal("moving_time"),
        )
    )
    date_window = Window.partitionBy("subject_id", "sport_type").orderBy(
        F.unix_date("week_start")
    )
    previous_distance = F.coalesce(
        F.max("distance").over(date_window.rangeBetween(-7, -7)), F.lit(0)
    )
    metrics = {
        "distance": F.col("distance"),
        "moving_time": F.col("moving_time"),
        "distance_change": F.col("distance") - previous_distance,
        "distance_to_date": F.sum("distance").over(date_window),
    }
    return weekly_totals.withColumns(
        {name: metric.try_cast("decimal(18,2)") for name, metric in metrics.items()}
    )


def find_personal_bests(workouts: DataFrame) -> DataFrame:
    """Return the workouts that beat all earlier ones for the same subject, sport and measure."""
    measurements = (
        workouts.dropna(subset=["start_date", "sport_type"])
        .unpivot(
            [*WORKOUT, "sport_type", "start_date"],
            PERSONAL_BEST_MEASURES,
            "measure",
            "value",
        )
        .filter("value > 0")
    )
    # Invert the start time and id so that ties go to the earliest workout, then the lowest id.
    ranking_key = F.expr(
        "(value, -unix_seconds(start_date) AS earliness, ~activity_id AS holder)"
    )
    partition_columns = ["subject_id", "sport_type", "measure"]
    return (
        max_before(
            measurements, partition_columns, ["start_date", "activity_id"], ranking_key
        )
        .filter("max_before IS NULL OR value > max_before.value")
        .selectExpr(
            *WORKOUT,
            "measure",
            "sport_type",
            "start_date",
            "value",
            "max_before.value AS previous_best",
            "~max_before.holder AS previous_activity_id",
        )
    )


def compute_fitness_and_fatigue(workouts: DataFrame) -> DataFrame:
    """Compute each subject's daily load and its long- and short-term exponential moving averages.

    Workouts are aggregated by day first, so a subject's series has at most one entry per date. The
    averages are accumulated over workout days, then decayed to fill in the rest days between them.
    """
    spans = {"fitness": FITNESS_DAYS, "fatigue": FATIGUE_DAYS}

    def apply_decay(state: Column, name: str, date: Column) -> Column:
        return state[name] * F.pow(1 - 1 / spans[name], F.datediff(date, state.date))

    def append_state(acc: Column, day: Column) -> Column:
        previous_state = F.try_element_at(acc, F.lit(-1))
        for name, span in spans.items():
            decayed = F.coalesce(
                apply_decay(previous_state, name, day.date), F.lit(0.0)
            )
            day = day.withField(name, decayed + day.day_load / span)
        return F.array_append(acc, day)

    next_date = F.lead("date").over(Window.partitionBy("subject_id").orderBy("date"))
    initial_averages = (F.lit(0.0).alias(name) for name in spans)
    series = (
        workouts.filter("start_date IS NOT NULL")
        .groupBy("subject_id", local_date("start_date").alias("date"))
        .agg(F.expr("coalesce(sum(suffer_score), 0) AS day_load"))
        .withColumn("until", F.coalesce(F.date_sub(next_date, 1), "date"))
        .groupBy("subject_id")
        .agg(
            F.collect_list(
                F.struct("date", "until", "day_load", *initial_averages)
            ).alias("days")
        )
    )
    states = F.aggregate(F.sort_array("days"), F.slice("days", 1, 0), append_state)
    return (
        series.select("subject_id", F.explode(states).alias("state"))
        .withColumn("date", F.explode(F.sequence("state.date", "state.until")))
        .select(
            "subject_id",
            "date",
            F.expr("IF(date = state.date, state.day_load, 0) AS day_load"),
            *(
                apply_decay(F.col("state"), name, F.col("date")).alias(name)
                for name in spans
            ),
        )
    )


def filter_timed_workouts(workouts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the workouts that have a ``start`` time and a positive duration in ``seconds``."""
    return workouts.filter("start_date IS NOT NULL AND elapsed_seconds > 0").selectExpr(
        *WORKOUT,
        "unix_seconds(start_date) AS start",
        "elapsed_seconds AS seconds",
        *extra_columns,
    )


def find_duplicate_workouts(workouts: DataFrame) -> DataFrame:
    """Return the pairs of a subject's workouts that overlap for at least half of the longer one."""
    timed_workouts = materialize(filter_timed_workouts(workouts, "sport_type"))
    return find_overlapping_pairs(
        timed_workouts, ["subject_id"], "activity_id"
    ).selectExpr(
        "subject_id",
        "least(longer.activity_id, shorter.activity_id) AS activity_a",
        "greatest(longer.activity_id, shorter.activity_id) AS activity_b",
        "try_cast(overlap AS bigint) AS overlap_seconds",
        "(longer.sport_type = shorter.sport_type) IS TRUE AS same_sport",
    )


def summarise_workout_heart_rate(
    workouts: DataFrame, ranked_heart_rates: DataFrame
) -> DataFrame:
    """Summarise the valid heart-rate samples within each workout, using each day's best source.

    Samples are pre-aggregated by second, so a workout joins to at most one row per second.
    """
    min_rate, max_rate = VALID_HEART_RATE_RANGE
    day_key = ["subject_id", "date"]
    per_second_stats = (
        ranked_heart_rates.selectExpr(
            "*", f"IF(value BETWEEN {min_rate} AND {max_rate}, value, NULL) rate"
        )
        .groupBy(*day_key, "source_rank", F.unix_seconds("started_at").alias("at"))
        .agg(
            F.count("rate").alias("samples"),
            F.count_if(F.col("rate") >= HIGH_INTENSITY_HEART_RATE).alias(
                "hard_samples"
            ),
            F.sum("rate").alias("total"),
            F.max("rate").alias("highest"),
        )
    )
    best_source_stats = filter_min_per_key(
        per_second_stats, day_key, "source_rank"
    ).filter("samples > 0")
    timed_workouts = materialize(filter_timed_workouts(workouts, "average_heartrate"))
    workout_stats = (
        range_join_points(timed_workouts, best_source_stats, ["subject_id"])
        .groupBy(*WORKOUT)
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("hard_samples").alias("hard_samples"),
            F.expr("sum(total) / sum(samples) AS sample_mean"),
            F.max("highest").alias("sample_max"),
        )
    )
    return (
        timed_workouts.join(workout_stats, WORKOUT, "left")
        .select(*workout_stats.columns, "average_heartrate")
        .fillna(0, ["samples", "hard_samples"])
    )


def workout_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly volume per subject and sport, with distance change and cumulative distance."""
    return compute_weekly_volume(clean_workouts(Landing(spark, data_dir)))


def workout_personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workouts that set a personal best for distance, time or speed in their sport."""
    return find_personal_bests(clean_workouts(Landing(spark, data_dir)))


def training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subject's fitness and fatigue as 42-day and 7-day exponential load averages."""
    return compute_fitness_and_fatigue(clean_workouts(Landing(spark, data_dir)))


def workout_double_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workouts that two devices recorded under different ids."""
    return find_duplicate_workouts(clean_workouts(Landing(spark, data_dir)))


def workout_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each workout's heart-rate samples alongside the average reported by the service."""
    landing = Landing(spark, data_dir)
    return summarise_workout_heart_rate(
        clean_workouts(landing), ranked_records(landing, "HeartRate")
    )
