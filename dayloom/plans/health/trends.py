"""Per-subject trends in steps, sleep and resting heart rate.

Windows run over one row per subject and day, or per second of a night, so window partition size
is bounded by the time range regardless of how many samples a subject has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.operators.constraints import conform_to_schema
from dayloom.operators.intervals import label_runs
from dayloom.operators.keyed import filter_min_per_key
from dayloom.plans.health import rollups
from dayloom.plans.health.catalogue import daily_means
from dayloom.plans.health.records import ranked_records
from dayloom.plans.health.tables import DAY_KEY, FITNESS, SLEEP, STEPS
from dayloom.sources.landing import Landing

STEP_GOAL = 10_000

ALERT_HISTORY_DAYS = 28
ALERT_MIN_HISTORY = 7
ALERT_EXCESS = 8


def daily_steps(hourly: DataFrame) -> DataFrame:
    """Aggregate the hourly steps table to total ``steps`` per subject and day."""
    return hourly.groupBy("subject_id", "date").agg(F.sum("step_count").alias("steps"))


def steps_table(landing: Landing) -> DataFrame:
    """Return the rows the hourly steps table would contain after a load."""
    metric = rollups.HOURLY_MEASURES["step_count"].metric
    return conform_to_schema(
        rollups.roll_up_hourly(ranked_records(landing, metric)), STEPS.fields
    )


def sleep_table(landing: Landing) -> DataFrame:
    """Return the rows the sleep table would contain after a load."""
    nights = rollups.roll_up_sleep(ranked_records(landing, rollups.SLEEP_METRIC))
    return conform_to_schema(nights, SLEEP.fields)


def resting_heart_rates(landing: Landing) -> DataFrame:
    """Return the fitness table's ``avg_resting_hr`` for each subject and day that has one."""
    field = FITNESS.field("avg_resting_hr")
    measure = daily_means(landing.table("metric_catalogue")).measures.get(field.name)
    if measure is None:
        return landing.spark.createDataFrame([], FITNESS.only(field.name).schema)
    days = rollups.roll_up(
        ranked_records(landing, measure.metric), {field.name: measure}
    )
    return conform_to_schema(days, [*DAY_KEY, field])


def _trailing_window(start_days_ago: int, end_days_ago: int) -> Window:
    by_day = Window.partitionBy("subject_id").orderBy(F.unix_date("date"))
    return by_day.rangeBetween(-start_days_ago, -end_days_ago)


def with_rolling_step_stats(days: DataFrame) -> DataFrame:
    """Add rolling means over 7 and 28 calendar days, and the week-over-week change."""
    return days.withColumns(
        {
            "mean_7d": F.avg("steps").over(_trailing_window(6, 0)),
            "mean_28d": F.avg("steps").over(_trailing_window(27, 0)),
            "days_28d": F.count("*").over(_trailing_window(27, 0)).cast("int"),
            "change_7d": F.col("steps") - F.max("steps").over(_trailing_window(7, 7)),
        }
    )


def find_goal_streaks(days: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Find streaks of consecutive days that meet the goal, ranked by length per subject."""
    runs = label_runs(
        days.filter(F.col("steps") >= goal),
        ["subject_id"],
        "date",
        lambda previous: F.datediff("date", previous("date")) == 1,
    )
    streaks = runs.groupBy("subject_id", "run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").cast("int").alias("days"),
        F.sum("steps").alias("steps"),
    )
    longest_first = Window.partitionBy("subject_id").orderBy(
        F.desc("days"), "first_date"
    )
    return streaks.drop("run").withColumn(
        "streak_rank", F.row_number().over(longest_first)
    )


def find_elevated_hr_days(heart_rates: DataFrame) -> DataFrame:
    """Find days whose resting heart rate is well above the median of the previous four weeks."""
    history = F.collect_list("avg_resting_hr").over(
        _trailing_window(ALERT_HISTORY_DAYS, 1)
    )
    return (
        heart_rates.withColumn("history", F.sort_array(history))
        .withColumn("baseline", F.expr("get(history, int((size(history) - 1) div 2))"))
        .selectExpr(
            "subject_id",
            "date",
            "avg_resting_hr",
            "baseline",
            "avg_resting_hr - baseline AS excess",
            "size(history) AS history_days",
        )
        .filter(f"history_days >= {ALERT_MIN_HISTORY} AND excess >= {ALERT_EXCESS}")
    )


def compute_sleep_coverage(ranked: DataFrame) -> DataFrame:
    """Compute total covered, in-bed and asleep seconds per night, counting overlaps once.

    Intervals are ordered by start time, and each contributes only the part after the running
    maximum of the preceding end times.
    """
    night_key = ["subject_id", "date"]
    stage_filters = {
        "covered": "true",
        "in_bed": "stage = 'InBed'",
        "asleep": "stage LIKE 'Asleep%'",
    }
    intervals = ranked.filter(F.col("metric") == rollups.SLEEP_METRIC).withColumns(
        {
            "stage": rollups.sleep_stage(),
            "start": F.unix_seconds("started_at"),
            "finish": F.unix_seconds("ended_at"),
        }
    )
    interval_ends = intervals.groupBy(*night_key, "source_rank", "start").agg(
        *(
            F.expr(
                f"max(finish) FILTER (WHERE finish > start AND {predicate}) AS {category}"
            )
            for category, predicate in stage_filters.items()
        )
    )
    preceding_rows = (
        Window.partitionBy(*night_key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def non_overlapping_seconds(category: str) -> Column:
        effective_start = F.greatest("start", F.max(category).over(preceding_rows))
        return (F.col(category) - F.least(category, effective_start)).alias(category)

    is_contiguous = F.col("start") <= F.max("covered").over(preceding_rows)
    return (
        filter_min_per_key(interval_ends, night_key, "source_rank")
        .filter("covered IS NOT NULL")
        .select(
            *night_key,
            is_contiguous.alias("joins_on"),
            *map(non_overlapping_seconds, stage_filters),
        )
        .groupBy(*night_key)
        .agg(
            F.sum("covered").alias("covered_seconds"),
            F.expr("int(count_if(joins_on IS NOT TRUE)) AS stretches"),
            F.sum("in_bed").alias("in_bed_seconds"),
            F.sum("asleep").alias("asleep_seconds"),
        )
    )


def step_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subject's daily steps with rolling means and the week-over-week change."""
    return with_rolling_step_stats(daily_steps(steps_table(Landing(spark, data_dir))))


def step_goal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subject's streaks of consecutive days with at least 10,000 steps."""
    return find_goal_streaks(daily_steps(steps_table(Landing(spark, data_dir))))


def resting_hr_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a subject's resting heart rate is at least 8 bpm above their baseline."""
    return find_elevated_hr_days(resting_heart_rates(Landing(spark, data_dir)))


def sleep_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nightly sleep duration, counting overlapping and duplicate intervals once."""
    return compute_sleep_coverage(
        ranked_records(Landing(spark, data_dir), rollups.SLEEP_METRIC)
    )
