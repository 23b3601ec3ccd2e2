"""Daily, hourly and nightly aggregates from each day's best-ranked source.

Raw samples are never shuffled. They are first aggregated per source using map-side partial
aggregation, and the best source is then selected from the aggregates. Results have two decimal
places and are not yet clamped to the target column types.

``keys`` are the grouping columns: the subject, plus the export when loading XML exports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.numbers import (
    total_to_decimal,
    to_exact_total,
    exact_sum,
    seconds_to_units,
)
from dayloom.functions.text import suffix_after
from dayloom.functions.times import HOUR, MINUTE, seconds_between
from dayloom.operators.keyed import first_per_key, filter_min_per_key, last_per_key
from dayloom.plans.health.records import SUMMARY_MEASURES

SUBJECT_KEY = ("subject_id",)

SLEEP_METRIC = "SleepAnalysis"

# Maps each duration column to the sleep stage reported by devices.
SLEEP_STAGES = {
    "in_bed": "InBed",
    "awake": "Awake",
    "asleep_core": "AsleepCore",
    "asleep_deep": "AsleepDeep",
    "asleep_rem": "AsleepREM",
    "asleep_unspecified": "AsleepUnspecified",
}


def mean() -> Column:
    """Return the unweighted mean of the sample values."""
    return total_to_decimal(F.col("total"), F.col("samples"))


def total() -> Column:
    """Return the sum of the sample values."""
    return total_to_decimal(F.col("total"))


def samples() -> Column:
    """Return the sample count."""
    return F.col("samples")


def minutes() -> Column:
    """Return the total sample duration in minutes, without merging overlapping intervals."""
    return seconds_to_units(F.col("seconds"), MINUTE)


class Measure(NamedTuple):
    """An aggregate of one metric, as an expression over :func:`aggregate_best_source` columns."""

    metric: str
    figure: Callable[[], Column]


HOURLY_MEASURES = {
    "step_count": Measure("StepCount", total),
    "low_hr_event": Measure("LowHeartRateEvent", total),
    "avg_hr": Measure("HeartRate", mean),
    "avg_blood_glucose_mmol": Measure("BloodGlucose", mean),
}
ACTIVITY_MEASURES = {
    "mindful_duration": Measure("MindfulSession", minutes),
    "mindful_count": Measure("MindfulSession", samples),
    "basal_energy_kcal": Measure("BasalEnergyBurned", total),
    "flight_climbed": Measure("FlightsClimbed", total),
}


def required_metrics(measures: Mapping[str, Measure]) -> list[str]:
    """Return the sorted, distinct metrics needed to compute ``measures``."""
    return sorted({measure.metric for measure in measures.values()})


def sleep_stage() -> Column:
    """Extract the stage of a sleep record, such as ``AsleepREM``."""
    return suffix_after("original_value", SLEEP_METRIC)


def aggregate_best_source(
    ranked: DataFrame, keys: Sequence[str], intraday_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the best source's ``samples``, value ``total`` and ``seconds`` per metric and day.

    ``intraday_keys`` groups at a finer grain, but the source is still selected for the whole day.
    """
    day_keys = [*keys, "date"]
    totals = ranked.groupBy(*day_keys, "metric", "source_rank", *intraday_keys).agg(
        F.count("*").alias("samples"),
        exact_sum(F.col("value")).alias("total"),
        F.sum(seconds_between("started_at", "ended_at")).alias("seconds"),
    )
    # Repartition by day so that source selection and the downstream pivot share one shuffle.
    return filter_min_per_key(
        totals.repartition(*day_keys), [*day_keys, "metric"], "source_rank"
    )


def roll_up(
    ranked: DataFrame,
    measures: Mapping[str, Measure],
    keys: Sequence[str] = SUBJECT_KEY,
    intraday_keys: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one column per measure and one row per day or ``intraday_keys`` group with data."""
    totals = aggregate_best_source(
        ranked.filter(F.col("metric").isin(required_metrics(measures))),
        keys,
        intraday_keys,
    )
    grain = [*keys, "date", *intraday_keys]

    def build_agg_expr(agg_fn: Callable[[], Column]) -> Column:
        metrics = [
            measure.metric for measure in measures.values() if measure.figure == agg_fn
        ]
        return F.when(F.col("metric").isin(metrics), agg_fn())

    # Compute each aggregate once, and only for the metrics that need it.
    agg_fns = list(dict.fromkeys(measure.figure for measure in measures.values()))
    aggregates = totals.withColumns(
        {f"figure_{n}": build_agg_expr(agg_fn) for n, agg_fn in enumerate(agg_fns)}
    )
    pivot_exprs = (
        F.max(
            F.when(F.col("metric") == metric, F.col(f"figure_{agg_fns.index(agg_fn)}"))
        ).alias(name)
        for name, (metric, agg_fn) in measures.items()
    )
    return aggregates.dropna(subset=grain).groupBy(*grain).agg(*pivot_exprs)


def roll_up_hourly(ranked: DataFrame, keys: Sequence[str] = SUBJECT_KEY) -> DataFrame:
    """Aggregate steps, low-heart-rate events, heart rate and blood glucose per hour."""
    return roll_up(ranked, HOURLY_MEASURES, keys, ["hour"])


def daily_activity(
    ranked: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str] = SUBJECT_KEY,
    summary_order: str = "summary_id",
) -> DataFrame:
    """Aggregate daily energy, flights and mindful sessions, and join each day's latest summary."""
    day_keys = [*keys, "date"]
    latest = last_per_key(
        summaries.filter("date IS NOT NULL"), day_keys, [summary_order]
    ).select(
        *day_keys,
        *(
            total_to_decimal(to_exact_total(F.col(name))).alias(name)
            for name in SUMMARY_MEASURES
        ),
    )
    return roll_up(ranked, ACTIVITY_MEASURES, keys).join(latest, day_keys, "full")


def roll_up_sleep(
    ranked: DataFrame,
    keys: Sequence[str] = SUBJECT_KEY,
    record_order: str = "record_id",
) -> DataFrame:
    """Compute bed time, wake time and the hours in each sleep stage per night.

    ``total_sleep`` is the ``InBed`` duration, falling back to ``AsleepUnspecified``. If the device
    reports no time awake, it is derived as ``time_in_bed - total_sleep``. Nights with a negative
    result, caused by duplicate intervals, are dropped.
    """
    night_keys = [*keys, "date"]
    intervals = ranked.filter(F.col("metric") == SLEEP_METRIC).withColumns(
        {"stage": sleep_stage(), "seconds": seconds_between("started_at", "ended_at")}
    )
    # Records missing a start or end time are not aggregated but still affect source selection.
    duration_filter = "FILTER (WHERE seconds IS NOT NULL)"
    by_source = intervals.groupBy(*night_keys, "source_rank").agg(
        F.expr(
            f"min_by(source_name, (created_at, {record_order})) {duration_filter} AS source_name"
        ),
        F.expr(f"min(started_at) {duration_filter} AS bed_time"),
        F.expr(f"max(ended_at) {duration_filter} AS awake_time"),
        *(
            F.expr(f"sum(seconds) FILTER (WHERE stage = '{stage}') AS {column}")
            for column, stage in SLEEP_STAGES.items()
        ),
    )
    nights = (
        first_per_key(by_source, night_keys, ["source_rank"])
        .filter("bed_time IS NOT NULL")
        .withColumn("time_in_bed", seconds_between("bed_time", "awake_time"))
        .withColumn("total_sleep", F.coalesce("in_bed", "asleep_unspecified"))
        .withColumn(
            "awake", F.expr("coalesce(awake, nullif(time_in_bed - total_sleep, 0))")
        )
        .filter("awake IS NULL OR awake >= 0")
    )
    duration_columns = [
        "time_in_bed",
        "total_sleep",
        *(name for name in SLEEP_STAGES if name != "in_bed"),
    ]
    return nights.select(
        *night_keys,
        "source_name",
        "bed_time",
        "awake_time",
        *(seconds_to_units(F.col(name), HOUR).alias(name) for name in duration_columns),
    )
