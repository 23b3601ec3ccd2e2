"""Data quality reports on sensor records: types, source coverage, arrival latency and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.numbers import total_to_double, parse_double, exact_sum
from dayloom.functions.text import strip
from dayloom.functions.times import (
    HOUR,
    format_month,
    seconds_between,
    parse_wall_clock,
)
from dayloom.operators.columns import filter_not_null
from dayloom.operators.keyed import semi_join, lookup
from dayloom.operators.ordered import sum_before
from dayloom.plans.health.records import (
    filter_best_source,
    enriched_records,
    extract_metric_name,
    ranked_records,
)
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

LATE_ARRIVAL_HOURS = 48

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 8 kB per sketch.
SKETCH_BITS = 14


def health_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, subjects and sources per raw record type, and flag the catalogued types."""
    landing = Landing(spark, data_dir)
    records = landing.table("health_records").filter("record_type IS NOT NULL")
    counts = (
        records.groupBy("record_type", "subject_id", "source_name")
        .count()
        .groupBy("record_type", extract_metric_name("record_type").alias("metric"))
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct("subject_id").alias("subjects"),
            F.count_distinct(strip("source_name")).alias("sources"),
        )
    )
    return counts.join(landing.table("metric_catalogue"), "metric", "left").selectExpr(
        "record_type",
        "metric",
        "grain IS NOT NULL AS catalogued",
        "records",
        "subjects",
        "sources",
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per metric and source by outcome: kept, outranked, unranked or undated.

    ``days_lost`` counts the days that have no value because only unranked sources reported.
    """
    landing = Landing(spark, data_dir)
    day_keys = ["subject_id", "metric", "date"]
    daily_counts = enriched_records(landing).groupBy(*day_keys, "source_name").count()
    daily_counts = materialize(
        daily_counts.join(landing.table("source_ranks"), "source_name", "left")
    )
    best_ranks = daily_counts.groupBy(*day_keys).agg(
        F.min("source_rank").alias("best_rank")
    )
    outcome = F.expr(
        "CASE WHEN date IS NULL THEN 'undated' WHEN source_rank IS NULL THEN 'unranked'"
        " WHEN source_rank = best_rank THEN 'kept' ELSE 'outranked' END"
    )
    return (
        lookup(daily_counts, best_ranks, day_keys)
        .withColumn("fate", outcome)
        .groupBy("metric", F.expr("coalesce(source_name, '(none)') AS source_name"))
        .agg(
            F.sum("count").alias("records"),
            *(
                F.expr(f"sum(IF(fate = '{name}', count, 0)) AS {name}")
                for name in ("undated", "unranked", "kept", "outranked")
            ),
            F.expr("count_if(fate = 'kept') AS days_won"),
            F.expr("count_if(fate = 'unranked' AND best_rank IS NULL) AS days_lost"),
        )
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of sources on the days when both report a metric for the same subject.

    Samples are aggregated to one value per source and day before the comparison.
    """
    landing = Landing(spark, data_dir)
    day_keys = ["subject_id", "metric", "date"]
    comparable_metrics = landing.table("metric_catalogue").filter(
        "agg_kind IN ('sum', 'mean')"
    )
    daily_values = materialize(
        filter_not_null(enriched_records(landing), "date", "source_name")
        .join(comparable_metrics, "metric")
        .groupBy(*day_keys, "agg_kind", "source_name")
        .agg(
            total_to_double(exact_sum(F.col("value"))).alias("total"),
            F.count("*").alias("samples"),
        )
        .selectExpr(
            *day_keys,
            "source_name",
            "total / IF(agg_kind = 'mean', samples, 1) AS figure",
        )
    )
    left, right = (
        daily_values.selectExpr(
            *day_keys, f"source_name AS source_{side}", f"figure AS {side}"
        )
        for side in "ab"
    )
    return (
        left.join(right, day_keys)
        .filter("source_a < source_b")
        .groupBy("metric", "source_a", "source_b")
        .agg(
            F.count("*").alias("days"),
            F.avg("a").alias("mean_a"),
            F.avg("b").alias("mean_b"),
            F.expr("avg(abs(a - b)) AS mean_abs_gap"),
        )
    )


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report creation lag and late-arriving records per metric and month.

    The exact median lag is computed from counts per distinct lag, so no single task has to sort
    a full month of records.
    """
    timestamped = filter_not_null(
        enriched_records(Landing(spark, data_dir)), "created_at", "started_at"
    )
    group_keys = ["metric", "month"]
    lag_counts = timestamped.groupBy(
        "metric",
        format_month("date").alias("month"),
        seconds_between("started_at", "created_at").alias("lag"),
    ).agg(
        F.count("*").alias("records"),
        F.count_if(
            F.col("date") != F.to_date(parse_wall_clock(F.col("start_date")))
        ).alias("other_day"),
        F.expr(
            f"count_if(landed_at > created_at + INTERVAL {LATE_ARRIVAL_HOURS} HOURS) AS late"
        ),
    )
    return (
        sum_before(lag_counts, group_keys, ["lag"], F.col("records"))
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            F.sum("other_day").alias("other_day"),
            F.expr(
                "max(lag) FILTER (WHERE 2 * sum_before < group_sum) AS median_lag_seconds"
            ),
            F.max("lag").alias("max_lag_seconds"),
            F.sum("late").alias("landed_late"),
        )
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly 5th, 50th and 95th percentiles of each averaged metric across subjects."""
    landing = Landing(spark, data_dir)
    mean_metrics = landing.table("metric_catalogue").filter("agg_kind = 'mean'")
    best_source_records = filter_best_source(
        semi_join(ranked_records(landing), mean_metrics, "metric")
    )
    quantiles = (
        best_source_records.filter(parse_double("original_value").isNotNull())
        .groupBy("metric", format_month("date").alias("month"))
        .agg(
            F.count("*").alias("samples"),
            F.percentile_approx("value", [0.05, 0.5, 0.95], 1000).alias("bands"),
        )
    )
    return quantiles.selectExpr(
        "metric",
        "month",
        "samples",
        "bands[0] AS p05",
        "bands[1] AS p50",
        "bands[2] AS p95",
    )


def coverage_sketches(enriched: DataFrame) -> DataFrame:
    """Return the record count and a mergeable HLL sketch of person-hours per metric and month."""
    person_hour = F.xxhash64("subject_id", F.floor(F.unix_seconds("started_at") / HOUR))
    return (
        filter_not_null(enriched, "started_at")
        .groupBy("metric", format_month("started_at").alias("period"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(person_hour, SKETCH_BITS).alias("sketch"),
        )
    )


def approx_coverage_rollup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the person-hours that each metric covers, per month and overall.

    The ``all`` rows come from merging the stored monthly sketches, without rescanning the records.
    """
    sketches = coverage_sketches(enriched_records(Landing(spark, data_dir)))
    stored = (
        Lake(spark, lake_dir).report("health_coverage_sketches").overwrite(sketches)
    )
    return (
        stored.cube("metric", "period")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("person_hours"),
        )
        .fillna("all", ["metric", "period"])
    )
