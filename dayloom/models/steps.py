"""Step count models: daily forecasts and clustering of days by hourly step distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.models import training
from dayloom.plans.health.trends import daily_steps, steps_table
from dayloom.session import map_in_parallel, materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

FORECAST_DAYS = 7
MIN_RECORDED_DAYS = 21

NUM_CLUSTERS = 4
MIN_ACTIVE_DAY_STEPS = 1000

_HOURS = range(24)
_NUM_INITIALIZATIONS = 4


def forecast_steps(daily_totals: DataFrame) -> DataFrame:
    """Forecast each subject's last seven recorded days from their earlier days.

    The forecast is the subject's median for the day type (weekday or weekend), shrunk towards
    their overall median when there are few such days. Medians are robust to sensor errors. The
    ``baseline`` carries the last training value forward. Requires only one shuffle, by subject.
    """
    subject_window = Window.partitionBy("subject_id")
    day_type_window = Window.partitionBy("subject_id", F.weekday("date") >= 5)
    recency = F.row_number().over(subject_window.orderBy(F.desc("date")))
    train_steps = F.when(F.col("recency") > FORECAST_DAYS, F.col("steps"))
    overall_median = F.percentile(train_steps, 0.5).over(subject_window)
    day_type_count = F.count(train_steps).over(day_type_window)
    day_type_median = F.coalesce(
        F.percentile(train_steps, 0.5).over(day_type_window), overall_median
    )
    last_train_steps = F.when(F.col("recency") == FORECAST_DAYS + 1, F.col("steps"))
    return (
        daily_totals.withColumn("recency", recency)
        .withColumns(
            {
                "predicted_steps": (day_type_count * day_type_median + overall_median)
                / (day_type_count + 1),
                "baseline": F.max(last_train_steps).over(subject_window),
                "recorded": F.count("*").over(subject_window),
            }
        )
        .filter(f"recency <= {FORECAST_DAYS} AND recorded >= {MIN_RECORDED_DAYS}")
        .drop("recency", "recorded")
    )


def compute_day_shapes(hourly_steps: DataFrame) -> DataFrame:
    """Return each active day's total ``steps`` and ``shape``, the fraction taken in each hour."""
    by_hour = F.expr("map_from_entries(collect_list((hour, step_count))) AS by_hour")
    shape_sql = "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / steps) AS shape"
    return (
        hourly_steps.groupBy("subject_id", "date")
        .agg(F.sum("step_count").alias("steps"), by_hour)
        .filter(F.col("steps") >= MIN_ACTIVE_DAY_STEPS)
        .selectExpr("subject_id", "date", "steps", shape_sql)
    )


def _fit_best_kmeans(vectors: DataFrame) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    A single initialization often merges two distinct shapes into one cluster.
    """

    def fit(seed_offset: int) -> KMeansModel:
        seed = training.SEED + seed_offset
        return KMeans(
            k=NUM_CLUSTERS, predictionCol="cluster", maxIter=60, seed=seed
        ).fit(vectors)

    models = map_in_parallel(vectors.sparkSession, fit, range(_NUM_INITIALIZATIONS))
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_shapes(shapes: DataFrame, lake: Lake) -> DataFrame:
    """Cluster days by ``shape`` with k-means and write the centroids to the lake."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        clustered = shapes.withColumn("cluster", F.lit(0))
    else:
        vectors = shapes.withColumn("features", array_to_vector(F.col("shape")))
        clustered = _fit_best_kmeans(vectors).transform(vectors)
    centroid = F.array(*(F.expr(f"avg(shape[{hour}])") for hour in _HOURS))
    centroids = lake.report("day_shape_centres").overwrite(
        clustered.groupBy("cluster").agg(
            F.count("*").alias("days"), centroid.alias("centre")
        )
    )
    squared_diffs_sql = "zip_with(shape, centre, (share, mean) -> pow(share - mean, 2))"
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "subject_id",
        "date",
        "steps",
        "cluster",
        f"aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square) AS squared_distance",
    )


def steps_forecast(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Forecast each subject's steps for their latest seven recorded days from earlier days."""
    forecasts = forecast_steps(daily_steps(steps_table(Landing(spark, data_dir))))
    metrics = [
        "count(*) AS held_out",
        "avg(abs(predicted_steps - steps)) AS mae",
        "avg(abs(baseline - steps)) AS baseline_mae",
    ]
    lake = Lake(spark, lake_dir)
    return training.publish(lake, "steps_forecast", forecasts, metrics).drop("baseline")


def day_shape_clusters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group all subjects' active days into four clusters by hourly step distribution."""
    return cluster_shapes(
        compute_day_shapes(steps_table(Landing(spark, data_dir))), Lake(spark, lake_dir)
    )
