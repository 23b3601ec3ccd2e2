"""Estimate calories for workouts where the source service reported none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.models import training
from dayloom.plans.workouts.documents import MEASURES, WORKOUT, clean_workouts
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

MODEL_NAME = "workout_calorie_model"

# Calories are roughly a per-sport rate * duration * intensity, which is linear in log space.
# asinh acts as a log transform that also handles zeros and erroneous negative readings.
_NUMERIC_FEATURES = {
    "log_minutes": "asinh(coalesce(moving_time, elapsed_time))",
    "log_heart_rate": "asinh(average_heartrate)",
    "log_effort": "asinh(suffer_score)",
    "log_speed": "asinh(average_speed)",
}
_LABEL = {"label": "asinh(calories)"}


def predict_calories(workouts: DataFrame, lake: Lake) -> DataFrame:
    """Predict calories for unlabelled workouts and each subject's latest 20% of labelled ones."""
    sport_tokens = F.array(training.hash_token("sport_type")).alias("tokens")
    examples = materialize(workouts.select(*WORKOUT, *MEASURES, sport_tokens))
    labelled = materialize(
        training.add_holdout_flag(
            examples.filter("calories IS NOT NULL"), ["activity_id"]
        )
    )
    train_df = labelled.filter("NOT held_out")
    inference_df = examples.filter("calories IS NULL").unionByName(
        labelled.filter("held_out").select(*examples.columns)
    )
    if train_df.isEmpty():
        scored = inference_df.withColumn("prediction", F.lit(0.0))
    else:
        scaler = training.build_robust_scaler(train_df, _NUMERIC_FEATURES | _LABEL)
        stages = [
            scaler,
            *training.build_ridge_stages(list(_NUMERIC_FEATURES), "label"),
        ]
        scored = training.fit_and_save(lake, MODEL_NAME, stages, train_df).transform(
            inference_df
        )
    predictions = scored.select(
        *WORKOUT,
        F.expr("IF(calories IS NULL, 'missing', 'held_out') AS role"),
        "calories",
        F.expr("greatest(sinh(prediction), 0) AS predicted_calories"),
        train_df.select(F.avg("calories")).scalar().alias("baseline"),
    )
    metrics = [
        "count(calories) AS held_out",
        "avg(abs(predicted_calories - calories)) AS mae",
        "avg(abs(baseline - calories)) AS baseline_mae",
    ]
    return training.publish(lake, MODEL_NAME, predictions, metrics).drop("baseline")


def workout_calorie_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train a calorie model on sport, duration and effort, and impute missing values."""
    return predict_calories(
        clean_workouts(Landing(spark, data_dir)), Lake(spark, lake_dir)
    )
