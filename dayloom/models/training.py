"""Shared training utilities: holdout splits, model fitting and persistence, and reporting."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.ordered import with_row_number
from dayloom.sinks.lake import Lake

SEED = 42
NUM_HASH_BUCKETS = 2**11


def add_holdout_flag(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a per-subject ``position`` and flag each subject's last 20% of rows as ``held_out``."""
    ranked = with_row_number(df, ["subject_id"], order_by)
    held_out = F.expr("position > group_size - group_size div 5")
    return ranked.withColumn("held_out", held_out).drop("group_size")


def new_model_version_path(lake: Lake, name: str) -> str:
    """Return a unique directory path for a new version of the model ``name``."""
    return lake.folder(
        "models", name, f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


def fit_and_save(
    lake: Lake,
    name: str,
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
) -> PipelineModel:
    """Fit a pipeline, save it as a new version of ``name``, and return the reloaded model."""
    model_path = new_model_version_path(lake, name)
    Pipeline(stages=list(stages)).fit(train_df).save(model_path)
    return PipelineModel.load(model_path)


def hash_token(token: Column | str, num_buckets: int = NUM_HASH_BUCKETS) -> Column:
    """Hash a token to one of ``num_buckets`` string IDs to bound the vocabulary size."""
    return F.pmod(F.xxhash64(token), F.lit(num_buckets)).cast("string")


def build_robust_scaler(
    train_df: DataFrame, feature_exprs: Mapping[str, str]
) -> SQLTransformer:
    """Build a stage that adds outlier-resistant numeric features from SQL expressions.

    Values within a few times the training data's 5th-95th percentile range of the median are
    nearly unchanged; more extreme values shrink smoothly to the median. Nulls are imputed with
    the median and set the feature's missing indicator.
    """
    columns = (F.expr(sql).cast("double") for sql in feature_exprs.values())
    quantiles_df = train_df.select(
        [F.percentile_approx(col, [0.05, 0.5, 0.95]) for col in columns]
    )
    features = []
    for (name, sql), quantiles in zip(feature_exprs.items(), quantiles_df.first()):
        low, median, high = np.nan_to_num(quantiles or [0, 0, 0], posinf=0, neginf=0)
        deviation = f"(double({sql}) - ({median}D))"
        cutoff = 4 * (high - low) or abs(median) + 1
        damped = f"{deviation} / (1 + pow({deviation} / {cutoff}D, 8))"
        features.append(f"{median}D + coalesce(nanvl({damped}, 0), 0) AS {name}")
        features.append(f"double(({sql}) IS NULL) AS {name}_missing")
    return SQLTransformer(statement=f"SELECT *, {', '.join(features)} FROM __THIS__")


def build_ridge_stages(
    numeric_cols: Sequence[str], label: str
) -> list[Estimator | Transformer]:
    """Build ridge regression stages for :func:`build_robust_scaler` features and ``tokens``.

    The ``tokens`` array holds :func:`hash_token` values, which bounds the feature count so that
    the normal equations can be accumulated in a single pass.
    """
    features = [
        "token_counts",
        *numeric_cols,
        *(f"{name}_missing" for name in numeric_cols),
    ]
    return [
        CountVectorizer(
            inputCol="tokens", outputCol="token_counts", vocabSize=NUM_HASH_BUCKETS
        ),
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(labelCol=label, regParam=0.001, solver="normal"),
    ]


def publish(
    lake: Lake,
    name: str,
    predictions: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Write predictions and their ``metrics`` (SQL aggregates); return the stored predictions."""
    stored = lake.report(name).overwrite(predictions)
    lake.report(f"{name}_scores").overwrite(
        stored.groupBy(*by).agg(*map(F.expr, metrics))
    )
    return stored
