"""Predict a transaction's top-level category from its outlet, description and amount.

Categories are free-form, so the model is naive Bayes stored as count tables, which scale to any
number of categories and features. The most likely category is found exactly without scoring all
of them: a join finds the categories that share a text feature with the transaction. Scores for
the rest depend only on the feature count and amount bucket, so only the top category for each
such combination needs to be considered.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.text import normalize_label
from dayloom.models import training
from dayloom.operators.columns import union_by_name
from dayloom.operators.keyed import last_per_key, lookup
from dayloom.plans.spend.lines import transactions_table
from dayloom.plans.spend.tables import SPEND
from dayloom.session import materialize
from dayloom.sinks.dataset import Dataset
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

MODEL_NAME = "spend_category_model"

_SMOOTHING = 0.05
_KIND = ["size", "amount"]
_RANK = ["score", "category"]


class FeatureCounts(NamedTuple):
    """Co-occurrence counts per feature (``clue``) and ``category``, plus per-category totals."""

    pairs: DataFrame
    categories: DataFrame


def _extract_features() -> Column:
    """Build the feature array: amount bucket, outlet name, and outlet and description tokens."""

    def tokenize(column: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(column, F.lit(""))), F.lit(r"\p{L}+"), 0
        )
        return F.transform(
            F.array_distinct(tokens), lambda token: F.concat(F.lit(f"{column}:"), token)
        )

    amount_bucket = F.expr(
        "concat_ws(':', 'amount', sign(amount), floor(log2(abs(amount) + 1)))"
    )
    base_features = F.array(amount_bucket, normalize_label("outlet"))
    return F.concat(base_features, tokenize("outlet"), tokenize("description"))


def count_features(train_df: DataFrame) -> FeatureCounts:
    """Compute naive Bayes counts from labels (``category_a``) and features (``clues``)."""
    category = F.col("category_a").alias("category")
    pairs = train_df.select(category, F.explode("clues").alias("clue"))
    totals = F.count("*").alias("rows"), F.sum(F.size("clues")).alias("all_clues")
    return FeatureCounts(
        pairs.groupBy(pairs.columns).count(), train_df.groupBy(category).agg(*totals)
    )


def _save(counts: FeatureCounts, lake: Lake) -> FeatureCounts:
    model_path = training.new_model_version_path(lake, MODEL_NAME)
    datasets = (
        Dataset(lake.spark, f"{model_path}/{name}") for name in FeatureCounts._fields
    )
    return FeatureCounts(*lake.overwrite_all(dict(zip(datasets, counts))))


def score_candidate_categories(model: FeatureCounts, examples: DataFrame) -> DataFrame:
    """Score candidate categories, including the most likely one, per distinct ``clues`` array."""
    vocab_size = model.pairs.select("clue").distinct().count()
    # Score every feature as unseen, then add a log-likelihood gain for those seen in training.
    unseen_log_prob = F.log(_SMOOTHING / (F.col("all_clues") + _SMOOTHING * vocab_size))
    gains = model.pairs.withColumn("gain", F.log1p(F.col("count") / _SMOOTHING)).drop(
        "count"
    )
    amount_gains = gains.withColumnsRenamed({"clue": "amount", "gain": "amount_gain"})

    def add_score(df: DataFrame, gain_sql: str) -> DataFrame:
        score = F.round(
            F.log("rows") + F.col("size") * unseen_log_prob + F.expr(gain_sql), 9
        )
        return lookup(df, model.categories, ["category"], "inner").withColumn(
            "score", score
        )

    def select_top(df: DataFrame, *keys: str) -> DataFrame:
        return last_per_key(df.select(*keys, *_RANK), keys, _RANK)

    feature_sets = examples.select("clues").distinct()
    feature_sets = materialize(
        feature_sets.selectExpr("clues", "size(clues) AS size", "clues[0] AS amount")
    )
    text_features = feature_sets.withColumn(
        "clue", F.explode(F.slice("clues", 2, F.col("size")))
    )
    grouped_matches = lookup(text_features, gains, ["clue"], "inner").groupBy(
        *feature_sets.columns, "category"
    )
    text_matches = lookup(
        grouped_matches.agg(F.sum("gain").alias("gain")),
        amount_gains,
        ["amount", "category"],
    )

    sizes_by_amount = feature_sets.groupBy("amount").agg(
        F.collect_set("size").alias("sizes")
    )
    amount_matches = lookup(
        amount_gains, sizes_by_amount, ["amount"], "inner"
    ).withColumn("size", F.explode("sizes"))
    all_sizes = F.lit(
        [n for (n,) in feature_sets.select("size").distinct().collect()]
    ).cast("array<int>")
    fallbacks = model.categories.select("category", F.explode(all_sizes).alias("size"))
    candidates = (
        add_score(text_matches, "gain + coalesce(amount_gain, 0)"),
        lookup(
            feature_sets,
            select_top(add_score(amount_matches, "amount_gain"), *_KIND),
            _KIND,
            "inner",
        ),
        lookup(
            feature_sets,
            select_top(add_score(fallbacks, "0"), "size"),
            ["size"],
            "inner",
        ),
    )
    return union_by_name(df.select("clues", *_RANK) for df in candidates)


def _predict(model: FeatureCounts, examples: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` for each distinct ``clues`` array."""
    top_candidates = last_per_key(
        score_candidate_categories(model, examples), ["clues"], _RANK
    )
    return top_candidates.selectExpr("clues", "category AS predicted_category")


def suggest_categories(transactions: DataFrame, lake: Lake) -> DataFrame:
    """Train on each subject's earlier transactions and classify the latest 20%."""
    featurized = transactions.select(
        *SPEND.key_names, "date", "category_a", _extract_features().alias("clues")
    )
    examples = materialize(
        training.add_holdout_flag(featurized, ["date", "transaction_id"])
    )
    model = _save(count_features(examples.filter("NOT held_out")), lake)
    holdout_df = examples.filter("held_out")
    scored = lookup(holdout_df, _predict(model, holdout_df), ["clues"])
    predictions = scored.select(*SPEND.key_names, "category_a", "predicted_category")
    metrics = [
        "count(*) AS held_out",
        "avg(int(predicted_category = category_a)) AS accuracy",
    ]
    return training.publish(lake, MODEL_NAME, predictions, metrics, by=["category_a"])


def spend_category_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Suggest a top-level category for each subject's latest transactions."""
    transactions = transactions_table(Landing(spark, data_dir), "description", "amount")
    return suggest_categories(transactions, Lake(spark, lake_dir))
