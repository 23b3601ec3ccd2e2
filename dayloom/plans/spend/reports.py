"""Spending reports: monthly totals, recurring payments and the most frequent outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.text import normalize_label
from dayloom.functions.times import format_month
from dayloom.operators.intervals import label_runs
from dayloom.operators.keyed import lookup
from dayloom.plans.spend.lines import transactions_table
from dayloom.session import materialize
from dayloom.sources.landing import Landing

MONTHLY_GAP_DAYS = (26, 35)
MIN_PAYMENTS = 3

# The target is outlets with at least 0.5% of rows. A sketch tracking 20,000 outlets has an error
# below 0.02% of rows, so a 0.45% threshold has no false negatives. At most 250 outlets can meet it.
_TRACKED_OUTLETS = 20_000
_MIN_REPORTED_SHARE = 0.0045
_MAX_OUTLETS = 250


def monthly_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up spending per subject and month: subcategory (level 2), category (1) and total (0)."""
    month_key = ["subject_id", "month"]
    subcategory_key = [*month_key, "category_a", "category_b"]
    totals = materialize(
        transactions.withColumn("month", format_month("date"))
        .groupingSets(
            [subcategory_key, subcategory_key[:-1], month_key], *subcategory_key
        )
        .agg(
            F.expr("int(2 - grouping(category_a) - grouping(category_b)) AS level"),
            F.count("*").alias("transactions"),
            F.expr("CAST(sum(greatest(amount, 0)) AS decimal(18,2)) AS spent"),
            F.expr("CAST(sum(greatest(-amount, 0)) AS decimal(18,2)) AS refunded"),
        )
    )
    month_totals = totals.filter("level = 0").selectExpr(
        *month_key, "spent AS all_spent"
    )
    return lookup(totals, month_totals, month_key, "inner").selectExpr(
        *month_key,
        "level",
        "coalesce(category_a, '*') AS category_a",
        "coalesce(category_b, '*') AS category_b",
        "transactions",
        "spent",
        "refunded",
        "try_divide(double(spent), double(all_spent)) AS share",
    )


def recurring_payments(transactions: DataFrame) -> DataFrame:
    """Find runs of at least three roughly monthly payments with the same outlet and amount."""
    payment_key = ["subject_id", "outlet", "amount"]
    payments = transactions.filter("amount > 0").withColumn(
        "outlet", normalize_label("outlet")
    )
    runs = label_runs(
        payments.select(*payment_key, "date").distinct(),
        payment_key,
        "date",
        lambda previous: F.datediff("date", previous("date")).between(
            *MONTHLY_GAP_DAYS
        ),
    )
    return (
        runs.groupBy(*payment_key, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("payments"),
        )
        .filter(F.col("payments") >= MIN_PAYMENTS)
        .drop("run")
    )


def frequent_outlets(transactions: DataFrame) -> DataFrame:
    """Find outlets with about 0.5% or more of all rows, using one fixed-size sketch per task."""
    top_outlets = transactions.select(normalize_label("outlet").alias("outlet")).agg(
        F.expr(f"approx_top_k(outlet, {_MAX_OUTLETS}, {_TRACKED_OUTLETS}) AS leaders"),
        F.count("*").alias("total_transactions"),
    )
    return top_outlets.selectExpr(
        "inline(leaders) AS (outlet, transactions)", "total_transactions"
    ).filter(f"transactions >= {_MIN_REPORTED_SHARE} * total_transactions")


def spend_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each subject's monthly spending by subcategory, by category and overall."""
    return monthly_rollup(transactions_table(Landing(spark, data_dir), "amount"))


def spend_recurring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring monthly payments of the same amount to the same outlet."""
    return recurring_payments(transactions_table(Landing(spark, data_dir), "amount"))


def approx_frequent_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent outlets (heavy hitters) across all subjects' transactions."""
    return frequent_outlets(transactions_table(Landing(spark, data_dir)))
