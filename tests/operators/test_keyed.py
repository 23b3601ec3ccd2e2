import pytest
from pyspark.sql import functions as F

from dayloom.operators.keyed import (
    first_per_key,
    filter_min_per_key,
    last_per_key,
    lookup,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    executed_plan,
    collect_sorted_rows,
    override_settings,
)

EAGER_SKEW_SPLITTING = {
    **CLUSTER_LIKE_SETTINGS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def rows(spark):
    values = [
        ("a", 2, None),
        ("a", 1, "x"),
        (None, 4, "y"),
        (None, 3, "z"),
        ("a", 1, "x"),
    ]
    return spark.createDataFrame(values, "key string, place int, value string")


def test_first_and_last_per_key_return_whole_rows_including_nulls(rows):
    assert collect_sorted_rows(first_per_key(rows, ["key"], ["place"])) == [
        (None, 3, "z"),
        ("a", 1, "x"),
    ]
    assert collect_sorted_rows(last_per_key(rows, ["key"], ["place"])) == [
        (None, 4, "y"),
        ("a", 2, None),
    ]


def test_filter_min_per_key_keeps_ties(rows):
    assert collect_sorted_rows(filter_min_per_key(rows, ["key"], "place"), "place") == [
        (1,),
        (1,),
        (3,),
    ]


def test_null_keys_never_match(rows):
    counts_df = rows.groupBy("key").count()
    assert set(
        collect_sorted_rows(lookup(rows, counts_df, ["key"]), "key", "count")
    ) == {(None, None), ("a", 3)}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_for_hot_key(spark, how):
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    facts_df = facts_df.withColumn("text", F.md5(F.col("id").cast("string")))
    with override_settings(
        spark, {**EAGER_SKEW_SPLITTING, "spark.sql.shuffle.partitions": 32}
    ):
        joined_df = lookup(facts_df, facts_df.groupBy("key").count(), ["key"], how)
        assert "skew=true" in executed_plan(joined_df.agg(F.max(F.hash("*"))))


def test_lookup_matches_int_and_bigint_join_keys(spark):
    int_df = spark.range(5).selectExpr("int(id) AS id")
    bigint_df = spark.range(5)
    assert lookup(int_df, bigint_df, ["id"], "inner").count() == 5
