import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dayloom.operators.ordered import max_before, with_row_number, sum_before
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    diff_results,
    collect_sorted_rows,
    override_settings,
)

GROUP = Window.partitionBy


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame whose hot key spans several partitions."""
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark.range(2000).selectExpr(
            "IF(id % 3 > 0, 50, id % 100) AS key",
            "xxhash64(id) AS place",
            "id * 37 % 101 AS value",
        )


def preceding_rows_window():
    return GROUP("key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)


def test_row_number_matches_window_function(rows):
    expected_df = rows.withColumns(
        {
            "position": F.row_number().over(GROUP("key").orderBy(F.desc("place"))),
            "group_size": F.count("*").over(GROUP("key")),
        }
    )
    assert not diff_results(
        with_row_number(rows, ["key"], [F.desc("place")]), expected_df
    )


def test_row_number_is_global_without_partition_keys(rows):
    positions = collect_sorted_rows(
        with_row_number(rows, [], ["place"]), "place", "position"
    )
    assert [position for _, position in positions] == list(range(1, 2001))


def test_running_sum_matches_window_function(rows):
    expected_df = rows.withColumns(
        {
            "sum_before": F.coalesce(
                F.sum("value").over(preceding_rows_window()), F.lit(0)
            ),
            "group_sum": F.sum("value").over(GROUP("key")),
        }
    )
    assert not diff_results(
        sum_before(rows, ["key"], ["place"], F.col("value")), expected_df
    )


def test_running_max_matches_window_function(rows):
    expected_df = rows.withColumn(
        "max_before", F.max("value").over(preceding_rows_window())
    )
    assert not diff_results(
        max_before(rows, ["key"], ["place"], F.col("value")), expected_df
    )
