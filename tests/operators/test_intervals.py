import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dayloom.operators.intervals import (
    range_join_points,
    label_runs,
    find_overlapping_pairs,
)
from tests.support import collect_sorted_rows

SCHEMA = "key int, id int, start bigint, seconds double"


@pytest.fixture
def intervals():
    rng = random.Random(1)
    lengths = [0.5, 1, 2, 7, 8, 15, 16, 17, 32, 4095, 4096, 8192, 70_000, 1e9, 1e18]
    return [
        (
            n % 2,
            n,
            rng.randint(-20, 20) * rng.choice([1, 1, 500]),
            float(rng.choice(lengths)),
        )
        for n in range(400)
    ]


def test_range_join_matches_points_to_containing_intervals(spark, intervals):
    points = [
        (n % 2, point)
        for n, point in enumerate([*range(-30, 30), *range(-9000, 99_000, 1023)])
    ]
    expected = [
        (interval_id, point)
        for key, interval_id, start, seconds in intervals
        for point_key, point in points
        if key == point_key and start <= point < start + seconds
    ]
    joined_df = range_join_points(
        spark.createDataFrame(intervals, SCHEMA),
        spark.createDataFrame(points, "key int, at bigint"),
        ["key"],
    )
    assert collect_sorted_rows(joined_df, "id", "at") == sorted(expected)


def test_overlapping_pairs_match_brute_force(spark, intervals):
    expected = [
        (a[1], b[1])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0]
        and 2 * (min(a[2] + a[3], b[2] + b[3]) - max(a[2], b[2])) >= max(a[3], b[3])
    ]
    pairs_df = find_overlapping_pairs(
        spark.createDataFrame(intervals, SCHEMA), ["key"], "id"
    )
    ids_df = pairs_df.selectExpr(
        "least(longer.id, shorter.id) a", "greatest(longer.id, shorter.id) b"
    )
    assert collect_sorted_rows(ids_df) == sorted(expected)


def test_label_runs_starts_new_run_when_predicate_is_false(spark):
    days_df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 4), (2, 5)], "key int, day int"
    )
    runs_df = label_runs(
        days_df, ["key"], "day", lambda lag: F.col("day") - lag("day") == 1
    )
    assert collect_sorted_rows(runs_df) == [(1, 1, 1), (1, 2, 1), (1, 4, 2), (2, 5, 1)]
