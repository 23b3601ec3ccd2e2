from collections import Counter

import pytest

from dayloom.operators.sampling import sample_per_key
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark):
    key_expr = (
        "CASE WHEN id < 1 THEN 'one' WHEN id < 1001 THEN 'just' ELSE 'many' END AS key"
    )
    return spark.range(51_001).selectExpr("id", key_expr)


def test_sample_is_uniform_with_exact_size_per_key(rows):
    sample = collect_sorted_rows(sample_per_key(rows, ["key"], ["id"], 1000, seed=1))
    assert len(set(sample)) == len(sample)
    assert Counter(key for _, key in sample) == {"one": 1, "just": 1000, "many": 1000}
    bucket_counts = Counter(
        (row_id - 1001) // 10_000 for row_id, key in sample if key == "many"
    )
    assert all(150 < bucket_counts[bucket] < 250 for bucket in range(5))


def test_sample_depends_on_seed_but_not_partitioning(rows):
    def collect_sample(df, seed):
        return collect_sorted_rows(sample_per_key(df, ["key"], ["id"], 5, seed))

    assert (
        collect_sample(rows, 1)
        == collect_sample(rows.repartition(13), 1)
        != collect_sample(rows, 2)
    )
