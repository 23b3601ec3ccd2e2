import math
from collections import Counter, defaultdict
from datetime import date

from dayloom.jobs import sql_for
from dayloom.plans.health import quality, records
from tests.builders import with_sequential_ids, sample
from tests.support import expected_rows, land, collect_sorted_rows, sample_dir


def june(day):
    return date(2024, 6, day)


def land_records(landing, *samples):
    land(landing, "health_records", with_sequential_ids("record_id", samples))
    return str(landing)


def sleep(night, stage, start, end, **overrides):
    value = f"HKCategoryValueSleepAnalysis{stage}"
    return sample(
        "SleepAnalysis", value, start, end, f"06-{night:02} 09:00", **overrides
    )


def test_route_by_type_is_idempotent_and_allows_partition_pruning(spark, lake):
    data_dir = sample_dir("sf0.001")
    first_result = collect_sorted_rows(
        records.health_route_by_type(spark, data_dir, lake.root)
    )
    assert (
        collect_sorted_rows(records.health_route_by_type(spark, data_dir, lake.root))
        == first_result
    )
    steps_df = lake.clean("health_records").read(["StepCount"])
    assert all("=StepCount/" in file for file in steps_df.inputFiles())
    assert ("StepCount", steps_df.count()) in [row[:2] for row in first_result]


def test_sample_has_exact_size_per_metric(spark):
    data_dir = sample_dir("sf0.001")
    sample_df = records.health_type_sample(spark, data_dir, size=40)
    all_rows = collect_sorted_rows(
        expected_rows(sql_for("health_records_enrich"), data_dir), *sample_df.columns
    )
    metric_counts = Counter(row[2] for row in all_rows)
    assert set(collect_sorted_rows(sample_df)) <= set(all_rows)
    assert Counter(row[2] for row in collect_sorted_rows(sample_df)) == {
        m: min(n, 40) for m, n in metric_counts.items()
    }


def test_approx_quantiles_are_within_one_percent_rank_error(spark):
    data_dir = sample_dir("sf0.01")
    groups = defaultdict(list)
    readings_sql = f"""
        SELECT metric, strftime(date, '%Y-%m') AS month, reading
        FROM ({sql_for("trusted_health_records")}) JOIN metric_catalogue USING (metric)
        WHERE agg_kind = 'mean' AND reading IS NOT NULL"""
    for metric, month, value in collect_sorted_rows(
        expected_rows(readings_sql, data_dir)
    ):
        groups[metric, month].append(value)
    quantile_rows = collect_sorted_rows(
        quality.approx_metric_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in quantile_rows] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for metric, month, n, *estimates in quantile_rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert estimate in groups[metric, month][min_rank - 1 : max_rank]


def test_approx_distinct_subject_hours_are_within_tolerance(spark):
    data_dir = sample_dir("sf0.01")
    exact_counts_sql = f"""
        SELECT coalesce(metric, 'all') AS m, coalesce(month, 'all') AS p, count(*) AS records,
            count(DISTINCT (subject_id, date_trunc('hour', started_at))) AS hours
        FROM (SELECT *, strftime(started_at, '%Y-%m') AS month
            FROM ({sql_for("health_records_enrich")}) WHERE started_at IS NOT NULL)
        GROUP BY CUBE (metric, month)"""
    exact = collect_sorted_rows(expected_rows(exact_counts_sql, data_dir))
    estimated = collect_sorted_rows(quality.approx_coverage_rollup(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(a[3] - b[3]) <= max(0.05 * b[3], 2) for a, b in zip(estimated, exact)
    )
