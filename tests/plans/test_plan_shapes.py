"""Test the physical plan properties that the jobs rely on to perform at scale."""

import re

import pytest

from dayloom.plans.health import records, rollups, trends
from dayloom.plans.spend.lines import transactions_table
from dayloom.plans.video.channels import video_top_channels
from dayloom.plans.workouts.documents import clean_workouts
from dayloom.plans.workouts.ingest import replay_recorded_calls
from dayloom.sources.landing import Landing
from dayloom.sources.services import RetryPolicy
from tests.support import sample_dir, override_settings


@pytest.fixture
def zone(spark):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield Landing(spark, sample_dir("sf0.01"))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_inputs(plan):
    """Return the input node of each hash shuffle, with the one closest to the scan last."""
    return re.findall(r"Exchange hashpartitioning.*\n[ :+-]*(.*)", plan)


@pytest.mark.parametrize(
    "rollup",
    [rollups.roll_up_hourly, rollups.roll_up_sleep, trends.compute_sleep_coverage],
)
def test_rollups_partially_aggregate_before_first_shuffle(zone, rollup):
    inputs = shuffled_inputs(get_physical_plan(rollup(records.ranked_records(zone))))
    assert len(inputs) == 2
    assert "partial_" in inputs[-1]


def test_scan_pushes_down_metric_filter_and_prunes_columns(zone):
    plan = get_physical_plan(trends.steps_table(zone))
    assert re.search(
        r"PushedFilters: \[[^\]]*StringEndsWith\(record_type,StepCount\)", plan
    )
    assert "landed_at" not in plan


@pytest.mark.parametrize("table", [transactions_table, clean_workouts])
def test_deduplication_partially_aggregates_before_single_shuffle(zone, table):
    plan = get_physical_plan(table(zone))
    (shuffle_input,) = shuffled_inputs(plan)
    assert "partial_" in shuffle_input
    assert not re.search("Window|Python|MapInArrow", plan)


def test_top_channels_applies_partial_window_group_limit_before_shuffle(spark):
    plan = get_physical_plan(video_top_channels(spark, sample_dir("sf0.001")))
    assert re.match("WindowGroupLimit.*Partial", shuffled_inputs(plan)[0])


def test_catalogue_metric_filter_is_pushed_down_to_scan(zone):
    plan = get_physical_plan(trends.resting_heart_rates(zone))
    assert re.search(
        r"PushedFilters: \[[^\]]*StringEndsWith\(record_type,RestingHeartRate\)", plan
    )


def test_recorded_responses_are_replayed_without_python_udfs(zone):
    requests_df = zone.table("workout_ledger").drop("recorded_at")
    calls_df = replay_recorded_calls(
        requests_df, zone.table("workout_responses"), RetryPolicy()
    )
    assert not re.search("Python|Arrow", get_physical_plan(calls_df))
