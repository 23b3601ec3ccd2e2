"""Tests for invariants shared by all jobs."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from dayloom.cli import main
from dayloom.jobs import all_jobs, has_sql, sql_for
from dayloom.plans.spend.tables import SPEND
from tests.hostile import land_fuzzed_zone
from tests.support import diff_results, expected_rows, land_empty_zone, sample_dir

JOBS = all_jobs()

# Plan nodes that compare all pairs of rows, or call Python once per row.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Yield futures for the selected tests' jobs, run concurrently since small jobs mostly wait."""
    zone_dirs = {"sample": sample_dir("sf0.01")}
    for zone, populate_zone in (
        ("empty", land_empty_zone),
        ("hostile", land_fuzzed_zone),
    ):
        zone_dirs[zone] = tmp_path_factory.mktemp(zone)
        populate_zone(zone_dirs[zone])

    plans: ContextVar[list | None] = ContextVar("plans", default=None)
    original_writer_init = DataFrameWriter.__init__

    def capture_plan(df):
        if plans.get() is not None:
            plans.get().append(df._jdf.queryExecution().executedPlan().toString())

    def writer_init_spy(writer, df):
        capture_plan(df)
        original_writer_init(writer, df)

    def run_job(zone, name):
        """Run a job and return its rows and, for the sample zone, its write and result plans."""
        plans.set([] if zone == "sample" else None)
        # Temp views are session-scoped, so a separate session isolates them from concurrent jobs.
        session = spark.newSession() if name == "warehouse_sql_tables" else spark
        result_df = JOBS[name](session, str(zone_dirs[zone]))
        capture_plan(result_df)
        return result_df.toArrow(), "\n".join(plans.get() or [])

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(DataFrameWriter, "__init__", writer_init_spy)
        yield {
            (case["zone"], case["name"]): pool.submit(run_job, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("zone", "name"), [("sample", name) for name in JOBS if has_sql(name)]
)
def test_job_matches_reference_sql(runs, zone, name):
    rows, plan = runs[zone, name].result()
    assert not diff_results(rows, expected_rows(sql_for(name), sample_dir("sf0.01")))
    assert not UNSCALABLE_OPERATORS.search(plan)


@pytest.mark.parametrize(("zone", "name"), [("hostile", name) for name in JOBS])
def test_job_succeeds_on_fuzzed_input(runs, zone, name):
    error = runs[zone, name].exception()
    assert error is None, str(error)


def test_cli_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_cli_writes_job_output_to_parquet(spark, tmp_path):
    output_dir = str(tmp_path / "result")
    main(["run", "spend_load", "--data", sample_dir("sf0.001"), "--output", output_dir])
    expected = expected_rows(sql_for("spend_load"), sample_dir("sf0.001"))
    assert not diff_results(spark.read.parquet(output_dir), expected)


def test_cli_runs_individual_stages_and_drops_table(lake):
    for stage in ("spend.extract", "spend.transform", "spend.load"):
        main(
            [
                "load",
                "--data",
                sample_dir("sf0.001"),
                "--lake",
                lake.root,
                "--stage",
                stage,
            ]
        )
    assert not lake.table(SPEND).read().isEmpty()
    main(["drop", "spend", "--lake", lake.root])
    assert not lake.table(SPEND).dataset.exists()
