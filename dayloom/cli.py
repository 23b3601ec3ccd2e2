"""Land life-logging exports, load them into a warehouse, and run reports and models on them."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dayloom.jobs import all_jobs
from dayloom.plans.health import exports
from dayloom.plans.health.catalogue import create_lookups
from dayloom.plans.warehouse.erasure import ErasureIncomplete, erase_subjects
from dayloom.plans.warehouse.named import ViewRegistry, name_in_catalog
from dayloom.plans.warehouse.publishing import publish
from dayloom.plans.warehouse.run import WarehouseRun
from dayloom.plans.warehouse.scheduled import ScheduledRun
from dayloom.plans.warehouse.tables import TABLES, tables_of
from dayloom.session import build_session
from dayloom.sinks.database import Database
from dayloom.sinks.formats import FORMAT_OPTIONS, write_files
from dayloom.sinks.lake import Lake
from dayloom.sources.inbox import land_files
from dayloom.sources.landing import SCHEMAS, Landing

_DIRECTORY_HELP = {
    "data": "the folder of landed tables",
    "lake": "the folder that holds the zones and tables",
    "inbox": "the folder of export files, with one subfolder per subject id",
}


def _create_session(given: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(given.conf))


def _list_jobs(given: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _init_landing_zone(given: argparse.Namespace) -> None:
    """Create any missing landing zone tables."""
    landing = Landing(_create_session(given), given.data)
    create_lookups(landing, given.sources)
    for name in SCHEMAS:
        landing.create(name)


def _land_exports(given: argparse.Namespace) -> None:
    """Ingest new export files from an inbox into the landing zone."""
    for table, count in land_files(
        given.inbox, Landing(_create_session(given), given.data)
    ).items():
        print(f"{table}: {count} new")


def _run(given: argparse.Namespace) -> None:
    """Run one job."""
    job = all_jobs()[given.job]
    job_kwargs = (
        {"lake_dir": given.lake}
        if "lake_dir" in inspect.signature(job).parameters
        else {}
    )
    _output_result(job(_create_session(given), given.data, **job_kwargs), given)


def _output_result(result: DataFrame, given: argparse.Namespace) -> None:
    if given.output:
        write_files(result, given.output, given.format)
    else:
        result.show(truncate=40)


def _load(given: argparse.Namespace) -> None:
    """Load all five sources into the warehouse and validate it."""
    spark = _create_session(given)
    landing = Landing(spark, given.data)
    lake = Lake(spark, given.lake)
    run = WarehouseRun(landing, lake, given.run_id, from_files=not given.from_rows)
    if given.stage is None:
        print(f"run id: {run.run_id}", flush=True)
        run.run()
    elif given.stage in run.stages:
        run.stages[given.stage].run()
    else:
        raise SystemExit(
            f"no stage {given.stage!r}; choose from {', '.join(run.stages)}"
        )


def _load_exports(given: argparse.Namespace) -> None:
    """Load the health tables directly from XML files too large for the landing zone."""
    spark = _create_session(given)
    lake = Lake(spark, given.lake)
    elements = exports.parse_export_files(
        given.inbox, lake, exports.RECORD, exports.SUMMARY
    )
    exports.load_elements(elements, Landing(spark, given.data), lake)


def _update_warehouse(given: argparse.Namespace) -> None:
    """Incrementally load files that are due into a persistent warehouse; for scheduled runs."""
    spark = _create_session(given)
    now = (
        given.at.replace(tzinfo=given.at.tzinfo or UTC)
        if given.at
        else datetime.now(UTC)
    )
    run = ScheduledRun(Landing(spark, given.data), Lake(spark, given.lake), now)
    run.run()
    run.changes().groupBy("table_name", "outcome").count().orderBy("table_name").show(
        50
    )


def _run_sql(given: argparse.Namespace) -> None:
    """Run a SQL query that references warehouse tables by name."""
    _output_result(
        ViewRegistry(Lake(_create_session(given), given.lake)).sql(given.query), given
    )


def _register_views(given: argparse.Namespace) -> None:
    """Register the tables as Spark catalog views that reflect loads by any job sharing the catalog."""
    for name in name_in_catalog(
        Lake(_create_session(given), given.lake), given.database
    ):
        print(f"{given.database}.{name}")


def _compact_tables(given: argparse.Namespace) -> None:
    """Compact appended changes into each table's data files, for tools that read them directly."""
    lake = Lake(_create_session(given), given.lake)
    for spec in tables_of(lake):
        lake.table(spec).compact()


def _erase_subjects(given: argparse.Namespace) -> None:
    """Erase subjects from a lake and list the obsolete directories for a retention job to delete."""
    try:
        removed_counts = erase_subjects(
            Lake(_create_session(given), given.lake), given.people
        )
    except ErasureIncomplete as exc:
        raise SystemExit(str(exc)) from None
    print(f"{sum(removed_counts.values())} rows removed; no row of theirs is left")


def _publish(given: argparse.Namespace) -> None:
    """Publish the warehouse tables to a relational database and validate them."""
    spark = _create_session(given)
    check_results = publish(
        Lake(spark, given.lake), Database(spark, given.url), given.only_changes
    )
    check_results.groupBy("status").count().show()


def _drop_table(given: argparse.Namespace) -> None:
    """Drop one warehouse table."""
    Lake(_create_session(given), given.lake).table(TABLES[given.table]).drop()


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dayloom", description=__doc__)
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        for option in dir_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_DIRECTORY_HELP[option]
            )
        return subparser

    add_command("jobs", _list_jobs)
    init_cmd = add_command("init", _init_landing_zone, "data")
    init_cmd.add_argument(
        "--sources", nargs="+", required=True, help="devices, most trusted first"
    )
    add_command("land", _land_exports, "inbox", "data")

    run_cmd = add_command("run", _run, "data")
    run_cmd.add_argument("job", choices=all_jobs(), metavar="job")
    run_cmd.add_argument(
        "--lake", help="where the job stores things (default: a new folder)"
    )
    sql_cmd = add_command("sql", _run_sql, "lake")
    sql_cmd.add_argument("query")
    for cmd in (run_cmd, sql_cmd):
        cmd.add_argument(
            "--output", help="a new folder for the result (default: show some rows)"
        )
        cmd.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")

    load_cmd = add_command("load", _load, "data", "lake")
    load_cmd.add_argument(
        "--run-id", help="give the id of an interrupted run to finish it"
    )
    load_cmd.add_argument(
        "--from-rows",
        action="store_true",
        help="take health, journal and spending from landed rows instead of export files",
    )
    load_cmd.add_argument(
        "--stage", help="run only this stage, such as spend.transform"
    )
    add_command("load-exports", _load_exports, "inbox", "data", "lake")
    update_cmd = add_command("update", _update_warehouse, "data", "lake")
    update_cmd.add_argument(
        "--at", type=datetime.fromisoformat, help="the run's time (default: now)"
    )

    publish_cmd = add_command("publish", _publish, "lake")
    publish_cmd.add_argument("--url", required=True, help="a JDBC URL")
    publish_cmd.add_argument(
        "--only-changes",
        action="store_true",
        help="send what changed since the last publication",
    )
    add_command("catalog", _register_views, "lake").add_argument("database")
    add_command("compact", _compact_tables, "lake")
    erase_cmd = add_command("erase", _erase_subjects, "lake")
    erase_cmd.add_argument("people", type=int, nargs="+", metavar="subject_id")
    add_command("drop", _drop_table, "lake").add_argument(
        "table", choices=TABLES, metavar="table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    args.action(args)
