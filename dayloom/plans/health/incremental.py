"""Load the health tables incrementally by recomputing only the days affected by new rows.

Every usable ingested row is stored in the lake, partitioned like the tables. A run reads only the
landed files that are not fully processed, reads back the affected days, overwrites those days in
the tables, appends the new rows to the ingested datasets, and checkpoints the files last. A run
that fails at any step therefore repeats the same work on restart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.columns import union_by_name, filter_not_null
from dayloom.operators.constraints import Number, TableSpec, conform_to_schema, names
from dayloom.operators.keyed import lookup
from dayloom.plans.health import loads, records
from dayloom.plans.health.tables import DAY_KEY
from dayloom.session import map_in_parallel, materialize, scratch_scope, run_in_parallel
from dayloom.sinks.dataset import Dataset
from dayloom.sinks.growing import append_and_compact
from dayloom.sinks.lake import Lake
from dayloom.sinks.table import by_subject_and_month
from dayloom.sources.arrivals import PendingArrivals
from dayloom.sources.landing import FILE_COLUMN, Landing

# Cutoffs for the three replay runs, in hours before the latest landing time.
REPLAY_OFFSET_HOURS = (336, 168, 0)

_DAY_COLUMNS = names(DAY_KEY)
_PARTITION = by_subject_and_month("date")


def ingested_records(lake: Lake) -> Dataset:
    """Return the dataset of usable records ingested so far, with their ``run_no``."""
    return lake.raw("health_records_taken")


def load_incremental(
    landing: Landing, lake: Lake, run_no: int, cutoff: Column | None = None
) -> None:
    """Ingest all new summaries and any new records that landed at or before ``cutoff``.

    The result matches a full load of all ingested data. Nothing is written if there is no new data.
    """

    def get_pending_arrivals(
        name: str, time_column: str | None = None
    ) -> PendingArrivals:
        return PendingArrivals(
            landing, name, lake.progress("health_days", name), time_column
        )

    samples, summaries = run_in_parallel(
        lake.spark,
        partial(get_pending_arrivals, "health_records", "landed_at"),
        partial(get_pending_arrivals, "activity_summaries"),
    )
    within_cutoff = F.lit(True) if cutoff is None else F.col("landed_at") <= cutoff
    usable = records.filter_usable_records(
        samples.rows.filter(within_cutoff), landing.table("metric_catalogue")
    )
    incoming = {
        ingested_records(lake): records.enrich_records(usable).select(
            *loads.RAW_RECORD, "date"
        ),
        lake.raw("health_summaries_taken"): records.clean_summaries(
            summaries.rows.drop(FILE_COLUMN)
        ),
    }
    if samples.files or summaries.files or not ingested_records(lake).exists():
        with scratch_scope():
            _take(incoming, landing, lake, run_no)
    run_in_parallel(
        lake.spark,
        partial(samples.settle, samples.rows.filter(~within_cutoff)),
        summaries.settle,
    )


def _take(
    incoming: Mapping[Dataset, DataFrame], landing: Landing, lake: Lake, run_no: int
) -> None:
    """Recompute the days with new records or summaries, then append those rows to their datasets."""
    new_dfs = map_in_parallel(
        lake.spark,
        lambda dataset: _filter_new_rows(incoming[dataset], dataset),
        incoming,
    )
    affected_days = materialize(
        union_by_name(df[_DAY_COLUMNS] for df in new_dfs).distinct()
    )
    partitions = _partitions_of(affected_days)

    def union_with_existing(dataset: Dataset, new_df: DataFrame) -> DataFrame:
        if not dataset.partitions():
            return new_df
        existing = lookup(
            dataset.read(partitions, new_df.schema),
            affected_days,
            _DAY_COLUMNS,
            "left_semi",
        )
        return materialize(existing.unionByName(new_df))

    def overwrite_affected_days(spec: TableSpec) -> None:
        lake.table(spec).create()
        if partitions:
            staged = conform_to_schema(lake.clean(spec.name).read(), spec.fields)
            lake.table(spec).replace_groups(
                affected_days, _DAY_COLUMNS, staged, partitions
            )

    if partitions:
        raw, summaries = map_in_parallel(
            lake.spark, lambda pair: union_with_existing(*pair), zip(incoming, new_dfs)
        )
        loads.stage_all(landing, lake, lambda _: raw, summaries)
    map_in_parallel(lake.spark, overwrite_affected_days, loads.staged_tables(lake))
    for dataset, new_df in zip(incoming, new_dfs):
        if not (dataset.exists() and new_df.isEmpty()):
            append_and_compact(
                dataset, new_df.withColumn("run_no", F.lit(run_no)), _PARTITION
            )


def _filter_new_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return rows with a non-null date that are not already in ``dataset``.

    A redelivered row maps to the same partition, so only the incoming rows' partitions are read.
    """
    dated = materialize(filter_not_null(df, "date"))
    id_column = df.columns[0]
    if not dataset.partitions():
        return dated
    existing_ids = dataset.read(_partitions_of(dated), f"{id_column} bigint")
    return materialize(dated.join(existing_ids, id_column, "left_anti"))


def _partitions_of(df: DataFrame) -> list[str]:
    return [name for (name,) in df.selectExpr(_PARTITION).distinct().collect()]


def health_incremental_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the health tables in three weekly runs and return each measure's value after every run.

    ``last_run`` is the last run that affected the measure's day. Use :func:`load_incremental` for
    a single run.
    """
    landing = Landing(spark, data_dir)
    lake = Lake(spark, lake_dir)
    max_landed_micros = (
        landing.table("health_records")
        .selectExpr("max(unix_micros(landed_at))")
        .first()[0]
    )
    versions = defaultdict(list)
    for run_no, hours in enumerate(REPLAY_OFFSET_HOURS, 1):
        cutoff = F.expr(
            f"timestamp_micros({max_landed_micros or 0}) - INTERVAL {hours} HOURS"
        )
        load_incremental(landing, lake, run_no, cutoff)
        # Each read is a snapshot of the current version's files, unaffected by later runs.
        for spec in loads.staged_tables(lake):
            versions[spec].append(
                lake.table(spec).read().withColumn("_run", F.lit(run_no))
            )

    last_run = F.max("run_no").alias("last_run")
    last_runs = materialize(
        ingested_records(lake).read().groupBy(*_DAY_COLUMNS).agg(last_run)
    )
    return union_by_name(
        _measure_history(spec, snapshots, last_runs)
        for spec, snapshots in versions.items()
    )


def _measure_history(
    spec: TableSpec, versions: list[DataFrame], last_runs: DataFrame
) -> DataFrame:
    """Return one row per key and numeric measure in any version, with its value in each version.

    Versions are aligned by key before the measures are unpivoted. ``hour`` is -1 for daily tables.
    """
    numeric_columns = [field.name for field in spec.values if isinstance(field, Number)]
    runs = range(1, len(versions) + 1)
    pivot_exprs = (
        F.expr(
            f"max(CAST({name} AS decimal(9,2))) FILTER (WHERE _run = {n}) AS _{name}_{n}"
        )
        for name in numeric_columns
        for n in runs
    )
    pivoted = lookup(
        union_by_name(versions).groupBy(*spec.key_names).agg(*pivot_exprs),
        last_runs,
        _DAY_COLUMNS,
    )
    stack_args = ", ".join(
        f"'{name}', " + ", ".join(f"_{name}_{n}" for n in runs)
        for name in numeric_columns
    )
    value_columns = [f"value_{n}" for n in runs]
    return pivoted.selectExpr(
        f"'{spec.name}' AS table_name",
        *_DAY_COLUMNS,
        "hour" if "hour" in spec.key_names else "-1 AS hour",
        f"stack({len(numeric_columns)}, {stack_args}) AS (column_name, {', '.join(value_columns)})",
        "coalesce(last_run, 1) AS last_run",
    ).dropna(how="all", subset=value_columns)
