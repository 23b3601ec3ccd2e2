"""Spending load audits: rejected rows, change history, key profiling and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.operators.constraints import (
    Field,
    accepted_rows,
    conform_to_schema,
    rejected_rows,
    with_rejection_reasons,
)
from dayloom.operators.intervals import label_runs
from dayloom.operators.keyed import last_per_key, lookup
from dayloom.operators.reconcile import mismatches
from dayloom.plans.spend.lines import (
    EXPORT_KEY,
    SHEET_FIELDS,
    landed_lines,
    latest_exports,
    spend_load,
)
from dayloom.plans.spend.tables import SPEND
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

TRANSACTION_KEY = SPEND.key_names


def _deduplicate_per_export(lines: DataFrame) -> DataFrame:
    """Keep the last line per transaction and export, which bounds per-transaction window size."""
    return last_per_key(lines, [*TRANSACTION_KEY, "export_no"], ["row_id"])


def audit_loads(lines: DataFrame) -> DataFrame:
    """Compute upsert counts for every export in one pass, as if they were loaded sequentially.

    Each line is compared with the transaction's previous accepted line, since that is what the
    table would contain when the export is loaded.
    """
    validated = with_rejection_reasons(lines, SPEND)
    staged_counts = validated.groupBy(*EXPORT_KEY).agg(
        F.count("*").alias("staged"), F.expr("count_if(reasons <> '') AS rejected")
    )
    accepted = conform_to_schema(
        _deduplicate_per_export(accepted_rows(validated)),
        [*SPEND.fields, Field("export_no", "int")],
    )
    values = F.struct(*SPEND.value_names)
    is_unchanged = values == F.lag(values).over(
        Window.partitionBy(*TRANSACTION_KEY).orderBy("export_no")
    )
    change_counts = (
        accepted.withColumn("same", is_unchanged)
        .groupBy(*EXPORT_KEY)
        .agg(
            F.expr("count_if(same IS NULL) AS added"),
            F.expr("count_if(NOT same) AS updated"),
            F.expr("count_if(same) AS unchanged"),
        )
    )
    return (
        staged_counts.join(change_counts, EXPORT_KEY, "left")
        .fillna(0)
        .selectExpr(
            *staged_counts.columns,
            "staged - rejected - added - updated - unchanged AS superseded",
            "added",
            "updated",
            "unchanged",
        )
    )


def build_change_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per transaction version.

    A version spans the consecutive exports in which the transaction is unchanged.
    """
    next_export = F.lead("export_no").over(
        Window.partitionBy("subject_id").orderBy("export_no")
    )
    exports = (
        lines.select(*EXPORT_KEY).distinct().withColumn("next_export", next_export)
    )
    snapshots = _deduplicate_per_export(
        lines.filter("transaction_id IS NOT NULL")
    ).select(*TRANSACTION_KEY, "export_no", F.struct(*SPEND.value_names).alias("line"))
    runs = label_runs(
        lookup(snapshots, exports, EXPORT_KEY, "inner"),
        TRANSACTION_KEY,
        "export_no",
        lambda previous: (
            (previous("next_export") == F.col("export_no"))
            & (previous("line") == F.col("line"))
        ),
    )
    versions = runs.groupBy(*TRANSACTION_KEY, "run").agg(
        F.min("export_no").alias("from_export"),
        F.max_by("next_export", "export_no").alias("until_export"),
        F.min_by("line", "export_no").alias("line"),
    )
    next_version_start = F.lead("from_export").over(
        Window.partitionBy(*TRANSACTION_KEY).orderBy("run")
    )
    return versions.withColumn("successor", next_version_start).selectExpr(
        *TRANSACTION_KEY,
        "int(run) AS version",
        "from_export",
        "until_export",
        "CASE WHEN successor = until_export THEN 'changed'"
        " WHEN until_export IS NOT NULL THEN 'deleted' END AS ended_by",
        "line.*",
    )


def profile_keys(lines: DataFrame) -> DataFrame:
    """For each export, count non-null values per column and check that the IDs form a valid key."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in SHEET_FIELDS)
    profile = lines.groupBy(*EXPORT_KEY).agg(
        F.count("*").alias("line_count"),
        *(F.count(name).alias(f"filled_{name}") for name in SHEET_FIELDS),
        F.expr(f"count_if({is_complete}) AS complete_lines"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        F.min("transaction_id").alias("min_id"),
    )
    return profile.withColumn(
        "key_ok", F.expr("distinct_ids = line_count AND min_id > 0")
    )


def _amount_text() -> Column:
    decimal_text = F.col("amount").try_cast("decimal(38,6)").cast("string")
    overflow_text = F.when(
        F.isnotnull("amount"), F.format_string("%.6f", F.expr("double(amount)"))
    )
    return F.coalesce(decimal_text, overflow_text)


def spend_rejects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine lines missing a required field, and flag keys that load from another line."""
    validated = with_rejection_reasons(
        landed_lines(Landing(spark, data_dir), "date_text"), SPEND
    )
    rejected = (
        Lake(spark, lake_dir).quarantine(SPEND.name).overwrite(rejected_rows(validated))
    )
    loaded_keys = (
        accepted_rows(validated)
        .selectExpr(*TRANSACTION_KEY, "true AS loaded")
        .distinct()
    )
    return lookup(rejected, loaded_keys, TRANSACTION_KEY).selectExpr(
        "row_id",
        *EXPORT_KEY,
        "transaction_id",
        "reasons",
        "date_text",
        "loaded IS NOT NULL AS loaded_elsewhere",
    )


def spend_upsert_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Log the number of inserted, updated, unchanged and rejected transactions per export."""
    audit = audit_loads(landed_lines(Landing(spark, data_dir)))
    return Lake(spark, lake_dir).report("spend_load_log").overwrite(audit)


def spend_change_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each transaction's version history, including deletes that upserts do not capture."""
    history = build_change_history(landed_lines(Landing(spark, data_dir)))
    return Lake(spark, lake_dir).report("spend_history").overwrite(history)


def spend_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each spending export for completeness and key validity before loading."""
    return profile_keys(landed_lines(Landing(spark, data_dir)))


def post_load_mismatches(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the transactions and return all mismatches against each subject's latest export."""
    lake = Lake(spark, lake_dir)
    loaded = spend_load(spark, data_dir, lake.root)
    latest = latest_exports(lake.clean(SPEND.name).read()).filter(
        "transaction_id IS NOT NULL"
    )
    staged = last_per_key(latest, TRANSACTION_KEY, ["row_id"])
    staged, loaded = (
        df.withColumn("amount", _amount_text()) for df in (staged, loaded)
    )
    return mismatches(staged, loaded, TRANSACTION_KEY, SPEND.value_names)
