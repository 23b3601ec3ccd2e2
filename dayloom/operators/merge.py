"""Change detection and upserts by key, as pure DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED = "added"
UPDATED = "updated"
UNCHANGED = "unchanged"
OUTDATED = "outdated"


def with_change_type(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``change``, the effect of upserting each row into ``target``.

    Value comparison is null-safe. Both sides must have one row per key. A row is :data:`OUTDATED`
    if the matching target row is newer according to ``version_cols``.
    """
    value_cols = [name for name in batch.columns if name not in keys]
    existing = target.select(*keys, F.struct(*value_cols).alias("_stored"))
    change = F.when(F.isnull("_stored"), ADDED)
    change = change.when(F.struct(*value_cols) == F.col("_stored"), UNCHANGED)
    if version_cols:
        existing_version = F.struct(*(f"_stored.{name}" for name in version_cols))
        change = change.when(F.struct(*version_cols) < existing_version, OUTDATED)
    joined = batch.join(existing, list(keys), "left")
    return joined.select(*batch.columns, change.otherwise(UPDATED).alias("change"))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``target`` with ``batch`` upserted. Nulls overwrite values; no rows are deleted."""
    if version_cols:
        batch = with_change_type(batch, target, keys, version_cols).filter(
            F.col("change") != OUTDATED
        )
    unmatched = target.join(batch, list(keys), "left_anti")
    return batch.select(*target.columns).unionByName(unmatched)
