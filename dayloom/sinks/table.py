"""Keyed merge-on-read tables, where the cost of a write is proportional to the rows changed.

An upsert appends only its added and updated rows to change partitions next to the base partitions,
and readers take the latest row per key. Once a partition has accumulated several appends, they are
compacted into one. The base partition is rewritten only when its changes reach a set fraction of
its size, so amortized write amplification stays small regardless of table size.
Files are sorted by key, and a batch's :class:`BatchBounds` prunes them before any shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.constraints import TableSpec, names
from dayloom.operators.keyed import last_per_key, lookup
from dayloom.operators.merge import ADDED, UNCHANGED, UPDATED, with_change_type
from dayloom.session import materialize
from dayloom.sinks.catalog import KEY_COMMENT, CatalogViews
from dayloom.sinks.dataset import Dataset
from dayloom.sinks.reach import BatchBounds

# Each partition holds a fixed number of subjects, so write cost doesn't grow with the subject count
# until the modulo wraps at millions of subjects. Blocks are larger when also partitioned by month.
_BLOCK_SQL_TEMPLATE = "pmod({} div 128, 65536)"
BY_SUBJECT_BLOCK = _BLOCK_SQL_TEMPLATE.format("subject_id")
_MONTHLY_BLOCK_SQL = "pmod(subject_id div 1024, 8192)"

# The maximum number of appends a reader has to merge per partition, and the ratio of change rows
# to base rows at which the base partition is rewritten.
MOST_APPENDS = 8
_REWRITE_THRESHOLD = 0.25

_CHANGES_SUFFIX = ".changes"
_METADATA_COLUMNS = {"_batch": "bigint", "_deleted": "boolean"}
_SQL_NAME_SETTING = "spark.dayloom.table.{}"


def by_month(column: str) -> str:
    """Return SQL to partition by month, so loading recent days doesn't touch older months."""
    return f"date_format({column}, 'yyyy-MM')"


def by_subject_and_month(column: str) -> str:
    """Return SQL to partition by subject block and month, so late rows touch only their block."""
    return f"concat({_MONTHLY_BLOCK_SQL}, '_', {by_month(column)})"


def by_subject_and(label: Column, subject_column: str = "subject_id") -> Column:
    """Build a partition value from :data:`BY_SUBJECT_BLOCK` and ``label``, such as a run ID."""
    return F.concat_ws("_", F.expr(_BLOCK_SQL_TEMPLATE.format(subject_column)), label)


def get_subject_partitions(dataset: Dataset, partitions: Collection[str]) -> list[str]:
    """Return all partitions that share a subject block with the given partitions or blocks."""
    blocks = {name.partition("_")[0] for name in partitions}
    return [name for name in dataset.partitions() if name.partition("_")[0] in blocks]


def collect_subject_blocks(df: DataFrame) -> list[str]:
    """Collect the distinct :data:`BY_SUBJECT_BLOCK` values in ``df`` (at most 65,536)."""
    blocks = df.selectExpr(f"string({BY_SUBJECT_BLOCK})").distinct()
    return [block for (block,) in blocks.collect()]


def rebalance_for_write(
    df: DataFrame, partition: Column | str = BY_SUBJECT_BLOCK
) -> DataFrame:
    """Rebalance rows into a few evenly sized files per partition, splitting skewed partitions."""
    partition_col = F.expr(partition) if isinstance(partition, str) else partition
    return (
        df.withColumn("_partition", partition_col)
        .hint("rebalance", "_partition")
        .drop("_partition")
    )


def replace_subject_rows(
    dataset: Dataset, subjects: DataFrame, blocks: Collection[str], df: DataFrame
) -> None:
    """Replace all of the dataset's rows for ``subjects`` in ``blocks`` with ``df``."""
    if dataset.exists():
        retained = lookup(
            dataset.read(blocks, df.schema), subjects, ["subject_id"], "left_anti"
        )
        df = df.unionByName(retained)
    dataset.replace_partitions(
        rebalance_for_write(df), F.expr(BY_SUBJECT_BLOCK), emptied=blocks
    )


class Table:
    """A table defined by a :class:`TableSpec`. Each write reads only the affected partitions.

    Methods evaluate their inputs more than once, so pass materialized or cheap DataFrames.
    """

    def __init__(self, dataset: Dataset, spec: TableSpec):
        self.dataset = dataset.sorted_by(spec.key_names)
        self.spec = spec

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.dataset.exists():
            self.dataset.clear(self.spec.schema)
            self.refresh_sql_name()

    def drop(self) -> None:
        self.dataset.drop()
        self.refresh_sql_name()

    def name_in_sql(self) -> None:
        """Register a temp view with the table's name, available for as long as the table exists.

        The view is refreshed after every write by any job in this session.
        """
        self.dataset.spark.conf.set(
            _SQL_NAME_SETTING.format(self.spec.name), self.dataset.path
        )
        self.refresh_sql_name()

    def name_in_catalog(self, database: str) -> None:
        """Register the view ``<database>.<name>`` for all sessions that share the catalog.

        The view is refreshed after every write by those sessions. A write by a job that uses
        another catalog leaves it stale until the next write or call to this method.
        """
        CatalogViews(self.dataset, self.spec).add(database)
        self.refresh_sql_name()

    def refresh_sql_name(self) -> None:
        """Point the table's catalog views and this session's temp view at the current version."""
        views = CatalogViews(self.dataset, self.spec)
        for view in views.wanted():
            views.define(view, self._merging_sql() if self.dataset.exists() else None)

        spark, name = self.dataset.spark, self.spec.name
        if spark.conf.get(_SQL_NAME_SETTING.format(name), None) != self.dataset.path:
            return
        if not self.dataset.exists():
            spark.catalog.dropTempView(name)
            return
        metadata = {"comment": KEY_COMMENT}
        key = (
            F.col(column).alias(column, metadata=metadata)
            for column in self.spec.key_names
        )
        self.read().select(*key, *self.spec.value_names).createOrReplaceTempView(name)

    def read(
        self,
        partitions: Collection[str] | None = None,
        bounds: BatchBounds | None = None,
    ) -> DataFrame:
        """Read the table, or no rows if it is missing. Only partitions with changes need a join."""
        return self._merged(partitions, self._stored_schema(), bounds)

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``. Unknown, null and duplicate keys add no rows."""
        return self._within(self._reach(keys)).join(
            keys, self.spec.key_names, "left_semi"
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows added or updated since ``version``, with their ``change`` type.

        Only rewritten partitions are compared in full; elsewhere, only newly appended rows are.
        In partitions whose files for that version have been removed, all rows count as added.
        """
        previous = self.dataset.at(version)
        current = self.dataset.at()
        old_layout = previous.layout()
        new_layout = current.layout()
        changed = _base_partitions(
            [name for name in new_layout if new_layout[name] != old_layout.get(name)]
        )
        expired = _base_partitions(previous.lost_partitions(current))
        key = self.spec.key_names
        append_only = {
            name
            for name in changed - expired
            if new_layout.get(name) == old_layout.get(name)
        }
        current_df = Table(current, self.spec).read(changed - append_only)
        previous_df = Table(previous, self.spec).read(changed - append_only - expired)
        if append_only:
            changes = current.read(
                _change_partitions(append_only), self._stored_schema()
            )
            latest = _resolve_latest_changes(
                changes.filter(F.col("_batch") > version), key
            ).drop(*_METADATA_COLUMNS)
            current_df = current_df.unionByName(latest)
            previous_df = previous_df.unionByName(
                Table(previous, self.spec)._within(self._reach(latest))
            )
        return with_change_type(current_df, previous_df, key).filter(
            F.col("change") != UNCHANGED
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``."""
        return [
            partition
            for (partition,) in df.select(self._partition()).distinct().collect()
        ]

    def upsert(self, batch: DataFrame) -> Counter[str]:
        """Upsert a batch with unique keys, and return counts by change type for existing keys.

        Only added and updated rows are written.
        """
        if not self.dataset.partitions():
            self.rewrite((), batch)
            return Counter()
        key = self.spec.key_names
        version_columns = names(self.spec.version)
        bounds = self._reach(batch)
        changes = materialize(
            with_change_type(batch, self._within(bounds), key, version_columns)
        )
        counts = Counter(dict(changes.groupBy("change").count().collect()))
        if counts.pop(ADDED, 0) or counts[UPDATED]:
            upserts = changes.filter(F.col("change").isin(ADDED, UPDATED))
            self._append(upserts, bounds.partitions, False)
        return counts

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys`` by appending a tombstone for each."""
        if self.dataset.partitions() and (bounds := self._reach(keys)).partitions:
            matched = materialize(
                self._within(bounds).join(keys, self.spec.key_names, "left_semi")
            )
            if not matched.isEmpty():
                self._append(matched, bounds.partitions, True)

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Merge appended changes into their base partitions, so the files can be read directly."""
        if changed := _partitions_with_changes(self.dataset, partitions):
            self._replace(changed, self._merged(changed, None))

    def replace_groups(
        self,
        groups: DataFrame,
        join_keys: Sequence[str],
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace all stored rows that match a row of ``groups`` with ``df``.

        A group may end up with fewer rows or none. ``join_keys`` must determine the partition,
        which is rewritten. Pass the groups' ``partitions``, if known, to avoid an extra scan.
        """
        if not self.dataset.partitions():
            self.rewrite((), df)
            return
        partitions = self.partitions_of(groups) if partitions is None else partitions
        if partitions:
            retained = lookup(self.read(partitions), groups, join_keys, "left_anti")
            self.rewrite(partitions, retained.unionByName(df.select(*retained.columns)))

    def rewrite(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``. Any rows outside those partitions must be new."""
        self._replace(partitions, df.select(*names(self.spec.fields)))

    def _reach(self, keys: DataFrame) -> BatchBounds:
        return BatchBounds(keys, self.spec.key_names, self._partition())

    def _within(self, bounds: BatchBounds) -> DataFrame:
        return self.read(bounds.partitions, bounds)

    def _stored_schema(self) -> str:
        metadata_fields = (
            f"{name} {data_type}" for name, data_type in _METADATA_COLUMNS.items()
        )
        return ", ".join([self.spec.schema, *metadata_fields])

    def _merged(
        self,
        partitions: Collection[str] | None,
        schema: str | None,
        bounds: BatchBounds | None = None,
    ) -> DataFrame:
        """Return the latest row per key, using ``schema`` if given or else all stored columns."""
        snapshot = self.dataset.at()
        key = self.spec.key_names

        def read_partitions(subset: Collection[str]) -> DataFrame:
            return (
                bounds.narrow(snapshot.read(subset, schema))
                if bounds
                else snapshot.read(subset, schema)
            )

        changed = _partitions_with_changes(snapshot, partitions)
        requested = snapshot.partitions() if partitions is None else partitions
        df = read_partitions(_base_partitions(requested) - changed)
        if changed:
            changes = read_partitions(_change_partitions(changed))
            retained = read_partitions(changed).join(changes, key, "left_anti")
            df = df.unionByName(retained).unionByName(
                _resolve_latest_changes(changes, key)
            )
        return df.drop(*_METADATA_COLUMNS)

    def _merging_sql(self) -> str:
        """Build the SQL for a catalog view of the key and value columns of :meth:`read`."""
        snapshot = self.dataset.at()
        schema = self._stored_schema()
        views = CatalogViews(snapshot, self.spec)
        changed = _partitions_with_changes(snapshot, None)
        key = ", ".join(self.spec.key_names)
        columns = ", ".join([key, *self.spec.value_names])
        unchanged = views.relation(
            _base_partitions(snapshot.partitions()) - changed, schema
        )
        if not changed:
            return f"SELECT {columns} FROM {unchanged}"
        base, changes = (
            views.relation(subset, schema)
            for subset in (changed, _change_partitions(changed))
        )
        return f"""
            SELECT {columns} FROM {unchanged}
            UNION ALL
            SELECT {columns} FROM {base} AS stored LEFT ANTI JOIN {changes} USING ({key})
            UNION ALL
            SELECT latest.fields.* FROM (
                SELECT max_by(struct(struct({columns}) AS fields, _deleted), _batch) AS latest
                FROM {changes} GROUP BY {key}
            ) WHERE NOT latest._deleted
        """

    def _replace(self, partitions: Collection[str], df: DataFrame) -> None:
        to_clear = [*partitions, *_change_partitions(partitions)]
        partition_col = self._partition()
        self.dataset.replace_partitions(
            rebalance_for_write(df, partition_col), partition_col, to_clear
        )
        self.refresh_sql_name()

    def _append(
        self, df: DataFrame, partitions: Collection[str], deleted: bool
    ) -> None:
        """Append rows as changes to existing ``partitions``, or as the base rows of new ones."""
        new_partitions = set(partitions) - _base_partitions(self.dataset.partitions())
        partition_col = self._partition()
        target = F.when(partition_col.isin(new_partitions), partition_col).otherwise(
            F.concat(partition_col, F.lit(_CHANGES_SUFFIX))
        )
        metadata_exprs = (
            f"{self.dataset.version() + 1}L AS _batch",
            f"{deleted} AS _deleted",
        )
        self.dataset.append(
            rebalance_for_write(
                df.selectExpr(*names(self.spec.fields), *metadata_exprs), partition_col
            ),
            target,
        )
        self._tidy()
        self.refresh_sql_name()

    def _tidy(self) -> None:
        """Compact partitions with too many appends, rewriting the base if enough rows changed."""
        layout = self.dataset.layout()
        partition_col = self._partition()
        changed = _partitions_with_changes(self.dataset, None)
        to_compact = {
            name
            for name in changed
            if len(layout[name + _CHANGES_SUFFIX]) > MOST_APPENDS
        }
        if not to_compact:
            return
        base_counts, change_counts = (
            Counter(
                dict(self.dataset.read(subset).groupBy(partition_col).count().collect())
            )
            for subset in (to_compact, _change_partitions(to_compact))
        )
        to_rewrite = {
            name
            for name in to_compact
            if change_counts[name] >= _REWRITE_THRESHOLD * base_counts[name]
        }
        self.compact(to_rewrite)
        if to_deduplicate := _change_partitions(to_compact - to_rewrite):
            latest = last_per_key(
                self.dataset.read(to_deduplicate), self.spec.key_names, ["_batch"]
            )
            self.dataset.replace_partitions(
                rebalance_for_write(latest, partition_col),
                F.concat(partition_col, F.lit(_CHANGES_SUFFIX)),
            )

    def _partition(self) -> Column:
        return F.expr(f"string({self.spec.partition})")


def _resolve_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key, dropping keys whose latest change is a tombstone."""
    return last_per_key(changes, key, ["_batch"]).filter("NOT _deleted")


def _base_partitions(partitions: Collection[str]) -> set[str]:
    """Map base and change partition names to their base partition names."""
    return {name.removesuffix(_CHANGES_SUFFIX) for name in partitions}


def _change_partitions(partitions: Collection[str]) -> list[str]:
    return [name + _CHANGES_SUFFIX for name in partitions]


def _partitions_with_changes(
    dataset: Dataset, candidates: Collection[str] | None
) -> set[str]:
    changed = _base_partitions(
        [name for name in dataset.partitions() if name.endswith(_CHANGES_SUFFIX)]
    )
    return changed if candidates is None else changed & set(candidates)
