"""Small-file compaction for datasets that receive a small append on every run.

Without compaction, a year of hourly runs would leave thousands of files to open per subject block.
Recent appends are merged into one folder, while large older folders are left untouched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.sinks.dataset import Dataset, Folders, stored_folder
from dayloom.sinks.table import BY_SUBJECT_BLOCK, by_subject_and, rebalance_for_write

MOST_FOLDERS = 8


def append_and_compact(
    dataset: Dataset, df: DataFrame, partition_sql: str = BY_SUBJECT_BLOCK
) -> None:
    """Append rows partitioned by ``partition_sql`` and compact partitions with too many folders."""
    dataset.append(rebalance_for_write(df, partition_sql), F.expr(partition_sql))
    _compact_partitions(dataset, partition_sql)


def append_run(dataset: Dataset, df: DataFrame, run_id: str) -> None:
    """Append rows to per-run partitions.

    :func:`get_run_partitions` can find them at least until another run appends. Once a subject
    block has too many earlier runs, they are compacted into the block's shared partition.
    """
    dataset.append(rebalance_for_write(df), by_subject_and(F.lit(run_id)))
    layout = dataset.layout()
    prior_partitions = [
        name for name in layout if name.partition("_")[2] not in ("", run_id)
    ]
    runs_per_block = Counter(name.partition("_")[0] for name in prior_partitions)
    if to_compact := [
        name
        for name in prior_partitions
        if runs_per_block[name.partition("_")[0]] >= MOST_FOLDERS
    ]:
        _merge(dataset, {name: layout[name] for name in to_compact}, BY_SUBJECT_BLOCK)
        _compact_partitions(
            dataset, BY_SUBJECT_BLOCK, get_run_partitions(dataset, run_id)
        )


def get_run_partitions(dataset: Dataset, run_id: str) -> list[str]:
    """Return the partitions appended by the latest run, ``run_id``, one per subject block."""
    return [name for name in dataset.partitions() if name.partition("_")[2] == run_id]


def select_folders_to_compact(
    folders: list[str], sizes: Mapping[str, int]
) -> list[str]:
    """Return the folders starting at the first that is no larger than all later ones combined.

    Compaction at least doubles that folder's size, so write amplification is logarithmic.
    """
    remaining_size = sum(sizes[folder] for folder in folders)
    for index, folder in enumerate(folders):
        remaining_size -= sizes[folder]
        if sizes[folder] <= remaining_size:
            return folders[index:]
    return []


def _compact_partitions(
    dataset: Dataset, partition_sql: str, excluded: Collection[str] = ()
) -> None:
    layout = dataset.layout()
    candidates = {name for name in layout if len(layout[name]) > MOST_FOLDERS} - set(
        excluded
    )
    if not candidates:
        return
    folder = F.substring_index(stored_folder(), "/", -2)
    row_counts = Counter(
        dict(dataset.read(candidates).groupBy(folder).count().collect())
    )
    to_compact = {
        name: select_folders_to_compact(layout[name], row_counts) for name in candidates
    }
    if any(to_compact.values()):
        _merge(dataset, to_compact, partition_sql)


def _merge(dataset: Dataset, folders: Folders, partition_sql: str) -> None:
    df = rebalance_for_write(dataset.read_folders(folders), partition_sql)
    dataset.replace_folders(folders, df, F.expr(partition_sql))
