"""Incremental reads of landing tables, tracked per file so that processed files are skipped."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.sinks.dataset import Dataset
from dayloom.sources.landing import FILE_COLUMN, Landing

# A file that is replaced or appended to is treated as a new file.
_FILE_IDENTITY_COLUMNS = [FILE_COLUMN, "bytes", "changed_at"]
_FILE_STATE_SCHEMA = f"{FILE_COLUMN} string, bytes bigint, changed_at timestamp, done boolean, next_at timestamp"


class PendingArrivals:
    """The ``rows`` of a landing table that a job has not yet processed, each with its ``_file``.

    The job's ``checkpoint`` has one row per file, recording either that it is done or the earliest
    ``time`` of its pending rows. Call :meth:`settle` last. If the job stops before that, or if
    files are rewritten, rows are delivered again, so processing must be idempotent.

    Only metadata for unfinished files is collected to the driver, which lists all files anyway.
    """

    def __init__(
        self, landing: Landing, name: str, checkpoint: Dataset, time: str | None = None
    ):
        self._marks, self._time = checkpoint, time
        files = landing.spark.read.format("binaryFile").load(landing.path(name))
        listing = files.select(
            "_metadata.file_path", "length", "modificationTime"
        ).toDF(*_FILE_IDENTITY_COLUMNS)
        self._listed = listing.join(
            checkpoint.read(schema=_FILE_STATE_SCHEMA), _FILE_IDENTITY_COLUMNS, "left"
        )
        pending_files = self._listed.filter("done IS NOT TRUE").toArrow()
        self._open = landing.spark.createDataFrame(pending_files, _FILE_STATE_SCHEMA)
        self.files: list[str] = pending_files[FILE_COLUMN].to_pylist()

        self.rows = landing.files(name, self.files)
        if self.files and not pending_files["next_at"].null_count:
            # Unlike the per-file watermarks, their minimum can be pushed down to the scan.
            min_watermark = pc.min(pending_files["next_at"]).value
            self.rows = self.rows.filter(f"{time} >= timestamp_micros({min_watermark})")
        if pending_files["next_at"].null_count < len(pending_files):
            joined = self.rows.join(
                self._open.select(FILE_COLUMN, "next_at"), FILE_COLUMN
            )
            self.rows = joined.filter(f"next_at IS NULL OR {time} >= next_at")[
                self.rows.columns
            ]

    def settle(self, deferred: DataFrame | None = None) -> None:
        """Checkpoint all ``rows`` except ``deferred`` as processed. No-op if nothing changed."""
        if not self.files:
            return
        progress = self._open.withColumn("first", F.lit(None).cast("timestamp"))
        if deferred is not None:
            watermarks = deferred.groupBy(FILE_COLUMN).agg(
                F.min(self._time).alias("first")
            )
            progress = self._open.join(watermarks, FILE_COLUMN, "left")
            if progress.filter("done IS NULL OR NOT first <=> next_at").isEmpty():
                return
        updates = progress.selectExpr(
            *_FILE_IDENTITY_COLUMNS, "first IS NULL AS done", "first AS next_at"
        )
        self._marks.overwrite(
            self._listed.filter("done").unionByName(updates).hint("rebalance")
        )
