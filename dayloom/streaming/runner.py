"""Read landing tables as streams and write their micro-batches to the lake."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dayloom.filesystem import FileSystem
from dayloom.session import materialize, scratch_scope
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import SCHEMAS, Landing

BATCH_BYTES_SETTING = "spark.dayloom.maxBytesPerTrigger"

_DEFAULT_BATCH_BYTES = 16 * 2**30
_MIN_BATCHES = 3
_FILE_BYTES = 32 * 2**20


def read_landed_stream(landing: Landing, lake: Lake, name: str) -> DataFrame:
    """Read a landing table as a stream with a byte limit per micro-batch.

    The limit is the smaller of ``spark.dayloom.maxBytesPerTrigger`` and a third of the table size.
    Folders are streamed in place; single-file tables are streamed from a staging copy in the lake.
    """
    spark, folder = landing.spark, landing.path(name)
    if not FileSystem(spark, folder).is_folder(folder):
        folder = _copy_new_rows(landing, lake, name)
    target_bytes = math.ceil(
        FileSystem(spark, folder).usage(folder).bytes / _MIN_BATCHES
    )
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option(
        "maxBytesPerTrigger", min(target_bytes or max_bytes, max_bytes)
    ).parquet(folder)


def _copy_new_rows(landing: Landing, lake: Lake, name: str) -> str:
    """Append rows with new IDs from a single-file table to a staging folder and return its path."""
    spark = landing.spark
    file = landing.path(name)
    folder = lake.folder("followed", name)
    new_rows = landing.table(name)
    id_column = new_rows.columns[0]
    if FileSystem(spark, folder).exists(folder):
        new_rows = new_rows.join(
            spark.read.schema(new_rows.schema).parquet(folder), id_column, "left_anti"
        )
        if not new_rows.isEmpty():
            new_rows.hint("rebalance").write.mode("append").parquet(folder)
    else:
        num_files = max(
            FileSystem(spark, file).usage(file).bytes // _FILE_BYTES, _MIN_BATCHES
        )
        new_rows.repartitionByRange(num_files, id_column).write.parquet(folder)
    return folder


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that passes each batch's new or updated rows to ``process_batch``.

    Checkpoints are stored in the lake. Each batch is materialized first so that ``process_batch``
    can read it repeatedly while streaming state is updated only once.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(materialize(batch_df, lake.spark), batch_id)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", lake.folder("checkpoints", name))
        .foreachBatch(materialize_and_process)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
