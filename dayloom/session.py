"""Spark session configuration, shared scratch storage, and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dayloom.filesystem import ManagedDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

JOB_SETTINGS = {
    # Derive dates and hours from timestamps in UTC unless a time zone is specified.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with duplicate keys is still well-formed; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing 1 MB of compressed documents takes seconds, so use smaller partitions to fill cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Tables have many small files, and by default each adds 4 MB to a task's estimated input size.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries never evict keys, so state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Even with the UI disabled, Spark renders the plan after every stage, verbosely by default.
    "spark.sql.ui.explainMode": "simple",
    # Recording the call site of every Column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full load runs several hundred distinct stages; the default cache holds 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_scoped_scratch_folders: ContextVar[list[ManagedDirectory]] = ContextVar(
    "scoped_scratch"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("dayloom")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required job settings to a session, which may have been created externally."""
    for name, value in JOB_SETTINGS.items():
        spark.conf.set(name, value)
    # Cap file-listing parallelism; by default every table read starts one task per directory.
    spark.conf.set(_LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session, whose tasks all run on one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dayloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream plans
    column pruning and accurate size statistics. The scratch table is deleted when the application
    or the enclosing :func:`scratch_scope` exits. ``reader`` is the session used to read it back,
    and defaults to the session of ``rows``.
    """
    spark = rows.sparkSession
    scratch_dir = ManagedDirectory(spark, get_shared_folder(spark), "scratch")
    _scoped_scratch_folders.get([]).append(scratch_dir)
    rows.write.parquet(scratch_dir.path)
    scratch_dir.remove_at_exit()
    return (reader or spark).read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_step(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize ``step(*args)`` and delete its intermediate scratch tables."""
    with scratch_scope() as scratch_dirs:
        result = materialize(step(*args))
        result_dir = scratch_dirs.pop()
    _scoped_scratch_folders.get([]).append(result_dir)
    return result


@contextmanager
def scratch_scope() -> Iterator[list[ManagedDirectory]]:
    """Track the scratch tables this thread creates inside the block, and delete them on exit."""
    scratch_dirs: list[ManagedDirectory] = []
    token = _scoped_scratch_folders.set(scratch_dirs)
    try:
        yield scratch_dirs
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def map_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit the Spark jobs of ``func(item)`` for all items concurrently, and wait for results."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, and return their results in order."""
    return map_in_parallel(spark, lambda step: step(), steps)
