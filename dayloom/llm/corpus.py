"""Helpers for reading a corpus and joining per-document results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.keyed import lookup
from dayloom.session import configure

IDENTITY_COLUMNS = ("id_hash", "text_hash")

_ARROW_BATCH_BYTES = 2**23


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and limit the size of Arrow batches sent to Python.

    Several copies of each batch are held off-heap, in both the JVM and the Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)
    return configure(spark)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<corpus_dir>/<name>.parquet``."""
    return configure_for_texts(spark).read.parquet(
        f"{corpus_dir.rstrip('/')}/{name}.parquet"
    )


def identity() -> list[Column]:
    """Build the :data:`IDENTITY_COLUMNS`, which identify documents even with null or reused ids."""
    return [
        F.xxhash64(source).alias(name)
        for source, name in zip(("doc_id", "text"), IDENTITY_COLUMNS)
    ]


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to findings on :data:`IDENTITY_COLUMNS`.

    The original document columns are nested in the ``doc`` struct to avoid name collisions.
    """
    return lookup(
        docs.select(F.struct("*").alias("doc"), *identity()),
        findings,
        IDENTITY_COLUMNS,
        how,
    )
