"""Send rows to a downstream service as JSON payloads of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dayloom.filesystem import FileSystem, write_from_task

MAX_RECORDS = 500

Receiver = Callable[[str, str], bool]
"""A callback that takes a payload's ID and JSON body and returns whether it was accepted."""


class PayloadRefused(Exception):
    """Raised when the receiver rejects a payload."""


def build_payloads(
    df: DataFrame,
    id_col: str,
    db_name: str,
    table_name: str,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """Batch rows into ``(payload_id, payload)`` by ranges of the unique integer ``id_col``.

    Payload IDs and contents are deterministic. A task retried after executor loss sends identical
    payloads, so a receiver that deduplicates by ID processes each row exactly once.
    """
    range_start = F.col(id_col) - F.pmod(id_col, F.lit(max_records))
    batches = df.groupBy(
        F.concat(F.lit(f"{table_name}-"), range_start).alias("payload_id")
    )
    body = F.struct(
        F.lit(db_name).alias("db_name"),
        F.lit(table_name).alias("table_name"),
        F.sort_array(F.collect_list(F.struct(*df.columns))).alias("data"),
    )
    return batches.agg(F.to_json(body).alias("payload"))


def send_payloads(payloads_df: DataFrame, receiver: Receiver) -> None:
    """Send every payload from the executors; the job fails if one is rejected."""

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload_id, payload in zip(batch["payload_id"], batch["payload"]):
                if not receiver(payload_id.as_py(), payload.as_py()):
                    raise PayloadRefused(payload_id.as_py())
            yield batch.select(["payload_id"])

    payloads_df.mapInArrow(send_partition, "payload_id string").write.format(
        "noop"
    ).mode("append").save()


@dataclass(frozen=True)
class FolderReceiver:
    """A receiver that writes each payload to ``<payload_id>.json`` in a shared folder."""

    folder: str
    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> FolderReceiver:
        return cls(folder, FileSystem(spark, folder).uri(folder))

    def __call__(self, payload_id: str, payload: str) -> bool:
        write_from_task(self.uri, f"{payload_id}.json", payload)
        return True

    def records(self, spark: SparkSession, record_schema: StructType) -> DataFrame:
        """Return one row per received record, with its payload ID, database and table name."""
        schema = StructType.fromDDL("db_name string, table_name string")
        schema.add("data", ArrayType(record_schema))
        folders = (
            [self.folder]
            if FileSystem(spark, self.folder).is_folder(self.folder)
            else []
        )
        payloads_df = spark.read.schema(schema).option("mode", "FAILFAST").json(folders)
        payload_id = F.regexp_replace("_metadata.file_name", r"\.json\z", "").alias(
            "payload_id"
        )
        return payloads_df.select(payload_id, "db_name", "table_name", F.inline("data"))
