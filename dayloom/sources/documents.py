"""Apply a Python parser to a column of documents, for formats that Spark cannot parse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class UnreadableDocumentError(Exception):
    """Raised when a document cannot be parsed. The message becomes the quarantine reason."""


def expand_rows(
    df: DataFrame,
    expand: Callable[[Mapping[str, Any]], Iterable[tuple]],
    schema: str,
    passthrough_columns: Sequence[str],
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Expand each row into zero or more rows of ``schema``, keeping ``passthrough_columns``."""
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    output_names = [*passthrough_columns, *added_schema.names]

    def build_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        source_indices, *columns = zip(*rows)
        passthrough = (
            batch.select(passthrough_columns).take(pa.array(source_indices)).columns
        )
        return pa.record_batch(
            [*passthrough, *map(pa.array, columns, arrow_types)], names=output_names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer = []
            for index, row in enumerate(batch.to_struct_array()):
                for values in expand(row.as_py()):
                    buffer.append((index, *values))
                    if len(buffer) == rows_per_batch:
                        yield build_batch(batch, buffer)
                        buffer = []
            if buffer:
                yield build_batch(batch, buffer)

    return df.mapInArrow(
        expand_batches,
        StructType([*(df.schema[name] for name in passthrough_columns), *added_schema]),
    )


def read_documents(
    documents: DataFrame,
    column: str,
    parse: Callable[[Any], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Replace ``column`` with the rows that ``parse`` extracts from it, plus a null ``problem``.

    If ``parse`` raises :class:`UnreadableDocumentError`, the document produces one row with null
    parsed fields and the error message in ``problem``.
    """
    null_values = (None,) * len(StructType.fromDDL(schema))

    def parse_document(document: Mapping[str, Any]) -> Iterable[tuple]:
        try:
            return ((*values, None) for values in parse(document[column]))
        except UnreadableDocumentError as error:
            return [(*null_values, str(error))]

    passthrough_columns = [name for name in documents.columns if name != column]
    return expand_rows(
        documents, parse_document, f"{schema}, problem string", passthrough_columns
    )


def readable(df: DataFrame) -> DataFrame:
    """Return the rows that :func:`read_documents` parsed successfully."""
    return df.where("problem IS NULL").drop("problem")


def get_unreadable_documents(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the documents that :func:`read_documents` could not parse, with a ``reason``."""
    return df.where("problem IS NOT NULL").selectExpr(*id_columns, "problem AS reason")
