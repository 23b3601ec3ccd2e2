"""Flatten JSON documents whose schema is not known in advance.

Flattened fields are stored in a string map, with arrays serialised as JSON. This lets a table
accept new fields and type changes without schema changes; the map is pivoted to columns on read.
Keys start as the original field paths, which is lossless, and can be normalised at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.json_text import (
    leaf_type,
    leaf_name,
    leaves,
    extract_simple_leaves,
)

_MAX_COLUMNS = 10_000


def flatten_json_paths(documents: DataFrame, column: str) -> DataFrame:
    """Replace a column of well-formed JSON objects with path-keyed ``fields`` and their ``kinds``.

    The column may contain JSON strings or already parsed variants.
    """
    leaf_entries = F.col("_leaves")
    is_variant = documents.select(column).dtypes[0][1] == "variant"
    parsed = F.col(column) if is_variant else F.parse_json(column)
    return (
        documents.withColumn("_leaves", leaves(parsed))
        .withColumn(
            "fields", F.map_from_entries(leaf_entries).cast("map<string,string>")
        )
        .withColumn(
            "kinds", F.transform(leaf_entries, lambda leaf: leaf_type(leaf.value))
        )
        .drop("_leaves", column)
    )


def flatten_json_paths_fast(documents: DataFrame, column: str) -> DataFrame:
    """Flatten JSON strings like :func:`flatten_json_paths`, with a fast path for simple documents.

    This is cheaper when few documents contain arrays or fractional numbers.
    """
    simple_leaves = F.col("_plain")
    extracted = documents.withColumn("_plain", extract_simple_leaves(F.col(column)))
    with_fallback = flatten_json_paths(
        extracted.withColumn(column, F.when(simple_leaves.isNull(), F.col(column))),
        column,
    )
    merged = {
        "fields": F.coalesce(
            F.map_from_arrays(simple_leaves.paths, simple_leaves.texts), "fields"
        ),
        "kinds": F.coalesce(simple_leaves.kinds, "kinds"),
    }
    return with_fallback.withColumns(merged).drop("_plain")


def normalize_field_names(documents: DataFrame, strict: bool = True) -> DataFrame:
    """Re-key the ``fields`` map from :func:`flatten_json_paths` by normalised name.

    In ``strict`` mode, a name collision within a document fails the job. Otherwise, each duplicate
    after the first is suffixed with its path, as in ``video_id (/video_id)``.
    """
    paths = F.map_keys("fields")
    names = F.col("_names")

    def disambiguate(name: Column, i: Column) -> Column:
        is_first = F.array_position(names, name) == i + 1
        return F.when(is_first, name).otherwise(
            F.format_string("%s (%s)", name, F.get(paths, i))
        )

    error = F.raise_error(
        F.concat_ws(" ", F.lit("two fields flatten to one name:"), names)
    )
    on_collision = error if strict else F.transform(names, disambiguate)
    unique_names = F.when(_has_duplicates(names), on_collision).otherwise(names)
    with_names = documents.withColumn("_names", F.transform(paths, leaf_name))
    fields = F.map_from_arrays(unique_names, F.map_values("fields"))
    return with_names.withColumn("fields", fields).drop("_names")


def flatten_json_fields(documents: DataFrame, column: str) -> DataFrame:
    """Flatten well-formed JSON objects and normalise their field names, failing on collisions."""
    return normalize_field_names(flatten_json_paths(documents, column))


def find_name_collisions(documents: DataFrame, *keys: str) -> DataFrame:
    """Return each ``column_name`` that multiple ``paths`` normalise to, per document key."""
    paths = F.map_keys("fields")
    colliding = documents.filter(_has_duplicates(F.transform(paths, leaf_name)))
    fields = colliding.select(*keys, F.explode(paths).alias("path"))
    grouped = fields.groupBy(*keys, leaf_name(F.col("path")).alias("column_name"))
    return grouped.agg(F.sort_array(F.collect_list("path")).alias("paths")).filter(
        "size(paths) > 1"
    )


def _has_duplicates(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def explode_fields(documents: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per field, with its ``column_name``, ``kind``, and text or numeric value.

    Booleans go in ``text_value``. For arrays, ``number_value`` is the array length.
    """

    def build_field_struct(field: Column, kind: Column) -> Column:
        number = F.when(kind == "number", field.value.cast("double"))
        return F.struct(
            field.key.alias("column_name"),
            kind.alias("kind"),
            F.when(kind.isin("string", "boolean"), field.value).alias("text_value"),
            number.when(kind == "array", F.json_array_length(field.value)).alias(
                "number_value"
            ),
        )

    fields = F.zip_with(F.map_entries("fields"), "kinds", build_field_struct)
    return documents.select(*id_cols, F.inline(fields))


def pivot_fields(documents: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Pivot ``fields`` into one column per name, defaulting to all field names in the data.

    ``names`` is required if there are more than ``_MAX_COLUMNS`` distinct field names.
    """
    if names is None:
        distinct_names = documents.select(F.explode(F.map_keys("fields"))).distinct()
        names = sorted(name for (name,) in distinct_names.take(_MAX_COLUMNS + 1))
        if len(names) > _MAX_COLUMNS:
            raise ValueError(
                f"over {_MAX_COLUMNS} fields occur; name those to make columns of"
            )
    fields = F.col("fields")
    other_cols = [name for name in documents.columns if name not in ("fields", "kinds")]
    return documents.select(*other_cols, *(fields[name].alias(name) for name in names))
