"""Parsing and flattening of schemaless JSON, mostly using Spark's variant type."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dayloom.functions.text import normalize_name_column

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches anything except a square bracket or the colon before a non-null leaf.
_NON_ARRAY_TOKEN = rf'(?:{_STRING}|:\s*+[{{n]|[^"\[\]:]++)'
_END_SENTINEL = uuid.uuid4().hex
_LEVELS_PER_PASS = 4


def _parse(text: Column, opener: str, schema: str) -> Column:
    # The parser stops after the first value. To detect trailing content, wrap the text in an array
    # followed by a random sentinel and check that the sentinel is the second element.
    def unwrap(pair: Column) -> Column:
        fully_parsed = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(fully_parsed, F.try_variant_get(pair, "$[0]", schema))

    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return F.when(
        text.rlike(rf"^\s*\{opener}"), F.transform(F.array(wrapped), unwrap)[0]
    )


def parse_json_object(text: Column, schema: str = "variant") -> Column:
    """Parse a JSON object as ``schema``; null if malformed. Mismatched fields become null."""
    return _parse(text, "{", schema)


def parse_json_array(text: Column, element_schema: str) -> Column:
    """Parse a JSON array; null if malformed. Elements that don't match the schema become null."""
    return _parse(text, "[", f"array<{element_schema}>")


def leaf_count(object_text: Column) -> Column:
    """Recursively count the non-null leaves of a well-formed JSON object. An array is one leaf.

    Reduces the text to its square brackets and the colon before each non-null leaf, then counts
    the colons outside all brackets.
    """
    delimiters = F.regexp_replace(object_text, f"{_NON_ARRAY_TOKEN}++", "")

    def update_count(acc: Column, chunk: Column) -> Column:
        depth = (
            acc.depth
            + chunk.startswith("[").cast("int")
            - chunk.startswith("]").cast("int")
        )
        colon_count = F.when(
            depth == 0, F.length(F.translate(chunk, "]", ""))
        ).otherwise(0)
        return F.struct(
            depth.alias("depth"), (acc.leaves + colon_count).alias("leaves")
        )

    initial = F.expr("named_struct('depth', 0, 'leaves', 0)")
    return F.aggregate(F.split(delimiters, r"(?=[\[\]])"), initial, update_count).leaves


def has_min_leaves(object_text: Column, minimum: int) -> Column:
    """Check that :func:`leaf_count` is at least ``minimum``.

    Most objects have enough leaves before their first array to short-circuit the full count.
    """
    return object_text.rlike(f"^(?:{_NON_ARRAY_TOKEN}*+:){{{minimum}}}") | (
        leaf_count(object_text) >= minimum
    )


def object_depth(text: Column) -> Column:
    """Return the maximum object nesting depth of a JSON string; 1 for a flat object."""
    braces = F.regexp_replace(text, rf'(?:{_STRING}|[^"{{}}]++)++', "")

    def update_depth(acc: Column, brace: Column) -> Column:
        depth = acc.depth + F.when(brace == "{", 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), F.greatest(acc.deepest, depth).alias("deepest")
        )

    initial = F.expr("named_struct('depth', 0, 'deepest', 0)")
    return F.aggregate(F.split(braces, ""), initial, update_depth).deepest


def leaves(document: Column) -> Column:
    """Flatten a variant object of any depth into its non-null leaves.

    Returns an array of ``(key, value)``: the leaf's path and its variant value. Paths are JSON
    Pointers (RFC 6901) like ``/gear/modelName``, so each is unique.
    """

    def get_fields(value: Column) -> Column:
        return F.map_entries(value.try_cast("map<string,variant>"))

    def make_entry(key: Column, value: Column) -> Column:
        return F.struct(key.alias("key"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        def build_path(child: Column) -> Column:
            return F.concat(
                parent.key,
                F.lit("/"),
                _apply_replacements(child.key, {"~": "~0", "/": "~1"}),
            )

        return F.transform(
            get_fields(parent.value),
            lambda child: make_entry(build_path(child), child.value),
        )

    def expand_one_level(parent: Column) -> Column:
        return F.coalesce(get_children(parent), F.array(parent))

    def flatten_entry(parent: Column, levels: int) -> Column:
        if levels:
            nested = F.transform(
                get_children(parent), lambda child: flatten_entry(child, levels - 1)
            )
            return F.coalesce(F.flatten(nested), F.array(parent))
        # Spark expressions can't recurse, so measure the remaining depth and flatten iteratively.
        flattened = F.aggregate(
            F.array_repeat(F.lit(True), object_depth(F.to_json(parent.value))),
            F.array(parent),
            lambda acc, _: F.flatten(F.transform(acc, expand_one_level)),
        )
        return F.when(get_fields(parent.value).isNull(), F.array(parent)).otherwise(
            flattened
        )

    roots = F.transform(F.array(document), lambda value: make_entry(F.lit(""), value))
    entries = F.transform(
        roots,
        lambda root: F.when(
            root.value.isNotNull(), flatten_entry(root, _LEVELS_PER_PASS)
        ),
    )[0]
    return F.filter(entries, lambda leaf: ~F.is_variant_null(leaf.value))


def extract_simple_leaves(object_text: Column) -> Column:
    """Return the ``paths``, ``texts`` and ``kinds`` of a simple object's :func:`leaves`, else null.

    A simple object has ASCII keys and only string, integer and boolean leaves, which all parsers
    order and serialize identically. A single traversal avoids copying each field into a variant.
    """
    schema = StructType.fromDDL(
        "paths array<string>, texts array<string>, kinds array<string>"
    )
    arrow_type = to_arrow_type(schema)

    def collect_leaves(node: object, prefix: bytes, acc: list[bytes]) -> None:
        if not isinstance(node, dict):
            raise ValueError("not plain")
        for key, value in sorted(node.items()):
            path = prefix + key.replace("~", "~0").replace("/", "~1").encode("ascii")
            if isinstance(value, str):
                acc += path, value.encode(), b"string"
            elif isinstance(value, bool):
                acc += path, b"true" if value else b"false", b"boolean"
            elif isinstance(value, int) and value.bit_length() < 64:
                acc += path, b"%d" % value, b"number"
            elif value is not None:
                collect_leaves(value, path + b"/", acc)

    def flatten_document(document: bytes | None) -> tuple | None:
        acc = []
        try:
            collect_leaves(json.loads((document or b"").decode()), b"/", acc)
        except (ValueError, RecursionError):
            return None
        return acc[::3], acc[1::3], acc[2::3]

    def flatten_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [flatten_document(document) for document in documents.to_pylist()],
            arrow_type,
        )

    return F.arrow_udf(flatten_batch, schema)(object_text.cast("binary"))


def leaf_name(path: Column) -> Column:
    """Convert a leaf path to a normalized dotted name like ``gear.model_name``. Names may collide."""
    dotted = _apply_replacements(
        F.substr(path, F.lit(2)), {"/": ".", "~1": "/", "~0": "~"}
    )
    return normalize_name_column(dotted)


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def leaf_type(value: Column) -> Column:
    """Return the JSON type of a leaf: ``string``, ``boolean``, ``array`` or ``number``."""
    types_by_prefix = F.expr("map('STR', 'string', 'BOO', 'boolean', 'ARR', 'array')")
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    return F.coalesce(F.try_element_at(types_by_prefix, type_prefix), F.lit("number"))
