"""Column operators: name normalisation, struct flattening, null padding and sparse row removal."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayloom.functions.text import empty_to_null, normalize_name


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, without later filters recomputing it.

    Predicate pushdown inlines a projected expression into the filter. Spark can't do that with
    generator output, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``; see :func:`with_column_no_pushdown`."""
    for name in columns:
        df = with_column_no_pushdown(df, name, df[name]).filter(f"{name} IS NOT NULL")
    return df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case, raising ``ValueError`` on name collisions."""
    names = [normalize_name(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"several columns normalise to the same name: {collisions}")
    return df.toDF(*names)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into columns with dotted names. Arrays are left unchanged."""

    def iter_leaf_paths(
        struct: StructType, parent: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in struct:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*parent, field.name))
            else:
                yield (*parent, field.name)

    return df.selectExpr(
        *(
            f"{'.'.join(map(quote_identifier, path))} AS {quote_identifier('.'.join(path))}"
            for path in iter_leaf_paths(df.schema, ())
        )
    )


def blanks_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings and NaN in ``columns`` with null."""
    replacements = {}
    for name, data_type in df.dtypes:
        if name in columns and data_type == "string":
            replacements[name] = empty_to_null(quote_identifier(name))
        elif name in columns and data_type == "double":
            replacements[name] = F.nanvl(quote_identifier(name), F.lit(None))
    return df.withColumns(replacements)


def drop_sparse_rows(
    df: DataFrame, columns: Sequence[str], min_non_null: int
) -> DataFrame:
    """Keep the rows in which at least ``min_non_null`` of ``columns`` are neither null nor NaN."""
    return df.dropna(
        thresh=min_non_null, subset=[quote_identifier(name) for name in columns]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
