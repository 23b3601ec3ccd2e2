"""File readers and writers configured so that strings round-trip losslessly."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# CSV can't distinguish an empty string from null, so both read back as null.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "xml": {
        **_TIMESTAMP_OPTIONS,
        "rowTag": "row",
        "rootTag": "rows",
        "ignoreSurroundingSpaces": False,
    },
}

# XML forbids most control characters, so they are escaped as _xHHHH_, as in spreadsheets. Literal
# text that looks like an escape sequence has its leading underscore escaped too.
_XML_ESCAPE_PATTERN = "_x[0-9A-F]{4}_"
_XML_UNSAFE_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_XML_ESCAPE_PREFIX_PATTERN = "_(?=x[0-9A-F]{4})"


def write_files(
    df: DataFrame,
    folder: str,
    file_format: str,
    partition_columns: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Write ``df`` to a folder that must not exist yet, passing ``options`` to the writer."""
    if file_format == "xml":
        df = _map_string_columns(df, _escape_xml)
    writer = df.write.format(file_format).options(
        **FORMAT_OPTIONS[file_format], **options
    )
    writer.partitionBy(*partition_columns).save(folder)


def read_files(
    spark: SparkSession,
    folders: Sequence[str],
    file_format: str,
    schema: StructType | str,
    **options: str | bool,
) -> DataFrame:
    """Read :func:`write_files` output with an explicit schema and any extra reader ``options``."""
    reader = spark.read.format(file_format).options(
        **FORMAT_OPTIONS[file_format], mode="FAILFAST"
    )
    df = reader.options(**options).schema(schema).load(list(folders))
    return _map_string_columns(df, _unescape_xml) if file_format == "xml" else df


def _map_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: transform(df[name]) for name in string_columns})


def _replace_matches(
    text: Column, pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Replace every match of ``pattern`` with ``replace(match)``."""
    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){pattern}|(?:(?!{pattern}).)++"), 0),
        lambda token: F.when(
            token.rlike(rf"^(?:{pattern})\z"), replace(token)
        ).otherwise(token),
    )
    return F.when(text.rlike(pattern), F.array_join(tokens, "")).otherwise(text)


def _escape_xml(text: Column) -> Column:
    escaped = F.regexp_replace(text, _XML_ESCAPE_PREFIX_PATTERN, "_x005F_")
    return _replace_matches(
        escaped,
        _XML_UNSAFE_PATTERN,
        lambda char: F.format_string("_x%04X_", F.ascii(char)),
    )


def _unescape_xml(text: Column) -> Column:
    return _replace_matches(
        text,
        _XML_ESCAPE_PATTERN,
        lambda code: F.decode(F.unhex(F.substring(code, 3, 4)), "UTF-16BE"),
    )
