"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for ASCII whitespace and whitespace-delimited words.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def lower_words(col_name: str, pattern: str) -> Column:
    """Lowercase ASCII letters and extract all matches of ``pattern``. Null gives an empty array."""
    return F.regexp_extract_all(lower_ascii(null_to_empty(col_name)), F.lit(pattern), 0)


def runs(col_name: str, is_same_run: Callable[[Column, Column], Column]) -> Column:
    """Split an array column into runs and return the ``first`` and ``last`` element of each.

    ``is_same_run(a, b)`` tests whether element ``b`` is in the same run as its predecessor ``a``.
    """
    values = F.col(col_name)

    def is_boundary(left: Column, right: Column) -> Column:
        return ~F.coalesce(is_same_run(left, right), F.lit(False))

    starts = F.filter(
        values, lambda value, index: is_boundary(F.get(values, index - 1), value)
    )
    ends = F.filter(
        values, lambda value, index: is_boundary(value, F.get(values, index + 1))
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
