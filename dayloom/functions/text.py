"""Cleaning and normalization of string values and field names."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CAMEL_BOUNDARY = "(?<=[a-z])(?=[A-Z])"
_WORD_BREAK = f"[{WHITE_SPACE}]+|{_CAMEL_BOUNDARY}"


def strip(text: Column | str) -> Column:
    """Trim all Unicode whitespace, including the tabs and no-break spaces that ``trim`` leaves."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    if not isinstance(text, str):
        return trimmed
    # Few values are padded, and checking the first and last character is far cheaper than trimming.
    starts_visible, ends_visible = (
        F.substring(text, pos, 1).between("!", "~") for pos in (1, -1)
    )
    return F.when(starts_visible & ends_visible, F.col(text)).otherwise(trimmed)


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a manually entered label."""
    return F.lower(F.trim(text))


def suffix_after(text: Column | str, delimiter: str) -> Column:
    """Return the substring after the last ``delimiter``, or the whole string if there is none."""
    return F.substring_index(text, delimiter, -1)


def first_match(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 of the first match; null if nothing matches or the group is empty."""
    return empty_to_null(F.regexp_extract(text, pattern, 1))


def split_camel_case(text: Column | str) -> Column:
    """``WeightTraining`` becomes ``Weight Training``, and ``EBikeRide`` ``EBike Ride``."""
    return F.regexp_replace(text, _CAMEL_BOUNDARY, " ")


def defang_urls(text: Column | str) -> Column:
    """Make URLs unclickable: ``https://`` becomes ``https[://]``."""
    return F.regexp_replace(text, "(https?)://", "$1[://]")


def escape_formula(text: Column | str) -> Column:
    """Prefix a leading ``=`` with an apostrophe so spreadsheets don't evaluate it as a formula."""
    return F.regexp_replace(text, "^=", "'=")


def normalize_name(name: str) -> str:
    """Convert a name to snake case: ``" Note  Title"`` and ``noteTitle`` become ``note_title``."""
    return re.sub(_WORD_BREAK, "_", name.strip(WHITE_SPACE)).lower()


def normalize_name_column(name: Column) -> Column:
    """Apply :func:`normalize_name` rules to column values, such as uploaded file headers."""
    normalized = F.lower(F.regexp_replace(strip(name), _WORD_BREAK, "_"))
    return F.when(name.rlike(r"^[a-z0-9_.]*+\z"), name).otherwise(normalized)


def decode_entities(texts: Column) -> Column:
    """Decode named and numeric HTML entities in each string of a non-null array."""

    def unescape(arrays: pa.Array) -> pa.Array:
        mask = pc.fill_null(pc.match_substring(arrays.values, "&"), False)
        decoded = map(html.unescape, arrays.values.filter(mask).to_pylist())
        values = pc.replace_with_mask(
            arrays.values, mask, pa.array(decoded, arrays.values.type)
        )
        return type(arrays).from_arrays(arrays.offsets, values)

    return F.arrow_udf(unescape, ArrayType(StringType()))(texts)
