"""Extract rows from the repeated cells of machine-generated HTML using regular expressions."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dayloom.operators.columns import with_column_no_pushdown

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>"
_IGNORED_CONTENT = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
_LINK = rf"(?is)<a\s{_ATTRIBUTES}>(?:[^<]++|<(?!/a\s*>))*+(?:</a\s*>|\Z)"
_HREF = r"""(?is)^<a\b[^>]*?\shref\s*=\s*(["'])(.*?)\1"""
_BEFORE_DIV_TAG = r"(?=</?(?i:div)[\s/>])"
_CLOSED_WITHOUT_DIVS = r"^((?:[^<]++|<(?!/?(?i:div)[\s/>]))*+)</"
_PARTS_SCHEMA = (
    "text string, trailing_text string, links array<struct<url: string, text: string>>"
)


def read_cells(documents: DataFrame, column: str, css_class: str) -> DataFrame:
    """Return one row per div whose class is exactly ``css_class``.

    Each row has a 1-based ``cell_no`` and the div's inner HTML in ``cell``.
    Divs may be nested to any depth. An unclosed cell extends to the end of its document.
    """
    opening_tag = rf"""<(?i:div)(?=[^>]*?\s(?i:class)\s*=\s*["']\Q{css_class}\E["']){_ATTRIBUTES}>"""
    passthrough_columns = [name for name in documents.columns if name != column]
    segments = F.col("_stretches")

    def extract_cell(segment: Column, index: Column) -> Column:
        # A cell extends past its own segment only if it contains another cell or is unclosed.
        remainder = F.array_join(
            F.slice(segments, index + 2, F.size(segments)), "<div>"
        )
        fallback = F.coalesce(
            _until_closed(segment), _until_closed(remainder), remainder
        )
        # Fast path: most cells have no nested div, so they end at the first div tag.
        flat_matches = F.regexp_extract_all(segment, F.lit(_CLOSED_WITHOUT_DIVS), 1)
        return F.coalesce(F.get(flat_matches, 0), fallback)

    split_html = F.split(
        F.regexp_replace(column, _IGNORED_CONTENT, ""), opening_tag
    ).alias("_stretches")
    cells = F.posexplode(
        F.transform(F.slice(segments, 2, F.size(segments)), extract_cell)
    )
    exploded = documents.select(*passthrough_columns, split_html).select(
        *passthrough_columns, cells.alias("cell_no", "cell")
    )
    return exploded.withColumn("cell_no", F.col("cell_no") + 1)


def _until_closed(html: Column) -> Column:
    """Return the HTML before the first unmatched closing div tag, or null if there is none."""

    def track_depth(acc: Column, chunk: Column) -> Column:
        delta = (
            F.when(chunk.startswith("</"), -1)
            .when(chunk.startswith("<"), 1)
            .otherwise(0)
        )
        depth = F.when(acc.depth < 0, -1).otherwise(acc.depth + delta)
        chars = acc.chars + F.when(depth < 0, 0).otherwise(F.length(chunk))
        return F.struct(depth.alias("depth"), chars.alias("chars"))

    # Prepend a space so that every chunk except the first starts with a div tag.
    return F.aggregate(
        F.split(F.concat(F.lit(" "), html), _BEFORE_DIV_TAG),
        F.expr("named_struct('depth', 0, 'chars', -1)"),
        track_depth,
        lambda acc: F.when(acc.depth < 0, F.left(html, acc.chars)),
    )


def leading_text(html: Column | str) -> Column:
    """Return the text before the first tag, without decoding entities."""
    return F.split(html, _TAG, 2)[0]


def parse_cell_html(cells: DataFrame, column: str) -> DataFrame:
    """Replace a column of inner HTML with its parsed content, decoding entities.

    Adds the full ``text``, the ``trailing_text`` after the last tag, and the ``links`` in document
    order as an array of ``(url, text)``.
    """
    schema = StructType.fromDDL(_PARTS_SCHEMA)
    arrow_type = to_arrow_type(schema)
    tag_re, link_re, href_re = (
        re.compile(pattern, re.ASCII) for pattern in (_TAG, _LINK, _HREF)
    )

    # Decoding entities requires Python, and must happen after the markup is parsed.
    def parse_html(html: str) -> tuple:
        text_chunks = tag_re.split(html)
        links = [
            (unescape(href_match[2]), unescape(tag_re.sub("", anchor)))
            for anchor in link_re.findall(html)
            if (href_match := href_re.match(anchor))
        ]
        return unescape("".join(text_chunks)), unescape(text_chunks[-1]), links

    def parse_batch(batch: pa.Array) -> pa.Array:
        results = [
            None if html is None else parse_html(html) for html in batch.to_pylist()
        ]
        return pa.array(results, arrow_type)

    passthrough_columns = [name for name in cells.columns if name != column]
    parsed = with_column_no_pushdown(
        cells, "_parts", F.arrow_udf(parse_batch, schema)(column)
    )
    return parsed.select(*passthrough_columns, "_parts.*")
