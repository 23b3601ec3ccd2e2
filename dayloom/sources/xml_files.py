"""Read XML files that are too large for a single task.

An export with years of sensor samples can reach several gigabytes. Spark's XML reader assigns each
file to one task, and a document that large doesn't fit in a column value. Reading the file as text
fragments delimited by ``<`` makes it splittable across any number of tasks. Cross-split context is
passed in small summaries: whether a split starts inside a comment, and which tags it leaves unmatched.

Entity declarations are propagated to a file's splits by :mod:`dayloom.sources.xml_entities`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.filesystem import unescape_uri
from dayloom.functions.text import first_match
from dayloom.operators.columns import union_by_name
from dayloom.operators.keyed import lookup
from dayloom.operators.ordered import with_row_number
from dayloom.session import materialize
from dayloom.sources.xml_entities import EntityExpander, read_prologs

_FILE_READ_OPTIONS = {"pathGlobFilter": "*.xml", "recursiveFileLookup": True}
_FILE_METADATA_COLUMNS = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
    "_metadata.file_modification_time AS changed_at",
)
_SPLIT_KEY = ["path", "split"]

_NAME = r"""[^\s\d.\-/=>!?"'&][^\s/=>!?"'&]*+"""
_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_ATTRIBUTES = rf"(?:\s++{_NAME}{_VALUE})*+"
_TAG = rf"^(/?)({_NAME}{_ATTRIBUTES})\s*+/?>"
_ENTITY = r"[^\s&;#\"'>]++;"
_INVALID_CONTENT = (
    rf"&(?!{_ENTITY}|#\d+;|#x\p{{XDigit}}+;)|[\x00-\x08\x0B\x0C\x0E-\x1F]"
)
# Match a reference to a DTD-defined entity, and a fragment that may be the end of a DTD.
_CUSTOM_ENTITY = rf"&(?!(?:lt|gt|amp|quot|apos);){_ENTITY}"
_DTD_MARKUP = r"^![A-Z]|(?<!\])\]\s*+>"

# Delimiters of the sections where "<" is literal text. Parser state n means inside the nth type.
_SECTION_DELIMITERS = {"!--": "-->", "![CDATA[": "]]>", "?": "?>"}
_MARKUP_STATE = 0

# Outline tokens for complete elements, text and malformed markup. Tags use "name" and "/name".
_ELEMENT = "<>"
_TEXT = "<text>"
_BROKEN = "<broken>"


def read_split_elements(
    spark: SparkSession, folder: str, tags: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Read a folder of XML files into rows like :func:`dayloom.sources.xml_exports.read_elements`.

    Each row includes its file's ``path`` and ``changed_at``. A malformed or empty file produces a
    single row with ``problem`` set. ``changed_at`` is null for empty files.
    """
    raw_fragments = (
        spark.read.options(**_FILE_READ_OPTIONS)
        .text(folder, lineSep="<")
        .selectExpr(
            *_FILE_METADATA_COLUMNS,
            "_metadata.file_block_start AS split",
            "_metadata.file_block_start + _metadata.file_block_length AS split_end",
            "monotonically_increasing_id() AS place",
            "value",
        )
    )
    fragments = materialize(_parse_pieces(raw_fragments, tags, attributes))
    contexts = _with_prologs(
        materialize(_compute_entry_states(fragments)), raw_fragments
    )
    # The prolog is only needed once per split, so keep it on the first fragment.
    prolog = F.when(F.col("place") == F.col("first_place"), F.col("prolog"))
    enriched = lookup(fragments.drop("declares", "dtd_end"), contexts, _SPLIT_KEY)
    enriched = enriched.withColumns({"prolog": prolog, "nth": F.lit(0)}).drop(
        "first_place"
    )
    by_split = enriched.groupBy(*_SPLIT_KEY)
    scanned = materialize(
        by_split.applyInArrow(lambda group: _scan_split(group, tags), enriched.schema)
    )

    @F.arrow_udf("boolean")
    def is_well_formed(outlines: pa.Array) -> pa.Array:
        return pa.array(
            [_condense_outline(outline.as_py()) == [_ELEMENT] for outline in outlines],
            pa.bool_(),
        )

    valid_files = materialize(
        scanned.filter("outline IS NOT NULL")
        .groupBy("path")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list((split, outline))).outline) AS outline"
            )
        )
        .filter(is_well_formed("outline"))
        .select("path")
    )
    valid_rows = lookup(
        scanned.filter("outline IS NULL"), valid_files, ["path"], "left_semi"
    )
    elements = with_row_number(
        valid_rows, ["path", "tag"], ["split", "place", "nth"]
    ).selectExpr(
        "path",
        "changed_at",
        "tag",
        "int(position) AS element_no",
        "attribute_count",
        *(f"element._{name} AS {column}" for column, name in attributes.items()),
    )
    malformed = _listed(spark, folder).join(valid_files, "path", "left_anti")
    return union_by_name(
        [elements, malformed.withColumn("problem", F.lit("malformed XML"))]
    )


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """List all XML files. Paths come from ``inputFiles()`` because a scan skips empty files."""
    files = spark.read.format("binaryFile").options(**_FILE_READ_OPTIONS).load(folder)
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    path = unescape_uri(F.regexp_replace("uri", r"^(\w+):///", "$1:/"))
    return uris.select(path.alias("path")).join(
        files.selectExpr(*_FILE_METADATA_COLUMNS), "path", "left"
    )


def _parse_pieces(
    raw_fragments: DataFrame, tags: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Parse each ``<``-delimited fragment as markup and add its state transitions as ``leads_to``.

    Fragments that depend on the file's DTD are kept as raw text in ``unexpanded``.
    """
    fragment, names = F.col("value"), F.col("names")
    end_tag = first_match(fragment, rf"^(/{_NAME})\s*+>")
    token = (
        F.when(fragment.startswith("![CDATA["), _TEXT)
        .when(fragment.rlike("^[!?]"), None)
        .when(
            fragment.rlike(_INVALID_CONTENT)
            | (F.size(F.array_distinct(names)) < F.size(names)),
            _BROKEN,
        )
        .when(fragment.rlike(rf"^{_NAME}{_ATTRIBUTES}\s*+/>"), _ELEMENT)
        .otherwise(F.coalesce("name", end_tag, F.lit(_BROKEN)))
    )
    text_token = F.when(fragment.rlike(rf"^/?{_NAME}{_ATTRIBUTES}\s*+/?>\s*+\S"), _TEXT)
    is_target = F.col("name").isin(*tags)
    has_custom_entity = fragment.contains("&") & fragment.rlike(_CUSTOM_ENTITY)
    element = F.from_xml(
        F.concat(F.lit("<element"), "written", F.lit("/>")),
        ", ".join(f"_{name} string" for name in attributes.values()),
        {"ignoreSurroundingSpaces": "false"},
    )
    return (
        raw_fragments.withColumn(
            "name", first_match(fragment, rf"^({_NAME}){_ATTRIBUTES}\s*+/?>")
        )
        .withColumn(
            "written", F.regexp_extract(fragment, f"^{_NAME}({_ATTRIBUTES})", 1)
        )
        .withColumn(
            "names", F.regexp_extract_all("written", F.lit(f"({_NAME}){_VALUE}"), 1)
        )
        .select(
            *_SPLIT_KEY,
            "changed_at",
            "place",
            _state_transitions(fragment).alias("leads_to"),
            fragment.rlike(r"\S").alias("filled"),
            F.array_compact(F.array(token, text_token)).alias("outline"),
            F.when(is_target, F.col("name")).alias("tag"),
            F.size(names).alias("attribute_count"),
            F.when(is_target & ~has_custom_entity, element).alias("element"),
            F.when(has_custom_entity, fragment).alias("unexpanded"),
            (has_custom_entity | fragment.startswith("!ENTITY")).alias("declares"),
            F.when(fragment.rlike(_DTD_MARKUP), F.col("split_end")).alias("dtd_end"),
        )
    )


def _state_transitions(fragment: Column) -> Column:
    """Return an array of the fragment's end states, indexed by start state."""
    from_markup = F.lit(_MARKUP_STATE)
    from_sections = []
    for state, (opener, closer) in enumerate(_SECTION_DELIMITERS.items(), 1):
        is_unclosed = fragment.startswith(opener) & (
            F.locate(closer, fragment, len(opener) + 1) == 0
        )
        from_markup = F.when(is_unclosed, state).otherwise(from_markup)
        from_sections.append(
            F.when(fragment.contains(closer), _MARKUP_STATE).otherwise(state)
        )
    return F.array(from_markup, *from_sections)


def _compute_entry_states(fragments: DataFrame) -> DataFrame:
    """Compute each split's initial parser state by composing the transitions of preceding splits.

    Also adds ``first_place``, the position of the split's first fragment, and ``pieces_before``,
    the number of preceding fragments in the file.
    """
    states = F.sequence(F.lit(0), F.lit(len(_SECTION_DELIMITERS)))

    def apply_transitions(transitions: Column, initial_state: Column) -> Column:
        return F.aggregate(
            transitions, initial_state, lambda state, transition: transition[state]
        )

    state_changes = F.collect_list(
        F.when(F.col("leads_to") != states, F.struct("place", "leads_to"))
    )
    splits = fragments.groupBy(*_SPLIT_KEY).agg(
        F.sort_array(state_changes).leads_to.alias("steps"),
        F.count("*").alias("pieces"),
        F.min("place").alias("first_place"),
        *(F.max(name).alias(name) for name in ("declares", "dtd_end")),
    )
    preceding = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        splits.withColumn(
            "leads_to",
            F.transform(states, lambda state: apply_transitions(F.col("steps"), state)),
        )
        .withColumn("steps", F.collect_list("leads_to").over(preceding))
        .withColumn("entry", apply_transitions(F.col("steps"), F.lit(_MARKUP_STATE)))
        .withColumn(
            "pieces_before", F.coalesce(F.sum("pieces").over(preceding), F.lit(0))
        )
        .drop("steps", "leads_to", "pieces")
    )


def _with_prologs(splits: DataFrame, raw_fragments: DataFrame) -> DataFrame:
    """Add the ``prolog`` for files that declare or use entities, read from their leading splits."""
    files = splits.groupBy("path").agg(
        F.max("declares").alias("needed"), F.max("dtd_end").alias("end")
    )
    dtd_ends = files.filter("needed AND end IS NOT NULL")
    splits = splits.drop("declares", "dtd_end")
    (max_offset,) = dtd_ends.agg(F.max("end")).first()
    if max_offset is None:
        return splits.withColumn("prolog", F.lit(None).cast("string"))
    leading_fragments = lookup(
        raw_fragments.filter(F.col("split") <= max_offset), dtd_ends, ["path"], "inner"
    )
    return lookup(
        splits, read_prologs(leading_fragments.filter("split <= end")), ["path"]
    )


def _scan_split(fragments: pa.Table, tags: Sequence[str]) -> pa.Table:
    """Return a split's matching elements, plus a summary row with its outline.

    Tags inside comments, CDATA sections and processing instructions are ignored.
    """
    fragments = fragments.sort_by("place")
    first_row = fragments.slice(0, 1).to_pylist()[0]
    prolog, state, outline, plain_indices, expanded_rows = (
        first_row["prolog"] or "",
        first_row["entry"],
        [],
        [],
        [],
    )
    expander = EntityExpander(prolog)
    # Skip the fragment before the file's first "<", and the prolog already parsed by the expander.
    skip_count = max(prolog.count("<") + 1 - first_row["pieces_before"], 0)
    if skip_count:
        state, outline = _MARKUP_STATE, [_TEXT] * (first_row["filled"] and not prolog)

    names = ("leads_to", "outline", "tag", "unexpanded", "place")
    columns = (fragments[name].to_numpy()[skip_count:] for name in names)
    for index, (transition, tokens, tag, unexpanded, position) in enumerate(
        zip(*columns), skip_count
    ):
        if state == _MARKUP_STATE:
            outline.extend(tokens)
            plain_indices += [index] * (tag is not None and unexpanded is None)
        if unexpanded is not None:
            expanded_rows += (
                {
                    **first_row,
                    **_build_element_row(*element),
                    "place": position,
                    "nth": ordinal,
                }
                for ordinal, element in enumerate(
                    expander.elements(_piece_content(unexpanded, state))
                )
                if element[0] in tags
            )
        state = transition[state]
    summary = {
        **first_row,
        "outline": _condense_outline(outline) if expander.sound else [_BROKEN],
    }
    plain_rows = fragments.take(pa.array(plain_indices, pa.int64())).drop_columns(
        "outline"
    )
    new_rows = pa.Table.from_pylist([*expanded_rows, summary], fragments.schema)
    return pa.concat_tables([new_rows, plain_rows], promote_options="default")


def _piece_content(fragment: str, state: int) -> str:
    """Return a fragment's content, making a start tag self-closing and removing an end tag."""
    for section_state, (opener, closer) in enumerate(_SECTION_DELIMITERS.items(), 1):
        if (
            state == section_state
            or state == _MARKUP_STATE
            and fragment.startswith(opener)
        ):
            return fragment.partition(closer)[2]
    return re.sub(_TAG, lambda match: "" if match[1] else f"<{match[2]}/>", fragment)


def _build_element_row(tag: str, attributes: Mapping[str, str]) -> dict:
    element = {f"_{name}": value for name, value in attributes.items()}
    null_fields = dict.fromkeys(("outline", "prolog", "unexpanded"))
    return {
        "tag": tag,
        "attribute_count": len(attributes),
        "element": element,
        **null_fields,
    }


def _condense_outline(outline: Iterable[str]) -> list[str]:
    """Collapse matching tag pairs into element tokens and merge adjacent content tokens."""
    condensed: list[str] = []
    open_tags: list[str] = []
    for token in outline:
        if token.startswith("/") and open_tags:
            token = _ELEMENT if open_tags.pop() == token[1:] else _BROKEN
        if token == _BROKEN:
            return [_BROKEN]
        if token.startswith("/"):
            condensed.append(token)
        elif token not in (_ELEMENT, _TEXT):
            open_tags.append(token)
        elif not open_tags:
            # Treat consecutive elements as text: both are valid except at the document's top level.
            follows_content = condensed[-1:] in ([_ELEMENT], [_TEXT])
            condensed[len(condensed) - follows_content :] = [
                _TEXT if follows_content else token
            ]
    return condensed + open_tags
