"""Parse a column of XML documents into rows.

Spark's built-in XML reader can't number elements at arbitrary depth or discard the rows of a
truncated document, so each task streams its documents through expat. Results include the
``problem`` column from :func:`dayloom.sources.documents.read_documents`.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count
from xml.etree import ElementTree
from xml.parsers import expat

from pyspark.sql import DataFrame

from dayloom.sources.documents import UnreadableDocumentError, read_documents

_CHARS_PER_CHUNK = 2**20


def create_parser(
    on_start: Callable[[str, dict], object] | None = None,
    on_end: Callable[[str], object] | None = None,
    on_text: Callable[[str], object] | None = None,
) -> expat.XMLParserType:
    parser = expat.ParserCreate()
    parser.specified_attributes = True
    parser.buffer_text = True
    parser.StartElementHandler = on_start
    parser.EndElementHandler = on_end
    parser.CharacterDataHandler = on_text
    return parser


def _parse(text: str, parser: expat.XMLParserType) -> None:
    try:
        parser.Parse(text, True)
    except expat.ExpatError as error:
        raise UnreadableDocumentError(f"malformed XML: {error}") from error


def _stream_rows(
    text: str, parser: expat.XMLParserType, rows: list[tuple]
) -> Iterator[tuple]:
    """Parse ``text`` in chunks, yielding the rows that the parser's handlers append to ``rows``.

    A malformed document must yield no rows, so multi-chunk input is first validated without handlers.
    """
    if len(text) <= _CHARS_PER_CHUNK:
        _parse(text, parser)
        return iter(rows)
    _parse(text, create_parser())

    def parse_chunks() -> Iterator[tuple]:
        for start in range(0, len(text), _CHARS_PER_CHUNK):
            end = start + _CHARS_PER_CHUNK
            parser.Parse(text[start:end], end >= len(text))
            yield from rows
            rows.clear()

    return parse_chunks()


def read_elements(
    documents: DataFrame,
    column: str,
    tags: Sequence[str],
    attributes: Mapping[str, str],
) -> DataFrame:
    """Return one row per element whose tag is in ``tags``, at any depth.

    ``attributes`` maps column names to attribute names. Each row also includes ``tag``,
    ``element_no`` (its position among the document's elements with that tag) and ``attribute_count``.
    """
    attribute_names = tuple(attributes.values())

    def parse_document(text: str) -> Iterator[tuple]:
        rows, tag_counts = [], dict.fromkeys(tags, 0)

        def on_start(tag: str, attrs: dict) -> None:
            if tag in tag_counts:
                tag_counts[tag] += 1
                rows.append(
                    (tag, tag_counts[tag], len(attrs), *map(attrs.get, attribute_names))
                )

        return _stream_rows(text, create_parser(on_start), rows)

    columns = ["tag string, element_no int, attribute_count int"]
    columns += [f"{name} string" for name in attributes]
    return read_documents(documents, column, parse_document, ", ".join(columns))


def read_elements_with_children(
    documents: DataFrame, column: str, tag: str
) -> DataFrame:
    """Return one row per ``tag`` element with ``element_no``, ``attributes`` and direct ``children``.

    Each child has ``tag`` and ``text``, plus its serialised ``xml`` if it has nested elements.
    """

    def serialise_child(child: ElementTree.Element) -> tuple:
        child.tail = None
        xml = ElementTree.tostring(child, encoding="unicode") if len(child) else None
        return child.tag, child.text or None, xml

    def parse_document(text: str) -> Iterator[tuple]:
        # Build a tree for only one matching element at a time.
        rows, counter, builder, depth = [], count(1), ElementTree.TreeBuilder(), 0

        def on_start(name: str, attrs: dict) -> None:
            nonlocal depth
            if depth or name == tag:
                depth += 1
                builder.start(name, attrs)

        def on_end(name: str) -> None:
            nonlocal depth, builder
            if not depth:
                return
            depth -= 1
            subtree = builder.end(name)
            if not depth:
                builder = ElementTree.TreeBuilder()
                for element in subtree.iter(tag):
                    rows.append(
                        (
                            next(counter),
                            element.items(),
                            [*map(serialise_child, element)],
                        )
                    )

        return _stream_rows(
            text,
            create_parser(on_start, on_end, lambda data: depth and builder.data(data)),
            rows,
        )

    schema = (
        "element_no int, attributes map<string,string>,"
        " children array<struct<tag: string, text: string, xml: string>>"
    )
    return read_documents(documents, column, parse_document, schema)


def read_paths(documents: DataFrame, column: str) -> DataFrame:
    """Return the attribute names, child tags and element count per document and element ``path``."""

    def parse_document(text: str) -> list[tuple]:
        path_stack, path_counts = [], Counter()
        attributes = defaultdict(set)
        child_tags = defaultdict(set)

        def on_start(tag: str, attrs: dict) -> None:
            path = tag
            if path_stack:
                child_tags[path_stack[-1]].add(tag)
                path = f"{path_stack[-1]}/{tag}"
            path_stack.append(path)
            path_counts[path] += 1
            attributes[path].update(attrs)

        _parse(text, create_parser(on_start, lambda tag: path_stack.pop()))
        return [
            (path, list(attributes[path]), list(child_tags[path]), total)
            for path, total in path_counts.items()
        ]

    schema = "path string, attributes array<string>, child_tags array<string>, elements bigint"
    return read_documents(documents, column, parse_document, schema)
