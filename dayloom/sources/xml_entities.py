"""Expand entities declared in a file's DTD in the tasks that read other splits of the file.

Each file's prolog (its text up to the end of the DTD) becomes one row of a table that is joined to
the file's splits. A task feeds expat the prolog, then only the few fragments that use an entity.
Entities therefore expand exactly as in the full document, even if they nest or contain markup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame

from dayloom.sources.xml_exports import create_parser

Element = tuple[str, dict[str, str]]


def read_prologs(leading_chunks: DataFrame) -> DataFrame:
    """Return each file's ``path`` and ``prolog``, built from its leading ``<``-delimited chunks.

    Chunks are ``(path, split, place, value)`` rows, streamed until the DTD ends. A file without a
    DTD produces no row, and a malformed file's prolog ends at the parse error.
    """

    def extract_prologs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch["path"].to_pylist(), batch["value"].to_pylist()) for batch in batches
        )
        for path, chunks in groupby(
            (row for pair in columns for row in zip(*pair)), itemgetter(0)
        ):
            if prolog := _parse_prolog(value for _, value in chunks):
                yield pa.record_batch({"path": [path], "prolog": [prolog]})

    ordered = leading_chunks.repartition("path").sortWithinPartitions(
        "path", "split", "place"
    )
    return ordered.select("path", "value").mapInArrow(
        extract_prologs, "path string, prolog string"
    )


def _parse_prolog(chunks: Iterable[str]) -> str | None:
    consumed, events = [], []
    parser = _create_eager_parser(lambda *element: events.append("root"))
    parser.EndDoctypeDeclHandler = lambda: events.append("dtd")
    for chunk in chunks:
        consumed.append("<" * bool(consumed) + chunk)
        try:
            parser.Parse(consumed[-1])
        except expat.ExpatError:
            break
        if events:
            break
    return None if events[:1] == ["root"] else "".join(consumed)


class EntityExpander:
    """Parses fragments of one file as if each appeared directly inside its root element."""

    def __init__(self, prolog: str):
        self._found: list[Element] = []
        self._parser = _create_eager_parser(
            lambda *element: self._found.append(element)
        )
        self.sound = True
        self._feed(f"{prolog}<root>")

    def elements(self, fragment: str) -> list[Element]:
        """Return a fragment's elements in order. Malformed input permanently clears ``sound``."""
        self._feed(f"<fragment>{fragment}</fragment><end/>")
        return self._found[1:-1] if self.sound else []

    def _feed(self, text: str) -> None:
        self._found.clear()
        try:
            self._parser.Parse(text)
        except expat.ExpatError:
            self.sound = False
        self.sound &= bool(self._found) and self._found[-1][0] in ("root", "end")


def _create_eager_parser(
    start_handler: Callable[[str, dict], object],
) -> expat.XMLParserType:
    """Create a parser that emits events immediately, disabling newer expat's reparse deferral."""
    parser = create_parser(start_handler)
    if hasattr(parser, "SetReparseDeferralEnabled"):
        parser.SetReparseDeferralEnabled(False)
    return parser
