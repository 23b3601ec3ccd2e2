"""Tokenize an HTML page into tag and word tokens and extract its text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np

# Page zones inferred from markup. The higher a block's zone, the more likely it is main content.
CHROME, FORM, UNMARKED, MAIN, ARTICLE = range(5)

# Inline elements, void elements, and elements implicitly closed by the next tag of the same name.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Layout containers, and root elements that wrap the whole page or its main content.
_CONTAINER_TAGS = frozenset("article body div main section".split())
_ROOT_TAGS = frozenset("html body main".split())
# Page chrome: boilerplate elements around an article.
_CHROME_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
# Keywords matched in class, id and role attributes: third-party content (which varies between
# pages, so duplicate detection misses it), other layout regions, and neutral position/shape terms.
_NON_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising comment comments promo"
    " replies reply sponsor sponsored".split()
)
_LAYOUT_WORDS = frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer header"
    " masthead menu modal nav navbar navigation newsletter notice notices pagination popup related"
    " share sidebar social subscribe".split()
)
_NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry inner item"
    " left links list main page post posts primary reader right secondary section site slot text"
    " top unit user widget wrap wrapper".split()
)

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
    |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


class Blocks(NamedTuple):
    """Per-block features: ``first`` token index, number of ``words``, and markup context.

    ``container`` identifies the enclosing container and ``part`` the enclosing named layout region,
    if any. ``suspect`` is set when a label contains a boilerplate keyword, even as a partial match
    such as "social-history".
    """

    first: np.ndarray
    words: np.ndarray
    link_words: np.ndarray
    zone: np.ndarray
    container: np.ndarray
    part: np.ndarray
    suspect: np.ndarray
    title: np.ndarray


class _Element(NamedTuple):
    name: str
    zone: int
    container: int
    linked: bool = False
    part: int = 0
    suspect: bool = False


def tokenize(html: str) -> tuple[list[str], list[tuple[int, ...]]]:
    """Return a page's tokens and its text blocks (the words between two block-level tags).

    Each block is a tuple in :class:`Blocks` field order. Malformed markup is parsed leniently, in
    linear time.
    """
    tokens: list[str] = []
    blocks: list[tuple[int, ...]] = []
    texts: list[str] = []
    stack = [_Element("", UNMARKED, 0)]
    open_tag_counts = Counter()
    link_words = 0
    block_element = stack[0]

    parts = _MARKUP.split(html) + [None, "/html", ""]
    for text, tag, attributes in zip(parts[::4], parts[2::4], parts[3::4]):
        if text and stack[-1].zone == block_element.zone:
            texts.append(unescape(text))
            link_words += len(text.split()) if stack[-1].linked else 0
        if tag is None:
            continue
        name = tag.lower().lstrip("/")
        if open_tag_counts[name] and (
            tag[0] == "/" or name in _IMPLICITLY_CLOSED_TAGS and stack[-1].name == name
        ):
            while (closed := stack.pop().name) != name:
                open_tag_counts[closed] -= 1
            open_tag_counts[name] -= 1
        if (
            tag[0] != "/"
            and name not in _VOID_TAGS
            and not (name == "svg" and attributes[-1:] == "/")
        ):
            stack.append(_open(stack[-1], name, attributes, len(tokens)))
            open_tag_counts[name] += 1
        if name in _INLINE_TAGS:
            continue
        if words := "".join(texts).split():
            features = (
                block_element.zone,
                block_element.container,
                block_element.part,
                block_element.suspect,
            )
            blocks.append(
                (
                    len(tokens),
                    len(words),
                    link_words,
                    *features,
                    block_element.name == "h1",
                )
            )
            tokens += words
        tokens.append(f"<{tag}>")
        texts = []
        link_words = 0
        block_element = stack[-1]
    return tokens, blocks


def _open(parent: _Element, name: str, attributes: str, token_index: int) -> _Element:
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    _, zone, container, linked, part, suspect = parent
    full_matches: set[str] = set()
    if "main" in (name, attrs.get("role")):
        zone, part, suspect = max(zone, MAIN), 0, False
    elif attrs and name not in _ROOT_TAGS:
        for label in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = set(re.findall("[a-z]+", label)) - _NEUTRAL_WORDS
            matches = (words & _NON_CONTENT_WORDS) | (words & _LAYOUT_WORDS)
            # A header inside an article contains its title, so it is not boilerplate.
            matches -= {"header"} if zone == ARTICLE else set()
            suspect |= bool(matches)
            full_matches |= matches if matches == words else set()
        hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        )
        if (
            hidden
            or full_matches & _NON_CONTENT_WORDS
            or full_matches
            and name in _INLINE_TAGS
        ):
            zone = CHROME
    zone = zone and _classify_zone(zone, name)
    if full_matches or name in _CONTAINER_TAGS or name == "td" and zone != ARTICLE:
        # Siblings with the same class share a container ID, e.g. an article split by ads.
        container = (
            crc32(f"{name} {attrs.get('class') or token_index}".encode(), container)
            >> 1
        )
    part = token_index + 1 if full_matches else part
    return _Element(name, zone, container, linked or name == "a", part, suspect)


def _classify_zone(parent_zone: int, name: str) -> int:
    if name in _CHROME_TAGS or name == "header" and parent_zone != ARTICLE:
        return CHROME
    if name == "form":
        return FORM if parent_zone == UNMARKED else CHROME
    if name == "article":
        # Treat a nested article as a comment on the outer one.
        return CHROME if parent_zone == ARTICLE else ARTICLE
    return parent_zone
