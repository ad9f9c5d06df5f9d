"""Extract the visible lines of text from an HTML page and classify each by its markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    HIDDEN = 0
    FURNITURE = 1
    UNMARKED = 2
    ARTICLE = 3


class Line(NamedTuple):
    """A line of text. ``is_prose`` marks body text, such as a paragraph, in the article zone."""

    text: str
    zone: Zone
    is_prose: bool


# HTML tags grouped by how their text content is treated.
_PROSE_TAGS = set(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = set(
    "address body br center details div dl fieldset figure header hr html main ol section summary "
    "table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_HIDDEN_TAGS = set("audio button canvas object select svg template video".split())
_RAW_TEXT_TAGS = set("iframe noscript script style textarea title".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_SIBLING_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Keywords in a class, id or role that indicate site boilerplate rather than article content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


def parse_page(html: str) -> tuple[str, list[Line]]:
    """Return the page's title and first heading, and its lines in order. Accepts any string.

    A line is the text between two block boundaries, with character references decoded and
    whitespace collapsed. If the page marks up an article, everything outside it is classified as
    boilerplate (``Zone.FURNITURE``).
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            if tag == "title":
                parser.headings.setdefault(tag, html[position : end_match.start()])
            position = end_match.end()
    parser.text(html[position:])
    parser.end_line()
    lines = parser.lines
    if any(line.zone == Zone.ARTICLE for line in lines):
        lines = [
            ln if ln.zone == Zone.ARTICLE else ln._replace(zone=Zone.FURNITURE)
            for ln in lines
        ]
    return "\n".join(parser.headings.values()), lines


class _Element(NamedTuple):
    tag: str
    zone: Zone
    block: str


class _PageParser:
    """Tracks the stack of open elements, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.headings: dict[str, str] = {}
        self._stack = [_Element("", Zone.UNMARKED, "")]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._stack[0]
        self._only_links = True

    def text(self, fragment: str) -> None:
        if self._stack[-1].zone != Zone.HIDDEN:
            self._pieces.append(unescape(fragment))
            self._holder = self._stack[-1]
            self._only_links &= self._depths["a"] > 0 or fragment.isspace()

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_line()
            tags_to_close = _SIBLING_TAGS.get(tag, ())
            while tag != "br" and (
                (block := self._stack[-1].block) == "p" or block in tags_to_close
            ):
                self.close(block)
        if tag in _VOID_TAGS or attributes.endswith("/") and not is_block:
            return
        parent = self._stack[-1]
        zone = _resolve_zone(
            parent.zone, tag, attributes if is_block or tag != "a" else ""
        )
        if not is_block and zone != parent.zone:
            zone = Zone.HIDDEN if zone < parent.zone else zone
        self._stack.append(_Element(tag, zone, tag if is_block else parent.block))
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._depths[tag]:
            closed_tag = self._stack.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break
            if closed_tag in _BLOCK_TAGS:
                self.end_line()

    def end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            _, zone, block = self._holder
            if block == "h1":
                self.headings.setdefault(block, text)
            elif zone == Zone.UNMARKED and self._only_links:
                zone = Zone.FURNITURE
            self.lines.append(
                Line(text, zone, zone == Zone.ARTICLE and block in _PROSE_TAGS)
            )
        self._pieces, self._only_links = [], True


def _resolve_zone(parent_zone: Zone, tag: str, attributes: str) -> Zone:
    attribute_zone = (
        _zone_from_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else None
    )
    if (
        parent_zone == Zone.HIDDEN
        or tag in _HIDDEN_TAGS
        or attribute_zone == Zone.HIDDEN
    ):
        return Zone.HIDDEN
    if tag == "main" or attribute_zone == Zone.ARTICLE:
        return Zone.ARTICLE
    if (
        tag in _BOILERPLATE_TAGS
        or attribute_zone == Zone.FURNITURE
        or tag == "header"
        and parent_zone != Zone.ARTICLE
    ):
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article" and parent_zone == Zone.UNMARKED
        else parent_zone
    )


@lru_cache(maxsize=1024)
def _zone_from_attributes(attributes: str) -> Zone | None:
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return Zone.HIDDEN
    if values.get("role") == "main" or values.get("itemprop") == "articlebody":
        return Zone.ARTICLE
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = re.findall("[a-z]+", name)
        # Names such as "has-sidebar" or "tag-social" describe the article's own container.
        if _BOILERPLATE_KEYWORDS.intersection(words) and words[0] not in (
            "has",
            "no",
            "tag",
            "with",
        ):
            return Zone.FURNITURE
    return None
