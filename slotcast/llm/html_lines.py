"""Parse an HTML page into text lines annotated with their markup context.

The parser accepts any input and runs in linear time, since unclosed elements, unmatched end tags
and truncated pages are common on the web.
"""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark"
    " nobr picture q rp rt ruby s samp select small source span strike strong sub sup time tt u var"
    " wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Tokens in class and id attributes that indicate non-article content.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_CLOSED_BY_SIBLING = frozenset("dd dt li option p td th tr".split())
_PAGE_WRAPPERS = frozenset("html body main".split())
_STATE_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])"
    rf"{_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass(eq=False)
class Element:
    """An HTML element with its inherited context.

    ``slot`` is a hash of its tag and class path from the root. ``furniture`` flags boilerplate.
    """

    tag: str = ""
    parent: "Element | None" = None
    slot: int = 0
    block: "Element | None" = None
    article: "Element | None" = None
    in_main: bool = False
    in_link: bool = False
    in_code: bool = False
    furniture: bool = False


class Line(NamedTuple):
    """The text of a block or a segment between line breaks, with a flag for link-only text."""

    text: str
    element: Element
    only_links: bool


def parse_lines(page_html: str) -> list[Line]:
    """Return a page's lines in order, with HTML entities decoded and whitespace collapsed."""
    parser = _LineParser()
    first_text, *tokens = _MARKUP_RE.split(page_html)
    parser.add_text(first_text)
    for _, slash, tag, attributes, text in zip(
        *[iter(tokens)] * (_MARKUP_RE.groups + 1)
    ):
        if tag and slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines


class _LineParser:
    """Tracks open elements and accumulates text into lines."""

    def __init__(self):
        self.lines: list[Line] = []
        self._current = Element()
        self._current.block = self._current
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        element = self._current
        if element.furniture and not element.block.furniture:
            return
        text = html.unescape(text)
        self._parts.append(text)
        if self._only_links and not element.in_link:
            self._only_links = not text.strip(" \t\r\n\xa0|·•»>/,-")

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._current.block, self._only_links))
        self._parts, self._only_links = [], True

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
            block_tag = self._current.block.tag
            if tag != "br" and (
                block_tag == "p" or block_tag == tag in _CLOSED_BY_SIBLING
            ):
                self.close(block_tag)
        if tag in VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        element = self._current = _build_element(tag, attributes, self._current)
        self._open_tags[tag] += 1
        if tag == "main":
            # Boilerplate flags on <main> and its ancestors are false positives.
            while element and element.furniture:
                element.furniture, element = False, element.parent

    def close(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.end_line()
        while self._open_tags[tag]:
            element = self._current
            if element.block is element:
                if tag in INLINE_TAGS and tag not in ("a", "button", "label", "select"):
                    return
                self.end_line()
            self._open_tags[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    first_class = "".join(attrs.get("class", "").split()[:1]).rstrip("0123456789")
    is_article = tag == "article" or attrs.get("itemprop") == "articlebody"
    element = Element(
        tag,
        parent,
        slot=zlib.crc32(f"{tag}.{first_class}".encode(), parent.block.slot),
        block=parent.block,
        article=parent.article,
        in_main=parent.in_main or tag == "main" or attrs.get("role") == "main",
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        in_code=parent.in_code or tag in ("pre", "code"),
        furniture=parent.furniture or _is_boilerplate(tag, attrs, parent),
    )
    if tag not in INLINE_TAGS:
        element.block = element
    if is_article and not parent.article:
        element.article = element
    return element


def _is_boilerplate(tag: str, attrs: dict[str, str], parent: Element) -> bool:
    if (
        tag in BOILERPLATE_TAGS
        or attrs.get("role") in BOILERPLATE_ROLES
        or "hidden" in attrs
    ):
        return True
    if "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    if tag == "article" and parent.article:
        return True
    if tag in _PAGE_WRAPPERS or tag in HEADINGS or parent.in_code:
        return False
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    tokens = {tag}.union(
        *(
            re.split(r"[\d_-]+", name)
            for name in names
            if not name.startswith(_STATE_CLASS_PREFIXES)
        )
    )
    # A header inside an article holds the article's title, so it is not boilerplate.
    is_site_header = "header" in tokens and not (parent.article or parent.in_main)
    return is_site_header or not tokens.isdisjoint(BOILERPLATE_NAMES)
