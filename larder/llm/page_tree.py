"""Parse HTML into text blocks and an element tree with content and structural subtree hashes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import batched

import xxhash

# As in browsers, any tag outside these three sets is treated as inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol "
    "p pre search section summary table tbody td tfoot th thead tr ul".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a tag, class, id or role that indicate boilerplate.
AD_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsor sponsored".split()
)
COMMENT_KEYWORDS = frozenset("comment comments replies reply".split())
BOILERPLATE_KEYWORDS = (
    AD_KEYWORDS
    | COMMENT_KEYWORDS
    | frozenset(
        "alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
        "dialog footer form gdpr masthead menu modal nav navbar navigation newsletter notice "
        "pagination popup promo related share sharing sidebar social subscribe widget".split()
    )
)

# Keywords that only describe layout or position, as in "share-buttons" or "site-footer".
CONTAINER_KEYWORDS = frozenset(
    "area article articles bar block bottom box buttons container content entry icons left links "
    "list main page post posts right section site slot thread top unit user wrap wrapper".split()
)

MAX_LINK_SHARE = 0.7

# Matches comments, declarations, scripts and styles, then tags (slash, name and attributes).
# Unterminated markup consumes the rest of the page, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?:[!?]|/(?![a-z])) [^>]*+ >?
        | (script|style) (?=[\s>]) [^>]*+ (?<!/) .*? (?:</\1\b[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LINK_SEPARATORS = " \t\r\n\xa0|/,-–·•›»"


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element whose text is ``page.blocks[start:end]``.

    ``names`` holds every word in its tag, classes, id and role. ``labels`` holds the tag and the
    words of names that consist entirely of boilerplate keywords, ignoring ``CONTAINER_KEYWORDS``
    and "header": "share" is a label of "share-box", but not of "share-price".
    """

    tag: str
    css_class: str
    names: frozenset[str]
    labels: frozenset[str]
    parent: Element | None
    path: int
    start: int
    end: int = 0
    digest: int = 0
    shape: int = 0
    links: int = 0
    parts: list[int] = field(default_factory=list)
    outlines: set[int] = field(default_factory=set)

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.css_class


@dataclass(slots=True)
class Block:
    """The text between two block-level tags. ``own_chars`` counts its non-link characters."""

    text: str
    own_chars: int
    is_link: bool
    owner: Element
    digest: int


class Page:
    """A parsed page, with ``blocks`` in document order and non-empty ``elements`` in post-order.

    ``digest`` is a content hash of tags and text. It excludes attributes, which vary between pages
    with the same layout. ``shape`` is a structural hash of the element's path and the kinds of
    children and links it contains. It ignores their text and counts, so a menu keeps the same
    ``shape`` when its entries change.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._element = Element("", "", frozenset(), frozenset(), None, 0, 0)
        self._open: list[tuple[str, Element | None, bool]] = [
            ("", self._element, False)
        ]
        self._open_tags = defaultdict(int)
        self._hiding = self._link_chars = self._own_chars = 0
        self._text: list[str] = []
        leading_text, *parts = _MARKUP.split(html)
        self._add_text(leading_text)
        for _, slash, tag, attributes, text in batched(parts, 5):
            if tag and not slash:
                self._start(tag.lower(), attributes)
            if slash or tag and attributes[-2:] in ("/", " /", '"/', "'/"):
                self._end(tag.lower())
            if text and not self._hiding:
                self._add_text(text)
        while self._open:
            self._pop()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._hiding:
                self._end_block()
            return
        attributes = {
            key.lower(): a or b or c
            for key, a, b, c in _ATTRIBUTE.findall(raw_attributes)
        }
        names, labels = _extract_names_and_labels(tag, attributes)
        is_block = tag in BLOCK_TAGS and not self._hiding
        is_hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE.search(attributes["style"]))
            or not is_block
            and not labels.isdisjoint(
                BOILERPLATE_KEYWORDS if "-" in tag else AD_KEYWORDS
            )
        )
        if is_block:
            while self._element.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                self._element.tag, ()
            ):
                self._end(self._element.tag)
            self._end_block()
            parent = self._element
            css_class = attributes.get("class") or ""
            path_hash = xxhash.xxh3_64_intdigest(tag.encode(), parent.path)
            self._element = Element(
                tag, css_class, names, labels, parent, path_hash, len(self.blocks)
            )
        self._open.append((tag, self._element if is_block else None, is_hidden))
        self._open_tags[tag] += 1
        self._hiding += is_hidden
        self._element.links += tag == "a" and not self._hiding

    def _end(self, tag: str) -> None:
        """Close a tag. Inline tags never close a block, so misnesting leaves the tree intact."""
        if not self._open_tags[tag]:
            if tag == "p" and not self._hiding:
                self._end_block()
            return
        while (tag in BLOCK_TAGS or not self._open[-1][1]) and self._pop() != tag:
            pass

    def _add_text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._text.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(text.strip())
        else:
            self._own_chars += len(text.strip(_LINK_SEPARATORS))

    def _pop(self) -> str:
        tag, element, is_hidden = self._open.pop()
        self._open_tags[tag] -= 1
        self._hiding -= is_hidden
        if element:
            self._end_block()
            element.end, self._element = len(self.blocks), element.parent
            if element.parts:
                self._hash(element)
        return tag

    def _hash(self, element: Element) -> None:
        outline_hash = _digest(f"{element.tag}{sum(element.outlines)}")
        element.digest = _digest(f"{element.tag}{element.parts}")
        element.shape = _digest(f"{element.path}<{element.css_class}>{outline_hash}")
        self.elements.append(element)
        if parent := element.parent:
            parent.parts.append(element.digest)
            parent.outlines.add(outline_hash)
            parent.links += element.links

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            is_link = self._link_chars > MAX_LINK_SHARE * (
                self._link_chars + self._own_chars
            )
            self.blocks.append(
                Block(text, self._own_chars, is_link, self._element, _digest(text))
            )
            self._element.parts.append(self.blocks[-1].digest)
            self._element.outlines.add(1 + is_link)
        self._text, self._link_chars, self._own_chars = [], 0, 0


def _extract_names_and_labels(
    tag: str, attributes: dict[str, str]
) -> tuple[frozenset[str], frozenset[str]]:
    """Return an element's names and labels, skipping heading and section ids that name a topic."""
    names, labels = {tag}, {tag}
    for key in attributes.keys() & ("class", "id", "role"):
        for name in attributes[key].split():
            parts = set(map(str.lower, _NAME_PARTS.findall(name)))
            if key == "id" and (
                tag in HEADING_TAGS or tag == "section" and not parts & COMMENT_KEYWORDS
            ):
                continue
            names |= parts
            if parts - CONTAINER_KEYWORDS - {"header"} <= BOILERPLATE_KEYWORDS:
                labels |= parts
    return frozenset(names), frozenset(labels)


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1
