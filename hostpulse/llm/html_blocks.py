"""Parse a possibly malformed HTML page into text blocks annotated with markup features."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block zones derived from the markup, ordered from least to most article-like.
CHROME, FORM, PLAIN, MAIN, ARTICLE = range(5)
TITLE_RANK = 6

# Elements grouped by their role in the page. All others are treated as inline.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_BOILERPLATE_ELEMENTS = frozenset("aside button dialog footer menu nav".split())
_HEADING_RANKS = {f"h{level}": TITLE_RANK + 1 - level for level in range(1, 7)}
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("dd dt li td th tr".split())
_HIDDEN_ELEMENTS = "iframe|noscript|script|select|style|svg|template|textarea|title"

# Keywords in class names, ids and roles that indicate boilerplate, and keywords that override them.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright foot footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar".split()
)
_PAGE_HEADER_WORDS = frozenset("global header main page site top".split())
_BOILERPLATE_OVERRIDE_WORDS = frozenset("category has no open tag with without".split())

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>{_HIDDEN_ELEMENTS})(?:\s[^>]*+)?(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |readers?'? )?(comments?|responses|replies)[ (\d):]*|leave a (comment|reply)"
)
_ARTICLE_START = re.compile(r"(?i)<article[\s>]")


class Block(NamedTuple):
    """A text block and its position in the element tree.

    ``path`` is a checksum of the enclosing elements' tag names; ``style`` also includes their classes. ``joint`` is the
    number of ancestors shared with the previous block. ``rank`` is 6 for an ``h1`` and 0 for plain text.
    """

    text: str
    path: int
    style: int
    joint: int
    rank: int
    zone: int


class _Element(NamedTuple):
    name: str
    path: int
    style: int
    zone: int
    article_no: int


def _is_boilerplate_label(label: str, parent_zone: int) -> bool:
    words = {word.lower() for word in _WORD.findall(label)}
    is_page_header = (
        parent_zone < MAIN and "header" in words and words <= _PAGE_HEADER_WORDS
    )
    return is_page_header or (
        bool(words & _BOILERPLATE_WORDS) and not words & _BOILERPLATE_OVERRIDE_WORDS
    )


def _classify_zone(name: str, attributes: dict[str, str], parent_zone: int) -> int:
    if name == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN)
    if (
        parent_zone == CHROME
        or name in _BOILERPLATE_ELEMENTS
        or (name == "header" and parent_zone < MAIN)
    ):
        return CHROME
    if attributes and name != "body":
        labels = " ".join(
            attributes.get(key, "")
            for key in ("class", "id", "role")
            if name not in _HEADING_RANKS
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or any(
            _is_boilerplate_label(label, parent_zone) for label in labels.split()
        ):
            return CHROME
    if name == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return FORM if name == "form" else parent_zone


class _BlockParser:
    """Tracks a page's stack of open block elements and collects the text between their tags."""

    def __init__(self) -> None:
        self._blocks: list[tuple[Block, int]] = []
        self._open = [_Element("", 0, 0, PLAIN, 0)]
        self._open_names: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link, self._link_length = False, 0
        self._joint = self._articles = 0

    def read(self, html: str) -> list[Block]:
        position = 0
        for match in _MARKUP.finditer(html):
            if position < match.start():
                self._add_text(html[position : match.start()])
            position = match.end()
            if match["name"]:
                self._add_tag(
                    match["name"].lower(), match["attributes"], bool(match["closing"])
                )
        self._add_text(html[position:])
        self._end_block()
        # If any article has an h1, treat blocks outside such articles as boilerplate (e.g. teasers or comments).
        titled_articles = {
            article_no
            for block, article_no in self._blocks
            if block.zone == ARTICLE and block.rank == TITLE_RANK
        }
        return [
            (
                block._replace(zone=CHROME)
                if titled_articles and article_no not in titled_articles
                else block
            )
            for block, article_no in self._blocks
        ]

    def _add_text(self, text: str) -> None:
        self._parts.append(text := unescape(text))
        if self._in_link:
            self._link_length += len(text.strip())

    def _add_tag(self, name: str, attribute_text: str, is_closing: bool) -> None:
        if name == "a":
            self._in_link = not is_closing and "href" in attribute_text.lower()
        elif name == "br":
            self._parts.append(" ")
        elif name in _BLOCK_ELEMENTS:
            self._end_block()
            if is_closing:
                self._close(name)
            elif name != "hr":
                self._start(name, attribute_text)

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            name, path, style, zone, article_no = self._open[-1]
            rank = _HEADING_RANKS.get(name, 0)
            if 0 < rank < TITLE_RANK and _COMMENTS_HEADING.fullmatch(text):
                zone, self._open[-2] = CHROME, self._open[-2]._replace(zone=CHROME)
            elif (
                zone != ARTICLE
                and rank != TITLE_RANK
                and self._link_length > 0.6 * len(text)
            ):
                zone = CHROME
            self._blocks.append(
                (Block(text, path, style, self._joint, rank, zone), article_no)
            )
            self._joint = len(self._open)
        self._parts, self._link_length = [], 0

    def _start(self, name: str, attribute_text: str) -> None:
        current_tag = self._open[-1].name
        if current_tag == "p" or (
            current_tag == name and name in _IMPLICITLY_CLOSED_ELEMENTS
        ):
            self._close(current_tag)
        parent = self._open[-1]
        attributes = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attribute_text)
        }
        self._articles += name == "article"
        element = _Element(
            name,
            path=zlib.crc32(name.encode(), parent.path),
            style=zlib.crc32(
                f"{name} {attributes.get('class')}".encode(), parent.style
            ),
            zone=_classify_zone(name, attributes, parent.zone),
            article_no=self._articles if name == "article" else parent.article_no,
        )
        self._open.append(element)
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        self._in_link = False
        remaining = max(self._open_names[name] - 1, 0)
        while self._open_names[name] > remaining:
            self._open_names[self._open.pop().name] -= 1
        self._joint = min(self._joint, len(self._open))


def extract_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles and HTML comments are skipped. An end tag also closes any elements still open inside it.
    If a mislabelled or unclosed wrapper would make the whole page boilerplate, a titled article is parsed without it.
    """
    blocks = _BlockParser().read(html)
    if all(block.zone < PLAIN for block in blocks) and (
        article_match := _ARTICLE_START.search(html)
    ):
        article_blocks = _BlockParser().read(html[article_match.start() :])
        if any(
            block.zone == ARTICLE and block.rank == TITLE_RANK
            for block in article_blocks
        ):
            return article_blocks
    return blocks
