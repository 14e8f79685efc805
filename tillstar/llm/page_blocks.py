"""Parse an HTML page into blocks of visible text, each linked to its node in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags grouped by how browsers render them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup hr html legend main "
    "menu nav search section table tbody td tfoot th thead tr".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# An element's purpose is inferred from its tag and from keywords in its role, id and class attributes.
PURPOSE_BY_TAG = {
    "article": "article",
    "main": "main",
    "header": "header",
    **dict.fromkeys("aside dialog footer form menu nav search".split(), "furniture"),
}
PURPOSE_KEYWORDS = {
    "comments": frozenset(
        "comment commentlist comments discussion disqus replies reply respond responses".split()
    ),
    "furniture": frozenset(
        "ad ads adsbygoogle adv advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
        "breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr "
        "legal login menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo "
        "recommended related search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
        "topbar widget".split()
    ),
    "header": frozenset("header masthead".split()),
}

# Modifier classes such as has-sidebar or tag-social do not describe the element's own purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S+"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """A node in the element tree. ``block`` is the element itself if block-level, else its nearest block ancestor."""

    tag: str
    parent: Element | None
    depth: int = 0
    purpose: str | None = None
    is_unseen: bool = False
    is_link: bool = False
    block: Element | None = None


@dataclass
class Block:
    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    """A parsed page: text blocks in document order, block elements in pre-order, and the declared language."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    language: str | None = None


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Unclosed elements close with their parent, and unmatched end tags are ignored."""
    parser = _PageParser()
    # Truncate numeric character references: int() rejects thousands of digits, and eight already exceed Unicode.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    # Do not flush an unterminated trailing tag or comment as text.
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.page


def _infer_purpose(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in ("html", "body"):
        return None
    if tag == "main" or attributes.get("role") == "main":
        return "main"
    if attributes:
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("role", "id", "class")
        )
        tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
            )
        }
        for purpose, keywords in PURPOSE_KEYWORDS.items():
            if tokens & keywords:
                return purpose
    return "article" if attributes.get("role") == "article" else PURPOSE_BY_TAG.get(tag)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = Element("", None)
        self._open.block = self._open
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self.page = Page(elements=[self._open])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "html":
            self.page.language = (
                self.page.language
                or attributes.get("lang")
                or attributes.get("xml:lang")
            )
        elif (
            tag == "meta"
            and attributes.get("http-equiv", "").lower() == "content-language"
        ):
            self.page.language = self.page.language or attributes.get("content")
        elif tag == "br" and not self._open.is_unseen:
            # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True

        is_block = tag in BLOCK_TAGS and not any(
            self._open_tags[name] for name in self._open_tags.keys() & NON_CONTENT_TAGS
        )
        if is_block:
            self.end_block()
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._open.block.tag)
        if tag not in VOID_TAGS:
            self._begin(tag, attributes, is_block)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open.is_unseen:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open.is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base method raises on most such sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(text, self._open.block, min(self._link_chars / len(text), 1))
            )
        self._parts, self._link_chars = [], 0

    def _begin(self, tag: str, attributes: dict[str, str], is_block: bool) -> None:
        parent = self._open
        is_hidden = bool(attributes) and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open = element = Element(
            tag, parent, parent.depth + 1, block=parent.block
        )
        self._open_tags[tag] += 1
        element.is_unseen = parent.is_unseen or is_hidden or tag in NON_CONTENT_TAGS
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        if is_block:
            element.block, element.purpose = element, _infer_purpose(tag, attributes)
            self.page.elements.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self._open
            if element.block is element:
                self.end_block()
            self._open = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return
