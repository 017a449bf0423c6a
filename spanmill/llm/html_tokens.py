"""Parse possibly malformed HTML into balanced block elements and the text blocks between them.

Each opening tag, closing tag and text block is a token, identified by a hash that includes its DOM path. The same text
therefore produces different tokens in a menu and in an article. Inline markup is dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Layout containers, followed by elements that hold text content.
CONTAINER_TAGS = frozenset(
    "html body main article section div center form table tbody thead tfoot tr td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd th caption figure figcaption address hgroup".split()
)
# Elements that are by definition not article content.
_BOILERPLATE_TAGS = frozenset("head nav menu aside header footer form dialog".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | _TEXT_BLOCK_TAGS
    | _BOILERPLATE_TAGS
    | {"details", "summary", "fieldset"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as text. Raw text elements contain no markup either.
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
_WIDGET_TAGS = frozenset(
    "button select label svg canvas object audio video template".split()
)
# Maps each opening tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS | {"hr"}, {"p", "head"}),
    **dict.fromkeys(HEADING_TAGS, {"p", "head", *HEADING_TAGS}),
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    "li": {"p", "li"},
}
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo sidebar
    complementary widget related share social notice cookie cookies consent popup modal newsletter subscribe
    ad ads advert adverts advertisement sponsor sponsored promo comment comments replies
    """.split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_HEADER_PATTERN = re.compile(r"(?:article|post|entry|story)[-_]*header", re.I)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_SIGN_BIT = 1 << 63


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``role`` is the token of its opening tag, and the character counts include all descendants."""

    tag: str
    name: str
    role: int
    parent: Element | None
    looks_like_furniture: bool = False
    has_headline: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_unnamed_divs: int = 0
    children: list[Element] = field(default_factory=list)


@dataclass(slots=True, eq=False)
class Block:
    """A text block with character references decoded and whitespace collapsed."""

    text: str
    token: int
    element: Element
    n_prose_chars: int


class Page:
    """A parsed page: its ``tokens`` in document order, its ``elements`` in pre-order, and its text ``blocks``."""

    def __init__(self, html: str) -> None:
        self.tokens: list[int] = []
        self.blocks: list[Block] = []
        self.elements = [Element("html", "", 0, None)]
        self._current = self.elements[0]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_link_chars, self._in_link = 0, False
        self._muted: list[str] = []

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if closing:
                self._close(tag.lower())
            elif tag and (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._open(tag, attributes)
        self._add_text(html[position:])
        self._end_block()
        while self._current.parent:
            self._leave()

    def _add_text(self, raw_text: str) -> None:
        if not self._muted:
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._n_link_chars += len(text.strip()) if self._in_link else 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end_block()
            while self._current.tag in _IMPLIED_END_TAGS[tag]:
                self._leave()
        if tag in _BLOCK_TAGS:
            self._enter(tag, *_classify_element(tag, attributes))
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and not self._n_open["pre"]
        ):
            if (
                tag in _WIDGET_TAGS
                or tag in self._muted[:1]
                or _classify_element(tag, attributes)[1]
            ):
                self._muted.append(tag)

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in self._muted[-1:]:
            self._muted.pop()
        elif self._n_open[tag] and tag not in ("body", "html"):
            self._end_block()
            while self._leave().tag != tag:
                continue

    def _enter(self, tag: str, name: str, has_boilerplate_attrs: bool) -> None:
        parent = self._current
        is_boilerplate = (
            has_boilerplate_attrs or tag in _BOILERPLATE_TAGS or bool(self._muted)
        )
        if tag in ("html", "body"):
            name, is_boilerplate = "", False
        elif tag == "header" and self._n_open["article"] + self._n_open["main"]:
            is_boilerplate = False
        # Unnamed divs can only be distinguished by their position among siblings.
        parent.n_unnamed_divs += tag == "div" and not name
        path_segment = (
            f"<{tag} {name or (parent.n_unnamed_divs if tag == 'div' else '')}"
        )
        self._current = Element(
            tag,
            name,
            _hash_token(parent.role, path_segment),
            parent,
            is_boilerplate,
            tag == "h1",
        )
        parent.children.append(self._current)
        self.elements.append(self._current)
        self.tokens.append(self._current.role)
        self._n_open[tag] += 1

    def _leave(self) -> Element:
        element = self._current
        parent = self._current.parent
        parent.n_chars += element.n_chars
        parent.n_link_chars += element.n_link_chars
        parent.has_headline |= element.has_headline
        self.tokens.append(~element.role)
        self._n_open[element.tag] -= 1
        self._current, self._muted, self._in_link = parent, [], False
        return element

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._current
            n_link_chars = min(self._n_link_chars, len(text))
            element.n_chars += len(text)
            element.n_link_chars += n_link_chars
            self.blocks.append(
                Block(
                    text,
                    _hash_token(element.role, text),
                    element,
                    len(text) - n_link_chars,
                )
            )
            self.tokens.append(self.blocks[-1].token)
        self._pieces, self._n_link_chars = [], 0


def _hash_token(parent_role: int, path_segment: str) -> int:
    return xxhash.xxh3_64_intdigest(path_segment, parent_role + _SIGN_BIT) - _SIGN_BIT


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name (its first class or its id, without digits) and whether it is hidden or boilerplate."""
    if not attributes:
        return "", False
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore a heading's id, which is derived from its text and does not indicate its role.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = _ARTICLE_HEADER_PATTERN.sub(
        "title", " ".join(values.get(key, "") for key in keys)
    ).split()
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    is_boilerplate = is_hidden or any(
        part.lower() in _BOILERPLATE_NAMES
        for part in _NAME_PART_PATTERN.findall(" ".join(names))
    )
    return "-".join(_NAME_PART_PATTERN.findall(names[0])) if names else "", bool(
        is_boilerplate
    )
