"""Parse an HTML page into an outline of block-level elements and the text blocks between them.

The parser is lenient and runs in linear time, even on malformed or deeply nested markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure prose. Their text is attributed to the nearest non-prose ancestor.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside caption center details dialog div fieldset footer form header legend "
    "main menu nav section summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are at the top of the stack.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORD = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar|sponsor|subscri|"
    r"\b(?:ads?|alert|complementary|consent|contentinfo|copyright|dialog|discussion|foot|gdpr|"
    r"header|login|masthead|\w*menu|modal|\w*nav|navbar|navigation|notice|pager|pagination|popup|"
    r"promo|recommended|related|replies|reply|share|sharing|signup|social|toolbar|topbar|widget)\b"
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_QUALIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
        (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """A block-level element.

    ``role`` is a hash of its DOM path: the tag and attribute keywords at each level, plus each
    layout element's position among matching siblings. ``is_furniture`` flags likely boilerplate.
    """

    parent: int
    tag: str
    role: int
    classes: str = ""
    is_furniture: bool = False
    is_content: bool = False


class Block(NamedTuple):
    """Text directly inside the element at index ``element``, with its non-link character count."""

    element: int
    text: str
    unlinked: int


class Outline(NamedTuple):
    """Elements and blocks in document order. Element 0 is the root; parents precede children."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def hash_token(path_hash: int, text: str) -> int:
    """Return a non-negative 63-bit hash of ``text``, seeded with ``path_hash``."""
    return xxhash.xxh3_64_intdigest(text.encode(), path_hash) >> 1


def parse_outline(page: str) -> Outline:
    """Parse a page, skipping text in scripts, styles, comments, controls and hidden elements.

    A single ``<br>`` becomes a space, and two in a row end the current block.
    """
    parser, title, position = _OutlineParser(), "", 0
    for match in _MARKUP.finditer(page):
        start, end = match.span()
        if start > position:
            parser.text(page[position:start])
        position = end
        raw_tag, content, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_tag and not title and raw_tag.lower() == "title":
            title = " ".join(_unescape(content).split())
    parser.text(page[position:])
    parser.end_block()
    return Outline(title, parser.elements, parser.blocks)


class _OutlineParser:
    def __init__(self) -> None:
        self.elements = [Element(0, "", 0)]
        self.blocks = []
        # Stack of open tags: (tag, index of the element that owns its text, text visibility).
        self._open: list[tuple[str, int, bool]] = [("", 0, True)]
        self._depths: Counter[str] = Counter()
        self._boxes: Counter[tuple[int, str]] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0
        self._after_break = False

    def text(self, raw_text: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(_unescape(raw_text))
            self._after_break = self._after_break and raw_text.isspace()
            self._linked += self._in_link * len(self._pieces[-1])

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).lstrip("\ufeff").split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, max(len(text) - self._linked, 0))
                )
            self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._open_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and attributes[-1:] != "/"
        ):
            _, keywords, is_hidden = _parse_attribute_hints(attributes)
            skip_text = (
                is_hidden
                or tag in _NON_TEXT_TAGS
                or _BOILERPLATE_WORD.search(" ".join(keywords))
            )
            if skip_text or self._depths[tag]:
                self._push(tag, self._open[-1][1], False)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._depths[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        if self._depths["p"]:
            self.close("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, HEADING_TAGS if tag in PROSE_TAGS else ()
        ):
            self._pop()
        _, parent_idx, is_visible = self._open[-1]
        classes, keywords, is_hidden = _parse_attribute_hints(attributes)
        signature = " ".join([tag, *sorted(keywords)])
        self._boxes[parent_idx, signature] += tag not in PROSE_TAGS
        path_hash = hash_token(
            self.elements[parent_idx].role,
            f"{signature}\n{self._boxes[parent_idx, signature]}",
        )
        is_boilerplate = (
            tag in LANDMARK_TAGS
            or tag == "form"
            or bool(_BOILERPLATE_WORD.search(signature))
        )
        is_content = tag in _CONTENT_WORDS or bool(keywords & _CONTENT_WORDS)
        self._push(tag, len(self.elements), is_visible and not is_hidden)
        self.elements.append(
            Element(parent_idx, tag, path_hash, classes, is_boilerplate, is_content)
        )

    def _push(self, tag: str, element_idx: int, is_visible: bool) -> None:
        self._open.append((tag, element_idx, is_visible))
        self._depths[tag] += 1

    def _pop(self) -> str:
        tag, element_idx, _ = self._open[-1]
        if element_idx != self._open[-2][1]:
            self.end_block()
            self._in_link = False
        self._open.pop()
        self._depths[tag] -= 1
        return tag


def _parse_attribute_hints(attributes: str) -> tuple[str, set[str], bool]:
    """Return a tag's classes, its class/id/role/itemprop keywords, and whether it is hidden."""
    classes, keywords, is_hidden = "", set(), False
    for name, *value_groups in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(value_groups)
        if name == "class":
            classes = value
        if name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                token_words = [word.lower() for word in _WORD.findall(token)]
                if token_words and token_words[0] not in _QUALIFIERS:
                    keywords.update(token_words)
        is_hidden |= (
            name == "hidden" or name == "style" and bool(_HIDDEN_STYLE.search(value))
        )
    return classes, keywords, is_hidden


def _unescape(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Shorten numeric character references first: Python rejects integers with thousands of digits,
    # and values that large are not valid code points anyway.
    return html.unescape(
        re.sub(r"&#0*+([0-9]{8})[0-9]*+|&#0+(?=[0-9])", r"&#\1", raw_text)
    )
