"""Parse HTML into elements and text runs in linear time, even if the markup is malformed."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by nesting behaviour.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header "
        "hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_ANY_BLOCK = "<block>"
# Elements with optional end tags: start tag -> (tags it implicitly closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {_ANY_BLOCK}),
}

_ATTRIBUTES_PATTERN = r"""(?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')? )*+"""
# Capture groups: raw text element name, end tag slash, tag name, attributes.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !-- (?:-?>|.*?(?:--!?>|\Z))
      | ({_RAW_TEXT_TAG_PATTERN}) (?=[\s/>]) {_ATTRIBUTES_PATTERN} (?<!/)> .*? (?:</\1 (?=[\s/>]) [^>]*+ >? | \Z)
      | (/?) ([a-z][^\s/>]*+) ({_ATTRIBUTES_PATTERN}) >?
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element with its parent's index and its range of text runs, ``[start, stop)``."""

    tag: str
    attributes: str
    parent: int
    start: int
    stop: int = 0


class TextRun(NamedTuple):
    """Decoded text between two tags, with the indices of its innermost element and its block."""

    element: int
    block: int
    text: str


def parse_html(html: str) -> tuple[list[Element], list[TextRun]]:
    """Return the elements and text runs in document order. Element 0 is the body, and parents precede children."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(
        _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff"))
    )
    builder.add_text(parts[0])
    for is_end, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and not is_end:
            builder.start(tag.lower(), attributes)
        if tag and (is_end or _is_self_closing(attributes)):
            builder.end(tag.lower())
        if text:
            builder.add_text(text)
    builder.close_from(0)
    return builder.elements, builder.runs


def _is_self_closing(attributes: str) -> bool:
    """Check for a self-closing slash. In ``<a href=/news/>``, the last slash is part of the attribute value."""
    if not attributes.endswith("/"):
        return False
    return (
        attributes.endswith(('"/', "'/")) or "=" not in attributes.rsplit(None, 1)[-1]
    )


class _TreeBuilder:
    """Builds the element tree, keeping a stack of open elements per tag to avoid a linear scan on end tags."""

    def __init__(self):
        self.elements = [Element("body", "", 0, 0)]
        self.runs = []
        self._open = [0]
        self._open_by_tag = defaultdict(list, body=[0])
        self._block, self._block_has_text = 0, False

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_nearest(("p",), NON_TEXT_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            index = len(self.elements)
            self.elements.append(
                Element(tag, attributes, self._open[-1], len(self.runs))
            )
            self._open.append(index)
            self._open_by_tag[tag].append(index)
            if tag in _BLOCK_TAGS:
                self._open_by_tag[_ANY_BLOCK].append(index)

    def end(self, tag: str) -> None:
        """Handle an end tag. A misnested inline end tag must not close blocks opened after its start tag."""
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())
        else:
            self._close_nearest(
                (tag,), () if tag in NON_TEXT_TAGS or tag == "a" else (_ANY_BLOCK,)
            )

    def add_text(self, text: str) -> None:
        if self._block_has_text or text.strip():
            self.runs.append(TextRun(self._open[-1], self._block, unescape(text)))
            self._block_has_text = True

    def close_from(self, index: int) -> None:
        """Close the element at ``index`` and all of its open descendants."""
        while self._open and self._open[-1] >= index:
            element = self.elements[self._open.pop()]
            element.stop = len(self.runs)
            self._open_by_tag[element.tag].pop()
            if element.tag in _BLOCK_TAGS:
                self._open_by_tag[_ANY_BLOCK].pop()
                self._end_block()

    def _close_nearest(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        if (nearest := self._innermost(tags)) and nearest > self._innermost(
            boundary_tags
        ):
            self.close_from(nearest)

    def _innermost(self, tags: Iterable[str]) -> int:
        innermost = 0
        for stack in filter(None, map(self._open_by_tag.get, tags)):
            innermost = max(innermost, stack[-1])
        return innermost

    def _end_block(self) -> None:
        self._block += 1
        self._block_has_text = False
