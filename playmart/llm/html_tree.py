"""Lenient, non-recursive HTML parser that builds an element tree with just enough detail to compute text density."""

import re
from collections import Counter
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
# Void elements, which have no content, and the top-level document elements.
_VOID_AND_ROOT_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# End-tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{99,};?")


class Element:
    """An HTML tree node. `block` is the element itself if it is a block, otherwise its nearest block ancestor."""

    __slots__ = ("index", "tag", "attributes", "parent", "block")

    def __init__(self, index: int, tag: str, attributes: str, parent: "Element | None"):
        self.index = index
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block


class HtmlTree:
    """A parsed HTML page. `elements` lists parents before children, starting at the body. `flow` lists
    `(element, text)` pairs in document order, with None at each block boundary. Unclosed elements are closed with
    their parent; unmatched end tags and a tag truncated by the end of the input are dropped.
    """

    def __init__(self, html: str):
        self._open = Element(0, "body", "", None)
        self._open_tags = Counter()
        self.elements = [self._open]
        self.flow: list[tuple[Element, str] | None] = []
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in _VOID_AND_ROOT_TAGS:
                self._add_empty(tag)
            elif closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        self.flow.append(
            (
                self._open,
                (
                    unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                    if "&" in text
                    else text
                ),
            )
        )

    def _add_empty(self, tag: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self.flow.append(None)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._open.block.tag)
            self.flow.append(None)
        elif tag == "a":
            self._end(tag)
        elif attributes.endswith("/"):
            return
        self._open = Element(len(self.elements), tag, attributes, self._open)
        self._open_tags[tag] += 1
        self.elements.append(self._open)

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open.block.tag in HEADING_TAGS:
            self._close(self._open.block.tag)
        elif self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self.flow.append(None)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        if tag in _BLOCK_TAGS:
            self.flow.append(None)
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_tags[closed_tag] -= 1
