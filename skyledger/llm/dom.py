"""Parse HTML into a tree of block elements and text blocks. Accepts any input and runs in linear time."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# HTML elements grouped by how they affect text flow.
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol pre p section summary table tbody td tfoot th"
    " thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_RE = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_END_RE_BY_TAG = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_QUOTED_RE = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WHITESPACE_RE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """A block element, or a text node (tag ``TEXT``) holding the text between two block boundaries."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    link_chars: int = 0


def parse_html(html: str) -> list[Node]:
    """Return the nodes in document order, root first, skipping scripts, styles, controls and hidden content."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_RE_BY_TAG:
            end_match = (
                None
                if attributes.endswith("/")
                else _RAW_TEXT_END_RE_BY_TAG[tag].search(html, position)
            )
            position = (
                end_match.end()
                if end_match
                else position if attributes.endswith("/") else len(html)
            )
        else:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_text()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, "body")]
        self.blocks = [0]
        # Stack of open elements as (tag, is_block, hides_content). Only block elements have a node.
        self.elements: list[tuple[str, bool, bool]] = []
        self.open = Counter()
        self.hiding = 0
        self.pieces: list[str] = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        if not self.hiding:
            self.pieces.append(
                unescape(_OVERLONG_CHAR_REF_RE.sub("�", text)) if "&" in text else text
            )
            if self.open["a"]:
                self.link_chars += len(self.pieces[-1].strip())

    def end_text(self) -> None:
        if self.pieces:
            text = "".join(self.pieces)
            if "  " in text or not text.isprintable():
                text = _WHITESPACE_RE.sub(" ", text)
            if text.strip():
                self.nodes.append(
                    Node(
                        self.blocks[-1],
                        len(self.blocks),
                        TEXT,
                        "",
                        text.strip(" "),
                        self.link_chars,
                    )
                )
            self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _NON_CONTENT_TAGS and attributes.endswith("/"):
            if tag in ("br", "hr"):
                self.end_text()
            return
        hides_content = (
            tag in _NON_CONTENT_TAGS
            or tag not in ("html", "body")
            and _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            while (
                innermost := self.nodes[self.blocks[-1]].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(innermost)
            self.end_text()
            self.nodes.append(Node(self.blocks[-1], len(self.blocks), tag, attributes))
            self.blocks.append(len(self.nodes) - 1)
        self.elements.append((tag, tag in _BLOCK_TAGS, hides_content))
        self.open[tag] += 1
        self.hiding += hides_content

    def end(self, tag: str) -> None:
        """Close an element and any unclosed descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self.open[tag] and closed_tag != tag:
            closed_tag, is_block, hides_content = self.elements.pop()
            self.open[closed_tag] -= 1
            self.hiding -= hides_content
            if is_block:
                self.end_text()
                self.blocks.pop()


def _is_hidden(attributes: str) -> bool:
    if "hidden" not in attributes and "none" not in attributes:
        return False
    return (
        bool(_HIDDEN_STYLE_RE.search(attributes))
        or "hidden" in _QUOTED_RE.sub(" ", attributes).replace("=", " ").split()
    )
