"""Parse an HTML page into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements grouped by their effect on text extraction: inline, void (no content), and skipped (not prose).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var html head body".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Elements with optional end tags, keyed by the start tag that implicitly closes them.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element, or a text block with siblings (tagged `TEXT_TAG`). `names` holds its class, id and role."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    linked_chars: int = 0
    children: list[int] = field(default_factory=list)


def parse(html: str) -> list[Node]:
    """Return a page's nodes in document order, with the root at index 0. `children` lists only nodes containing text."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes = builder.nodes
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        node.children.reverse()
        if (
            len(node.children) == 1
            and (child := nodes[node.children[0]]).tag == TEXT_TAG
        ):
            node.text, node.linked_chars, node.children = (
                child.text,
                child.linked_chars,
                [],
            )
            child.text, child.linked_chars = "", 0
        if node.text or node.children:
            nodes[node.parent].children.append(idx)
    nodes[0].children.reverse()
    return nodes


class _TreeBuilder(HTMLParser):
    """Build the tree roughly as a browser would, tolerating missing and unmatched end tags."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__()
        self.nodes = [Node("#root", 0)]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._linked_chars = 0
        self._in_link = False
        self._hidden_from = None

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            return
        attr_values = dict(attrs)
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attr_values
            or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style") or "")
        )
        if tag in _INLINE_TAGS and (not is_hidden or tag in ("html", "body")):
            self._in_link |= tag == "a" and "href" in attr_values
            return
        if not is_hidden:
            self._end_block()
        if tag in ("br", "hr"):
            return
        while not is_hidden and self.nodes[self._open[-1]].tag in {
            "p",
            *HEADING_TAGS,
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._close_one()
        if is_hidden and self._hidden_from is None:
            self._hidden_from = len(self._open)
        names = (
            " ".join(
                filter(None, map(attr_values.get, ("class", "id", "role", "itemprop")))
            )
            if attrs
            else ""
        )
        self.nodes.append(
            Node(tag, self._open[-1], f"{names} {tag}" if "-" in tag else names)
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            if self._hidden_from is None:
                self._end_block()
            while self._close_one() != tag:
                if self._hidden_from is None:
                    self._end_block()

    def handle_data(self, data):
        if self._hidden_from is None:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i, report=1):
        """Treat `<![...` as a comment, as browsers do; the base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # If the page was truncated inside a tag or comment, discard the remainder so it is not emitted as text.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._hidden_from is not None:
            self._close_one()
        self._end_block()

    def _close_one(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if self._hidden_from == len(self._open):
            self._hidden_from = None
        return tag

    def _end_block(self) -> None:
        if self._pieces and self._hidden_from is None:
            if text := " ".join("".join(self._pieces).split()):
                self.nodes.append(
                    Node(
                        TEXT_TAG,
                        self._open[-1],
                        "",
                        text,
                        min(self._linked_chars, len(text)),
                    )
                )
            self._pieces, self._linked_chars = [], 0
