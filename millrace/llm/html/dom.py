"""Parse HTML pages, including malformed ones, into one flat table of block elements and text runs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Tags grouped by their role in HTML. Any other tag is treated as a block element.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
FORM_CONTROL_TAGS = set("button input select textarea".split())
IMPLIED_TAGS = set("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Block tags grouped by similar layout. An element's kind is the 1-based index of its group, or 0 if unlisted.
KIND_TAGS = [
    "h1",
    "h2 h3 h4 h5 h6",
    "p pre blockquote figcaption",
    "li dt dd",
    "ul ol dl",
    "td th",
    "table tbody thead tr",
]
TAG_KINDS = {
    tag: kind for kind, tags in enumerate(KIND_TAGS, 1) for tag in tags.split()
}
TITLE_KIND = TAG_KINDS["h1"]

# Semantic cues from tags and from words in class, id and role. Each group is one bit of a node's cues bitmask.
CUE_TAGS = ["article", "main", "header", "form", "nav aside footer dialog menu"]
CONTENT_WORDS = (
    "article body content copy entry main page post prose story text".split()
)
HEADER_WORDS = "banner head header logo masthead top topbar".split()
BOILERPLATE_WORDS = (
    "ad ads adsbygoogle advert advertisement advertising alert aside author bottom breadcrumb breadcrumbs byline "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr legal links login "
    "menu meta modal more nav navbar navigation newsletter notice notification overlay pager pagination paywall "
    "popular popup promo rail recommended related search share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags teaser toolbar trending widget"
).split()
COMMENT_WORDS = (
    "comment commentlist comments discussion feedback reactions replies reply respond responses thread"
).split()
CUE_WORDS = [CONTENT_WORDS, HEADER_WORDS, BOILERPLATE_WORDS, COMMENT_WORDS]
NUM_CUES = len(CUE_TAGS) + len(CUE_WORDS)
TAG_CUES = {tag: 1 << bit for bit, tags in enumerate(CUE_TAGS) for tag in tags.split()}
WORD_CUES = {
    word: 1 << bit
    for bit, words in enumerate(CUE_WORDS, len(CUE_TAGS))
    for word in words
}

NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Nodes(NamedTuple):
    """DOM nodes of several pages in document order. The subtree of node ``i`` spans ``[i, end[i])``.

    A page's root is its own ``parent``. A text run is a leaf that inherits its parent's ``kind``; elements without
    text are dropped. ``look`` identifies an element's (tag, class) signature within its page and is negative if it
    has no class. The last three arrays hold per-node counts, not subtree totals.
    """

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    look: np.ndarray
    cues: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    controls: np.ndarray


def parse_pages(pages: Iterable[str | None]) -> Nodes:
    """Parse ``pages`` into nodes, decoding character references and collapsing whitespace in each text run."""
    nodes: list[_Node] = []
    for page in pages:
        _PageParser(nodes).read(page or "")
    columns = (
        np.array([getattr(node, name) for node in nodes], np.int64)
        for name in Nodes._fields[1:]
    )
    return Nodes([node.text for node in nodes], *columns)


class _Node:
    text, tag = "", ""
    kind = look = cues = link_chars = tags = controls = 0

    def __init__(self, index: int, parent: _Node | None):
        self.number, self.end = index, index + 1
        self.parent, self.depth = (
            (parent.number, parent.depth + 1) if parent else (index, 0)
        )


class _PageParser(HTMLParser):
    """Parser that appends one page's nodes to a shared list, implicitly closing elements as a browser would."""

    def __init__(self, nodes: list[_Node]):
        super().__init__()
        self._nodes = nodes
        self._open = [_Node(len(nodes), None)]
        self._open_tags = Counter()
        nodes.append(self._open[0])
        self._looks: dict[tuple, int] = {}
        self._run = []
        self._run_link_chars = 0
        self._after_break = False
        self._link_depth: int | None = None
        self._unseen_tag = None
        self._unseen_tags = Counter()

    def read(self, page: str) -> None:
        self.feed(page.removeprefix("\ufeff"))
        self.close()
        self._end_run()
        while self._open:
            self._close()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._unseen_tags[tag] += 1
            return
        attributes = dict(attrs)
        current_node = self._open[-1]
        current_node.tags += 1
        current_node.controls += tag in FORM_CONTROL_TAGS
        if tag in VOID_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self._end_run()
            elif tag == "br":
                self._run.append(" ")
                self._after_break = True
        elif tag in IMPLIED_TAGS:
            return
        elif (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            self._unseen_tag, self._unseen_tags = tag, Counter([tag])
        elif tag == "a":
            self._link_depth = current_node.depth if "href" in attributes else None
        elif tag not in INLINE_TAGS:
            self._open_block(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._unseen_tags[tag]:
            self._unseen_tags[tag] -= 1
            if not self._unseen_tags[self._unseen_tag]:
                self._unseen_tag = None
        elif self._open_tags[tag]:
            self._unseen_tag = None
            self._end_run()
            while self._close() != tag:
                pass
        elif tag == "a":
            self._link_depth = None
        elif tag == "head":
            self._unseen_tag = None

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._run.append(data)
            self._after_break &= data.isspace()
            if self._link_depth is not None:
                self._run_link_chars += len(data.strip())

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_run()
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        node = self._add()
        node.tag, node.kind, node.cues = (
            tag,
            TAG_KINDS.get(tag, 0),
            TAG_CUES.get(tag, 0),
        )
        signature_id = self._looks.setdefault(
            (tag, attributes.get("class")), len(self._looks) + 1
        )
        node.look = signature_id if attributes.get("class") else -signature_id
        for name in attributes.keys() & {"class", "id", "role", "itemprop"}:
            for word in NAME_WORD_PATTERN.findall(attributes[name] or ""):
                node.cues |= WORD_CUES.get(word.lower(), 0)
        self._open.append(node)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        node = self._open.pop()
        self._open_tags[node.tag] -= 1
        node.end = len(self._nodes)
        if self._link_depth == node.depth:
            self._link_depth = None
        if self._open and node.end == node.number + 1:
            self._nodes.pop()
            self._open[-1].controls += node.controls
        return node.tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            node = self._add()
            node.text, node.kind, node.link_chars = (
                text,
                self._open[-1].kind,
                min(self._run_link_chars, len(text)),
            )
        self._run, self._run_link_chars, self._after_break = [], 0, False

    def _add(self) -> _Node:
        self._nodes.append(_Node(len(self._nodes), self._open[-1]))
        return self._nodes[-1]
