"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum, IntFlag, auto
from html import unescape


class NodeKind(IntEnum):
    """Type of a node in the page tree."""

    TEXT = 0
    ROOT = auto()
    ARTICLE = auto()
    MAIN = auto()
    MARGIN = auto()
    HEADER = auto()
    FORM = auto()
    CONTAINER = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST = auto()
    ITEM = auto()


class AttributeHint(IntFlag):
    """Classification hints derived from an element's attributes."""

    CONTENT = auto()
    BOILERPLATE = auto()
    HIDDEN = auto()


# Block-level HTML tags by node kind. All other elements are inline and do not split a text block.
BLOCK_TAGS = {
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.MARGIN: "aside dialog footer menu nav",
    NodeKind.HEADER: "header",
    NodeKind.FORM: "fieldset form",
    NodeKind.CONTAINER: "center details div figure hgroup section",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 summary",
    NodeKind.PARAGRAPH: "address blockquote caption figcaption p pre",
    NodeKind.LIST: "dl ol table tr ul",
    NodeKind.ITEM: "dd dt li td th",
}
TAG_TO_KIND = {tag: kind for kind, tags in BLOCK_TAGS.items() for tag in tags.split()}
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text. An unclosed RAW_TAGS element extends to the
# end of the page, as it does in a browser.
RAW_TAGS = frozenset("script style textarea".split())
SKIPPED_TAGS = RAW_TAGS | {
    *"button iframe noscript object select svg template title video".split()
}
# Elements with optional end tags that each start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Keywords matched against class, id and role attributes.
CONTENT_WORDS = "article body content entry main post story text".split()
BOILERPLATE_WORDS = """
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright discussion foot footer legal login masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget
""".split()

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A character reference too long for Python's int conversion. Like "&#0", it decodes to U+FFFD.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{999,}")


@dataclass
class PageForest:
    """Nodes of multiple pages in document order, parents first. Only text nodes have text."""

    nodes: list[tuple[int, ...]] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Append a page's nodes as ``(parent, depth, kind, hints, text_chars, link_chars)``."""
        parser = _PageParser(self)
        position = 0
        unclosed_tags = set()
        while markup := MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                parser.text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing:
                parser.end(tag)
            elif tag not in SKIPPED_TAGS:
                parser.start(tag, attributes)
            elif tag not in unclosed_tags and not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                    html, position
                )
                if end_match or tag in RAW_TAGS:
                    position = end_match.end() if end_match else len(html)
                else:
                    unclosed_tags.add(tag)
        parser.text(html[position:])
        parser.end_block()


class _PageParser:
    """Tracks the stack of open elements and the pending text block of a single page."""

    def __init__(self, forest: PageForest) -> None:
        self._forest = forest
        self._open = []
        self._counts = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._push("", NodeKind.ROOT, 0)

    def start(self, tag: str, attributes: str) -> None:
        if tag in TAG_TO_KIND:
            self.end_block()
            for implied_tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                if self._open[-1][0] == implied_tag:
                    self.end(implied_tag)
            self._push(tag, TAG_TO_KIND[tag], _parse_hints(attributes))
        elif tag == "a":
            self._in_link = True
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in VOID_TAGS and tag not in ("html", "body"):
            # An inline element becomes a node only if it may need to be removed from its block.
            hints = _parse_hints(attributes)
            if hints > AttributeHint.CONTENT or self._counts[tag]:
                self.end_block()
                self._push(tag, NodeKind.CONTAINER, hints)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._counts[tag]:
            self.end_block()
            self._in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._counts[closed_tag] -= 1

    def text(self, raw_text: str) -> None:
        self._pieces.append(unescape(OVERSIZED_CHARREF_PATTERN.sub("&#0", raw_text)))
        if self._in_link:
            self._linked += len(raw_text)

    def end_block(self) -> None:
        if self._pieces:
            # bytes.split() splits only on ASCII whitespace, matching HTML whitespace collapsing.
            text = b" ".join("".join(self._pieces).encode().split()).decode()
            if text and not text.isspace():
                self._add(NodeKind.TEXT, 0, text)
            self._pieces, self._linked = [], 0

    def _push(self, tag: str, kind: NodeKind, hints: int) -> None:
        self._add(kind, hints, "")
        self._open.append((tag, len(self._forest.nodes) - 1))
        self._counts[tag] += 1

    def _add(self, kind: NodeKind, hints: int, text: str) -> None:
        parent = self._open[-1][1] if self._open else len(self._forest.nodes)
        link_chars = min(self._linked, len(text))
        self._forest.nodes.append(
            (parent, len(self._open), kind, hints, len(text), link_chars)
        )
        self._forest.texts.append(text)


def _parse_hints(attributes: str) -> int:
    if not attributes:
        return 0
    values = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in NAME_WORD_PATTERN.findall(names)}
    # A page header is boilerplate, but an article header contains the title.
    is_content = not words.isdisjoint(CONTENT_WORDS)
    is_boilerplate = not words.isdisjoint(BOILERPLATE_WORDS) or (
        "header" in words and not is_content
    )
    is_hidden = "hidden" in values or HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    return (
        AttributeHint.CONTENT * is_content
        + AttributeHint.BOILERPLATE * is_boilerplate
        + AttributeHint.HIDDEN * bool(is_hidden)
    )
