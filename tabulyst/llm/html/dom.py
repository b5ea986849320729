"""Block-level DOM for a batch of pages, stored as flat arrays in document order.

The nodes are each page's root, its block elements, and the text runs between their tags. Each
subtree is a contiguous index range, so sums over descendants or ancestors reduce to prefix sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

# Matches comments, elements whose content is never rendered as text, tags, and declarations.
MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b""", re.IGNORECASE
)

# In training pages, this attribute labels the elements that contain main text.
LABEL_ATTRIBUTE = "data-main-text"

(
    TEXT,
    PARAGRAPH,
    HEADLINE,
    HEADING,
    LIST,
    TABLE,
    CONTAINER,
    ARTICLE,
    MAIN,
    HEADER,
    FURNITURE,
    CONTENT_NAME,
    HEADER_NAME,
    FURNITURE_NAME,
    LABELLED,
) = (1 << bit for bit in range(15))

# Tags that become nodes, grouped by trait flag. FURNITURE marks boilerplate.
TAGS_BY_TRAIT = {
    PARAGRAPH: "p blockquote pre figcaption",
    HEADLINE: "h1",
    HEADING: "h2 h3 h4 h5 h6 summary",
    LIST: "ul ol dl li dt dd",
    TABLE: "table caption tr td th",
    CONTAINER: "div section center figure details hgroup",
    ARTICLE: "article",
    MAIN: "main",
    HEADER: "header",
    FURNITURE: "nav menu aside footer address dialog form fieldset button label select svg",
}
# Keywords in class names, ids and roles that indicate each trait.
NAMES_BY_TRAIT = {
    CONTENT_NAME: "article body content entry main post story text",
    HEADER_NAME: "header masthead topbar",
    FURNITURE_NAME: """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs
        byline comment comments complementary consent contentinfo cookie cookies copyright
        discussion foot footer gdpr legal login menu modal nav navbar navigation newsletter notice
        pager pagination popup promo related replies reply respond search share sharing side
        sidebar signup social sponsor sponsored subscribe tags toolbar widget""",
}
TAG_TO_TRAIT = {
    tag: trait for trait, tags in TAGS_BY_TRAIT.items() for tag in tags.split()
}
NAME_TO_TRAIT = {
    name: trait for trait, names in NAMES_BY_TRAIT.items() for name in names.split()
}

# Open elements that each start tag implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    **dict.fromkeys(("button", "label", "select", "svg"), ()),
}


@dataclass(frozen=True)
class Nodes:
    """DOM nodes in pre-order.

    The subtree of node ``n`` spans the indices ``[n, end[n])``. A root is its own parent.
    """

    parent: np.ndarray
    end: np.ndarray
    traits: np.ndarray
    link_chars: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Nodes:
        """Parse pages leniently: ignore unmatched end tags and close open elements at page end."""
        builder = _DomBuilder()
        for page in pages:
            builder.read(page)
        columns = (builder.parent, builder.end, builder.traits, builder.link_chars)
        return cls(*(np.array(column, np.int64) for column in columns), builder.texts)

    @property
    def is_root(self) -> np.ndarray:
        """Boolean mask of page root nodes."""
        return self.parent == np.arange(len(self.parent))

    def has(self, traits: int) -> np.ndarray:
        """Return a mask of the nodes that have any of the given trait flags."""
        return self.traits & traits > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, values.cumsum())
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        return (values - np.bincount(self.end, values, len(values) + 1)[:-1]).cumsum()


class _DomBuilder:
    def __init__(self):
        self.parent = []
        self.end = []
        self.traits = []
        self.link_chars = []
        self.texts = []
        self.open_nodes = []
        self.open_tags = []
        self.open_counts = {}
        self.run = []
        self.run_link_chars = 0
        self.link_depth = 0
        self.known_attributes = {"": 0}

    def read(self, page: str) -> None:
        self._open("", 0)
        parts = MARKUP_PATTERN.split(page)
        self._add_text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close("")

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in TAG_TO_TRAIT:
            while self.open_tags[-1] in IMPLICITLY_CLOSED_TAGS.get(tag, ("p",)):
                self._close(self.open_tags[-1])
            self._open(tag, TAG_TO_TRAIT[tag] | self._attribute_traits(attributes))
            if tag == "svg" and attributes.endswith("/"):
                self._close(tag)
        elif tag == "a":
            self.link_depth = len(self.open_tags)
        elif tag in ("br", "hr"):
            self.run.append(" ")
        elif tag == "span" and self._attribute_traits(attributes) & (
            FURNITURE | FURNITURE_NAME
        ):
            self._open(tag, self._attribute_traits(attributes))

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif self.open_counts.get(tag):
            self._close(tag)
        elif tag in TAG_TO_TRAIT or tag == "br":
            self.run.append(" ")

    def _attribute_traits(self, attributes: str) -> int:
        if attributes not in self.known_attributes:
            words = NAME_WORD_PATTERN.findall(
                " ".join(NAME_ATTRIBUTE_PATTERN.findall(attributes))
            )
            name_traits = sum({NAME_TO_TRAIT.get(word.lower(), 0) for word in words})
            hidden = bool(HIDDEN_PATTERN.search(attributes))
            labelled = LABEL_ATTRIBUTE in attributes
            self.known_attributes[attributes] = (
                name_traits | FURNITURE * hidden | LABELLED * labelled
            )
        return self.known_attributes[attributes]

    def _add_text(self, text: str) -> None:
        self.run.append(_decode_references(text) if "&" in text else text)
        if self.link_depth:
            self.run_link_chars += len(text)

    def _end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self._add_node(TEXT, text, min(self.run_link_chars, len(text)))
        self.run, self.run_link_chars = [], 0

    def _add_node(self, traits: int, text: str, link_chars: int) -> None:
        self.parent.append(self.open_nodes[-1] if self.open_nodes else len(self.parent))
        self.end.append(len(self.parent))
        self.traits.append(traits)
        self.link_chars.append(link_chars)
        self.texts.append(text)

    def _open(self, tag: str, traits: int) -> None:
        if self.run:
            self._end_run()
        self._add_node(traits, "", 0)
        self.open_nodes.append(len(self.parent) - 1)
        self.open_tags.append(tag)
        self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        if self.run:
            self._end_run()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.open_tags.pop()
            self.open_counts[closed_tag] -= 1
            self.end[self.open_nodes.pop()] = len(self.parent)
        if self.link_depth > len(self.open_tags):
            self.link_depth = 0


def _decode_references(text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are replaced first: Python refuses to parse integers with
    thousands of digits, and no code point is that large.
    """
    return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
