"""Parse the block structure of a batch of web pages into flat arrays indexed by node.

A node is a block-level element, or a run of text between two block boundaries. Nodes are numbered in document order,
so every subtree is a contiguous index range, and sums over subtrees or ancestors can be computed with prefix sums.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

# Bit flags derived from an element's tag, attributes or text.
(
    TEXT,
    TITLE,
    HEADING,
    PARAGRAPH,
    LIST,
    TABLE,
    ARTICLE,
    HEADER,
    FORM,
    CHROME,
    CONTENT_NAME,
    CHROME_NAME,
    MARKED,
) = (1 << bit for bit in range(13))

# In training pages, this attribute labels the elements that directly contain main text.
MAIN_TEXT_ATTR = "data-main-text"

_BLOCK_TAGS = {
    0: "html body div section figure figcaption center details summary fieldset address hgroup hr",
    TITLE | HEADING: "h1",
    HEADING: "h2 h3 h4 h5 h6",
    PARAGRAPH: "p pre blockquote",
    LIST: "ul ol li dl dt dd",
    TABLE: "table caption thead tbody tfoot tr td th",
    ARTICLE: "article main",
    HEADER: "header",
    FORM: "form",
    CHROME: "nav aside footer menu dialog",
}
_BLOCKS = {tag: flags for flags, tags in _BLOCK_TAGS.items() for tag in tags.split()}
# A start tag implicitly closes these elements if they are still open.
_IMPLIED_ENDS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_ENDED_BY = {tag: {"p", *_IMPLIED_ENDS.get(tag, "").split()} for tag in _BLOCKS}

# Keywords in class, id and role attributes that indicate main content or boilerplate.
CONTENT_NAMES = [
    "article",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
    "prose",
]
BOILERPLATE_NAMES = {
    "menu": [
        "menu",
        "nav",
        "navbar",
        "navigation",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "toolbar",
    ],
    "header": ["masthead", "topbar", "banner", "logo"],
    "footer": ["footer", "foot", "copyright", "contentinfo", "legal"],
    "sidebar": [
        "sidebar",
        "side",
        "aside",
        "complementary",
        "widget",
        "related",
        "share",
        "social",
        "tags",
    ],
    "notice": [
        "notice",
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "popup",
        "modal",
        "alert",
        "dialog",
    ],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo"],
    "form": ["newsletter", "subscribe", "signup", "login", "search"],
    "comments": ["comment", "comments", "reply", "replies", "respond", "discussion"],
}
_NAME_BITS = {
    "header": HEADER,
    **dict.fromkeys(CONTENT_NAMES, CONTENT_NAME),
    **{name: CHROME_NAME for names in BOILERPLATE_NAMES.values() for name in names},
}

# Skip comments and non-content elements entirely. For other tags, capture the slash, name and attributes.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?:[\s=/]|\Z)|display\s*:\s*none""",
    re.IGNORECASE,
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")
_CONTROL_TAGS = frozenset(
    {"button", "select", "svg", "object", "video", "audio", "canvas"}
)
_VOID_TAGS = frozenset(
    {"br", "hr", "img", "input", "link", "meta", "source", "wbr", "embed", "area"}
)


def _decode_references(text: str) -> str:
    """Decode character references. Numeric ones too long to parse become U+FFFD, like any invalid code point."""
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class DomForest:
    """The DOM nodes of a batch of pages, with per-node ``parents`` (-1 for a root), ``bits`` (flags) and ``texts``.

    Tolerates any malformed markup: unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self._nodes: list[tuple[int, int, str, int, int]] = []
        self._ends: dict[int, int] = {}
        self._attribute_bits: dict[str, int | None] = {"": 0}
        for page in pages:
            self._add_page(page)
        parents, flags, self.texts, link_chars, inline_tags = zip(
            *self._nodes, strict=True
        )
        self.parents = np.array(parents)
        self.bits = np.array(flags)
        self.link_chars = np.array(link_chars)
        self.inline_tags = np.array(inline_tags)
        self.chars = np.fromiter(map(len, self.texts), np.int64, len(parents))
        self.ends = np.arange(1, len(parents) + 1)
        self.ends[list(self._ends)] = list(self._ends.values())
        self.roots = np.flatnonzero(self.parents < 0)

    def has(self, flags: int) -> np.ndarray:
        """Return a boolean mask of the nodes that have any of the given flags."""
        return self.bits & flags != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def _bits_of(self, attributes: str) -> int | None:
        """Return the flags for an element's attributes, or ``None`` if they hide the element."""
        if attributes not in self._attribute_bits:
            flags = MARKED * (MAIN_TEXT_ATTR in attributes)
            for word in _NAME_WORD.findall(
                " ".join(_NAME_ATTRIBUTE.findall(attributes))
            ):
                flags |= _NAME_BITS.get(word.lower(), 0)
            self._attribute_bits[attributes] = (
                None if _HIDDEN.search(attributes) else flags
            )
        return self._attribute_bits[attributes]

    def _add_page(self, page: str) -> None:
        nodes, ends = self._nodes, self._ends
        stack = [("", len(nodes), False)]
        open_counts = Counter()
        nodes.append((-1, 0, "", 0, 0))
        text_buffer = []
        link_chars = 0
        inline_tags = 0
        in_link = False
        skipped_tag = None

        def close_element() -> str:
            tag, node, _ = stack.pop()
            ends[node] = len(nodes)
            open_counts[tag] -= 1
            return tag

        parts = iter([*_MARKUP.split(page), None, "", "hr", ""])
        for text, _, slash, tag, attributes in zip(*[parts] * 5, strict=True):
            if text and not skipped_tag and not stack[-1][2]:
                text_buffer.append(_decode_references(text))
                link_chars += in_link * len(text_buffer[-1])
            if tag is None:
                continue
            if (tag := tag.lower()) not in _BLOCKS:
                inline_tags += not slash
                if tag == "br":
                    text_buffer.append(" ")
                elif tag == "a":
                    in_link = not slash and "href" in attributes
                elif slash:
                    skipped_tag = None if tag == skipped_tag else skipped_tag
                elif (
                    not skipped_tag
                    and tag not in _VOID_TAGS
                    and not attributes.endswith("/")
                ):
                    skipped_tag = (
                        tag
                        if tag in _CONTROL_TAGS or self._bits_of(attributes) is None
                        else None
                    )
                continue
            if slash and tag != "p" and not open_counts[tag]:
                continue
            if text_buffer and (block_text := " ".join("".join(text_buffer).split())):
                nodes.append(
                    (
                        stack[-1][1],
                        TEXT,
                        block_text,
                        min(link_chars, len(block_text)),
                        inline_tags,
                    )
                )
            text_buffer = []
            link_chars = 0
            inline_tags = 0
            skipped_tag = None
            if slash:
                while open_counts[tag] and close_element() != tag:
                    pass
                continue
            while stack[-1][0] in _ENDED_BY[tag]:
                close_element()
            if tag not in _VOID_TAGS:
                # Classes on <html> and <body> describe the page layout rather than a specific section.
                flags = (
                    0
                    if tag in ("html", "body") and MAIN_TEXT_ATTR not in attributes
                    else self._bits_of(attributes)
                )
                nodes.append((stack[-1][1], _BLOCKS[tag] | (flags or 0), "", 0, 1))
                stack.append((tag, len(nodes) - 1, flags is None or stack[-1][2]))
                open_counts[tag] += 1
        while stack:
            close_element()
