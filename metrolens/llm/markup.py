"""Parse an HTML page into a flat sequence of tag and text tokens with contextual features.

Parsing takes linear time and tolerates malformed markup. Only content that a browser would not render is dropped.
This module only extracts features; how they relate to the main content is learned by the model.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

# Inline elements (no line break), block elements (line break) and void elements (no end tag).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_AUTO_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NON_TEXT_TAGS = frozenset("audio canvas object svg template video".split())
# These tags carry no signal about an element's content.
_NEUTRAL_TAGS = INLINE_TAGS - {"label"} | {"", "br", "div", "html", "body"}

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\b[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """A tag, or a text node with word count ``words``. ``text`` is appended to its line; ``None`` is a line break.

    ``setting`` holds the features of all enclosing elements. ``shape`` holds line features and is empty for tags.
    """

    setting: frozenset[str]
    shape: tuple[str, ...]
    words: int
    text: str | None
    element: Element


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with word counts for its non-link text, link text, direct text and paragraph text."""

    name: str
    parent: Element | None
    labels: tuple[str, ...] = ()
    id_words: tuple[str, ...] = ()
    is_hidden: bool = False
    is_link: bool = False
    prose: int = 0
    linked: int = 0
    own: int = 0
    running: int = 0
    unheaded: int = 0
    has_heading: bool = False
    has_headline: bool = False
    setting: frozenset[str] = frozenset()


def tokenize_page(
    page: str, known_features: Container[str] | None = None
) -> list[Token]:
    """Tokenize an HTML page, restricting context features to ``known_features`` if given."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
    parser.text(parts[0])
    for closing, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
        if text:
            parser.text(text)
    _assign_context_features(parser.elements, known_features)

    tokens = []
    for _, group in groupby(parser.pieces, lambda token: token[1] is None):
        line = list(group)
        n_words = sum(token[0] for token in line)
        n_link_words = sum(token[0] for token in line if token[2].is_link)
        line_features = (
            f"#words {min(n_words.bit_length(), 6)}",
            f"#links {2 * n_link_words // max(n_words, 1)}",
        )
        line_features += (
            ("#all prose",)
            if n_words == parser.elements[0].prose and not n_link_words
            else ()
        )
        tokens += [
            Token(element.setting, line_features if size else (), size, text, element)
            for size, text, element in line
        ]
    return tokens


def _assign_context_features(
    elements: list[Element], known_features: Container[str] | None
) -> None:
    """Set each element's ``setting`` to its parent's features plus its own name and landmark features.

    The article (``#story``) is the largest element introduced by a headline. The densest element is the container
    with the most non-link text directly in it or in its paragraph and inline children.
    """
    root, article_candidates = elements[0], []
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.prose, parent.linked = (
            parent.prose + element.prose,
            parent.linked + element.linked,
        )
        parent.running += (
            element.prose if element.name == "p" or element.name in INLINE_TAGS else 0
        )
        parent.has_heading |= element.name in _HEADING_TAGS
        parent.has_headline |= element.has_headline
        # A headline belongs to its nearest ancestor that contains other text and is not a header.
        if (element.name == "h1" and element.prose) or (
            element.unheaded and element.name in ("header", "hgroup")
        ):
            element.unheaded = element.prose
        if element.unheaded == element.prose:
            parent.unheaded += element.unheaded
        elif (
            element.unheaded or (element.name == "article" and element.has_headline)
        ) and element.name != "body":
            article_candidates.append(element)
    article = max(article_candidates, key=lambda node: node.prose, default=None)
    containers = [
        node for node in elements if node.name != "p" and node.name not in INLINE_TAGS
    ]
    densest = max(containers, key=lambda node: node.running + node.own)
    landmarks = {"#page": root, "#densest": densest}
    landmarks["#around densest"] = (
        densest.parent if densest.parent and densest.parent.has_heading else None
    )
    if article:
        landmarks = {
            f"{name} beside a story": node for name, node in landmarks.items()
        } | {"#story": article}
    for element in elements:
        features = [
            *[name for name, node in landmarks.items() if node is element],
            *_extract_element_features(element, root, article),
        ]
        inherited = element.parent.setting if element.parent else frozenset()
        added = [
            f
            for f in features
            if f not in inherited and (known_features is None or f in known_features)
        ]
        element.setting = inherited.union(added) if added else inherited


def _extract_element_features(
    element: Element, root: Element, article: Element | None
) -> list[str]:
    """Cross an element's tag and attribute words with its structural roles.

    The role matters: "sidebar", for example, is a weaker signal on a container that wraps the article.
    """
    tag = () if element.name in _NEUTRAL_TAGS else (f"<{element.name}>",)
    if not (names := (*tag, *element.labels, *element.id_words)) or element.name in (
        "html",
        "body",
    ):
        return []
    if element.name in INLINE_TAGS and (
        element.parent.own or element.parent.name in ("code", "pre")
    ):
        roles = ["inline"]
    elif element.name in _HEADING_TAGS:
        roles = ["heading"]
    elif element.has_headline or (not article and 4 * element.prose > 3 * root.prose):
        roles = ["wrapper"]
    elif not article and 2 * element.prose > root.prose:
        roles = ["bulk"]
    else:
        roles = ["box", "links" if element.linked > element.prose else "text"]
    is_section = (
        element.has_heading or element.name == "section"
    ) and 4 * element.linked < element.prose
    if "box" in roles and is_section and len(element.id_words) > 1:
        anchors = [f"{word} anchor" for word in element.id_words]
        return anchors + [
            f"{name} {role}" for name in (*tag, *element.labels) for role in roles
        ]
    roles += [f"{roles[0]} alone"] if len(names) - len(tag) == 1 else []
    return [f"{name} {role}" for name in names for role in roles]


@lru_cache(maxsize=1024)
def _parse_attributes(
    attributes: str,
) -> tuple[tuple[str, ...], tuple[str, ...], bool, bool]:
    """Return a tag's class and role words, its id words, whether it is hidden and whether it has an ``href``."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels, id_words = (
        tuple(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(
                    " ".join(values.get(key, "") for key in keys)
                ),
            )
        )
        for keys in (("class", "role"), ("id",))
    )
    return (
        labels,
        id_words,
        "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
        "href" in values,
    )


class _PageParser:
    """Collects ``elements`` in document order, and a (word count, text, element) tuple per token in ``pieces``."""

    def __init__(self) -> None:
        self.elements = [Element("", None)]
        self.pieces = []
        self._open = list(self.elements)
        self._depths = Counter()

    def text(self, raw_text: str) -> None:
        parent = self._open[-1]
        if not parent.is_hidden:
            text = html.unescape(raw_text)
            self.pieces.append((n_words := len(text.split()), text, parent))
            if parent.is_link:
                parent.linked += n_words
            else:
                parent.prose, parent.own = parent.prose + n_words, parent.own + n_words

    def start_tag(self, name: str, attributes: str) -> None:
        if self._depths["p"] and name in BLOCK_TAGS and name != "br":
            self._close("p")
        if (name in _AUTO_CLOSED_TAGS and self._open[-1].name == name) or (
            name == "body" and self._depths["head"]
        ):
            self._close("head" if name == "body" else name)
        parent, (labels, id_words, is_hidden, has_href) = self._open[
            -1
        ], _parse_attributes(attributes)
        is_hidden |= parent.is_hidden or name in _NON_TEXT_TAGS
        element = Element(
            name,
            parent,
            labels,
            id_words,
            is_hidden,
            parent.is_link or (name == "a" and has_href),
        )
        element.has_headline = name in ("h1", "main") and not is_hidden
        self.elements.append(element)
        self._tag(name, element)
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and attributes[-2:-1] in " \"'"
        ):
            self._open.append(element)
            self._depths[name] += 1

    def end_tag(self, name: str) -> None:
        self._tag(name, self._close(name) if self._depths[name] else self._open[-1])

    def _tag(self, name: str, element: Element) -> None:
        if not element.is_hidden:
            self.pieces.append((0, None if name in BLOCK_TAGS else "", element))

    def _close(self, name: str) -> Element:
        while True:
            closed = self._open.pop()
            self._depths[closed.name] -= 1
            if closed.name == name:
                return closed
