"""Synthetic labelled pages for unlabelled corpora: articles with known text embedded in random HTML layouts.

The text is placeholder content, since the model uses only markup names and structural features. Class names and
ids are taken from real sites.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from typing import TypeVar

# Class names and ids of the boilerplate around or inside an article, in English, German, French and Spanish.
_NAVIGATION_CLASSES = (
    "archive breadcrumb breadcrumbs categories compartir menu nav navbar navigation pager pagination partage "
    "recommended related share sharing social tags teilen toolbar"
).split()
_BOILERPLATE_CLASSES = (
    "ad ads adsbygoogle advert advertisement advertising adverts alert anuncio anzeige aviso banner complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer footer fusszeile gdpr hinweis masthead modal "
    "newsletter notice popup promo pub publicidad publicite seitenleiste sidebar signup sponsor sponsored subscribe "
    "werbung widget"
).split()
_COMMENT_CLASSES = (
    "comentario comentarios comment commentaire commentaires comments disqus kommentar kommentare replies"
).split()
# Class names and ids of article containers, and generic tokens that can be combined with any name.
_CONTENT_CLASSES = "article blog body contenido content contenu entry inhalt main page post story text".split()
_GENERIC_CLASSES = "area block box col container has inner layout list open row site top user with wrap wrapper".split()

Choice = TypeVar("Choice")


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page's HTML and its main text, with one line per block. Deterministic for a given seed."""
    generator = _PageGenerator(random.Random(seed))
    return generator.compose(), "\n".join(generator.lines)


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.lines: list[str] = []
        self._dice, self._serial = rng, 0

    def compose(self) -> str:
        if self._chance(0.04):
            return self._tag(
                self._pick("nav", "footer", "aside"),
                self._pick(self._links, self._text)(),
            )
        if self._chance(0.04):
            return self._pick("{}", "<p>{}", "<div>{}").format(self._line(1, 60))
        page = self._article(self._pick("h1", "h1", "h1", "h1", "h2", "h3", None, None))
        for _ in range(self._pick(0, 0, 1, 1, 2)):
            attributes = self._pick(
                self._name(_CONTENT_CLASSES),
                self._name(_GENERIC_CLASSES),
                self._misleading_name(),
            )
            page = self._tag(
                self._pick("div", "div", "div", "main", "form", "td"),
                self._surrounded(page, 1),
                attributes,
            )
        if self._chance(0.15):
            return page
        header_content = (
            self._tag(self._pick("div", "p", "p", "h1"), self._words(1, 4))
            + self._pick(self._links, self._text)()
        )
        header = self._pick(
            "",
            self._tag("header", header_content),
            self._tag("div", header_content, self._name(["header", "masthead"])),
        )
        return self._tag("body", header + self._surrounded(page, 3))

    def _article(self, heading_tag: str | None) -> str:
        header = self._tag(heading_tag, self._line(1, 12)) if heading_tag else ""
        has_container = self._chance(0.9)
        if has_container and heading_tag and self._chance(0.3):
            header += self._tag("p", self._line(2, 20)) if self._chance(0.4) else ""
            header = self._tag(
                self._pick("header", "div"),
                header,
                self._pick("", ' class="entry-header"'),
            )
        body = ""
        paragraph_template = self._pick(*["<p>{}</p>"] * 6, "{}<br>")
        for _ in range(self._pick(1, 1, 2, 3, 5, 7)):
            body += paragraph_template.format(self._line(self._pick(1, 15), 90))
            body += (
                self._pick(str, str, self._content, self._content, self._interruption)()
                if has_container
                else ""
            )
        if not has_container:
            return header + body
        if self._chance(0.25):
            body = self._tag("div", body, self._pick("", self._name(_CONTENT_CLASSES)))
        body += self._comments() if self._chance(0.2) else ""
        attributes = self._pick(
            "", "", self._name(_CONTENT_CLASSES), self._misleading_name()
        )
        return self._tag(
            self._pick("article", "article", "main", "div", "div", "section"),
            header + body,
            attributes,
        )

    def _content(self) -> str:
        """Generate an article block other than a plain paragraph, such as a heading, list or table."""
        slug_attr = f' id="{self._pick(*_NAVIGATION_CLASSES, *_BOILERPLATE_CLASSES)}-{self._pick("history", "work", "rules")}"'
        neutral_attr = self._pick(
            "", self._name(_CONTENT_CLASSES), self._name(_GENERIC_CLASSES)
        )
        return self._pick(
            lambda: self._tag(
                self._pick("h2", "h3", "h4"),
                self._line(1, 8),
                self._pick("", slug_attr),
            ),
            lambda: self._tag(
                self._pick("section", "div"),
                self._section(),
                self._pick("", slug_attr, slug_attr, neutral_attr),
            ),
            lambda: self._tag(
                self._pick("ul", "ol"),
                self._several(lambda: self._tag("li", self._line(1, 15))),
            ),
            lambda: self._tag(
                "table",
                self._several(
                    lambda: self._tag("tr", self._tag("td", self._line(1, 4)))
                ),
            ),
            lambda: self._tag(
                self._pick("blockquote", "div", "figcaption", "pre", "dd"),
                self._line(1, 50),
                neutral_attr,
            ),
        )()

    def _section(self) -> str:
        return self._tag("h2", self._line(1, 4)) + self._several(
            lambda: self._tag("p", self._line(3, 60)), 2
        )

    def _interruption(self) -> str:
        """Generate a boilerplate block that can appear inside an article but is not part of its main text."""
        form_fields = (
            self._tag("label", self._words(1, 30))
            + "<input>"
            + self._tag("button", self._words(1, 2))
        )
        dropdown = self._tag(
            "select", self._several(lambda: self._tag("option", self._words(1, 2)))
        )
        container_tag = self._pick("div", "div", "div", "section", "span")
        make_inner_html = self._pick(self._links, self._text)
        return self._pick(
            lambda: self._tag(
                container_tag, self._text(), self._name(_BOILERPLATE_CLASSES)
            ),
            lambda: self._tag(
                self._pick("p", "div"),
                self._words(2, 50),
                self._name(_BOILERPLATE_CLASSES),
            ),
            lambda: self._tag(
                container_tag,
                make_inner_html(),
                self._name(_BOILERPLATE_CLASSES + _NAVIGATION_CLASSES),
            ),
            lambda: self._tag(
                container_tag, make_inner_html(), self._name(_NAVIGATION_CLASSES)
            ),
            lambda: self._tag(
                "ul",
                self._tag("li", self._words(1, 50)),
                self._name(_NAVIGATION_CLASSES),
            ),
            lambda: self._tag(
                self._pick(
                    "aside", "aside", "nav", "footer", "footer", "dialog", "menu"
                ),
                make_inner_html(),
            ),
            lambda: self._tag(
                "form",
                self._tag("p", self._words(2, 30)) + self._pick(form_fields, dropdown),
            ),
            lambda: self._pick(
                self._tag("button", self._words(1, 3)), dropdown, self._comments()
            ),
        )()

    def _surrounded(self, inner_html: str, max_blocks_per_side: int) -> str:
        def make_teaser() -> str:
            return self._tag(
                "article",
                self._pick("", self._tag("h2", self._link())) + self._text(20),
            )

        factories = (
            self._interruption,
            self._interruption,
            self._interruption,
            self._links,
            self._links,
            make_teaser,
        )
        before, after = (
            [
                self._pick(*factories)()
                for _ in range(self._dice.randint(0, max_blocks_per_side))
            ]
            for _ in range(2)
        )
        # Boilerplate with no class or id is only distinguishable when the article is in an <article> or <main> element.
        if inner_html.startswith(("<article", "<main")) and self._chance(0.3):
            self._pick(before, after).append(self._text(40))
        return "".join(
            [*before, inner_html, self._comments() if self._chance(0.2) else "", *after]
        )

    def _comments(self) -> str:
        item_tag = self._pick("article", "div", "li", "p")
        title = self._pick("", self._tag("h3", self._words(1, 3)))
        posts = self._several(
            lambda: self._tag(
                item_tag, self._words(3, 200) if item_tag == "p" else self._text(200)
            ),
            3,
        )
        return self._tag(
            self._pick("div", "section", "ol"),
            title + posts,
            self._name(_COMMENT_CLASSES),
        )

    def _links(self) -> str:
        container_tag, item_tag = self._pick(
            ("ul", "li"), ("div", "div"), ("div", "span")
        )
        links = self._tag(
            container_tag,
            self._several(lambda: self._tag(item_tag, self._link() + " ")),
        )
        title = self._pick("", "", self._tag("h3", self._words(1, 3)))
        return self._tag("div", title + links + self._pick("", "", self._words(1, 4)))

    def _text(self, max_words: int = 80) -> str:
        return self._pick(
            str, lambda text: self._tag(self._pick("p", "p", "div", "li"), text)
        )(self._words(2, max_words))

    def _link(self) -> str:
        return self._tag("a", self._words(1, 6), " href=/")

    def _line(self, min_words: int, max_words: int) -> str:
        """Generate and record a line of main text, sometimes wrapping part of it in a link or a boilerplate-named span."""
        self.lines.append(text := self._words(min_words, max_words))
        first_word, _, rest = text.partition(" ")
        span_html = self._tag(
            "span",
            rest,
            self._name(_COMMENT_CLASSES + _NAVIGATION_CLASSES + _BOILERPLATE_CLASSES),
        )
        link_html = self._pick(
            f"<a href=/>{first_word}</a> {rest}", f"{first_word} <a href=/>{rest}</a>"
        )
        return self._pick(*[text] * 8, f"{first_word} {span_html}", link_html)

    def _words(self, min_words: int, max_words: int) -> str:
        self._serial += 1
        return f"line{self._serial}" + " word" * (
            round(min_words * (max_words / min_words) ** self._dice.random()) - 1
        )

    def _name(self, class_names: list[str]) -> str:
        tokens = [
            self._pick(*class_names),
            *self._dice.sample(
                _GENERIC_CLASSES + _CONTENT_CLASSES, self._pick(0, 0, 1)
            ),
        ]
        return f' {self._pick("class", "class", "id")}="{"-".join(tokens)}"'

    def _misleading_name(self) -> str:
        boilerplate_class = self._pick(
            "sidebar",
            "comments",
            "widget",
            self._pick(*_BOILERPLATE_CLASSES, *_NAVIGATION_CLASSES),
        )
        return f' class="{self._pick(*_CONTENT_CLASSES)} {boilerplate_class}-{self._pick("", *_GENERIC_CLASSES)}"'

    def _several(self, make_item: Callable[[], str], max_items: int = 4) -> str:
        return "".join(make_item() for _ in range(self._dice.randint(1, max_items)))

    def _tag(self, name: str, inner_html: str, attributes: str = "") -> str:
        return f"<{name}{attributes}>{inner_html}</{name}>"

    def _pick(self, *choices: Choice) -> Choice:
        return self._dice.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability
