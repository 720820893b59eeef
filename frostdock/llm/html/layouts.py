"""Generate labelled synthetic pages to cover layouts missing from the training sample.

Pages with semantic markup are easy to label, but only train the model to recognize that markup.
Synthetic pages place real text in random layouts with less semantic markup, or none at all.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

from frostdock.llm.html.blocks import Page, parse_page

# Sentinel prepended to each article block during generation and stripped after parsing.
_ARTICLE_MARKER = "\ue000"

# Semantic tag and common class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", "header masthead site-header topbar"),
    "menu": ("nav", "breadcrumb menu nav navbar"),
    "notice": ("dialog", "alert consent cookie-banner notice"),
    "advert": ("aside", "ad advert promo sponsored"),
    "column": ("main", "content main main-content"),
    "article": ("article", "article-body entry-content post story"),
    "sidebar": ("aside", "related share sidebar widget"),
    "comments": ("", "comment-list comments discussion replies"),
    "comment": ("article", "comment comment-body reply"),
    "form": ("form", "login newsletter signup"),
    "footer": ("footer", "copyright footer site-footer"),
}
_NEUTRAL_NAMES = (
    "block box col container grid inner item lead page row section text wrap".split()
)
_FILLER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit.".split()


def generate_page(words: Sequence[str], seed: int) -> tuple[Page, list[bool]]:
    """Return a synthetic page built from ``words`` and a boolean mask of its article blocks."""
    page = parse_page(_PageGenerator(words or _FILLER, random.Random(seed)).page())
    labels = [block.text.startswith(_ARTICLE_MARKER) for block in page.blocks]
    for block in page.blocks:
        block.text = block.text.removeprefix(_ARTICLE_MARKER)
    return page, labels


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self._words, self._chance = words, rng
        self._candour = rng.choice([0, 0, 0.6, 0.8, 1])
        self._prefers_tags = rng.random()
        self._paragraph_tag = rng.choice(["p", "p", "p", "div"])
        self._frame_tag = rng.choice(["div", "div", "div", "section", "td"])

    def page(self) -> str:
        main_column = self._article() + self._some(
            self._sidebar, self._comments, self._form
        )
        if self._maybe(0.4):
            main_column = self._part("column", main_column)
        columns = [self._some(self._sidebar), main_column]
        self._chance.shuffle(columns)
        top = self._some(self._notice, self._header, self._menu, self._advert)
        bottom = self._some(self._advert, self._footer, self._notice)
        return self._nested(top + self._nested("".join(columns)) + bottom)

    def _article(self) -> str:
        title = self._content(self._chance.choice(["h1", "h1", "h1", "h2"]), 12)
        title = (
            f"<header>{title}</header>" if self._maybe(0.3 * self._candour) else title
        )
        num_passages = self._chance.choice([1, 2, 3, 5, 8, 12, 20])
        body = self._content(self._paragraph_tag, 120)
        body += "".join(self._passage() for _ in range(num_passages - 1))
        boilerplate = (
            self._some(self._sidebar, self._comments) if self._maybe(0.2) else ""
        )
        return self._part(
            "article", title * self._maybe(0.9) + self._nested(body) + boilerplate
        )

    def _passage(self) -> str:
        match self._chance.randrange(20):
            case 0:
                return self._advert() if self._candour else self._menu()
            case 1 | 2:
                return self._content(self._chance.choice(["h2", "h3", "h4"]), 8)
            case 3:
                outer_tag, item_tag = self._chance.choice(
                    [("ul", "li"), ("ol", "li"), ("dl", "dd")]
                )
                return self._enclose(
                    outer_tag, "".join(self._content(item_tag, 20) for _ in range(3))
                )
            case 4:
                cells = self._content("th", 3) + self._content("td", 6)
                return self._enclose("table", self._enclose("tr", cells) * 2)
            case 5:
                return self._content(
                    self._chance.choice(["blockquote", "pre", "figcaption"]), 40
                )
            case 6:
                outer_tag = self._chance.choice(["blockquote", "section", "figure"])
                return self._enclose(
                    outer_tag, self._content("p", 80) + self._content("p", 80)
                )
            case _:
                return self._content(
                    self._paragraph_tag, self._chance.choice([4, 40, 120, 120])
                )

    def _header(self) -> str:
        site_name = self._enclose(
            self._chance.choice(["div", "h1", "p", "span"]), self._link_or_text(3)
        )
        return self._part("header", site_name + self._some(self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        return self._part(
            "notice", self._remark(30) + self._enclose("button", self._text(2))
        )

    def _advert(self) -> str:
        return self._part("advert", self._remark(20))

    def _sidebar(self) -> str:
        heading = self._enclose("h3", self._text(3)) * self._maybe(0.5)
        text, links = self._remark(50), self._links(8)
        return self._part(
            "sidebar", heading + self._chance.choice([links, text, text + links])
        )

    def _comments(self) -> str:
        author_tag = self._chance.choice(["div", "h4", "b", "b"])
        comments = [
            self._enclose(author_tag, self._link_or_text(3)) * has_author
            + self._remark(70)
            for has_author in [self._maybe(0.7)] * self._chance.randint(1, 4)
        ]
        if self._maybe(0.7):
            comments = [self._part("comment", comment) for comment in comments]
        heading = self._enclose(self._chance.choice(["h2", "h3"]), self._text(2))
        return self._part("comments", heading * self._maybe(0.5) + "".join(comments))

    def _form(self) -> str:
        controls = self._enclose("label", self._text(4)) + self._enclose(
            "button", self._text(2)
        )
        return self._part("form", self._remark(15) + controls)

    def _footer(self) -> str:
        legal_notice = "© " * self._maybe(0.6) + self._text(20)
        legal_notice = self._enclose(self._chance.choice(["p", "span"]), legal_notice)
        return self._part("footer", self._links(2) * self._maybe(0.5) + legal_notice)

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if not self._maybe(self._candour):
            is_table_layout = self._frame_tag == "td"
            return self._neutral(
                "div" if is_table_layout and "<td" in inner_html else self._frame_tag,
                inner_html,
            )
        if tag and self._maybe(self._prefers_tags):
            return self._enclose(tag, inner_html)
        tag = self._chance.choice(["div", "div", "section"])
        return f'<{tag} class="{self._chance.choice(class_names.split())}">{inner_html}</{tag}>'

    def _nested(self, inner_html: str) -> str:
        if self._frame_tag == "td" and inner_html.startswith("<td"):
            return f"<table><tr>{inner_html}</tr></table>"
        return self._neutral("div", inner_html) if self._maybe(0.3) else inner_html

    def _neutral(self, tag: str, inner_html: str) -> str:
        random_name = "".join(self._chance.choices("bcdfgjkqvxz", k=4))
        class_name = self._chance.choice(
            [random_name, "", self._chance.choice(_NEUTRAL_NAMES)]
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._chance.randint(2, 6))]
        if self._maybe(0.3):
            return " | ".join(links)
        return self._enclose("ul", "".join(self._enclose("li", link) for link in links))

    def _content(self, tag: str, max_words: int) -> str:
        inline_link = f"{self._link(3)} " if max_words > 20 and self._maybe(0.2) else ""
        return self._enclose(tag, _ARTICLE_MARKER + inline_link + self._text(max_words))

    def _remark(self, max_words: int) -> str:
        return self._enclose(
            self._chance.choice(["p", "p", "div", "span"]), self._text(max_words)
        )

    def _link_or_text(self, max_words: int) -> str:
        return self._link(max_words) if self._maybe(0.5) else self._text(max_words)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(max_words)}</a>'

    def _text(self, max_words: int) -> str:
        start = self._chance.randrange(len(self._words))
        num_words = self._chance.randint(1, max_words)
        passage = " ".join(
            self._words[(start + i) % len(self._words)] for i in range(num_words)
        )
        return escape(passage.replace(_ARTICLE_MARKER, "?")) + "." * self._maybe(
            0.7 if max_words > 12 else 0.1
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._maybe(0.55))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    @staticmethod
    def _enclose(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
