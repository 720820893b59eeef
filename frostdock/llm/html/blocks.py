"""Split an HTML page into leaf blocks: the runs of text between block-level tags.

A single ``<br>`` is treated as whitespace within a block; two consecutive ones end the block.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape
from itertools import accumulate

BLOCK_TAGS = tuple("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol
    option p pre section select summary table tbody td tfoot th thead tr ul
    """.split())
_BLOCK_TAGS = frozenset(BLOCK_TAGS)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_MARKUP = re.compile(
    r"""<(?:
        !-- .*? (?:-->|\Z)
      | (script|style|title|noscript|template|textarea|iframe|svg) (?![\w-]) [^>]*+ (?<!/)>
            .*? (?:</\1\s*>|\Z)
      | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
      | [!?/] [^>]*+ (?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python refuses to parse integers with thousands of digits. These references are outside the Unicode range anyway.
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """A block-level element spanning the blocks in ``[first_block, end_block)``."""

    tag: str
    attributes: str
    parent: int
    depth: int
    first_block: int
    end_block: int = 0


@dataclass(slots=True)
class Block:
    """Unescaped, whitespace-normalized text and the index of its enclosing element."""

    text: str
    element: int
    link_share: float


@dataclass
class Page:
    """A parsed page. Elements are indexed in document order, with the page root at index 0."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", "", 0, 0, 0)]
    )
    blocks: list[Block] = field(default_factory=list)

    def share_of_prose(self, element: Element) -> float:
        """Return the fraction of the page's non-link text that is inside the element."""
        prefix_sums = self._prose_before
        return (prefix_sums[element.end_block] - prefix_sums[element.first_block]) / (
            prefix_sums[-1] + 1
        )

    def has_headline(self, element: Element) -> bool:
        prefix_sums = self._headlines_before
        return prefix_sums[element.end_block] > prefix_sums[element.first_block]

    def centres_on(self, element: Element) -> bool:
        """Return whether the element has a headline, multiple blocks and most of the non-link text."""
        has_multiple_blocks = element.end_block - element.first_block > 1
        return (
            has_multiple_blocks
            and self.has_headline(element)
            and self.share_of_prose(element) > 0.5
        )

    @cached_property
    def _prose_before(self) -> list[float]:
        return [
            0,
            *accumulate(
                len(block.text) * (1 - block.link_share) for block in self.blocks
            ),
        ]

    @cached_property
    def _headlines_before(self) -> list[int]:
        return [
            0,
            *accumulate(
                self.elements[block.element].tag == "h1" for block in self.blocks
            ),
        ]


def parse_page(html: str | None) -> Page:
    """Parse any text as HTML, inferring missing end tags and ignoring unmatched ones."""
    parser = _PageParser()
    parts = _MARKUP.split(html or "")
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if tag:
            parser.add_tag(tag.lower(), attributes, bool(is_end_tag))
    parser.add_text(parts[-1])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._page = Page()
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link = self._after_break = False
        self._linked = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._texts.append(text)
        self._after_break &= text.isspace()
        if self._in_link:
            self._linked += len(text.strip())

    def add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if is_end_tag:
                self._close(tag)
            else:
                self._start(tag, attributes)
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._pop()
        return self._page

    def _start(self, tag: str, attributes: str) -> None:
        elements = self._page.elements
        implied_end_tags = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while elements[self._open[-1]].tag in implied_end_tags:
            self._pop()
        element = Element(
            tag, attributes, self._open[-1], len(self._open), len(self._page.blocks)
        )
        self._open.append(len(elements))
        self._open_tags[tag] += 1
        elements.append(element)

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._pop()

    def _pop(self) -> None:
        element = self._page.elements[self._open.pop()]
        element.end_block = len(self._page.blocks)
        self._open_tags[element.tag] -= 1

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            self._page.blocks.append(
                Block(text, self._open[-1], min(self._linked / len(text), 1))
            )
        self._texts, self._linked = [], 0
