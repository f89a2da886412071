"""Parse a page's visible text into leaf blocks linked to their DOM elements. Tolerates malformed HTML."""

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level text elements and layout containers. All other tags are treated as inline and do not split a block.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd pre blockquote figure figcaption table caption thead tbody tfoot tr "
    "td th address summary legend".split()
)
CONTAINER_TAGS = frozenset(
    "body div section article main nav menu aside header footer form fieldset details dialog center".split()
)
# Elements whose content is excluded from the page text.
SKIPPED_TAGS = frozenset(
    "title script style noscript template svg iframe object select textarea button".split()
)

_BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


@dataclass(slots=True)
class Page:
    """A parsed page's non-empty text blocks and its elements, both in document order."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Element("html", {}, None)
        self._open = Counter()
        self._n_unread = self._link_chars = 0
        self._texts: list[str] = []
        self.page = Page([], [self._current])

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr"):
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS or tag in SKIPPED_TAGS or tag == "a":
            if not self._n_unread:
                self._end_implied(tag)
            self._current = Element(tag, dict(attrs), self._current)
            self.page.elements.append(self._current)
            self._open[tag] += 1
            self._n_unread += tag in SKIPPED_TAGS

    def handle_endtag(self, tag):
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            self._leave()
        if tag == "p" and not self._n_unread:
            self._end_block()

    def handle_data(self, data):
        if not self._n_unread:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. Some Python versions would otherwise raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()

    def _end_implied(self, start_tag: str) -> None:
        if start_tag == "a":
            self.handle_endtag("a")
        elif start_tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            while self._current.tag in _IMPLICITLY_CLOSED_BY.get(start_tag, ()):
                self._leave()

    def _leave(self) -> None:
        tag = self._current.tag
        if tag in _BLOCK_TAGS and not self._n_unread:
            self._end_block()
        self._open[tag] -= 1
        self._n_unread -= tag in SKIPPED_TAGS
        self._current = self._current.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.page.blocks.append(
                Block(text, min(self._link_chars / len(text), 1), self._current)
            )
        self._texts, self._link_chars = [], 0
