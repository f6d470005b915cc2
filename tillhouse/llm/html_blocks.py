"""Parse a web page into blocks of visible text, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that have no content, and elements whose content is not rendered as readable text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Elements that start a new block: running-text elements and the containers that group them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hr legend li ol p pre summary ul".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup html main "
    "menu nav section table tbody td tfoot th thead tr".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. `parent` and `block` are indices into `Page.elements`.

    `names` concatenates the class, id and role attributes; `anchor` is the id alone.
    """

    tag: str
    names: str = ""
    anchor: str = ""
    parent: int = 0
    block: int = 0
    in_link: bool = False
    unseen: bool = False


@dataclass(slots=True)
class Block:
    """A run of whitespace-normalized text inside the block-level element at index `element`.

    `holder` is the index of the innermost element that contains all of the text. In running text,
    where inline markup is only styling, it equals `element`.
    """

    text: str
    element: int
    holder: int
    link_share: float


@dataclass
class Page:
    """A page's elements and blocks in document order. The first element is a synthetic root."""

    elements: list[Element] = field(default_factory=lambda: [Element("")])
    blocks: list[Block] = field(default_factory=list)
    title: str = ""

    def prose(self, link_weight: float = 0) -> list[float]:
        """Count the characters in each element's own blocks, excluding link text by default."""
        char_counts = [0.0] * len(self.elements)
        for block in self.blocks:
            char_counts[block.element] += len(block.text) * (
                1 - block.link_share * (1 - link_weight)
            )
        return char_counts

    def block_counts(self) -> list[float]:
        """Count the blocks in each element's subtree."""
        direct_counts = Counter(block.element for block in self.blocks)
        return self.summed(direct_counts[idx] for idx in range(len(self.elements)))

    def common_ancestor(self, left: int, right: int) -> int:
        while left != right:
            left, right = min(left, right), self.elements[max(left, right)].parent
        return left

    def inherited(self, flags: Iterable[object]) -> list[bool]:
        """Return whether each element or any of its ancestors is flagged."""
        result = list(map(bool, flags))
        for idx, element in enumerate(self.elements):
            result[idx] |= result[element.parent]
        return result

    def summed(self, values: Iterable[float]) -> list[float]:
        """Sum `values` over each element and all of its descendants."""
        result = list(values)
        for idx in range(len(result) - 1, 0, -1):
            result[self.elements[idx].parent] += result[idx]
        return result


def parse_page(html: str) -> Page:
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some versions of Python's parser fail on them.
    parser.feed(
        _LONG_CHARREF_PATTERN.sub(_truncate_charref, html.replace("<![", "<!-["))
    )
    parser.close()
    parser.end_block()
    return parser.page


def _truncate_charref(reference: re.Match[str]) -> str:
    """Truncate a numeric character reference to eight significant digits.

    Python refuses to parse integers with thousands of digits, and an eight-digit value is still
    outside the Unicode range.
    """
    return f"&#0{reference[1].lstrip('0')[:8]}"


def _is_outgoing_link(attributes: dict[str, str | None], block: Element) -> bool:
    """Return whether an `a` element is a link, excluding fragment-only permalinks in headings."""
    url, _, fragment = (attributes.get("href") or "").partition("#")
    return "href" in attributes and not (
        block.tag in HEADING_TAGS and fragment and not url
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._current = 0
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._holders: list[int] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        elements = self.page.elements
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                open_tag := elements[elements[self._current].block].tag, ()
            ):
                self.handle_endtag(open_tag)
        if tag in VOID_TAGS:
            return
        parent = elements[self._current]
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_link = tag == "a" and _is_outgoing_link(attributes, elements[parent.block])
        elements.append(
            Element(
                tag,
                names=" ".join(
                    filter(None, map(attributes.get, ("class", "id", "role")))
                ),
                anchor=attributes.get("id") or "",
                parent=self._current,
                block=len(elements) if tag in BLOCK_TAGS else parent.block,
                in_link=parent.in_link or is_link,
                unseen=parent.unseen or tag in NON_CONTENT_TAGS or bool(is_hidden),
            )
        )
        self._current = len(elements) - 1
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants.

        As in a browser, an unmatched `</br>` or `</p>` separates words, and any other unmatched end
        tag is ignored.
        """
        if tag in ("br", "p") and not self._open[tag]:
            self.handle_data(" ")
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            element = self.page.elements[self._current]
            closed_tag = element.tag
            if closed_tag in BLOCK_TAGS:
                self.end_block()
            self._open[closed_tag] -= 1
            self._current = element.parent

    def handle_data(self, data: str) -> None:
        element = self.page.elements[self._current]
        if not element.unseen:
            self._texts.append(data)
            if visible_text := data.strip():
                self._holders.append(self._current)
                self._link_chars += len(visible_text) if element.in_link else 0
        elif element.tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            page = self.page
            element_idx = container_idx = page.elements[self._current].block
            if page.elements[element_idx].tag not in TEXT_TAGS:
                container_idx = page.common_ancestor(
                    self._holders[0], self._holders[-1]
                )
            page.blocks.append(
                Block(
                    text,
                    element_idx,
                    container_idx,
                    min(self._link_chars / len(text), 1.0),
                )
            )
        self._texts, self._holders, self._link_chars = [], [], 0
