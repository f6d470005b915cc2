"""Locate the region of a page that most likely contains its article."""

from __future__ import annotations

from tillhouse.llm.html_blocks import TEXT_TAGS, Element, Page
from tillhouse.llm.html_furniture import (
    ARTICLE_CHARS,
    WRAPPER_WORDS,
    flag_comments_and_teasers,
    flag_boilerplate_elements,
    name_words,
)

# Minimum fraction of a page's prose (non-link text) for an element to be an article candidate.
_ARTICLE_SHARE = 0.2
# An element with this fraction of all text is effectively the whole page, so it is uninformative.
_PAGE_SHARE = 0.995


class Layout:
    """Layout features derived from a page's markup, indexed like `Page.elements`.

    Attributes:
        headline: Index of the article's title element, or None if there is none.
        in_furniture: Whether each element is inside boilerplate, such as a menu or advert.
        in_entry: Whether each element is inside an entry in a list of comments or teasers.
        outside_landmark: Whether each element is outside the `article` or `main` landmarks, on
            pages that use them to mark their content.
        in_body: Whether each element is inside the subtree most likely to be the article.
    """

    def __init__(self, page: Page) -> None:
        self._page = page
        is_landmark = [element.tag in ("article", "main") for element in page.elements]
        self.headline = _find_headline(page, page.inherited(is_landmark))
        is_boilerplate = flag_boilerplate_elements(
            page, self.headline, page.inherited(is_landmark)
        )
        self.in_furniture = page.inherited(is_boilerplate)
        prose_chars = _zero_flagged(page.prose(), self.in_furniture)
        if self.headline and not prose_chars[self.headline]:
            self.headline = None

        outside_flags = [
            not flag
            for flag in page.inherited(_zero_flagged(is_landmark, self.in_furniture))
        ]
        headline_in_landmark = (
            self.headline is not None and not outside_flags[self.headline]
        )
        self.outside_landmark = _keep_flags_if_prose_remains(
            outside_flags, prose_chars, headline_in_landmark
        )
        prose_chars = _zero_flagged(prose_chars, self.outside_landmark)

        # If the page consists only of entries, as in a forum thread, treat them as the content.
        entry_flags = page.inherited(flag_comments_and_teasers(page, self.headline))
        has_article = sum(_zero_flagged(prose_chars, entry_flags)) >= ARTICLE_CHARS
        self.in_entry = _keep_flags_if_prose_remains(
            entry_flags, prose_chars, has_article
        )

        body_idx = self._body(_zero_flagged(prose_chars, self.in_entry))
        self.in_body = page.inherited(
            idx == body_idx for idx in range(len(prose_chars))
        )

    def _body(self, prose_chars: list[float]) -> int:
        """Return the index of the article body.

        This is the headline's nearest ancestor with enough prose. The fallback is to search upward
        from the container with the most paragraph text.
        """
        page, elements = self._page, self._page.elements
        subtree_chars = page.summed(prose_chars)
        children: list[list[Element]] = [[] for _ in elements]
        for idx, element in enumerate(elements[1:], start=1):
            if subtree_chars[idx]:
                children[element.parent].append(element)

        def find_body_ancestor(idx: int, min_chars: float) -> int:
            """Walk up to the nearest container with `min_chars` of prose that no sibling continues."""
            while idx and (node := elements[idx]).tag != "article":
                is_continued = any(
                    _is_continuation(node, sibling) for sibling in children[node.parent]
                )
                if (
                    subtree_chars[idx] >= min_chars
                    and node.tag not in TEXT_TAGS
                    and not is_continued
                ):
                    break
                idx = node.parent
            return _find_enclosing_article(page, idx)

        if self.headline is not None:
            min_chars = prose_chars[self.headline] + min(
                _ARTICLE_SHARE * subtree_chars[0], ARTICLE_CHARS
            )
            candidate_idx = find_body_ancestor(self.headline, min_chars)
            total_chars = page.summed(page.prose(link_weight=1))
            if (
                elements[candidate_idx].tag == "article"
                or total_chars[candidate_idx] < _PAGE_SHARE * total_chars[0]
            ):
                return candidate_idx
        return find_body_ancestor(
            _find_main_container(page, prose_chars), _ARTICLE_SHARE * subtree_chars[0]
        )


def _find_headline(page: Page, in_landmark: list[bool]) -> int | None:
    """Return the index of the best headline: an `h1`, or an `h2` repeated in the page title.

    Candidates are ranked by being in a landmark, then by title match length, then by document order.
    """
    candidates = []
    for block in page.blocks:
        tag = page.elements[block.element].tag
        if tag in ("h1", "h2") and block.link_share < 0.5:
            title_match_len = len(block.text) if block.text in page.title else 0
            if tag == "h1" or title_match_len > len(page.title) / 2:
                candidates.append(
                    (in_landmark[block.element], title_match_len, -block.element)
                )
    return -max(candidates)[-1] if candidates else None


def _find_main_container(page: Page, prose_chars: list[float]) -> int:
    """Return the index of the container with the most prose of its own.

    Containers named like content wrappers count double. A `div` that has no class, id or role and
    contains a single block is treated as a paragraph.
    """
    scores = list(prose_chars)
    block_counts = page.block_counts()
    for idx in range(len(scores) - 1, 0, -1):
        element = page.elements[idx]
        is_paragraph_div = (
            element.tag == "div" and not element.names and block_counts[idx] == 1
        )
        if is_paragraph_div or element.tag in TEXT_TAGS:
            scores[element.parent] += scores[idx]
            scores[idx] = 0
        elif name_words(element.names) & WRAPPER_WORDS:
            scores[idx] *= 2
    return scores.index(max(scores))


def _find_enclosing_article(page: Page, idx: int) -> int:
    ancestor_idx = idx
    while ancestor_idx and page.elements[ancestor_idx].tag != "article":
        ancestor_idx = page.elements[ancestor_idx].parent
    return ancestor_idx or idx


def _is_continuation(element: Element, sibling: Element) -> bool:
    """Return whether `sibling` continues the element's text, as a paragraph or a similar element."""
    is_identifiable = bool(element.names) or element.tag == "section"
    is_similar = is_identifiable and (sibling.tag, sibling.names) == (
        element.tag,
        element.names,
    )
    return sibling is not element and (sibling.tag == "p" or is_similar)


def _keep_flags_if_prose_remains(
    flags: list[bool], prose_chars: list[float], force: bool
) -> list[bool]:
    """Return `flags`, or all False if they would exclude nearly all prose and `force` is not set."""
    has_enough_prose = sum(_zero_flagged(prose_chars, flags)) > _ARTICLE_SHARE * sum(
        prose_chars
    )
    return flags if has_enough_prose or force else [False] * len(flags)


def _zero_flagged(values: list, flags: list[bool]) -> list:
    return [0 if flag else value for value, flag in zip(values, flags)]
