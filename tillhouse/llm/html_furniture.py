"""Detect the boilerplate around an article, such as menus, adverts, notices and comments."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

from tillhouse.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
REGION_WORDS = frozenset("footer header menu nav navigation side sidebar".split())
BOILERPLATE_WORDS = REGION_WORDS | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot "
    "gdpr login masthead modal navbar newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing signup social sponsor sponsored subscribe "
    "teaser toolbar topbar widget".split()
)
# Keywords that indicate the article itself or one of its wrappers.
ARTICLE_WORDS = frozenset("article entry post story".split())
WRAPPER_WORDS = ARTICLE_WORDS | frozenset("content layout main page".split())
# Number of non-link characters that is enough to count as an article.
ARTICLE_CHARS = 200

# Modifier classes such as `has-sidebar` or `tag-cookies` describe the content, not a page region.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Auto-generated names such as `x7ad3` contain keywords only by coincidence.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*"
)
_CAPTION_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|responses|replies|leave a \w+|most read"
    r"|related(?: (?!work)\w+)?)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_MAX_BYLINE_CHARS = 60


def flag_boilerplate_elements(
    page: Page, headline_idx: int | None, in_landmark: list[bool]
) -> list[bool]:
    """Flag the elements whose tag, class, id, role or caption indicates boilerplate.

    An article's own header and sections are exempt, as are wrappers that contain both the content
    and boilerplate.
    """
    subtree_chars = page.summed(page.prose())
    contains_main = page.summed(element.tag == "main" for element in page.elements)
    contains_headline = page.summed(
        idx == headline_idx for idx in range(len(page.elements))
    )
    first_blocks = _find_first_blocks(page)

    def is_boilerplate(idx: int) -> bool:
        element = page.elements[idx]
        first_block = first_blocks[idx]
        if (
            first_block is None
            or contains_main[idx]
            or element.tag in ("", "html", "body")
        ):
            return False
        words = name_words(element.names)
        markers = words & BOILERPLATE_WORDS | {element.tag} & BOILERPLATE_TAGS
        if (
            not markers
            or in_landmark[idx]
            and _is_article_part(page, element, first_block, markers)
        ):
            has_caption = (
                first_block.element != element.block
                and _CAPTION_PATTERN.fullmatch(first_block.text)
            )
            return bool(has_caption) and not contains_headline[idx]
        if markers == {"header"} and contains_headline[idx]:
            return not (in_landmark[idx] or words & ARTICLE_WORDS)
        is_layout_wrapper = (
            markers <= REGION_WORDS and element.tag == "div" and words & WRAPPER_WORDS
        )
        may_wrap_content = (
            contains_headline[idx]
            or element.tag == "form"
            or is_layout_wrapper
            and not headline_idx
        )
        return not (
            may_wrap_content
            and subtree_chars[idx] > max(subtree_chars[0] / 2, ARTICLE_CHARS)
        )

    return list(map(is_boilerplate, range(len(page.elements))))


def flag_comments_and_teasers(page: Page, headline_idx: int | None) -> list[bool]:
    """Flag the elements that look like comments or teasers based on DOM structure alone.

    These appear as repeated siblings with the same tag and name words, each starting with a short
    byline or a link. Article sections start with a plain heading or a paragraph instead.
    """
    block_counts = page.block_counts()
    contains_headline = page.summed(
        idx == headline_idx for idx in range(len(page.elements))
    )

    sibling_groups = defaultdict(list)
    for idx, (element, first_block) in enumerate(
        zip(page.elements, _find_first_blocks(page))
    ):
        if first_block is not None and element.tag in (
            "article",
            "div",
            "li",
            "section",
        ):
            is_entry = (
                block_counts[idx] > 1
                and not contains_headline[idx]
                and _is_byline(page, first_block)
            )
            sibling_groups[
                element.parent, element.tag, name_words(element.names)
            ].append(is_entry and idx)
    entry_indices = {
        idx
        for group in sibling_groups.values()
        if len(group) > 1 and all(group)
        for idx in group
    }
    return [idx in entry_indices for idx in range(len(page.elements))]


@lru_cache(maxsize=4096)
def name_words(names: str) -> frozenset[str]:
    cleaned_names = _GENERATED_NAME_PATTERN.sub(
        "", _MODIFIER_CLASS_PATTERN.sub("", names)
    )
    return frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(cleaned_names)))


def _is_article_part(
    page: Page, element: Element, first_block: Block, markers: frozenset[str]
) -> bool:
    """Return whether the boilerplate `markers` are false positives: a section or table header, a
    blockquote's attribution footer, or an id that is just a heading's slug, such as `binary-search`.
    """
    parent_tag = page.elements[element.parent].tag
    has_heading = page.elements[first_block.element].tag in HEADING_TAGS
    if markers == {"header"}:
        return (
            element.tag in ("th", "thead", "tr")
            or parent_tag == "section"
            and has_heading
        )
    if markers == {"footer"}:
        return parent_tag == "blockquote"
    id_words = name_words(element.anchor)
    has_only_id = element.names == element.anchor
    return (
        has_heading
        and has_only_id
        and markers < id_words
        and id_words == name_words(first_block.text)
    )


def _is_byline(page: Page, block: Block) -> bool:
    tag = page.elements[block.element].tag
    if tag in HEADING_TAGS or tag == "li":
        return block.link_share > 0.5
    is_label = block.link_share > 0 or tag != "p" or any(map(str.isdigit, block.text))
    return len(block.text) <= _MAX_BYLINE_CHARS and is_label


def _find_first_blocks(page: Page) -> list[Block | None]:
    """Return the first block in each element's subtree, or None if it has no blocks."""
    first_blocks: list[Block | None] = [None] * len(page.elements)
    for block in page.blocks:
        idx = block.holder
        while first_blocks[idx] is None:
            first_blocks[idx], idx = block, page.elements[idx].parent
    return first_blocks
