"""Extract the main text of web pages, removing boilerplate with a minimum graph cut.

A linear classifier scores each text block with its log odds of being content. In isolation, a short
line of an article looks like boilerplate and a long teaser looks like content, so blocks that are
consecutive or close in the DOM are connected by weighted edges. Maximum flow then finds the exact
labelling that best trades off block scores against the cost of cut edges. Each page is a small,
independent graph, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.html_blocks import TEXT_TAGS, Page, parse_page
from tillhouse.llm.html_layout import Layout
from tillhouse.llm.min_cut import label_by_min_cut
from tillhouse.llm.tasks import make_text_udf

# Phrases typical of short boilerplate notices.
_NOTICE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|cookies|privacy policy|read more|share this|"
    r"sign up|sponsored|subscribe)\b"
)
_MAX_NOTICE_CHARS = 200
_FULL_PARAGRAPH_CHARS = 400
# Flow capacities are integers, in hundredths of log odds.
_CAPACITY_SCALE = 100
# Consecutive blocks get no adjacency edge if their lowest common ancestor is more levels up than this.
_MAX_ANCESTOR_LEVELS = 3


class BlockFeatures(NamedTuple):
    """A block's feature values, each in [0, 1]. Also used for per-feature weights in log odds."""

    bias: float
    length: float
    link_share: float
    is_running_text: float
    ends_sentence: float
    is_headline: float
    sounds_like_notice: float
    in_body: float
    in_furniture: float
    in_entry: float
    outside_landmark: float


@dataclass(frozen=True)
class ContentModel:
    """Classifier `weights` and the penalties, in log odds, for labelling connected blocks differently.

    `adjacent` is the edge weight between consecutive blocks, halved for each additional DOM level
    that separates them. `alike` is the edge weight between a block and the previous one with the
    same parent, tag and names, which bridges anything inserted between two paragraphs. The default
    weights are hand-tuned and serve as the initial values for `fit_content_model`.
    """

    weights: BlockFeatures = BlockFeatures(
        bias=-5.5,
        length=3.0,
        link_share=-4.5,
        is_running_text=1.0,
        ends_sentence=0.5,
        is_headline=4.5,
        sounds_like_notice=-3.0,
        in_body=6.0,
        in_furniture=-20.0,
        in_entry=-7.0,
        outside_landmark=-2.0,
    )
    adjacent: float = 0.5
    alike: float = 1.0


def extract_main_text(
    pages: DataFrame, model: ContentModel = ContentModel()
) -> DataFrame:
    """Replace the `html` column with `text` and `n_chars`, overwriting columns with those names.

    `text` is the article's blocks in document order, joined by single spaces, with character
    references decoded and whitespace collapsed. Pages are parsed in full regardless of size or
    nesting depth, and malformed markup is repaired much as a browser would. Null, empty and
    all-boilerplate pages yield an empty string. Ties are labelled as boilerplate. Every input row,
    including duplicates, produces one output row, and other columns pass through unchanged.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in html_batch.to_pylist()], pa.string()
        )

    text_col = make_text_udf(pages.sparkSession, extract_batch, "string")("html")
    extracted = pages.withColumn("text", text_col).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, model: ContentModel = ContentModel()) -> str:
    page = parse_page(html)
    labels = label_blocks(page, model)
    return " ".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def label_blocks(page: Page, model: ContentModel) -> list[bool]:
    """Return whether each block is on the content side of the minimum cut."""
    unary_scores = [
        round(
            _CAPACITY_SCALE
            * sum(value * weight for value, weight in zip(features, model.weights))
        )
        for features in extract_block_features(page)
    ]
    edges = (
        (src, dst, round(_CAPACITY_SCALE * weight))
        for src, dst, weight in _build_pairwise_edges(page, model)
    )
    return label_by_min_cut(unary_scores, edges)


def extract_block_features(page: Page) -> Iterator[BlockFeatures]:
    layout = Layout(page)
    for block in page.blocks:
        text = block.text
        tag = page.elements[block.element].tag
        yield BlockFeatures(
            bias=1.0,
            length=min(math.log(len(text), _FULL_PARAGRAPH_CHARS), 1.0) ** 2,
            link_share=block.link_share,
            is_running_text=tag in TEXT_TAGS,
            ends_sentence=text[-1] in '.!?…。"”',
            is_headline=block.element == layout.headline,
            sounds_like_notice=len(text) <= _MAX_NOTICE_CHARS
            and bool(_NOTICE_PATTERN.search(text.lower())),
            in_body=layout.in_body[block.element],
            in_furniture=layout.in_furniture[block.holder],
            in_entry=layout.in_entry[block.element],
            outside_landmark=layout.outside_landmark[block.element],
        )


def _build_pairwise_edges(
    page: Page, model: ContentModel
) -> Iterator[tuple[int, int, float]]:
    last_block_by_key: dict[tuple, int] = {}
    prev_ancestors: list[int] = []
    for block_idx, block in enumerate(page.blocks):
        element = page.elements[block.element]
        ancestors = [block.element]
        for _ in range(_MAX_ANCESTOR_LEVELS):
            ancestors.append(page.elements[ancestors[-1]].parent)
        for level, ancestor in enumerate(ancestors):
            if ancestor in prev_ancestors:
                distance = max(level, prev_ancestors.index(ancestor), 1) - 1
                yield block_idx - 1, block_idx, model.adjacent / 2**distance
                break
        prev_ancestors = ancestors

        if element.tag in TEXT_TAGS or element.names:
            sibling_key = (element.parent, element.tag, element.names)
            if sibling_key in last_block_by_key:
                yield last_block_by_key[sibling_key], block_idx, model.alike
            last_block_by_key[sibling_key] = block_idx
