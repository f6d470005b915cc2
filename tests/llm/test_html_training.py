"""Tests that fit the block classifier on synthetic pages and evaluate it on held-out pages."""

from __future__ import annotations

import pytest

from tests.llm.pages import MARKUP_STYLES, generate_page
from tests.llm.test_html_extraction import ARTICLE, LAYOUTS, HTML_FRAGMENTS
from tests.llm.texts import prose
from tests.tables import frame, get_sample_folder
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.html_extraction import ContentModel, main_text
from tillhouse.llm.html_training import fit_content_model


def create_pages_df(spark, htmls):
    return frame(spark, "html string, examples int", [(html, 0) for html in htmls])


def generate_page_with_promos(seed, article_tag, promo_tag):
    """Return article HTML with a short promo after each paragraph, and its promo-free text."""
    paragraphs = [prose((seed, i), 60) + "." for i in range(3)]
    promo = f"<{promo_tag}>{prose(seed, 3)}</{promo_tag}>"
    body = "".join(f"<p>{paragraph}</p>{promo}" for paragraph in paragraphs)
    return f"<{article_tag}><h1>Title</h1>{body}</{article_tag}>", " ".join(
        ["Title", *paragraphs]
    )


def test_model_trained_on_semantic_markup_generalizes_to_plain_divs(spark):
    training_pages = [
        generate_page_with_promos(seed, "article", "aside")[0] for seed in range(20)
    ]
    model = fit_content_model(create_pages_df(spark, training_pages))
    for seed in range(100, 150):
        page, article = generate_page_with_promos(seed, "div", "div")
        assert main_text(page) != article
        assert main_text(page, model) == article
    assert (
        fit_content_model(
            create_pages_df(
                spark, [None, *training_pages[::-1], *[training_pages[0]] * 50]
            )
        )
        == model
    )


@pytest.mark.parametrize(
    "htmls", [[], [None, "", "<p>No article.", "<article></article>"]]
)
def test_returns_default_weights_without_training_examples(spark, htmls):
    assert fit_content_model(create_pages_df(spark, htmls)) == ContentModel()


def test_model_trained_on_sample_pages_generalizes_to_unseen_layouts(spark):
    model = fit_content_model(read_corpus(spark, get_sample_folder(), "pages"))
    assert model != ContentModel()
    for layout in LAYOUTS.values():
        assert main_text(layout.format(**HTML_FRAGMENTS), model) == ARTICLE
    for page, article in (
        generate_page(seed, style) for style in MARKUP_STYLES for seed in range(100)
    ):
        assert main_text(page, model) == article
