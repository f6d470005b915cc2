"""Tests for main-text extraction from HTML. All pages in this module are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import pytest

from tests.llm.pages import MARKUP_STYLES, generate_page
from tests.llm.texts import prose, read_sample_rows
from tests.tables import to_multiset, frame, collect_row_counts, get_sample_folder
from tillhouse.llm.html_extraction import ContentModel, extract_main_text, main_text
from tillhouse.llm.min_cut import label_by_min_cut
from tillhouse.llm.queries import main_texts

FIRST, SECOND, OTHER = (prose(seed, 50) + "." for seed in range(3))
ARTICLE = f"Title {FIRST} Yes {SECOND}"
HTML_FRAGMENTS = {
    "title": "<h1>Title</h1>",
    "body": f"<p>{FIRST}</p><p>Yes</p><p>{SECOND}</p>",
    "first": FIRST,
    "second": SECOND,
    "other": OTHER,
    "links": "<ul>" + '<li><a href="/">Another page</a>' * 4 + "</ul>",
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{other}</header><nav>{links}</nav><main><article>
        <header>{title}</header>{body}<footer>Filed under news</footer></article>
        <section id="comments"><article><p>{other}<p>{other}<p>{other}</article></section></main>
        <aside><p>{other}</aside><form><label>Your address</label><button>Go</button></form>""",
    "named": """<body class="has-sidebar"><div id="cookieBanner">We use cookies.</div>
        <div class="content-sidebar-wrap"><div class="post tag-social">{title}{body}</div>
        <div class="sidebar"><p>{other}</div></div><div class="comment-list"><p>{other}</div>""",
    "unnamed": """<div class="a1">{links}</div><div class="a2"><div class="a3">{title}
        <div class="a4">{body}</div></div><div class="a5"><h3>More</h3><p>{other}{links}</div></div>
        <div class="a6">&copy; 2020 Nobody. All rights reserved.</div>""",
    "table": """<table><tr><td colspan=2><a href=/>Home</a> | <a href=/>News</a><tr><td>{links}
        <td>{title}{first}<br>Yes<br><br>{second}<tr><td>&copy; Nobody</table>""",
    "interrupted": """<article>{title}<p>{first}<div class="ad-slot"><p>{other}</div><p>Yes
        <div>Advertisement</div><p>{second}<div hidden>{other}</div>{links}</article>""",
    "sections": """<div><section>{title}<p>{first}</section><section><p>Yes<p>{second}</section>
        </div><div role="contentinfo">{other}</div>""",
    "in_a_form": "<form><div id=menu>{links}</div><div>{title}{body}</div></form>",
    "unclosed_menu": "<nav>{links}<main>{title}{body}",
}


def test_min_cut_matches_brute_force_optimum():
    rng = Random(9)
    for _ in range(300):
        gains = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]

        def score_labels(labels):
            cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
            return sum(
                gain * label for gain, label in zip(gains, labels)
            ) - cut_weight, -sum(labels)

        best_labels = max(product([False, True], repeat=7), key=score_labels)
        assert label_by_min_cut(gains, edges) == list(best_labels)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout].format(**HTML_FRAGMENTS)) == ARTICLE


@pytest.mark.parametrize("style", MARKUP_STYLES)
def test_removes_comments_and_sidebars_in_each_markup_style(style):
    for seed in range(200):
        page, article = generate_page(seed, style)
        assert main_text(page) == article


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<h2><a href="#two">Part two</a></h2>', "Part two"),
        ('<h2 id="social-history">Social history</h2>', "Social history"),
        (
            '<section id="tree-search"><h2>Tree search</h2><p>Fast.</section>',
            "Tree search Fast.",
        ),
        ("<section><h2>Related work</h2><p>None.</section>", "Related work None."),
        (
            "<section><header><h2>Part two</h2></header><p>More.</section>",
            "Part two More.",
        ),
        ('<table><tr class="header"><th>Year<tr><td>2020</table>', "Year 2020"),
        (
            "<blockquote><p>Words.<footer>Someone</footer></blockquote>",
            "Words. Someone",
        ),
        ('<pre><span class="comment"># add</span></pre>', "# add"),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part, text):
    page = f"<article><h1>Title</h1><p>{FIRST}</p>{part}<p>{SECOND}</article>"
    assert main_text(page) == f"Title {FIRST} {text} {SECOND}"


@pytest.mark.parametrize(
    "part",
    [
        '<span class="ad">Buy <b>shoes</b></span>',
        '<div> <ins class="advert"><i>Shoes</i> at half price.</ins></div>',
        '<site-box class="consent">We value your privacy.</site-box>',
        '<section id="newsletter"><h2>Newsletter</h2><p>Every Friday.</section>',
        '<section id="reader-comments"><h2>Reader comments</h2><p>Well said.</section>',
        '<section id="related-posts"><h2>Related posts</h2><p>Another story.</section>',
    ],
)
def test_removes_boilerplate_inside_article(part):
    page = f"<article><h1>Title</h1><p>{FIRST}</p>{part}<p>{SECOND}</article>"
    assert main_text(page) == f"Title {FIRST} {SECOND}"


def test_selects_container_with_most_paragraphs_when_headline_is_missing():
    page = f"<div><div>{FIRST}</div><div>{SECOND}</div></div><div><h3>More</h3><p>{OTHER}</div>"
    assert main_text(page) == f"{FIRST} {SECOND}"


def test_keeps_repeated_posts_when_page_has_no_other_content():
    posts = "".join(
        f"<div class=x><div>Name</div><p>{text}</div>" for text in (FIRST, SECOND)
    )
    assert main_text(posts) == f"Name {FIRST} Name {SECOND}"


def test_pairwise_weights_keep_block_that_classifier_alone_would_drop():
    page = f'<article><p>{FIRST}<p><a href="/">Source</a><p>{SECOND}</article>'
    assert main_text(page) == f"{FIRST} Source {SECOND}"
    assert main_text(page, ContentModel(adjacent=0, alike=0)) == f"{FIRST} {SECOND}"


def test_strips_markup_and_decodes_character_references():
    page = """<title>No</title><style>p{}</style><script>a = "</p><p>no"</script><!-- <p>no -->
        <article><p> un<b>bro</i>ken &lt;b&gt; &amp;amp; &#x1F37A;&eacute;\n\t a<br>b <![odd]>
        <p>1 < 2<svg><text>no</text></svg></span></article>"""
    assert main_text(page) == "unbroken <b> &amp; 🍺é a b 1 < 2"


def test_decodes_numeric_character_references_of_any_length():
    out_of_range, zero_padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    assert (
        main_text(f'<article><p title="{out_of_range}">{out_of_range} {zero_padded}.')
        == "\ufffd A."
    )


def test_unmatched_br_and_p_end_tags_separate_words():
    assert (
        main_text("<article><p>One</br>two</p>three</p>four.") == "One two three four."
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<article>" + "<p>Line." * 20_000) == " ".join(["Line."] * 20_000)
    assert main_text("<div><b>" * 20_000 + f"<p>{FIRST}" + "</i>" * 20_000) == FIRST


def test_returns_empty_text_for_pages_without_article(spark):
    htmls = [None, "", "<p> </p>", "<nav>Menu</nav><footer>Small print.</footer>"]
    rows = [(None, "old", page) for page in htmls] + [(1, "old", "<p>Ä 🍺.")] * 2
    result_df = extract_main_text(
        frame(spark, "page_id int, text string, html string", rows)
    )
    assert collect_row_counts(result_df) == to_multiset(
        *[(None, "", 0)] * 4, *[(1, "Ä 🍺.", 4)] * 2
    )


def test_extracts_article_element_text_from_sample_pages(spark):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    assert collect_row_counts(main_texts(spark, get_sample_folder())) == to_multiset(
        *map(build_expected_row, read_sample_rows("pages"))
    )
