"""Synthetic web pages in varied layouts, each paired with its ground-truth article text."""

from __future__ import annotations

from random import Random

from tests.llm.texts import prose

# Maps each page section to its semantic HTML tag and conventional CSS class.
PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "main-menu"),
    "notice": ("div", "cookie-notice"),
    "advert": ("div", "ad-slot"),
    "article": ("article", "post"),
    "text": ("div", "entry-content"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("section", "comments"),
    "comment": ("article", "comment"),
    "footer": ("footer", "site-footer"),
}
MARKUP_STYLES = ("semantic", "named", "generated", "bare", "table")


def generate_page(seed: int, style: str) -> tuple[str, str]:
    """Return a page's HTML and main text. `style` controls how descriptive the markup is."""
    rng = Random(seed)

    def make_text(min_words: int, max_words: int, suffix: str = ".") -> str:
        return prose(rng.random(), rng.randint(min_words, max_words)) + suffix

    def make_section(name: str, *content: str) -> str:
        tag, default_class = PAGE_SECTIONS[name]
        class_by_style = {
            "generated": f"c{seed}x{list(PAGE_SECTIONS).index(name)}",
            "bare": "",
            "table": "",
        }
        tag = tag if style == "semantic" else "div"
        return f'<{tag} class="{class_by_style.get(style, default_class)}">{"".join(content)}</{tag}>'

    def make_links() -> str:
        items = (
            f'<li><a href="/">{make_text(1, 4, "")}</a>'
            for _ in range(rng.randint(3, 9))
        )
        return f"<ul>{''.join(items)}</ul>"

    def maybe_include(html: str) -> str:
        return html if rng.random() < 0.6 else ""

    title = make_text(3, 8, "")
    paragraph_template = rng.choice(
        ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br><br>"]
    )
    block_specs = [(paragraph_template, 15, 90)] * 6 + [
        (paragraph_template, 1, 5),
        ("<h2>{}</h2>", 2, 5),
        ("<pre>{}</pre>", 3, 20),
    ]
    block_specs += [("<ul><li>{}</ul>", 2, 12), ("<blockquote>{}</blockquote>", 5, 30)]
    block_specs += [("<table><tr><td>{}</table>", 1, 6)]
    sampled_specs = [
        (paragraph_template, 40, 90),
        *rng.choices(block_specs, k=rng.randint(0, 12)),
    ]
    blocks = [
        (template, make_text(min_words, max_words))
        for template, min_words, max_words in sampled_specs
    ]
    body = "".join(template.format(content) for template, content in blocks)
    article = make_section(
        "article", f"<h1>{title}</h1>", rng.choice([body, make_section("text", body)])
    )

    byline = rng.choice(['<a href="/user">{}</a>', "<div>{}</div>", "<p>{}, 3 May</p>"])
    comments = (
        make_section(
            "comment", byline.format(make_text(1, 2, "")), f"<p>{make_text(5, 120)}</p>"
        )
        for _ in range(rng.randint(2, 9))
    )
    main = (
        maybe_include(make_section("advert", make_text(5, 15)))
        + article
        + maybe_include(make_section("comments", *comments))
    )
    sidebar = make_section(
        "sidebar",
        f"<h3>{make_text(1, 3, '')}</h3><p>{make_text(10, 60)}</p>",
        make_links(),
    )
    columns = rng.sample([main, maybe_include(sidebar)], 2)
    layout = (
        "<table><tr><td>{}<td>{}</table>"
        if style == "table"
        else "<div><div>{}</div>{}</div>"
    )
    html = (
        f"<title>{title} | Site</title><body>"
        + maybe_include(
            make_section("notice", make_text(10, 30), "<button>OK</button>")
        )
        + make_section(
            "header",
            maybe_include("<h1>Site</h1>"),
            maybe_include(make_text(3, 9)),
            make_section("menu", make_links()),
        )
        + layout.format(*columns)
        + make_section(
            "footer", f"<p>{make_text(5, 40)}</p>", maybe_include(make_links())
        )
    )
    return html, " ".join([title, *(content for _, content in blocks)])
