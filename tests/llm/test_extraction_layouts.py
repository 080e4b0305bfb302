"""Test text extraction on common page layouts. All pages, articles and reader comments are synthetic test data."""

import random
from itertools import product

import pytest

from skytally.llm.extraction import extract_page_text

WORDS = "harbour ferry storm pier mayor spring beach tide crane cargo pilot anchor the a of and will after".split()
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

# Maps each layout name to (page template, reader comment template).
LAYOUTS = {
    "blog_theme": (
        """<header><h1>The Daily Tide</h1>{menu}</header><main><article class="post-812 category-social tag-ads">
        <header class="entry-header"><h1><a href="/812">{headline}</a></h1></header>
        <div class="entry-content">{body}</div></article><ol class="commentlist">{comments}</ol></main>
        <aside><p>{blurb}</p></aside>""",
        "<li><p>{text}</p></li>",
    ),
    "numbered_columns": (
        """{menu}<div class="row"><div class="col-md-8"><h1>{headline}</h1>{body}</div>
        <div class="col-md-4"><h3>About</h3><p>{blurb}</p></div></div><div id="comments">{comments}</div>""",
        "<p>{text}</p>",
    ),
    "camel_case_names": (
        """<div class="cookieBar"><p>{blurb}</p></div><div class="story"><div class="storyHeader"><h1>{headline}</h1>
        </div>{body}<div class="adSlot"><p>{blurb}</p></div><div id="userComments">{comments}</div></div>""",
        "<p>{text}</p>",
    ),
    "roles_and_microdata": (
        """<div role="alertdialog"><p>{blurb}</p></div><div role="main"><h1>{headline}</h1>{body}
        <div aria-hidden="true"><p>{blurb}</p></div>{comments}</div>""",
        '<div itemprop="comment"><p>{text}</p></div>',
    ),
    "comments_as_nested_articles": (
        "<nav>{menu}</nav><article><h1>{headline}</h1>{body}<section>{comments}</section></article>",
        "<article><footer>{author}</footer><p>{text}</p></article>",
    ),
    "meaningless_names": (
        """<div class="b1"><h1>The Daily Tide</h1>{menu}</div><div class="b2"><h1>{headline}</h1>{body}</div>
        <div class="b3"><p>{blurb}</p></div><div class="b4"><h3>What you said</h3>{comments}</div>""",
        '<div class="b5"><span>{author}</span><p>{text}</p></div>',
    ),
    "headline_apart_from_the_body": (
        """<div class="x">{menu}</div><div class="y comments-open"><div class="t"><h1>{headline}</h1></div>
        <div class="u">{body}</div></div><ul class="z">{comments}</ul>""",
        "<li><h5>{author}</h5><div>{text}</div></li>",
    ),
    "site_name_as_first_heading": (
        """<div class="top"><h1>The Daily Tide</h1></div><table><tr><td class="l">{menu}</td>
        <td class="m"><h2>{headline}</h2>{body}</td></tr></table><div class="r">{comments}</div>""",
        "<div><div class=who>{author}</div><div class=what>{text}</div></div>",
    ),
}


def generate_text(rng, n_sentences):
    def generate_clause():
        return " ".join(rng.choices(WORDS, k=rng.randint(6, 10)))

    return " ".join(
        f"{generate_clause().capitalize()}, {generate_clause()}."
        for _ in range(n_sentences)
    )


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "n_paragraphs, n_comments", list(product((2, 6, 40), (0, 3, 30)))
)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, n_paragraphs, n_comments):
    rng = random.Random(n_paragraphs + n_comments)
    page_template, comment_template = LAYOUTS[layout]
    paragraphs = [generate_text(rng, rng.randint(1, 5)) for _ in range(n_paragraphs)]
    comments = (
        comment_template.format(author=f"reader{n}", text=generate_text(rng, 3))
        for n in range(n_comments)
    )
    parts = {
        "body": to_html_paragraphs(paragraphs),
        "comments": "".join(comments),
        "blurb": generate_text(rng, 1),
    }
    html = page_template.format(menu=MENU, headline="Harbour reopens", **parts)
    assert extract_page_text(f"<html><body>{html}</body></html>").split("\n") == [
        "Harbour reopens",
        *paragraphs,
    ]


@pytest.mark.parametrize(
    "part",
    [
        "<section><h2>{title}</h2><p>{text}</p></section>",
        '<div class="step"><div class="label">{title}</div><p>{text}</p></div>',
        "<article><h2>{title}</h2><p>{text}</p></article>",
    ],
)
def test_repeated_article_sections_are_not_classified_as_comments(part):
    rng = random.Random(1)
    sections = [(f"Day {n}", generate_text(rng, 3)) for n in range(5)]
    body = "".join(part.format(title=title, text=text) for title, text in sections)
    expected = ["Log", *(block for section in sections for block in section)]
    assert (
        extract_page_text(f"<article><h1>Log</h1>{body}</article>").split("\n")
        == expected
    )


def test_keeps_body_when_headline_has_long_introduction():
    rng = random.Random(2)
    introduction = generate_text(rng, 3)
    body = [generate_text(rng, 2), generate_text(rng, 1)]
    page = f"<div class=a><h1>Log</h1><p>{introduction}</p></div><div class=b>{to_html_paragraphs(body)}</div>"
    assert extract_page_text(page).split("\n") == ["Log", introduction, *body]
