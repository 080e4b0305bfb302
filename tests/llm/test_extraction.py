"""All pages and reader comments in this module are synthetic test data."""

import pytest

from skytally.llm.extraction import extract_main_text, extract_page_text
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    with_clashing_columns,
)

FIRST_PARAGRAPH = "The harbour reopened on Monday, after a week of storms. Ferries, tugs and trawlers left at dawn."
SECOND = "Repairs, the mayor said, will take until spring. Meanwhile, the old pier stays closed; so does the beach."
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))


def test_density_ratios_find_article_without_semantic_markup():
    page = f"""<div class=a><ul>{LINKS}</ul></div><div class=b>Buy boats now!</div>
        <div class=c><h2>Harbour</h2>{PARAGRAPHS}<ul><li>Tugs<li>Ferries</ul><table><tr><td>Mon<td>4</table></div>
        <div class=d><p>All rights reserved.</p></div>"""
    assert extract_page_text(page).split("\n") == [
        "Harbour",
        FIRST_PARAGRAPH,
        SECOND,
        "Tugs",
        "Ferries",
        "Mon",
        "4",
    ]


def test_removes_marked_boilerplate_even_when_longer_than_article():
    boilerplate = "".join(
        f"<{tag} {attribute}>{PARAGRAPHS * 3}</{tag}>"
        for tag, attribute in (
            *((tag, "") for tag in ("header", "aside", "form", "footer")),
            *(
                ("div", attr)
                for attr in (
                    'id="comments"',
                    "class='cookie-notice'",
                    "hidden",
                    'style="display: none"',
                )
            ),
        )
    )
    article = "<article><header><h1>Short</h1></header><p>One line</p><div class=ad>Buy!</div></article>"
    assert (
        extract_page_text(
            f'<body class="sidebar"><div class="has-sidebar">{boilerplate}{article}</div>'
        )
        == "Short\nOne line"
    )


def test_form_wrapping_whole_page_is_not_boilerplate():
    assert (
        extract_page_text(
            f"<form><nav>{LINKS}</nav><h1>Harbour</h1>{PARAGRAPHS}</form>"
        )
        == f"Harbour\n{FIRST_PARAGRAPH}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<P>caf&eacute; &amp;amp; <B>b</B>ar&#33;\n\t 1 < 2 &am<p>a<br>b",
            "café &amp; bar! 1 < 2 &am\na\nb",
        ),
        (
            '<title>No</title><script>a = "</p><p>no"</SCRIPT ><!-- <p>no --><p title="a>b">Yes<style>no',
            "Yes",
        ),
        (
            "<p>See <a href=x>this page</a>, and <svg/>others too.</p><p",
            "See this page, and others too.",
        ),
        ("bare text", "bare text"),
        (f"<ul>{LINKS}</ul>", ""),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        (
            "<p>One <span hidden>no <span>no</span> no</span>two<img hidden> three<b hidden>no<p>4",
            "One two three\n4",
        ),
        (
            f"<h2 class=section-header id=related-work>Work</h2><h2 hidden>No</h2><p>{FIRST_PARAGRAPH}",
            f"Work\n{FIRST_PARAGRAPH}",
        ),
    ],
    ids=[
        "references",
        "unseen",
        "inline",
        "bare",
        "links",
        "overlong",
        "hidden",
        "headings",
    ],
)
def test_extracts_text_from_markup(html, text):
    assert extract_page_text(html) == text


def test_handles_edge_case_and_very_long_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        PARAGRAPHS * 5000: "\n".join([FIRST_PARAGRAPH, SECOND] * 5000),
        "<div>" * 50_000 + FIRST_PARAGRAPH + "</span>" * 50_000: FIRST_PARAGRAPH,
        FIRST_PARAGRAPH + "<a b='" * 50_000: FIRST_PARAGRAPH,
    }
    rows = [(None, html) for html in expected_by_html] * 2
    result_df = extract_main_text(
        with_clashing_columns(make_documents_df(spark, rows, "page_id", "html"))
    )
    assert_same_rows(
        result_df.select("html", "text").collect(), [*expected_by_html.items()] * 2
    )
    assert_columns_preserved(result_df, replaced=())
    assert (
        extract_main_text(make_documents_df(spark, [], "page_id", "html")).collect()
        == []
    )
