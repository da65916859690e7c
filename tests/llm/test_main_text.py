"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm.main_text import composite_density, extract_main_text, with_main_text
from playmart.storage.tables import create_small_df
from tests.llm.corpora import sort_rows, generate_prose

PARAGRAPHS = [
    generate_prose(1, 80),
    "Short.",
    generate_prose(2, 60),
    generate_prose(3, 70),
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{number}">Section {number}</a></li>' for number in range(12)
)
TITLE = "A headline of ordinary length"
LONG_TEXT = generate_prose(4, 400)


@pytest.mark.parametrize(
    "layout",
    [
        f"<div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>{BODY}</div><div><ul>{LINKS}</ul>(c) 2020</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{BODY}<ul>{LINKS}</ul></table>",
        f"<nav>{LINKS}</nav><div><div><h1>{TITLE}</h1><div>{BODY}</div></div></div>",
        f"<header>{LONG_TEXT}</header><article><header><h1>{TITLE}</h1></header><div>{BODY}</div></article><aside>{LONG_TEXT}",
        f"<div class=has-sidebar><h1>{TITLE}</h1>{BODY}<div id=userComments><article><p>{LONG_TEXT}</article></div></div>",
        f"<form><div class=cookie-bar>{LONG_TEXT}</div><main><h1>{TITLE}</h1>{BODY}<p hidden>{LONG_TEXT}</main></form>",
        f"<article><h1>{TITLE}</h1><div class='ad'>{LONG_TEXT}</div>{BODY}<form><p>{LONG_TEXT}</p></form></article>",
        f"<div class='page sidebar-left'><div><h1>{TITLE}</h1>{BODY}</div><div><p>{PARAGRAPHS[0]}</div></div>",
        f"<title>x</title><script>a='</p>'<b</script><!-- <p>{LONG_TEXT} --><h1>{TITLE}</h2>{BODY}<style>p{{}}",
    ],
    ids=[
        "divs",
        "table",
        "wrapped",
        "semantic",
        "comments",
        "page-form",
        "inline-advert",
        "boxes",
        "scripts",
    ],
)
def test_extracts_article_across_layouts(layout):
    assert extract_main_text(layout) == "\n\n".join([TITLE, *PARAGRAPHS])


def test_extracts_multiple_dense_blocks():
    page = f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul></div><div>{BODY}</div>"
    assert extract_main_text(page) == "\n\n".join(PARAGRAPHS * 2)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain 1 < 2", "plain 1 < 2"),
        (f"<nav>{LINKS}</nav><footer>Only furniture</footer>", ""),
        (
            "<p>a &amp;\n\t b&#33; &lt;i&gt; un<b>bro</b>ken<br>line",
            "a & b! <i> unbroken line",
        ),
        (
            "<article><h1>Hi</h1><p><b>1<br><p>2 <a href=x>to</a></p><p title='a>b'>3<p cla",
            "Hi\n\n1\n\n2 to\n\n3",
        ),
        ("<div>" * 50_000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=[
        "empty",
        "no-markup",
        "no-article",
        "inline",
        "unclosed",
        "deep",
        "overlong-reference",
    ],
)
def test_handles_edge_case_markup(html, text):
    assert extract_main_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ p li td tr a h1 div body article <p> <a href> </a> x & ' <!-- script".split()
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert (text := extract_main_text("".join(fragments))) == text.strip()


def test_links_and_tags_lower_density():
    baseline = composite_density(500, 5, 0, 0, 0.1)
    assert (
        baseline
        > composite_density(500, 5, 100, 2, 0.1)
        > composite_density(500, 5, 500, 5, 0.1)
        == 0
    )
    assert baseline > composite_density(500, 50, 0, 0, 0.1)


def test_with_main_text_overwrites_text_for_every_row(spark):
    rows = [(1, "<p>a", "old"), (1, "<p>a", "old"), (None, None, None)]
    pages = create_small_df(spark, rows, "page_id bigint, html string, text string")
    assert sort_rows(with_main_text(pages).collect()) == [
        (1, "<p>a", "a"),
        (1, "<p>a", "a"),
        (None, None, ""),
    ]
