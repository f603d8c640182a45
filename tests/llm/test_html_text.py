"""Tests for main content extraction from synthetic HTML pages with various layouts."""

import html
import re

import pytest

from candlemill.llm import queries
from candlemill.llm.html_text import (
    LineBlockConfig,
    extract_main_text,
    extract_page_text,
)
from tests.llm.texts import (
    data_folder,
    documents,
    generate_text,
    with_conflicting_columns,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
OTHER = generate_text(3, 8)
MENU = "<ul>" + "<li><a href='/'>Section of the site</a>" * 8 + "</ul>"
STORY = f"<h1>Title</h1><p>{FIRST}<div class='ad-slot'>{OTHER}</div><p>{SECOND}</p><p>End.</p>"

LAYOUTS = {
    "marked": f"<header>{OTHER}</header><nav>{MENU}</nav><p>{OTHER}<article>{STORY}</article><footer>{OTHER}</footer>",
    "unmarked": f"<div>Site name</div><div>{MENU}</div><div>{STORY}</div><div>{MENU}</div><div>{OTHER}</div>",
    "neighbours": f"<div>{OTHER}</div><div>{STORY}</div><div><p>{OTHER}</div>",
    "boxed paragraphs": f"<div>{OTHER}</div><div><div>Title</div><div>{FIRST}</div><div>{SECOND}</div>End.</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td><p>{OTHER}</p></td></table>{OTHER}",
    "named": f"<div id=cookie-notice>{FIRST}</div><div class='has-sidebar'>{STORY}</div><div class=sidebar>{FIRST}",
    "comments": f"<main><article>{STORY}</article><section id='comments'><article>{FIRST * 3}</article></section>",
    "form": f"<article>{STORY}<form><p>{OTHER}</p><input></form><aside>{FIRST}</aside><p hidden>{OTHER}</article>",
    "page in a form": f"<form><p>{FIRST}</p><main>{STORY}<form>{OTHER}</form></main><p>{FIRST}</form>",
    "sidebar layout": f"<div class='sidebar-right'><main>{STORY}</main><div class=sidebar><article>{FIRST}</div></div>",
    "unmarked in a form": f"Skip<form><nav>{MENU}</nav><div>{STORY}</div><footer>{FIRST}</footer></form>",
    "marked in a form": f"<form>{FIRST}</form><form><p>{FIRST}</p><article>{STORY}</article><nav>{MENU}</nav></form>",
    "unmarked sidebar layout": f"<div class='sidebar-left'><div class=sidebar>{FIRST}</div><div>{STORY}</div></div>",
    "sidebar with a heading": f"<div class=sidebar><h1>About</h1><p>{FIRST}<nav>{MENU}</nav></div><div>{STORY}</div>",
    "main of a pop-up": f"<div class=modal><form><main>{FIRST}</main></form></div><div>{STORY}</div>",
    "teaser": f"<main><div>{STORY}</div><section><article><a href='/next'>{OTHER}</a></article></section></main>",
    "scripts": f"<title>{OTHER}</title><script>a='</p><p>{FIRST}'</script><!-- <p>{FIRST} -->{STORY}<style>p {{}}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == f"Title {FIRST} {SECOND} End."
    )


def test_selects_lines_between_text_density_rise_and_drop():
    lengths = [20, 0, 0, 0, 5, 0, 300, 0, 0, 7, 0, 0, 0, 60, 0, 0, 0, 90, 40]

    selected_lines = LineBlockConfig().main_lines(lengths)

    assert [lengths[line] for line in selected_lines if lengths[line]] == [
        5,
        300,
        7,
        90,
        40,
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;amp; b&#33; &lt;i&gt;\n\t &eacute;</p>", "a &amp; b! <i> é"),
        (
            "<p>in<b>line</b> <a href='x>y'>tags</a><br>break<p>block",
            "inline tags break block",
        ),
        ("1 < 2 </div></b> and 3 > 2", "1 < 2 and 3 > 2"),
        (
            "<article><header><h1>Own title</h1></header><svg/>body</article>",
            "Own title body",
        ),
        ("<p class=notice><b>left open<p>body", "body"),
        ("cut off <a href='", "cut off"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        (MENU, ""),
        (
            f"<nav>{MENU}</nav><form><h1>Sign up</h1><p>{FIRST}</p><button>Send</button></form>",
            "",
        ),
    ],
    ids=lambda value: value[:12],
)
def test_strips_markup_including_malformed_html(source, text):
    assert extract_page_text(source) == text


def test_preserves_all_rows_and_columns(spark):
    long_text = generate_text(4, 100_000)
    rows = [
        (1, None, "x"),
        (None, "", None),
        (2, "<p>a", "x"),
        (2, "<p>a", "x"),
        (3, f"<p>{long_text}", "x"),
    ]
    pages_df = with_conflicting_columns(
        documents(spark, rows, "page_id long, html string, text string")
    )

    extracted_df = extract_main_text(pages_df)

    assert extracted_df.columns == pages_df.columns
    assert [row.text for row in extracted_df.collect()] == ["", "", "a", "a", long_text]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_stored_page_text_matches_article_element(spark):
    def extract_article_text(source: str) -> str:
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    folder = data_folder("sf0.01")
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read_corpus(spark, folder, "pages").collect()
    }

    actual = queries.page_texts(spark, folder).collect()

    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
