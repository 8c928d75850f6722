"""Main text under common page layouts and damaged markup. All pages are made up for the tests."""

import time

import pandas as pd
import pytest

from ledgerlens.llm.html_text import main_text, text_under

TALE = "A long tale of tea and toast, told in full. " * 5
BODY = f"<p>{TALE}</p>"
TITLED = f"Tea\n\n{TALE.strip()}"


def text_of(html):
    return text_under(pd.Series([html]), pd.Series([None]))[0]


@pytest.mark.parametrize("html", [
    f"<body><form id=aspnet><div class=menu><a href=/>Home</a></div><h1>Tea</h1>{BODY}<input></form></body>",
    f'<body><header>Site</header><article><header class="entry-header"><h1>Tea</h1></header>{BODY}</article></body>',
    f'<body><div class="header">Site</div><div class=post><div class="post-header"><h1>Tea</h1></div>{BODY}</div></body>',
    f"<body><header>Site</header><main><header><h1>Tea</h1></header>{BODY}<form>Find it</form></main></body>",
])
def test_titles_and_texts_of_common_layouts(html):
    assert text_of(html) == TITLED


@pytest.mark.parametrize("section", ["<![foo[bar]]>", "<![ x>", "<![if !IE]>", "<![CDATA[x]]>", "<!x>", "<?php x ?>"])
def test_unknown_sections_are_passed_over(section):
    assert text_of(f"<h1>Tea</h1>{section}{BODY}") == TITLED
    assert isinstance(text_of(f"{BODY}{section[:-1]}"), str)


@pytest.mark.parametrize("html", ["<div>x" * 100_000, "<div class=ad>x" * 100_000 + "</div>" * 100_000,
                                  "<b>" * 100_000 + "x" + "</section>" * 100_000])
def test_deep_nesting_takes_seconds(html):
    start = time.monotonic()
    text_of(html)
    assert time.monotonic() - start < 30


def test_odd_pages(spark):
    rows = [(1, "http://a.example/1", None, "t"), (2, None, "", "t"), (3, "no url", f"<h1>Tea</h1>{BODY}", "t"),
            (4, "http://a.example/2", f"<h1>Tea</h1>{BODY}", None), (4, "http://a.example/2", f"<h1>Tea</h1>{BODY}", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    assert sorted((r["page_id"], r["text"]) for r in found.collect()) == [(1, ""), (2, ""), (3, TITLED), (4, TITLED), (4, TITLED)]
    assert main_text(pages.limit(0)).count() == 0
