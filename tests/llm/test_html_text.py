"""Tests for main text extraction across layouts. All pages, even malformed ones, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    above_otsu_threshold,
    with_main_text,
)
from fleetlens.llm.queries import html_extraction
from tests.comparing import collect_dicts, read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The river rose all night, and by dawn the lower fields had turned into one wide lake."
LAST_PARAGRAPH = (
    "Nobody in the valley could remember a spring in which the water had come so early."
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{LAST_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} Yes. {LAST_PARAGRAPH}"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENT_TEXT = (
    "I have a great deal to say about this, much more than the author had. " * 9
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"<aside>{COMMENT_TEXT}</aside></article></main><footer>{COMMENT_TEXT}</footer>",
    "named": f'<div id="topNav">{MENU_HTML}</div><div class="cookie-notice">{COMMENT_TEXT}</div>'
    f'<div class="post has-sidebar">{ARTICLE_HTML}</div><div id="comments"><p>{COMMENT_TEXT}</p></div>',
    "unnamed": f"<div>{MENU_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>About us</h3><p>A small paper.</p>{MENU_HTML}</div><div>All rights reserved</div>",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div><h3>Readers</h3><p>{COMMENT_TEXT}</p></div>",
    "lead beside the body": f"{MENU_HTML}<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>"
    f"<div><p>Yes.</p><p>{LAST_PARAGRAPH}</p></div></div><div>Bye</div>",
    "generated names": f'<div class="c9ad01">{ARTICLE_HTML}<p id="top_ad2">Buy</p></div><p>{COMMENT_TEXT}</p>',
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Weather<br>Sunny</table>",
    "flat": f"<body>{MENU_HTML}<div>Buy now</div>{ARTICLE_HTML}<div>All rights reserved</div>",
    "line breaks": f"{MENU_HTML}<div>Flood<br>{FIRST_PARAGRAPH}<br>Yes.<br><br>{LAST_PARAGRAPH}</div>{MENU_HTML}<div>Bye</div>",
    "paragraphs as divs": f"{MENU_HTML}<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Bye</div>",
    "split by an advert": f'{MENU_HTML}<div><h1>Flood</h1><div class="part"><p>{FIRST_PARAGRAPH}<p>Yes.</div>'
    f'<div class="x">Buy now</div><div class="part"><p>{LAST_PARAGRAPH}</p></div></div>',
    "wrapped in a form": f"<form>{MENU_HTML}<div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "own header and nested comments": f"<article><header><h1>Flood</h1><p>By A. N. Author</p>"
    f"</header><p>{FIRST_PARAGRAPH}<p>Yes.<p>{LAST_PARAGRAPH}<article><p>{COMMENT_TEXT}</article></article>",
    "teasers": f"<article><h2>Other</h2><p>Short.</p></article><article>{ARTICLE_HTML}{MENU_HTML}</article>",
    "unseen parts": f"<title>{COMMENT_TEXT}</title><article>{ARTICLE_HTML}<script>'</p>{COMMENT_TEXT}'</script>"
    f'<!-- {COMMENT_TEXT} --><p hidden>x</p><p style="display: none">y<form>Name <input></form>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> Fish&nbsp;&amp;\n\t chips &#x1F642; un<b>break</b>able <a href=x>&lt;p&gt;</a> "
    assert extract_main_text(page) == "Fish & chips 🙂 unbreakable <p>"
    assert extract_main_text(f"a&#{'9' * 5_000};<![if x]>b") == "a\ufffdb"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = np.array([1, 0, 2, 0, 0, 90, 100, 4, 95, 80, 0, 0, 3, 0.0])
    assert not above_otsu_threshold(ratios)[7]
    assert np.flatnonzero(
        above_otsu_threshold(gaussian_smooth(ratios, 1))
    ).tolist() == [5, 6, 7, 8, 9]


TAGS = "p li td a b div article main header h1 form nav script html body br".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<![x",
    "<",
    "&#",
    " text ",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS) | st.just("word"), min_size=10, max_size=60
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav><footer>Bye</footer>",
        "plain 🙂",
        "plain 🙂",
    ]
    pages += ["<article>one</article><article>two</article>", "<div>" * 20_000 + "deep"]
    pages += [f"<article>{ARTICLE_HTML * 5_000}</article>"]
    expected = [
        "",
        "",
        "",
        "plain 🙂",
        "plain 🙂",
        "one",
        "deep",
        " ".join([ARTICLE_TEXT] * 5_000),
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "n int, html string")
    df = with_conflicting_columns(df.selectExpr("*", "7 AS text"))
    rows = collect_dicts(with_main_text(df).sort("n"))
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (t, len(t)) for t in expected
    ]
    assert_preserves_conflicting_columns(rows)
    assert with_main_text(df.limit(0)).count() == 0


def test_extracts_articles_from_sample_dataset(spark, sample_dataset):
    expected = []
    for page in read_stored_rows(sample_dataset, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        collect_sorted_tuples(html_extraction(spark, sample_dataset))
    ) == sorted(expected)
