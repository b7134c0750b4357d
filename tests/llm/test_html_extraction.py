import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymart.llm.html_extraction import extract_main_text, extract_page_text
from tallymart.llm.queries import page_texts
from tests.llm.corpus import (
    TextGenerator,
    collect_sorted_by_id,
    with_conflicting_columns,
)

TEXT_GENERATOR = TextGenerator()
FIRST, SECOND, THIRD, OTHER = (TEXT_GENERATOR.text(count) for count in (80, 60, 70, 25))
LONG_COMMENT = TEXT_GENERATOR.text(400)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = f"Title {FIRST} Short. {SECOND} {THIRD}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{TEXT_GENERATOR.text(8)}</a>' for n in range(12))
    + "</ul>"
)
MARKUP = '<p> </p> <li> <td> <tr> </div> <div> <a <svg/> <!-- <![ > " = x &# <h1> <form>'.split()

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "class names": f"""<div id="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div class="text">{BODY}</div>
        <div class="side-col"><p>{LONG_COMMENT}</p></div></div>""",
    "no hints": f"<div>{LINKS}</div><div><div>{BODY}</div><div><p>{OTHER}</p>{LINKS}</div></div><div>{OTHER}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{OTHER}</table>",
    "longer comments": f"<div>{BODY}</div><section id=comments><article><p>{LONG_COMMENT}</p></article></section>",
    "unlabelled comments": f"<article>{BODY}</article><section>{f'<div><b>Name</b><p>{OTHER}</p></div>' * 8}</section>",
    "bare comments": f"<div>{BODY}</div><div>{f'<div><p>{THIRD}</p></div>' * 12}</div>",
    "headline outside": f"<h1>Title</h1><div><p>{FIRST}<p>Short.<p>{SECOND}</div><div><p>{THIRD}</div><div>Help</div>",
    "headed comments": f"<div><div>{BODY}</div><div><h3>2 Comments</h3>{f'<p>{LONG_COMMENT}</p>' * 2}</div></div>",
    "misleading classes": f"<article class='tag-cookies social'>{BODY}</article><p id=comment-1>{LONG_COMMENT}</p>",
    "form around the page": f"<form><div class=menu>{LINKS}</div><div>{BODY}</div></form>",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>Short.<span hidden>x</span><button>Share</button></p>{LINKS}
        <form><p>{OTHER}</p></form><p>{SECOND}<script>a = "</p>"</script></p><p>{THIRD}</p>
        <footer>Tags</footer></article>""",
    "sections": f"""<article><h1>Title</h1><section><p>{FIRST}</p></section><section><p>Short.</p></section>
        <section><p>{SECOND}</p><p>{THIRD}</p></section></article><div>{OTHER}</div>""",
    "split over siblings": f"""<div><h1>Title</h1><div class=x1><p>{FIRST}</p></div><div class=x2>{LINKS}</div>
        <div class=x1><p>Short.</p></div><div class=x1><p>{SECOND}</p><p>{THIRD}</p></div></div><div>Imprint</div>""",
    "breaks": f"<div>{LINKS}</div><div>Title<br>{FIRST}<br><br>Short.<BR/>{SECOND}<br>{THIRD}</div><div>Help</div>",
    "unclosed tags": f"<div><h1>Title</h1><p><b>{FIRST}<p><span>Short.<ul><li>{SECOND}<li>{THIRD}</div><nav>{LINKS}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}</body>"
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x1F642;</p>", "a &amp; <b> é🙂"),
        (
            "<p> in<i>line</i>\n\t<a href=x title='>'>link</a> </p><p>1 < 2</p>",
            "inline link 1 < 2",
        ),
        ("<p>seen<!-- <p>unseen</p> --></p><!-- never closed", "seen"),
        ("<nav><a href=x>Home</a></nav><footer>Imprint</footer>", ""),
        ("<h2 id=related-work>Related work</h2><p>None.</p>", "Related work None."),
        ("no markup", "no markup"),
        (
            "<div><p>equal one</p></div><div><p>equal two</p></div>",
            "equal one equal two",
        ),
    ],
)
def test_extracts_text_from_small_pages(html, text):
    assert extract_page_text(html) == text


def test_handles_deeply_nested_long_and_malformed_pages():
    assert extract_page_text("<div>" * 20_000 + "deep") == "deep"
    assert extract_page_text("<article>" + "<p>word, word" * 50_000) == " ".join(
        ["word, word"] * 50_000
    )
    assert extract_page_text("<p>end" + "<a " * 100_000) == "end"
    assert extract_page_text("&#" + "9" * 5000) == "\ufffd"


@given(st.lists(st.sampled_from(MARKUP)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_article_from_each_sample_page(spark, sample):
    def extract_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        extract_article_text(page.html)
        for page in collect_sorted_by_id(spark.read.parquet(f"{sample}/pages.parquet"))
    ]
    assert [row[2:] for row in collect_sorted_by_id(page_texts(spark, sample))] == [
        (text, len(text)) for text in expected
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, "<p>é🙂</p>", ""),
        (3, "<p>é🙂</p>", ""),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    actual = [
        (row.text, row.n_chars, row.data)
        for row in collect_sorted_by_id(extract_main_text(pages))
    ]
    assert actual == [
        ("", 0, "mine"),
        ("", 0, "mine"),
        ("é🙂", 2, "mine"),
        ("é🙂", 2, "mine"),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
