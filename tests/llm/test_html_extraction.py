"""Tests for main text extraction from HTML. All pages here are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq

from series_lake.llm import queries
from series_lake.llm.html_extraction import extract_main_text, select_host_paths
from series_lake.llm.page_outline import Outline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

LAYOUTS = {
    """<html><head><title>t</title><script>var a = "</p><p>x";</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookieNotice">We use cookies</div>
    <main><article class="post tag-social"><header><h1>A &amp; B</h1></header>
    <p>One   <b>bo</b>ld<br>line&#33;<p>Two <a href="/x">links</a><!-- no --> <span hidden>x</span>
    <div class="ad-slot">Buy</div><ul><li>a<li>b</ul><form><label>Mail</label></form>
    <ul><li><a href="1">r</a><li><a href="2">s</a><li><a href="3">t</a></ul><footer>Tags</footer></article>
    <section id="comments"><article><p>A very long comment that goes on and on and on and on and on.</article>
    </section></main><aside>More</aside><footer>Legal</footer>""": "A & B\n\nOne bold line!\n\nTwo links\n\na\n\nb",
    "<form><div class=layout-sidebar><main><p>Wrapped</main></div></form>": "Wrapped",
    "<div class=ad>Unclosed advert<article><h1>Title</h1><p>Body": "Title\n\nBody",
    "<div><h1>Title</h1></div><div class=story><p>The whole story</div>": "Title\n\nThe whole story",
    "<table><tr><td class=menu>Menu<td>Cell text<p>More</table>": "Cell text\n\nMore",
    "<article><p>1 &lt; 2 < 3<![if x]> &am</p><pre><span class=comment># kept</span></pre>": "1 < 2 < 3 &am\n\n# kept",
    "<P title='a>b' CLASS=x>Up<svg/>per<STYLE>p>b{}</style ><!--> case</P><!-- never closed": "Upper case",
    "bare 😀 text": "bare 😀 text",
    "<nav>Only a menu</nav>": "",
}


def pages(spark, rows):
    return make_df(spark, rows, queries.PAGES_SCHEMA).repartition(3)


def make_forum_page(page_number, article, comments):
    return f'<div class="box n{page_number}"><p>{article}</div><div class="talk"><p>{comments}</div>'


def test_extracts_main_text_from_pages_without_host(spark):
    result = extract_main_text(pages(spark, [(0, None, page) for page in LAYOUTS]))
    assert {row.html: row.text for row in result.collect()} == LAYOUTS


def test_host_path_overrides_page_with_comments_longer_than_article(spark):
    outlier = make_forum_page(99, "Short story", prose(0, 200, 200))
    rows = [
        (i, f"https://user@News.example:80/{i}", make_forum_page(i, prose(i, 90), "hi"))
        for i in range(5)
    ]
    rows += [(5, "news.example/a?b", outlier), (6, "http://other.example/", outlier)]
    rows += [(7, "//news.example#x", make_forum_page(7, "", "chatter"))]
    rows += [(8, "http://news.example/", "<section>Other layout")]
    texts = {
        row.page_id: row.text
        for row in extract_main_text(pages(spark, rows), min_share=0.3).collect()
    }
    assert [texts[i] for i in range(5, 9)] == [
        "Short story",
        prose(0, 200, 200),
        "",
        "Other layout",
    ]
    assert dict(select_host_paths(pages(spark, rows), 0.2).collect())[
        "news.example"
    ] == ["body>div.box.*", "body>div.talk"]


def test_vote_ties_are_broken_by_path_sort_order(spark):
    rows = [(1, "http://a.example", make_forum_page(1, "long " * 20, "x"))]
    rows += [(2, "http://a.example", make_forum_page(2, "y", "long " * 20))]
    assert (
        extract_main_text(pages(spark, rows)).filter("page_id = 2").first().text == "y"
    )


def test_query_returns_article_text(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, str(data_root / "sf0.1")).drop("path"), expected
    )


def test_parses_malformed_html_without_errors():
    rng = random.Random(0)
    tags = (
        "p div article main h1 h2 a ul li td tr table nav form script svg b br".split()
    )
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "<a href>",
    ]
    fragments += [
        "<",
        "<!",
        "<![x",
        "<?",
        "&#",
        "&#x110000;",
        f"&#{'9' * 5000};",
        "text ",
    ]
    for _ in range(2000):
        outline = Outline.of("".join(rng.choices(fragments, k=40)))
        for container in outline.containers:
            assert all(
                block == block.strip()
                for block in outline.text(container.path).split("\n\n")
            )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    nested_html = "<div>" * 30_000 + "deep" + "<a " * 100_000
    long_html = "<article>" + "<p><b>word<br>" * 30_000
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "::", "<p>x"),
        (1, "::", "<p>x"),
        (2, "a", nested_html),
        (3, "b", long_html),
    ]
    result = extract_main_text(with_conflicting_columns(pages(spark, rows))).collect()
    expected = [
        (None, ""),
        (1, ""),
        (1, "x"),
        (1, "x"),
        (2, "deep"),
        (3, "\n\n".join(["word"] * 30_000)),
    ]
    assert_same_rows([(row.page_id, row.text) for row in result], expected)
    assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
