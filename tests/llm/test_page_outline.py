"""Tests for separating main content from boilerplate on a single page. All pages are synthetic."""

import time

import pytest

from series_lake.llm.page_outline import Outline

FIRST_PARAGRAPH = "The first paragraph of the story goes on for a while."
SECOND_PARAGRAPH = "The second has a few more words than the first, and ends here."
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Title</h1>{PARAGRAPHS}"
BOILERPLATE_HTML = "<p>" + "Words that outweigh the whole story. " * 9
LINKS = [f"<a href=/{name}/>{name}</a>" for name in ("Home", "News", "World")]

PAGES = {
    "wrapper named after its sidebar": f'<div class="layout sidebar-right"><div class=post>{ARTICLE_HTML}</div></div>',
    "titled sidebar in a wrapper": (
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><aside><h1>About</h1>{BOILERPLATE_HTML}</aside></div>"
    ),
    "titled sidebar": f"<div>{ARTICLE_HTML}</div><div class=sidebar><h1>About</h1>{BOILERPLATE_HTML}</div>",
    "titled comment": f"<div>{ARTICLE_HTML}</div><div class=comments><article><h2>Ann</h2>{BOILERPLATE_HTML}</article></div>",
    "titled notice": f"<div class=cookie-notice><h1>Cookies</h1>{BOILERPLATE_HTML}</div><div><h2>Title</h2>{PARAGRAPHS}",
    "page in a form": f"<form>Log in<table><tr><td class=menu>Menu<td>{ARTICLE_HTML}</table></form>",
    "classes of a state": f'<article class="post comments-open share-enabled">{ARTICLE_HTML}</article>',
    "header of the story": f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{PARAGRAPHS}",
    "header of the site": f"<div id=content><header><h1>Site</h1>Motto</header>{ARTICLE_HTML}</div>",
    "menu with separators": f"<div><p>{' &gt; '.join(LINKS)}</p><div>{' | '.join(LINKS)}</div>{ARTICLE_HTML}</div>",
    "menu in a table": f"<div><table><tr><td>{'<td>'.join(LINKS)}</table>{ARTICLE_HTML}</div>",
    "menu of spans": f"<div><span class=nav>Home</span> <span class=nav>News</span>{ARTICLE_HTML}</div>",
    "nested articles": f"<article>{ARTICLE_HTML}<section><article>{BOILERPLATE_HTML}</article><article>Me too</article></section>",
    "names in one word": f"<div><div class=topnav>a</div>{ARTICLE_HTML}<div id=adbox>b</div><p class=sitefooter>c</div>",
    "names in other attributes": f"<article>{ARTICLE_HTML}<p itemprop=comment>a<p aria-label=Advertisement>b",
    "classes that hide": f'<div class="hidden md:block"><a class=skip-link href=#>Skip</a>{ARTICLE_HTML}<label>Mail</label>',
    "names within a sentence": ARTICLE_HTML.replace(
        "story", "<a class=related href=x>story</a><i class=ad>Buy</i>"
    ),
    "name after a sentence": ARTICLE_HTML.replace(
        "here.", "here. <span class=share>Share</span>"
    ),
}


def extract_top_container_text(html):
    outline = Outline.of(html)
    return outline.text(
        max(outline.containers, key=lambda container: container.score).path
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_main_content(layout):
    assert (
        extract_top_container_text(PAGES[layout])
        == f"Title\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("opening", "nested", "following"),
    [
        ("<b><div>", "<i>", "</b>"),
        ("<li><ul>", "<b>", "<li></li>"),
        ("<p><svg>", "<div>", ""),
        ("", "<nav><main>", ""),
    ],
)
def test_deep_nesting_does_not_take_quadratic_time(opening, nested, following):
    start_time = time.process_time()
    Outline.of(opening + nested * 30_000 + following * 30_000)
    assert time.process_time() - start_time < 10
