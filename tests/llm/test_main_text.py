"""Test main text extraction on synthetic pages with a variety of layouts."""

import html
import re

import pytest

from tests.llm.corpus import create_documents_df, sort_rows, prose
from tests.support import read_table_rows
from zonecast.llm import queries
from zonecast.llm.main_text import extract_main_text, page_text

ARTICLE_HTML = "<h1>Title</h1><p>First <b>bo</b>ld &amp; <a href=x>linked</a>.<p>Second\n &#233;&nbsp; one"
ARTICLE_TEXT = "Title\nFirst bold & linked.\nSecond é one"
LONG_PARAGRAPH_HTML = f"<p>{prose(1, 200)}</p>"
MENU_HTML = (
    "<ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>About</a></ul>"
)


def create_pages_df(spark, rows: list[tuple]):
    """Create a DataFrame of (page_id, url, html) rows, plus unused columns to test name collisions."""
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return pages_df.unionByName(
        create_documents_df(spark, []), allowMissingColumns=True
    )


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<head><title>Site</title><style>p{{}}</style><body><nav>{LONG_PARAGRAPH_HTML}</nav><article>{ARTICLE_HTML}",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><aside>{LONG_PARAGRAPH_HTML}</aside><footer>{LONG_PARAGRAPH_HTML}",
        f"<div>{MENU_HTML}</div><div class=x>{ARTICLE_HTML}</div><div id=userComments><article>{LONG_PARAGRAPH_HTML}",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>Buy</div><form>Join</form><p hidden>No<p>",
        f"<article><p class=cookie-notice>Agree{ARTICLE_HTML}<script>'</p>'</script><!-- x -->{MENU_HTML}",
        f"<form><div class='has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>Also</div></form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    ],
)
def test_removes_boilerplate(page):
    assert page_text(page) == ARTICLE_TEXT


def test_preserves_all_article_sections():
    page = f"<article><header><h1>A</h1></header><section>{LONG_PARAGRAPH_HTML}</section><ul><li>b<li>c</ul>d<br>e"
    assert page_text(page) == f"A\n{prose(1, 200)}\nb\nc\nd\ne"


def test_host_level_vote_overrides_page_with_long_replies(spark, as_if_large):
    def build_page(seed: int, n_replies: int) -> str:
        replies = "".join(
            f"<div><p>{prose(50 + i, 30)}</div>" for i in range(n_replies)
        )
        return f"<div class='k{seed} x'><p>{prose(seed, 60)}</div><div class=y>{replies}</div>"

    urls = ["https://www.news.example/a", "HTTP://News.example:80?b"]
    rows = [(i, urls[i % 2], build_page(i, 1 if i else 9)) for i in range(8)]
    rows += [
        (i, urls[0], f"<main><p>{prose(i, 60)}</main>{build_page(1, 0)}")
        for i in (8, 9, 10)
    ]
    rows += [(11, "https://other.example/", build_page(11, 9))]
    texts = {
        row.page_id: row.text
        for row in extract_main_text(create_pages_df(spark, rows)).collect()
    }
    assert prose(11, 60) not in texts.pop(11)
    assert texts == {i: prose(i, 60) for i in range(11)}


def test_handles_many_templates_per_host(spark):
    def build_page(page_id: int) -> str:
        replies = prose(-page_id, 10 if page_id % 4 else 200)
        return f"<div class={'k' * (page_id // 4 + 1)}><p>{prose(page_id, 60)}</div><div class=y><p>{replies}"

    multi_template_url = "https://varied.example/"
    single_template_url = "https://plain.example/"
    rows = [
        (i, multi_template_url if i < 200 else single_template_url, build_page(i))
        for i in range(204)
    ]
    rows += [(204, url, f"<p>{prose(204, 60)}") for url in (multi_template_url, None)]
    rows.append(rows[0])
    actual = extract_main_text(create_pages_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, url, prose(page_id, 60)) for page_id, url, _ in rows
    )


def test_sample_pages(spark, corpus_dir):
    expected = []
    for page in read_table_rows(corpus_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = queries.page_main_texts(spark, corpus_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_edge_case_pages_and_empty_input(spark):
    cases = [
        (1, "https://a.example/", None, ""),
        (2, None, "", ""),
        (None, "no address", f"<nav>{LONG_PARAGRAPH_HTML}</nav>", ""),
        *[(3, None, ARTICLE_HTML, ARTICLE_TEXT)] * 2,
        (4, "https://a.example/", "<div>" * 20_000 + "deep</b></p>", "deep"),
        (5, "https://b.example/", "<p><i>x" * 20_000, "\n".join("x" * 20_000)),
    ]
    pages_df = create_pages_df(spark, [case[:3] for case in cases])
    expected = ((*case[:2], case[3]) for case in cases)
    assert sort_rows(extract_main_text(pages_df).collect()) == sort_rows(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
