import os

import pytest

from tradewind.plans import pages
from tradewind.sources.pages import NO_DATE, NO_LINK, NO_TITLE, parse_page

# Pages made up for the test.
PAGE = """<html><head><script>var s = "<article><h2>not real</h2>";</script></head><body>
<article><time datetime="2024-05-01T10:00">1 May</time>
  <h2 class="t"><a href="/posts/1">First &amp; best</a> post</h2><p>text</article>
<article><h2>No link here</h2><time>no attr</time></article>
<article><p>nothing</article>
<div class="post post__text x"> Hello <b> world </b><script>skip()</script>
  <p>Python &lt;3</p></div>
<div class="post__text">second block</div>
</body></html>"""


def test_cards_and_body():
    cards, body = parse_page(PAGE, "https://blog.test/list/")
    assert cards == [
        {"card": 1, "date": "2024-05-01T10:00", "title": "First & best post",
         "link": "https://blog.test/posts/1"},
        {"card": 2, "date": NO_DATE, "title": "No link here", "link": NO_LINK},
        {"card": 3, "date": NO_DATE, "title": NO_TITLE, "link": NO_LINK},
    ]
    assert body == "HelloworldPython <3"


def test_missing_html_and_block():
    assert parse_page(None, "https://x.test/") == ([], "")
    assert parse_page("<p>no block</p>", "https://x.test/") == ([], "")


def test_unclosed_heading_runs_to_the_end():
    cards, _ = parse_page("<article><h2><a href='a.html'>Open", "https://x.test/dir/")
    assert cards == [{"card": 1, "date": NO_DATE, "title": "Open", "link": "https://x.test/dir/a.html"}]


def test_digest_follows_links(spark):
    rows = [(1, "https://blog.test/list/", PAGE),
            (2, "https://blog.test/posts/1", '<div class="post__text">О ФОТО и дизайне</div>'),
            (3, "https://blog.test/other", '<div class="post__text">nothing</div>')]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    from tradewind.sources.pages import parse_pages
    lines = [r.line for r in pages.digest(parse_pages(df)).collect()]
    assert lines == ["2024-05-01T10:00 – First & best post – https://blog.test/posts/1"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jobs_cover_every_page(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    import pyarrow.parquet as pq
    html = pq.read_table(os.path.join(root, "pages.parquet")).to_pylist()
    texts = {r.page_id: r.body for r in pages.article_text(spark, root).collect()}
    assert texts == {r["page_id"]: parse_page(r["html"], r["url"])[1] for r in html}
    cards = pages.article_cards(spark, root).count()
    assert cards == sum(len(parse_page(r["html"], r["url"])[0]) for r in html)
    pages.keyword_digest(spark, root).collect()
