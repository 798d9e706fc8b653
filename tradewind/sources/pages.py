"""Landed web pages: article cards and post text, parsed once per page.

Spark has no HTML parser and the pages are real-world markup (unclosed
tags, entities, markup inside scripts), so each page is parsed with the
standard library's ``html.parser`` inside one Arrow-batched stage.  The
stage emits both the article cards and the post text of a page, so every
page is parsed exactly once; the rest is column work in the JVM.

Card rules: one card per ``<article>`` in document order; ``date`` is the
datetime attribute of its first ``<time>``, ``title`` the stripped text of
its first ``<h2>``, ``link`` the href of the first ``<a>`` inside that
heading, resolved against the page URL.  Missing parts get placeholders.
Body rule: the text of the first ``<div>`` whose class list contains the
wanted class, every text fragment stripped and joined with no separator;
script and style text is not page text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Placeholders of a card without a date, heading or link.
NO_DATE = "Нет даты"
NO_TITLE = "Нет заголовка"
NO_LINK = "Нет ссылки"

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
_SKIP_TEXT = {"script", "style"}

CARD = T.StructType([T.StructField("card", T.LongType()), T.StructField("date", T.StringType()),
                     T.StructField("title", T.StringType()), T.StructField("link", T.StringType())])
PARSED_PAGE = T.StructType([T.StructField("page_id", T.LongType()),
                            T.StructField("url", T.StringType()),
                            T.StructField("cards", T.ArrayType(CARD)),
                            T.StructField("body", T.StringType())])


class _PageParser(HTMLParser):
    """One pass over a page; every open article records the first matching elements."""

    def __init__(self, title_tag: str, body_tag: str, body_class: str):
        super().__init__(convert_charrefs=True)
        self.title_tag, self.body_tag, self.body_class = title_tag, body_tag, body_class
        self.stack: list[str] = []
        self.cards: list[dict] = []
        self.open: list[dict] = []          # cards of the articles still open
        self.body_depth: int | None = None
        self.body_done = False
        self.body_parts: list[str] = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag not in VOID_TAGS:
            self.stack.append(tag)
            if tag in _SKIP_TEXT:
                self.skip += 1
        depth = len(self.stack)
        if tag == "article":
            card = {"depth": depth, "date": None, "time_seen": False, "title": None,
                    "heading_depth": None, "heading_seen": False, "text": [], "link": None,
                    "a_seen": False}
            self.cards.append(card)
            self.open.append(card)
        self._element(tag, attrs, depth)
        if (tag == self.body_tag and not self.body_done and self.body_depth is None
                and self.body_class in (attrs.get("class") or "").split()):
            self.body_depth = depth

    def _element(self, tag, attrs, depth):
        for card in self.open:
            if tag == "time" and not card["time_seen"]:
                card["time_seen"], card["date"] = True, attrs.get("datetime")
            if tag == "a" and card["heading_depth"] is not None and not card["a_seen"]:
                card["a_seen"], card["link"] = True, attrs.get("href")
            if tag == self.title_tag and not card["heading_seen"] and tag not in VOID_TAGS:
                card["heading_seen"], card["heading_depth"] = True, depth

    def handle_startendtag(self, tag, attrs):
        self._element(tag, dict(attrs), len(self.stack))

    def handle_endtag(self, tag):
        if tag in VOID_TAGS or tag not in self.stack:
            return
        while self.stack:
            depth = len(self.stack)
            closed = self.stack.pop()
            if closed in _SKIP_TEXT:
                self.skip -= 1
            for card in self.open:
                if card["heading_depth"] == depth:
                    card["title"] = "".join(card["text"]).strip()
                    card["heading_depth"] = None
            self.open = [c for c in self.open if c["depth"] != depth]
            if self.body_depth == depth:
                self.body_depth, self.body_done = None, True
            if closed == tag:
                break

    def handle_data(self, data):
        if self.skip:
            return
        for card in self.open:
            if card["heading_depth"] is not None:
                card["text"].append(data)
        if self.body_depth is not None:
            piece = data.strip()
            if piece:
                self.body_parts.append(piece)

    def finish(self) -> None:
        self.close()
        for card in self.open:
            if card["heading_depth"] is not None:
                card["title"] = "".join(card["text"]).strip()
        if self.body_depth is not None:
            self.body_done = True


def _absolute(url: str | None, link: str) -> str:
    """The link seen from ``url``; a link that is no valid URL stays as it is."""
    try:
        return urljoin(url or "", link)
    except ValueError:
        return link


def parse_page(html: str | None, url: str | None, title_tag: str = "h2", body_tag: str = "div",
               body_class: str = "post__text") -> tuple[list[dict], str]:
    """(cards, body) of one page; see the module docstring for the rules."""
    if html is None:
        return [], ""
    parser = _PageParser(title_tag, body_tag, body_class)
    parser.feed(html)
    parser.finish()
    cards = []
    for i, c in enumerate(parser.cards, start=1):
        link = c["link"]
        cards.append({"card": i, "date": c["date"] if c["date"] is not None else NO_DATE,
                      "title": c["title"] if c["title"] is not None else NO_TITLE,
                      "link": _absolute(url, link) if link is not None else NO_LINK})
    body = "".join(parser.body_parts) if parser.body_done else ""
    return cards, body


def parse_pages(pages: DataFrame, title_tag: str = "h2", body_tag: str = "div",
                body_class: str = "post__text") -> DataFrame:
    """(page_id, url, cards, body) for every page, one Arrow-batched parsing pass."""
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(PARSED_PAGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                cards, body = parse_page(r["html"], r["url"], title_tag, body_tag, body_class)
                rows.append({"page_id": r["page_id"], "url": r["url"], "cards": cards, "body": body})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return pages.select("page_id", "url", "html").mapInArrow(run, PARSED_PAGE)
