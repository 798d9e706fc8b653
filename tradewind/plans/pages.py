"""Article cards, post text and the keyword digest over landed web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import new_run_dir
from tradewind.sources.pages import parse_pages
from tradewind.sources.tables import read_table

# Keywords the digest looks for in article bodies (lower case).
DIGEST_KEYWORDS = ("дизайн", "фото", "web", "python")


def parsed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page parsed once and stored in the run folder."""
    out = new_run_dir(spark, "parsed_pages")
    parse_pages(read_table(spark, root, "pages")).write.parquet(out)
    return spark.read.parquet(out)


def cards_of(parsed: DataFrame) -> DataFrame:
    return parsed.select("page_id", F.explode("cards").alias("c")).select("page_id", "c.*")


def article_cards(spark: SparkSession, root: str) -> DataFrame:
    """One card per article element of every page: date, heading text and link."""
    return cards_of(parsed_pages(spark, root))


def article_text(spark: SparkSession, root: str) -> DataFrame:
    """The post text of every page ('' when it has none)."""
    return parsed_pages(spark, root).select("page_id", "url", "body")


def keyword_matches(body: F.Column, keywords: tuple[str, ...]) -> F.Column:
    """True when the lower-cased body contains any keyword."""
    folded = F.lower(body)
    return F.exists(F.array(*[F.lit(k.lower()) for k in keywords]), lambda k: folded.contains(k))


def digest(parsed: DataFrame, keywords: tuple[str, ...] = DIGEST_KEYWORDS) -> DataFrame:
    """Cards whose linked page body mentions a keyword, as 'date – title – link'.

    A card's link is matched to a page by exact URL (the smallest page id
    when a URL repeats); an unmatched link has an empty body.  Titles are
    not searched.
    """
    bodies = (parsed.groupBy("url").agg(F.min(F.struct("page_id", "body")).body.alias("_body"))
              .withColumnRenamed("url", "link"))
    cards = cards_of(parsed).join(bodies, "link", "left")
    kept = cards.filter(keyword_matches(F.coalesce("_body", F.lit("")), keywords))
    return kept.select("page_id", "card",
                       F.concat_ws(" – ", "date", "title", "link").alias("line"))


def keyword_digest(spark: SparkSession, root: str) -> DataFrame:
    """Digest lines of cards whose linked article mentions design, photo, web or Python."""
    return digest(parsed_pages(spark, root))
