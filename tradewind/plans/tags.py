"""Articles and their tags: ordered tag lists and the audit that each has one main tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.sources.tables import Tables


def tag_lists(articles: DataFrame, links: DataFrame, tags: DataFrame) -> DataFrame:
    """Every article with its live tags: main ones first, then by name; newest article first.

    A repeated link gives a repeated entry, a link to no tag gives none, and
    an article without tags keeps an empty list.
    """
    named = (links.filter(~F.coalesce("deleted", F.lit(False)))
             .join(tags.select("tag_id", "name"), "tag_id")
             .select("article_id", F.struct((~F.coalesce("is_main", F.lit(False))).alias("rest"), "name", "tag_id", "is_main")
                     .alias("tag")))
    lists = named.groupBy("article_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    entries = F.transform("tags", lambda t: F.struct(t["tag_id"].alias("tag_id"), t["name"].alias("name"),
                                                     t["is_main"].alias("is_main")))
    none = F.array().cast("array<struct<tag_id:bigint,name:string,is_main:boolean>>")
    return (articles.join(lists, "article_id", "left")
            .select("article_id", "title", "published_at", F.coalesce(entries, none).alias("tags"))
            .orderBy(F.desc("published_at"), "article_id"))


def audit_main_tag(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Per article: live links, main links among them, and the verdict.

    Exactly one main tag among live links is ``ok``; none, as in an article
    without links, is ``no_main``; more than one is ``several_main``.  Links
    are counted before they are joined, however many an article has.
    """
    counts = (links.filter(~F.coalesce("deleted", F.lit(False))).groupBy("article_id")
              .agg(F.count(F.lit(1)).alias("links"), F.count_if("is_main").alias("main_links")))
    verdict = (F.when(F.col("main_links") == 1, "ok").when(F.col("main_links") == 0, "no_main")
               .otherwise("several_main"))
    return (articles.select("article_id").join(counts, "article_id", "left").fillna(0, ["links", "main_links"])
            .withColumn("verdict", verdict))


def article_tag_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every article, newest first, with its tags."""
    t = Tables(spark, root)
    return tag_lists(t.articles, t.article_tags, t.tags)


def main_tag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each article has exactly one main tag."""
    t = Tables(spark, root)
    return audit_main_tag(t.articles, t.article_tags)


MAIN_TAG_AUDIT_SQL = """
SELECT a.article_id, count(l.link_id) AS links, count(*) FILTER (WHERE l.is_main) AS main_links,
       CASE count(*) FILTER (WHERE l.is_main) WHEN 1 THEN 'ok' WHEN 0 THEN 'no_main' ELSE 'several_main' END AS verdict
FROM articles a LEFT JOIN (SELECT * FROM article_tags WHERE NOT deleted) l USING (article_id)
GROUP BY a.article_id
"""

ARTICLE_TAG_LISTS_SQL = """
SELECT a.article_id, a.title, a.published_at,
       coalesce(list({'tag_id': t.tag_id, 'name': t.name, 'is_main': l.is_main}
                     ORDER BY NOT l.is_main, encode(t.name), t.tag_id) FILTER (WHERE t.tag_id IS NOT NULL), []) AS tags
FROM articles a
LEFT JOIN (SELECT * FROM article_tags WHERE NOT deleted) l USING (article_id)
LEFT JOIN tags t USING (tag_id)
GROUP BY a.article_id, a.title, a.published_at
ORDER BY a.published_at DESC, a.article_id
"""
