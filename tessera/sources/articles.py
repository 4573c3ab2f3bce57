"""Fetched search-API pages, flattened to one row per article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import Checked
from tessera.sources.schemas import ARTICLE_PAGES


def read_article_pages_json(spark: SparkSession, path: str, one_page_per_file: bool = True) -> DataFrame:
    """Pages saved as JSON, read with the nested schema.

    By default each file holds one page document, as saved from the search API; with
    ``one_page_per_file=False`` the files hold one page per line.
    """
    return spark.read.schema(ARTICLE_PAGES).option("multiLine", one_page_per_file).json(path)


def parse_article_pages(pages: DataFrame) -> Checked:
    """Articles of pages with status 'ok': ``article_id, category, headline, body, text, published_at``.

    An article without section, fields or headline is quarantined. An id repeated on several
    pages is kept once (its copies are identical; the smallest is taken so that the choice
    is deterministic). text = headline + '. ' + body, where a null body is empty.
    """
    articles = pages.where(F.col("response.status") == "ok").select(
        "page_id", F.explode("response.results").alias("a"))
    complete = (F.col("a.sectionName").isNotNull() & F.col("a.fields").isNotNull()
                & F.col("a.fields.headline").isNotNull())
    rejects = articles.where(~complete).select("page_id", "a.*")
    body = F.coalesce(F.col("a.fields.bodyText"), F.lit(""))
    rows = articles.where(complete).select(
        F.col("a.id").alias("article_id"),
        F.struct(F.col("a.sectionName").alias("category"),
                 F.col("a.fields.headline").alias("headline"),
                 body.alias("body"),
                 F.col("a.webPublicationDate").alias("published_at")).alias("r"))
    once = rows.groupBy("article_id").agg(F.min("r").alias("r"))
    valid = once.select(
        "article_id", "r.category", "r.headline", "r.body",
        F.concat(F.col("r.headline"), F.lit(". "), F.col("r.body")).alias("text"),
        "r.published_at")
    return Checked(valid, rejects)
