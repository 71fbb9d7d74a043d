"""Text that a site repeats on most of its pages: menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens.functions.urls import url_host

# What separates blocks: comments, scripts and styles with their content, and all other tags; unclosed ones run to the end.
MARKUP = (r"(?s)<!--.*?(?:-->|\z)|(?i:<(script|style)(?=[\s/>]|\z).*?(?:</\1(?=[\s/>]|\z)[^>]*+>?|\z))"
          r"|<[A-Za-z/!][^>]*+>?")
WHITE = r"[\x09-\x0D\x20]+"
LEAST_PAGES = 3
SPLITS = 32  # one site may hold a great part of all pages, so each site's pages are joined in so many groups


def text_blocks(html: Column) -> Column:
    """The non-empty texts between markup, white space collapsed; character references stay."""
    plain = F.transform(F.split(html, MARKUP), lambda block: F.trim(F.regexp_replace(block, WHITE, " ")))
    return F.filter(plain, lambda block: block != "")


def remove_templates(pages: DataFrame, keys: list[str], least: int = LEAST_PAGES) -> DataFrame:
    """Pages (``keys``, url, html) without the blocks that stand on over half of their site's pages, ``least`` or more.

    Returns keys, site, ``blocks`` (how many), ``removed`` and ``text``, the other
    blocks joined by line feeds.  Pages whose URL has no host keep all blocks; a
    null html has none.
    """
    split = pages.select(*keys, url_host("url").alias("site"), F.coalesce(text_blocks(F.col("html")), F.array().cast("array<string>")).alias("found"))
    named = split.where(F.col("site").isNotNull())
    sizes = named.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    seen = (named.select("site", F.explode(F.array_distinct(F.transform("found", F.md5))).alias("block"))
            .groupBy("site", "block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    # At most twice as many blocks of a site can do so as its average page has.
    repeated = (seen.join(sizes, "site").where(2 * F.col("n") > F.col("pages"))
                .groupBy("site").agg(F.collect_list("block").alias("template"))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1)))))
    part = F.pmod(F.xxhash64(*keys), F.lit(SPLITS)).cast("int")
    joined = split.withColumn("part", part).join(repeated, ["site", "part"], "left")
    kept = F.when(F.col("template").isNull(), F.col("found")).otherwise(
        F.filter("found", lambda block: ~F.array_contains("template", F.md5(block))))
    return joined.withColumn("kept", kept).select(
        *keys, "site", F.size("found").cast("bigint").alias("blocks"), (F.size("found") - F.size("kept")).cast("bigint").alias("removed"),
        F.array_join("kept", "\n").alias("text"))
