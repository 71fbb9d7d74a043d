"""Reports on tagged tokens: full names, trends, what sets a site apart, the text behind a count."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlens.functions.urls import url_host
from crawlens.operators.mentions import ENTITY, is_mention
from crawlens.operators.tagging import by_sentence
from crawlens.session import durable, ensure_python_package

SENTENCE = ["page_url", "fetched_at", "sent"]
DAY_US = 86400 * 10**6


def tokens_once(tokens: DataFrame) -> DataFrame:
    """One row per token position: the smallest tag (null last), then the smallest word."""
    return (by_sentence(tokens.select(*SENTENCE, "pos", "tag", "word")).groupBy(*SENTENCE, "pos")
            .agg(F.min(F.struct(F.col("tag").isNull(), "tag", "word")).alias("t"))
            .select(*SENTENCE, "pos", "t.tag", "t.word"))


def full_name_counts(tokens: DataFrame) -> DataFrame:
    """Per site: names made of neighbouring tokens with one tag, how often and on how many pages."""
    run = Window.partitionBy(*SENTENCE, "tag").orderBy("pos")
    # Neighbours with the same tag keep the same distance between position and rank.
    named = (tokens_once(tokens).where(is_mention("tag"))
             .withColumn("run", F.col("pos") - F.row_number().over(run))
             .groupBy(*SENTENCE, "tag", "run")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("parts")))
    per_page = (named.select("page_url", "fetched_at", F.array_join("parts.word", " ").alias("name"),
                             F.col("tag").alias("entity_type"))
                .groupBy("page_url", "fetched_at", "name", "entity_type").agg(F.count(F.lit(1)).alias("n")))
    return (per_page.groupBy(url_host("page_url").alias("site"), "name", "entity_type")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("pages")))


def trending_entities(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Per week and type: the k entities whose share rose most above that of all earlier weeks."""
    day = F.floor(F.unix_micros("fetched_at") / DAY_US).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
    counts = durable(tokens.where(is_mention("tag"))
                     .groupBy(monday.alias("week"), F.col("tag").alias("entity_type"), "word")
                     .agg(F.count(F.lit(1)).alias("n")))
    first_week = counts.agg(F.min("week")).first()[0]
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    totals = (counts.groupBy("week", "entity_type").agg(F.sum("n").alias("total"))
              .withColumn("total_before", F.sum("total").over(earlier("entity_type"))))
    before = F.coalesce(F.sum("n").over(earlier("entity_type", "word")), F.lit(0))
    gain = F.round(F.col("n") / F.col("total") - F.coalesce(F.col("n_before") / F.col("total_before"), F.lit(0.0)), 9)
    place = F.row_number().over(Window.partitionBy("week", "entity_type").orderBy(F.desc("gain"), "word"))
    return (counts.withColumn("n_before", before).where(F.col("week") > F.lit(first_week))
            .join(totals, ["week", "entity_type"]).withColumn("gain", gain).where("gain > 0")
            .withColumn("place", place).where(F.col("place") <= k)
            .select("week", "entity_type", "place", "word", "n", "n_before", "gain"))


def distinctive_entities(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per site: the k entities it mentions most beyond what all sites together would suggest."""
    counts = durable(counts.where(F.col("site").isNotNull()))
    everything = counts.agg(F.sum("n")).first()[0] or 0
    sites = counts.groupBy("site").agg(F.sum("n").alias("of_site"))
    entities = counts.groupBy(*ENTITY).agg(F.sum("n").alias("of_entity"))
    expected = F.col("of_site").cast("double") * F.col("of_entity") / F.lit(float(everything))
    place = F.row_number().over(Window.partitionBy("site").orderBy(F.desc("score"), *ENTITY))
    return (counts.join(sites, "site").join(entities, ENTITY).withColumn("expected", expected)
            .withColumn("score", F.round(F.col("n") * F.ln(F.col("n") / F.col("expected")), 6)).where("score > 0")
            .withColumn("place", place).where(F.col("place") <= k)
            .select("site", "place", *ENTITY, "n", "expected", "score"))


def mention_contexts(tokens: DataFrame, watched: DataFrame) -> DataFrame:
    """Each sentence that mentions a watched entity (word, entity_type), with the number of mentions.

    Only sentences in which a watched entity may occur are put together.
    """
    listed = watched.where(is_mention("entity_type")).select("word", F.col("entity_type").alias("tag")).distinct()
    candidates = tokens.join(listed, ["word", "tag"], "left_semi").select(*SENTENCE).distinct()
    once = durable(tokens_once(tokens.join(candidates, SENTENCE, "left_semi")))
    sentences = (once.groupBy(*SENTENCE).agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("parts"))
                 .select(*SENTENCE, F.array_join("parts.word", " ").alias("sentence")))
    found = once.join(listed, ["word", "tag"], "left_semi").groupBy("word", "tag", *SENTENCE).agg(
        F.count(F.lit(1)).alias("mentions"))
    return found.join(sentences, SENTENCE).select(
        "word", F.col("tag").alias("entity_type"), *SENTENCE, "mentions", "sentence")


def spelling_variants(mentions: DataFrame) -> DataFrame:
    """Entities that occur in several spellings, which differ in letter case or in how accents are encoded."""
    ensure_python_package(mentions.sparkSession)

    @F.pandas_udf("string")
    def composed(words: pd.Series) -> pd.Series:
        return words.map(lambda word: unicodedata.normalize("NFC", word), na_action="ignore")

    spellings = durable(mentions.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("n"))
                        .withColumn("entity", composed(F.lower("word"))))
    several = (spellings.groupBy("entity", "entity_type")
               .agg(F.count(F.lit(1)).alias("spellings"), F.min(F.struct(-F.col("n"), "word")).getField("word").alias("preferred"))
               .where("spellings > 1").drop("spellings"))
    return spellings.join(several, ["entity", "entity_type"]).select("entity", "entity_type", "word", "n", "preferred")
