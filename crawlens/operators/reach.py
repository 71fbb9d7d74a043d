"""How many sites mention an entity over any days, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.functions.urls import url_host
from crawlens.operators.mentions import ENTITY, is_mention

PRECISION = 12  # 2^12 registers: a standard error of 1.6%; small sets are exact and small


def daily_sites(tokens: DataFrame, precision: int = PRECISION) -> DataFrame:
    """(word, entity_type, day, sites): a mergeable sketch of the sites that mention the entity on a UTC day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    mentions = tokens.where(is_mention("tag")).select("word", F.col("tag").alias("entity_type"), day.alias("day"), url_host("page_url").alias("site"))
    return mentions.groupBy(*ENTITY, "day").agg(F.hll_sketch_agg("site", precision).alias("sites"))


def rolling_reach(daily: DataFrame, days: int = 7) -> DataFrame:
    """Estimated number of distinct sites per entity in the ``days`` days that end with each day.

    Reads summaries of :func:`daily_sites` only.  Days run to the last one that any
    entity has; an entity has no row for a day if none of its days counts there.
    """
    last = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    ends = F.explode(F.sequence(F.col("day"), F.least(F.date_add("day", days - 1), last))).alias("day")
    return (daily.select(*ENTITY, ends, "sites").groupBy(*ENTITY, "day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sites")).cast("double").alias("sites_estimate")))
