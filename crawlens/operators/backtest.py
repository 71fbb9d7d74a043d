"""How well recommendations from one crawl foretell what the next one brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlens.operators.mentions import ENTITY, KEY
from crawlens.operators.numbering import number_rows


def _known(sites: DataFrame, counts: DataFrame) -> DataFrame:
    """The pairs (site, word, entity_type) of the listed sites."""
    return counts.join(sites.select("site"), "site", "left_semi").select(*KEY)


def popular_entities(sites: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities with the highest total counts that each listed site does not mention.

    A site that mentions m entities finds its ``k`` among the first m + k of all,
    so only those meet it.  Ties go by word, then type.  Returns site, place, word,
    entity_type.
    """
    totals = counts.groupBy(*ENTITY).agg(F.sum("n").alias("total"))
    ranked = number_rows(totals, [F.desc("total"), *ENTITY], "rank").select("rank", *ENTITY)
    known = _known(sites, counts)
    reach = sites.select("site").join(known.groupBy("site").agg(F.count(F.lit(1)).alias("m")), "site", "left")
    read = reach.select("site", F.explode(F.sequence(F.lit(1).cast("bigint"), F.coalesce("m", F.lit(0)) + k)).alias("rank"))
    order = Window.partitionBy("site").orderBy("rank")
    return (read.join(ranked, "rank").join(known, KEY, "left_anti")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("site", "place", *ENTITY))


def backtest(sites: DataFrame, earlier: DataFrame, later: DataFrame, recommended: DataFrame, popular: DataFrame) -> DataFrame:
    """Per listed site, how many of its candidates it mentions later, and how many of those were foretold.

    ``earlier`` and ``later`` are counts (site, word, entity_type, n), one row a
    pair; ``sites`` has distinct sites.  Candidates are the entities of ``earlier``
    that the site does not mention there.  ``recommended`` and ``popular`` hold
    distinct pairs.  Returns site, candidates, new_mentions, hits, popular_hits.
    """
    known = _known(sites, earlier)
    entities = earlier.select(*ENTITY).distinct()
    new = _known(sites, later).join(entities, ENTITY, "left_semi").join(known, KEY, "left_anti")
    marked = (new.join(recommended.select(*KEY, F.lit(1).alias("hit")), KEY, "left")
              .join(popular.select(*KEY, F.lit(1).alias("popular_hit")), KEY, "left"))
    found = marked.groupBy("site").agg(F.count(F.lit(1)).alias("new_mentions"), F.count("hit").cast("int").alias("hits"),
                                       F.count("popular_hit").cast("int").alias("popular_hits"))
    sizes = known.groupBy("site").agg(F.count(F.lit(1)).alias("m"))
    return (sites.select("site").join(sizes, "site", "left").join(found, "site", "left").na.fill(0)
            .select("site", (F.lit(entities.count()) - F.col("m")).cast("bigint").alias("candidates"), "new_mentions", "hits", "popular_hits"))
