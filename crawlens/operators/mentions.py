"""Entity mentions and the counts built from them.

A mention is one token tagged with an entity class; the site is the host of
the page URL.  Counts are plain aggregations, so Spark combines them on the
map side before the shuffle: a site holding a large share of all mentions is
reduced to one row per entity in every task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlens.functions.urls import url_host
from crawlens.operators.numbering import number_rows
from crawlens.schemas import ENTITY_TYPES, OUTSIDE
from crawlens.session import durable

KEY = ["site", "word", "entity_type"]
ENTITY = ["word", "entity_type"]


def is_mention(tag: Column | str = "tag") -> Column:
    """True for a token carrying an entity tag (not null, not ``O``)."""
    col = F.col(tag) if isinstance(tag, str) else tag
    return col.isNotNull() & (col != F.lit(OUTSIDE))


def entity_mentions(tokens: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per entity-tagged token: site, word, entity_type (+ ``extra``).

    Adjacent tokens are not merged; the tag is kept as stored, so case
    variants of a tag are distinct types.
    """
    cols = [url_host("page_url").alias("site"), F.col("word"),
            F.col("tag").alias("entity_type")]
    cols += [F.col(c) for c in (extra or [])]
    return tokens.where(is_mention("tag")).select(*cols)


def union_mentions(*frames: DataFrame) -> DataFrame:
    """UNION ALL of mention tables (duplicates are kept)."""
    if not frames:
        raise ValueError("union_mentions needs at least one table")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def site_entity_counts(mentions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mentions per (site, word, entity_type); a null site is its own group."""
    keys = list(by or []) + KEY
    return mentions.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def global_entity_counts(mentions: DataFrame) -> DataFrame:
    """Mentions per entity over all sites, with rank (n desc, word, type)."""
    counts = mentions.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("n"))
    return number_rows(counts, [F.col("n").desc(), F.col("word").asc(),
                                F.col("entity_type").asc()], "rank")


def label_frequencies(mentions: DataFrame) -> DataFrame:
    """Mentions per ``word:TYPE`` label, least frequent first, with rank."""
    labels = mentions.select(F.concat(F.col("word"), F.lit(":"), F.col("entity_type")).alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return number_rows(counts, [F.col("n").asc(), F.col("label").asc()], "rank")


def rank_counts(counts: DataFrame) -> DataFrame:
    """Counts numbered in output order: n desc, then site (nulls last), word, type."""
    return number_rows(counts, [F.col("n").desc(), F.col("site").asc_nulls_last(),
                                F.col("word").asc(), F.col("entity_type").asc()], "rank")


def entity_site_reach(mentions: DataFrame) -> DataFrame:
    """Per entity: distinct non-null sites and all mentions."""
    return mentions.groupBy(*ENTITY).agg(
        F.count_distinct("site").alias("sites"),
        F.count(F.lit(1)).alias("mentions"))


def approx_entity_site_reach(mentions: DataFrame, log_size: int = 12) -> DataFrame:
    """Per entity: HyperLogLog estimate of its distinct non-null sites.

    A sketch starts with a few bytes and grows to 2^``log_size`` slots, as most
    entities are on few sites.
    """
    return mentions.groupBy(*ENTITY).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("site", log_size)), F.lit(0)).cast("double").alias("sites_estimate"))


def top_entities_per_site(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most mentioned entities of each non-null site.

    ``row_number() <= k`` lets Spark insert a partial per-partition top-k
    before the shuffle, so a very large site sends only k rows per task.
    """
    w = Window.partitionBy("site").orderBy(F.col("n").desc(), F.col("word"), F.col("entity_type"))
    return (counts.where(F.col("site").isNotNull())
            .withColumn("place", F.row_number().over(w))
            .where(F.col("place") <= k)
            .select("site", F.col("place").cast("int"), "word", "entity_type", "n"))


def top_sites_per_entity(counts: DataFrame, k: int = 5, min_sites: int = 2) -> DataFrame:
    """The k sites mentioning each entity most, for entities on >= min_sites sites."""
    # Stored once: both the site count per entity and the ranking read it.
    named = durable(counts.where(F.col("site").isNotNull()))
    wide = (named.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("_sites"))
            .where(F.col("_sites") >= min_sites).select(*ENTITY))
    w = Window.partitionBy(*ENTITY).orderBy(F.col("n").desc(), F.col("site"))
    return (named.join(wide, ENTITY, "left_semi")
            .withColumn("place", F.row_number().over(w))
            .where(F.col("place") <= k)
            .select("word", "entity_type", F.col("place").cast("int"), "site", "n"))


def entity_type_conflicts(mentions: DataFrame) -> DataFrame:
    """Words carrying two or more entity types, with the most used type."""
    per_type = mentions.groupBy("word", "entity_type").agg(F.count(F.lit(1)).alias("n"))
    # min over (-n, type): most mentions first, smallest type on a tie.
    return (per_type.groupBy("word").agg(
                F.array_sort(F.collect_list("entity_type")).alias("types"),
                F.sum("n").alias("mentions"),
                F.min(F.struct((-F.col("n")).alias("neg"), F.col("entity_type").alias("t"))).alias("_top"))
            .where(F.size("types") >= 2)
            .select("word", "types", "mentions", F.col("_top.t").alias("top_type")))


def site_type_profile(tokens: DataFrame) -> DataFrame:
    """Per site: pages, mentions of each entity type, mentions per page."""
    with_site = tokens.select(url_host("page_url").alias("site"), "page_url", "fetched_at", "tag")
    type_cols = [F.sum(F.when(F.col("tag") == t, 1).otherwise(0)).cast("bigint").alias(t.lower())
                 for t in ENTITY_TYPES]
    prof = with_site.groupBy("site").agg(
        F.count_distinct("page_url", "fetched_at").alias("pages"), *type_cols)
    total = sum((F.col(t.lower()) for t in ENTITY_TYPES), F.lit(0))
    return prof.withColumn("per_page", (total / F.col("pages")).cast("double")).select(
        "site", "pages", *[t.lower() for t in ENTITY_TYPES], "per_page")


def crawl_count_delta(mentions: DataFrame, old: str, new: str) -> DataFrame:
    """Count per key in two crawls side by side; one aggregation, no join."""
    two = mentions.where(F.col("crawl").isin(old, new))
    return (two.groupBy(*KEY).agg(
                F.sum(F.when(F.col("crawl") == old, 1).otherwise(0)).cast("bigint").alias("n_old"),
                F.sum(F.when(F.col("crawl") == new, 1).otherwise(0)).cast("bigint").alias("n_new"))
            .withColumn("delta", F.col("n_new") - F.col("n_old")))


def approx_count_quantiles(counts: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the per-pair counts of each entity type.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy of the group size), however many pairs a type has.
    """
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    per_type = counts.groupBy("entity_type").agg(
        F.percentile_approx("n", q_arr, accuracy).alias("_vals"))
    zipped = F.arrays_zip(q_arr.alias("q"), F.col("_vals").alias("v"))
    return (per_type.select("entity_type", F.inline(zipped))
            .select("entity_type", F.col("q").cast("double"), F.col("v").cast("double").alias("value")))


def page_entity_cooccurrence(tokens: DataFrame, min_pages: int = 5) -> DataFrame:
    """Pages on which two entities appear together, for pairs on >= min_pages pages.

    A-priori pruning: a pair can only reach ``min_pages`` if both entities
    do, so entities on fewer pages are dropped first.  Each page's remaining
    entities are gathered into one sorted array (one shuffle by page) and the
    ordered pairs are generated from it, so the page table is neither
    computed nor shuffled twice as a self-join would.
    """
    page = ["page_url", "fetched_at"]
    # Stored once, so the tokens are read a single time for both uses below.
    page_entities = durable(tokens.where(is_mention("tag"))
                            .select(*page, F.col("word"), F.col("tag").alias("entity_type"))
                            .distinct())
    frequent = (page_entities.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("_pages"))
                .where(F.col("_pages") >= min_pages).select(*ENTITY))
    kept = page_entities.join(frequent, ENTITY, "left_semi")
    per_page = (kept.groupBy(*page)
                .agg(F.array_sort(F.collect_list(F.struct("word", "entity_type"))).alias("ents"))
                .where(F.size("ents") >= 2))
    ents = F.col("ents")
    pairs = F.flatten(F.transform(ents, lambda a, i: F.transform(
        F.slice(ents, i + 2, F.greatest(F.size(ents) - i - 1, F.lit(0))),
        lambda b: F.struct(a["word"].alias("word_a"), a["entity_type"].alias("type_a"),
                           b["word"].alias("word_b"), b["entity_type"].alias("type_b")))))
    return (per_page.select(F.inline(pairs))
            .groupBy("word_a", "type_a", "word_b", "type_b")
            .agg(F.count(F.lit(1)).alias("pages"))
            .where(F.col("pages") >= min_pages))
