"""Site-by-entity factor model: dictionaries, ratings, ALS fit and scoring.

Sites are users and entities ``(word, entity_type)`` are items; the mention
count is an explicit rating.  Ids are dense, collision-free ints assigned by
:func:`crawlens.operators.numbering.dense_ids`; they never appear in outputs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from crawlens.operators.mentions import ENTITY, KEY
from crawlens.operators.numbering import dense_ids
from crawlens.session import ensure_checkpoint_dir, ensure_python_package

RANK = 10
ITERATIONS = 20
REG = 1.0
SEED = 20161
# Blocks per side of the factorization.  They are part of what makes a fit
# repeatable, so they depend neither on the cluster nor on the data; pass more
# for a crawl of many billions of pairs.
BLOCKS = 16


def site_index(counts: DataFrame) -> DataFrame:
    """Distinct non-null sites with ids 0..n-1.

    Takes counts (or mentions); counts are far smaller than the mentions
    they summarise, so the dictionaries never re-read the token table.
    """
    return dense_ids(counts.where(F.col("site").isNotNull()), ["site"], "site_id")


def entity_index(counts: DataFrame) -> DataFrame:
    """Distinct entities mentioned on named sites, with ids 0..n-1."""
    return dense_ids(counts.where(F.col("site").isNotNull()), ENTITY, "entity_id")


def ratings(counts: DataFrame, sites: DataFrame, entities: DataFrame) -> DataFrame:
    """Counts with site and entity ids; pairs with a null site are left out.

    Both joins are shuffle joins on the dictionary keys unless adaptive
    execution measures a dictionary small enough to broadcast; skewed sites
    are split by the adaptive skew-join handling.
    """
    named = counts.where(F.col("site").isNotNull())
    return (named.join(sites, "site").join(entities, ENTITY)
            .select(*KEY, "site_id", "entity_id", F.col("n").cast("double").alias("rating")))


def als(rank: int = RANK, iterations: int = ITERATIONS, reg: float = REG,
        seed: int = SEED, blocks: int = BLOCKS) -> ALS:
    """Explicit-feedback ALS with fixed seed and block counts (repeatable)."""
    return ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed,
               implicitPrefs=False, nonnegative=False,
               numUserBlocks=blocks, numItemBlocks=blocks,
               userCol="site_id", itemCol="entity_id", ratingCol="rating",
               checkpointInterval=5)


def fit(rated: DataFrame, **params) -> ALSModel | None:
    """Fit ALS; ``None`` when there are no ratings."""
    ensure_checkpoint_dir(rated.sparkSession)
    if rated.isEmpty():
        return None
    return als(**params).fit(rated)


def score(model: ALSModel | None, rated: DataFrame, drop_unknown: bool = False) -> DataFrame:
    """Predictions for the given pairs (a ``prediction`` double column)."""
    if model is None:
        return rated.withColumn("prediction", F.lit(None).cast("double")).limit(0)
    if drop_unknown:
        model.setColdStartStrategy("drop")
    else:
        model.setColdStartStrategy("nan")
    return model.transform(rated).withColumn("prediction", F.col("prediction").cast("double"))


def mse(scored: DataFrame, actual: str = "rating") -> DataFrame:
    """One row: pairs and mean of (actual - prediction)^2 (null when empty)."""
    err = F.pow(F.col(actual) - F.col("prediction"), 2)
    return scored.agg(F.count(F.lit(1)).alias("pairs"), F.avg(err).cast("double").alias("mse"))


def objective(model: ALSModel, rated: DataFrame, reg: float = REG) -> DataFrame:
    """Squared error plus the weighted-lambda penalty that ALS minimises.

    Spark's ALS scales each factor's penalty by its number of ratings, so the
    objective is SSE + reg * (sum_u n_u |u|^2 + sum_i n_i |v_i|^2).
    """
    sq = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    users = model.userFactors.select(F.col("id").alias("site_id"), sq.alias("_u"))
    items = model.itemFactors.select(F.col("id").alias("entity_id"), sq.alias("_v"))
    scored = score(model, rated)
    # Each rating carries the squared norms of its two factors; summing them
    # per rating gives n_u |u|^2 and n_i |v|^2 without a second aggregation.
    per_pair = scored.join(users, "site_id").join(items, "entity_id")
    return per_pair.agg(
        F.sum(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("sse"),
        F.sum(F.col("_u") + F.col("_v")).alias("penalty"),
        F.count(F.lit(1)).alias("pairs"),
    ).select("pairs", (F.col("sse") / F.col("pairs")).alias("mse"),
             (F.col("sse") + F.lit(reg) * F.col("penalty")).alias("objective"))


def holdout_split(rated: DataFrame, share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Adds boolean ``is_test``: a seeded hash of the pair key puts ~share in test."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY]), F.lit(10000))
    return rated.withColumn("is_test", bucket < F.lit(int(round(share * 10000))))


@F.pandas_udf(ArrayType(DoubleType()))
def _solve(products: pd.Series, targets: pd.Series, weight: pd.Series) -> pd.Series:
    """Least-squares vector of each row from its upper triangle of products."""
    out = []
    for upper, target, w in zip(products, targets, weight):
        gram = np.zeros((len(target), len(target)))
        gram[np.triu_indices(len(target))] = upper
        gram += np.triu(gram, 1).T + w * np.eye(len(target))
        out.append(np.linalg.solve(gram, target))
    return pd.Series(out, dtype=object)


def score_new_sites(model: ALSModel, entities: DataFrame, counts: DataFrame, reg: float = REG) -> DataFrame:
    """Predictions for sites outside the model, whose entity vectors stay as they are.

    ``entities`` is the model's dictionary; ``counts`` holds the new sites'
    counts, of which those of unknown entities are left out.  A site's vector
    solves the same regularized least squares as in the fit.  Its products are
    summed before the shuffle, so a very large site is no heavier than others.
    """
    ensure_python_package(counts.sparkSession)
    vectors = (model.itemFactors.withColumnRenamed("id", "entity_id").join(entities, "entity_id")
               .select(*ENTITY, F.col("features").cast("array<double>").alias("v")))
    pairs = counts.join(vectors, ENTITY)
    v = [F.get("v", F.lit(i)) for i in range(model.rank)]
    sites = (pairs.groupBy("site").agg(
        F.array(*[F.sum(v[i] * v[j]) for i in range(model.rank) for j in range(i, model.rank)]).alias("products"),
        F.array(*[F.sum(x * F.col("n")) for x in v]).alias("targets"), (F.count(F.lit(1)) * F.lit(reg)).alias("weight"))
        .select("site", _solve("products", "targets", "weight").alias("u")))
    product = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return pairs.join(sites, "site").select(*KEY, "n", product.alias("prediction"))


def site_vectors(model: ALSModel, sites: DataFrame) -> DataFrame:
    """(site, v): the factor vectors of ``sites`` (site, site_id)."""
    return model.userFactors.withColumnRenamed("id", "site_id").join(sites, "site_id").select("site", F.col("features").alias("v"))


def entity_vectors(model: ALSModel, entities: DataFrame) -> DataFrame:
    """(word, entity_type, v): the factor vectors of ``entities`` (word, entity_type, entity_id)."""
    return (model.itemFactors.withColumnRenamed("id", "entity_id").join(entities, "entity_id")
            .select(*ENTITY, F.col("features").alias("v")))


def save_model(model: ALSModel, sites: DataFrame, entities: DataFrame, path: str) -> None:
    """Saves the factors and, beside them, both dictionaries as Parquet."""
    model.write().overwrite().save(f"{path}/model")
    sites.write.mode("overwrite").parquet(f"{path}/sites")
    entities.write.mode("overwrite").parquet(f"{path}/entities")


def load_model(spark, path: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    model = ALSModel.load(f"{path}/model")
    sites = spark.read.parquet(f"{path}/sites")
    entities = spark.read.parquet(f"{path}/entities")
    return model, sites, entities
