"""Top entities for listed sites and nearest entities of listed ones, from factor vectors.

The listed rows are a query set that meets all entity vectors in blocks: every
task scores one block of entities against one chunk of queries and passes on the
best of each, and the best of these are the answer.  No pair outside a task's best
is ever a row.  Scores are added up term by term, so equal vectors have equal
scores wherever they lie, and ties are settled by name.

For nearest entities, blocks are made around pivots.  The triangle inequality
bounds how near a block can be to a query, and blocks that are farther than the
neighbours found in the query's own block are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlens.operators.mentions import ENTITY
from crawlens.session import durable, ensure_python_package

BLOCK_ROWS = 20_000  # entities scored together
CHUNK_ROWS = 500  # queries scored together
PIVOTS = 256
SLACK = 1e-7  # for rounding in distances
NEAREST = "word string, entity_type string, place int, other_word string, other_type string, similarity double"


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of all rows for all queries, in the number type of the vectors."""
    out = np.zeros((len(queries), len(rows)), queries.dtype)
    for k in range(queries.shape[1]):
        out += queries[:, k:k + 1] * rows[:, k]
    return out


def best(scores: np.ndarray, words: np.ndarray, types: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores (NaN: not a candidate), ties by word, then type."""
    places = np.flatnonzero(~np.isnan(scores))
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        places = places[scores[places] >= least]
    # Strings compare by code point, as in Spark.
    return np.array(sorted(places.tolist(), key=lambda i: (-scores[i], words[i], types[i]))[:k], int)


def _blocks(n: int, size: int) -> int:
    return max(1, -(-n // size))


def _top(found: DataFrame, by: list[str], k: int, score: str, names: list[str]) -> DataFrame:
    """The best ``k`` rows of each query, numbered in ``place``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), *names)
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def recommend_entities(user_vectors: DataFrame, entity_vectors: DataFrame, known: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities with the highest predicted counts that each listed site has not mentioned.

    ``user_vectors`` holds the listed sites (site, v), ``entity_vectors`` all
    entities (word, entity_type, v) and ``known`` the pairs (site, word,
    entity_type) that are no candidates; pairs of other sites are ignored.  Vectors
    are the float arrays of the factor model.  Returns site, place, word,
    entity_type, score, where ``score`` is exactly the model's prediction.
    """
    ensure_python_package(entity_vectors.sparkSession)
    entities, sites = durable(entity_vectors.select(*ENTITY, "v")), durable(user_vectors.select("site", "v"))
    blocks, chunks = _blocks(entities.count(), BLOCK_ROWS), _blocks(sites.count(), CHUNK_ROWS)
    block_of = F.pmod(F.xxhash64(*ENTITY), F.lit(blocks)).cast("int").alias("block")
    chunk_of = F.pmod(F.xxhash64("site"), F.lit(chunks)).cast("int").alias("chunk")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    rows = entities.select(block_of, every(chunks, "chunk"), *ENTITY, "v")
    # Each listed site meets each block with the entities of that block that it has mentioned.
    seen = (known.join(F.broadcast(sites.select("site")) if chunks == 1 else sites.select("site"), "site", "left_semi")
            .groupBy("site", block_of).agg(F.collect_set(F.struct(*ENTITY)).alias("seen")))
    asked = sites.select("site", "v", chunk_of, every(blocks, "block")).join(seen, ["site", "block"], "left")

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names, out = ["site", "word", "entity_type", "score"], []
        if not len(left) or not len(right):
            return pd.DataFrame(out, columns=names)
        words, types = left["word"].to_numpy(object), left["entity_type"].to_numpy(object)
        place = {pair: i for i, pair in enumerate(zip(words, types))}
        scores = products(np.stack(right["v"]).astype(np.float32), np.stack(left["v"]).astype(np.float32))
        for site, row, seen_here in zip(right["site"], scores, right["seen"]):
            for pair in seen_here if seen_here is not None else ():
                at = place.get((pair["word"], pair["entity_type"]))
                if at is not None:
                    row[at] = np.nan
            out += [(site, words[i], types[i], float(row[i])) for i in best(row, words, types, k)]
        return pd.DataFrame(out, columns=names)

    found = (rows.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk"))
             .applyInPandas(score, "site string, word string, entity_type string, score double"))
    return _top(found, ["site"], k, "score", ENTITY).select("site", "place", *ENTITY, "score")


def unit_vectors(entity_vectors: DataFrame) -> DataFrame:
    """Vectors scaled to length one, as doubles; those that are all zero are left out."""
    v = F.transform("v", lambda x: x.cast("double"))
    norm = lambda a: F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x))
    return (entity_vectors.select(*ENTITY, v.alias("v")).withColumn("norm", norm(F.col("v"))).where(F.col("norm") > 0)
            .select(*ENTITY, F.transform("v", lambda x: x / F.col("norm")).alias("u")))


def nearest_entities(entity_vectors: DataFrame, listed: DataFrame, k: int = 5, pivots: int = PIVOTS,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` entities whose vectors have the highest cosine with that of each listed entity.

    ``entity_vectors`` holds all entities (word, entity_type, v); ``listed``
    (word, entity_type) may repeat rows or name unknown ones, which give no rows.
    An entity is never its own neighbour.  Returns word, entity_type, place,
    other_word, other_type, similarity.  The result is exact for any choice of
    ``pivots``, which are drawn from the vectors by hash.
    """
    spark = entity_vectors.sparkSession
    ensure_python_package(spark)
    units = durable(unit_vectors(entity_vectors))
    centres = [row.u for row in units.orderBy(F.xxhash64(*ENTITY), *ENTITY).limit(pivots).select("u").collect()]
    if not centres:
        return spark.createDataFrame([], NEAREST)
    centre = np.array(centres)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                cosine = products(np.stack(part["u"]), centre)
                part["pivot"] = cosine.argmax(1).astype(np.int32)
                part["far"] = np.sqrt(np.maximum(0, 2 - 2 * cosine.max(1)))
                yield part

    placed = durable(units.mapInPandas(assign, "word string, entity_type string, u array<double>, pivot int, far double"))
    # One row for each pivot: how far its entities reach, and into how many blocks they are split.
    sizes = placed.groupBy("pivot").agg(F.max("far").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    reach = {row.pivot: row.radius for row in sizes}
    splits = F.create_map(*[F.lit(x) for row in sizes for x in (row.pivot, _blocks(row.n, block_rows))])
    split_of = F.pmod(F.xxhash64(*ENTITY), splits[F.col("pivot")]).cast("int").alias("split")
    blocks = placed.select("pivot", split_of, F.col("word").alias("other_word"), F.col("entity_type").alias("other_type"), "u")
    queries = durable(placed.join(listed.select(*ENTITY).distinct(), ENTITY).select(*ENTITY, "u", "pivot"))
    found_type = "word string, entity_type string, other_word string, other_type string, similarity double"

    def near(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names, out = ["word", "entity_type", "other_word", "other_type", "similarity"], []
        if not len(left) or not len(right):
            return pd.DataFrame(out, columns=names)
        words, types = left["other_word"].to_numpy(object), left["other_type"].to_numpy(object)
        rows = np.stack(left["u"])
        for low in range(0, len(right), CHUNK_ROWS):
            some = right.iloc[low:low + CHUNK_ROWS]
            for word, kind, row in zip(some["word"], some["entity_type"], products(np.stack(some["u"]), rows)):
                row[(words == word) & (types == kind)] = np.nan
                row = np.clip(row, -1, 1)
                out += [(word, kind, words[i], types[i], float(row[i])) for i in best(row, words, types, k)]
        return pd.DataFrame(out, columns=names)

    def ask(asked: DataFrame) -> DataFrame:
        """The best of each block that a query is to read (columns word, entity_type, u, pivot)."""
        split = asked.withColumn("split", F.explode(F.sequence(F.lit(0), splits[F.col("pivot")] - 1)))
        return blocks.groupBy("pivot", "split").cogroup(split.groupBy("pivot", "split")).applyInPandas(near, found_type)

    first = durable(_top(ask(queries), ENTITY, k, "similarity", ["other_word", "other_type"]))
    bound = first.groupBy(*ENTITY).agg(F.min("similarity").alias("least"), F.count(F.lit(1)).alias("n"))

    def further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Other pivots whose entities may be nearer than the farthest neighbour found so far."""
        pivots_left = np.array(sorted(reach))
        radius = np.array([reach[p] for p in pivots_left])
        for part in batches:
            if len(part):
                away = np.sqrt(np.maximum(0, 2 - 2 * products(np.stack(part["u"]), centre[pivots_left]))) - radius
                enough = np.where(part["n"].fillna(0) >= k, np.sqrt(np.maximum(0, 2 - 2 * part["least"].fillna(-1))), 2.0)
                wanted = (away <= enough[:, None] + SLACK) & (pivots_left != part["pivot"].to_numpy()[:, None])
                part["pivots"] = [pivots_left[row].tolist() for row in wanted]
                yield part[["word", "entity_type", "u", "pivots"]]

    others = (queries.join(bound, ENTITY, "left")
              .mapInPandas(further, "word string, entity_type string, u array<double>, pivots array<int>")
              .select(*ENTITY, "u", F.explode("pivots").alias("pivot")))
    both = first.drop("place").unionByName(ask(others))
    return (_top(both, ENTITY, k, "similarity", ["other_word", "other_type"])
            .select(*ENTITY, "place", "other_word", "other_type", "similarity"))
