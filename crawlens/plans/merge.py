"""A running site-entity counts table that crawls are merged into one by one.

A merge writes the next version to a folder of its own and then a commit marker
``_commits/v000001`` that names the crawl and the folder, so readers only ever
see fully written versions, a merge that was cut short can be repeated, and a
crawl already recorded in a commit is not merged again.  Each merge is one aggregation over the
current version and the crawl's counts (no join), so its cost is one shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlens.operators.mentions import KEY
from crawlens.session import list_names, read_marker, write_marker

SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("crawls", T.IntegerType()),
    T.StructField("last_crawl", T.StringType()),
])


def _commits(spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
    """Number, crawl and folder of each committed version."""
    folder = f"{table}/_commits"
    out = []
    for name in list_names(spark, folder):
        if name.startswith("v") and not name.endswith(".crc"):
            crawl, _, version = (read_marker(spark, f"{folder}/{name}") or "").rpartition("\n")
            out.append((int(name[1:]), crawl, version))
    return sorted(out)


def merged_crawls(spark: SparkSession, table: str) -> list[str]:
    return [crawl for _, crawl, _ in _commits(spark, table)]


def current(spark: SparkSession, table: str) -> DataFrame:
    commits = _commits(spark, table)
    if not commits:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{table}/{commits[-1][2]}")


def merge_crawl(spark: SparkSession, table: str, crawl: str, counts: DataFrame) -> bool:
    """Upsert one crawl's counts (site, word, entity_type, n); False if already merged."""
    commits = _commits(spark, table)
    if crawl in {c for _, c, _ in commits}:
        return False
    version = (commits[-1][0] if commits else 0) + 1
    incoming = counts.select(*KEY, F.col("n").cast("bigint"), F.lit(1).alias("crawls"),
                             F.lit(crawl).alias("last_crawl"))
    merged = (current(spark, table).unionByName(incoming)
              .groupBy(*KEY).agg(F.sum("n").cast("bigint").alias("n"),
                                 F.sum("crawls").cast("int").alias("crawls"),
                                 F.max("last_crawl").alias("last_crawl")))
    folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("error").parquet(f"{table}/{folder}")
    write_marker(spark, f"{table}/_commits/v{version:06d}", f"{crawl}\n{folder}")
    return True
