"""One table of site-entity counts in which a crawl that is delivered again replaces its old part.

The table is kept in buckets of keys, and the counts of each crawl beside it.  A
delivery is compared with what its crawl brought before; only the differences are
added, and only buckets with differences are written anew.  A small manifest names
the folders that make up the table.  It is written last, so readers see a
delivery as a whole or not at all, and one that was cut short can be repeated.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.operators.mentions import KEY
from crawlens.session import durable, list_names, read_marker, write_marker

BUCKETS = 64
CHANGES = "site string, word string, entity_type string, n bigint, crawls bigint"


def _manifest(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number of the last delivery, and the folders of the buckets and of each crawl's counts."""
    versions = [int(name) for name in list_names(spark, f"{table}/_deliveries") if name.isdigit()]
    if not versions:
        return 0, {"buckets": {}, "crawls": {}}
    return max(versions), json.loads(read_marker(spark, f"{table}/_deliveries/{max(versions)}"))


def _read(spark: SparkSession, table: str, folders: list[str], schema: str = CHANGES) -> DataFrame:
    paths = [f"{table}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def delivered_counts(spark: SparkSession, table: str) -> DataFrame:
    """Per (site, word, entity_type): mentions over all crawls, and the number of crawls that mention it."""
    _, state = _manifest(spark, table)
    return _read(spark, table, sorted(state["buckets"].values())).select(*KEY, "n", F.col("crawls").cast("int").alias("crawls"))


def deliver(spark: SparkSession, table: str, crawl: str, counts: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Make ``counts`` (site, word, entity_type, n) all that ``crawl`` brings; returns the buckets written.

    ``buckets`` must stay the same for all deliveries to a table.
    """
    version, state = _manifest(spark, table)
    name = f"{version + 1:06d}-{uuid.uuid4().hex[:8]}"
    counts.select(*KEY, F.col("n").cast("bigint").alias("n"), F.lit(1).cast("bigint").alias("crawls")).write.parquet(f"{table}/crawls/{name}")
    new = _read(spark, table, [f"crawls/{name}"])
    old = _read(spark, table, [state["crawls"][crawl]] if crawl in state["crawls"] else [])
    added = lambda df: df.groupBy(*KEY).agg(F.sum("n").alias("n"), F.sum("crawls").alias("crawls"))
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int").alias("bucket")
    changes = durable(added(new.unionByName(old.select(*KEY, (-F.col("n")).alias("n"), (-F.col("crawls")).alias("crawls"))))
                      .where((F.col("n") != 0) | (F.col("crawls") != 0)).select("*", bucket))
    touched = sorted(row.bucket for row in changes.select("bucket").distinct().collect())
    if touched:
        present = _read(spark, table, [state["buckets"][str(b)] for b in touched if str(b) in state["buckets"]])
        merged = added(present.unionByName(changes.drop("bucket"))).where(F.col("crawls") > 0).select("*", bucket)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{table}/buckets/{name}")
        for b in touched:
            state["buckets"].pop(str(b), None)
        for folder in list_names(spark, f"{table}/buckets/{name}"):
            if folder.startswith("bucket="):  # a bucket that has become empty has none
                state["buckets"][folder.removeprefix("bucket=")] = f"buckets/{name}/{folder}"
    state["crawls"][crawl] = f"crawls/{name}"
    write_marker(spark, f"{table}/_deliveries/{version + 1}", json.dumps(state))
    return touched
