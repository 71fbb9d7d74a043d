"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.session import durable


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Reattach the neighbours of each node to the smallest of them and itself."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.where("b < a")
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(smallest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("low").alias("a"), "b").distinct()
    own = smallest.select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.where("b <> low").select(F.col("low").alias("a"), "b").union(own).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(fp, group): every node of ``edges`` (a, b) with the smallest node of its component.

    Alternates two steps that hang each node's neighbours on the smallest node
    in reach, until nothing changes: the rounds grow with the logarithm of the
    longest chain, and no step gathers a node's neighbours in one place.  Each
    round is checkpointed.
    """
    def state(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = durable(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())
    before = state(current)
    while before[0]:
        current = durable(_toward_smallest(_toward_smallest(current, True), False))
        after = state(current)
        if after == before:
            break
        before = after
    return (current.select(F.col("b").alias("fp"), F.col("a").alias("group"))
            .union(current.select(F.col("a").alias("fp"), F.col("a").alias("group"))).distinct())
