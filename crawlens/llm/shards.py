"""Stable shards by jump consistent hashing, without a ring table.

A key starts in shard 0 and jumps ahead to ever larger shard numbers; its shard
is the last one reached that exists.  Where it jumps depends on the key alone,
so when shards are appended a key either stays or moves to a new shard, and
only the share that the new shards need moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of a shard that are numbered side by side.
SLICES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of ``key``, of any type; null keys share one shard.

    Every jump leads at least one shard further, so ``shards`` steps suffice.
    """
    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))  # in (0, 1]
        ahead = F.least(F.floor((at["ahead"] + 1) / draw), F.lit(shards)).cast("int")
        return F.when(at["ahead"] < shards, F.struct(at["ahead"].alias("here"), ahead.alias("ahead"))).otherwise(at)

    start = F.struct(F.lit(0).alias("here"), F.lit(0).alias("ahead"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["here"])


def number_slots(rows: DataFrame, shard: str, key: str, name: str = "slot") -> DataFrame:
    """``rows`` with a gapless position in their shard, from 0.

    A shard is numbered in slices by hash of the key, each shifted by the rows
    of the slices before it, so no task sorts a whole shard.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(SLICES)))
    sizes = sliced.groupBy(F.col(shard).alias("_shard"), F.col("_slice").alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(shard, "_slice").orderBy(*[c for c in rows.columns])
    return (sliced.withColumn("_row", F.row_number().over(within))
            .join(offsets, (F.col(shard) == F.col("_shard")) & (F.col("_slice") == F.col("_part")))
            .withColumn(name, (F.col("_before") + F.col("_row") - 1).cast("bigint"))
            .drop("_slice", "_shard", "_part", "_n", "_before", "_row"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row; rows with equal keys share a shard."""
    return docs.withColumn(name, jump_shard(docs[key], shards))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", name: str = "shard",
                 files: int = 8) -> None:
    """Write ``docs`` as one Parquet folder per shard, each of up to ``files`` files.

    Several tasks share a shard, so a large shard needs no large task.
    """
    spread = F.pmod(F.xxhash64(key, F.lit("file")), F.lit(files))
    (assign_shards(docs, shards, key, name).repartition(shards * files, name, spread)
     .write.partitionBy(name).parquet(path))
