"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of a 64-bit hash: 1 where over half of
the text's word shingles have it set.  Documents whose fingerprints differ in
at most two bits are linked, and linked documents form groups.

Candidates come from deletion-variant signatures.  Cut into two halves, two
linked fingerprints have at least one half that differs in at most one bit, so
with that bit blanked out the halves are equal.  Each distinct fingerprint is
indexed under its 2 x 32 halves with one bit blanked, and an equality join
finds those that share an entry with another.  Verification needs no pairs
either: two fingerprints differ in at most two bits exactly if some value lies
within one bit of both, so candidates are grouped by the 65 values within one
bit of them.  At most 65 distinct fingerprints can meet at a value, however
many copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens.llm.graph import components
from crawlens.llm.words import chunks
from crawlens.session import durable, ensure_python_package

HALF = 32
SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 14):
        octets = hashes[low:low + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a bigint column.

    Letters A to Z are lower-cased; a text with fewer words than a shingle is
    one shingle; one without words (null or empty) has fingerprint zero.
    """
    ensure_python_package(docs.sparkSession)
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            texts = batch.column(text).cast(pa.binary()).to_pylist()
            prints = pa.array([fingerprint(x, shingle) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0).cast("bigint")).schema)


def _flip(value: Column, bit: Column) -> Column:
    return value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))


def _blanked_halves(value: Column) -> Column:
    """The 64 index entries: a half with one bit blanked, and above it the bit's position in the whole."""
    def entry(bit: Column) -> Column:
        low = value.bitwiseAND(F.lit((1 << HALF) - 1))
        high = F.shiftrightunsigned(value, HALF)
        half = F.when(bit < HALF, low).otherwise(high)
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % HALF)
        return half.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(
            F.call_function("shiftleft", bit.cast("bigint"), F.lit(HALF)))
    return F.transform(F.sequence(F.lit(0), F.lit(2 * HALF - 1)), entry)


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the distinct values ``fp`` at most two bits apart, through shared hubs."""
    entries = prints.select("fp", F.explode(_blanked_halves(F.col("fp"))).alias("entry"))
    shared = (entries.groupBy("entry").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
              .where("low <> high").select("entry"))
    candidates = entries.join(shared, "entry", "left_semi").select("fp").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: _flip(F.col("fp"), bit))
    near = candidates.select("fp", F.explode(F.concat(F.array("fp"), flips)).alias("value"))
    met = near.groupBy("value").agg(F.collect_set("fp").alias("met")).where(F.size("met") > 1)
    return (met.select(F.array_min("met").alias("a"), F.explode("met").alias("b"))
            .where("a <> b").distinct())


def near_groups(prints: DataFrame) -> DataFrame:
    """(fp, group) for every distinct value of ``fp`` that is linked to another; ``group`` is one of its members."""
    # Each value grows to 64 index entries, so even a small table is spread over all tasks.  By a hash of
    # the value: the rows are grouped by the value itself already, so Spark would leave that step out.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return components(links(prints.select("fp").distinct().repartition(tasks, F.xxhash64("fp"))))


def label_groups(docs: DataFrame, doc_id: str = "doc_id", name: str = "fingerprint") -> DataFrame:
    """``docs`` (with fingerprints) and ``component_id``: the smallest document id of its group.

    A document linked to none is its own group.  Null ids are passed over when
    the smallest is taken; a group of null ids only has a null id.
    """
    grouped = near_groups(docs.select(F.col(name).alias("fp")))
    smallest = docs.groupBy(F.col(name).alias("fp")).agg(F.min(doc_id).alias("_own"))
    named = smallest.join(grouped, "fp", "left").withColumn("_group", F.coalesce("group", "fp"))
    groups = named.groupBy("_group").agg(F.min("_own").alias("component_id"))
    labels = named.select(F.col("fp").alias("_fp"), "_group").join(groups, "_group").drop("_group")
    return docs.join(labels, F.col(name) == F.col("_fp")).drop("_fp")


def drop_near_copies(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id (null ids last), all columns unchanged.

    Of rows that share an id within a group, one stays.
    """
    key = F.xxhash64(docs[text])
    rows = docs.select(docs[doc_id].alias("_id"), key.alias("_key"), docs[text].alias("_text"))
    prints = durable(with_fingerprints(rows, shingle, "_text", "_fp").drop("_text"))
    firsts = prints.groupBy("_fp").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("first"))
    kept = (firsts.join(near_groups(prints.select(F.col("_fp").alias("fp"))), F.col("_fp") == F.col("fp"), "left")
            .groupBy(F.coalesce("group", "_fp")).agg(F.min("first").alias("first"))
            .select(F.col("first._id").alias("_kept"), F.col("first._key").alias("_kept_key")))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[doc_id].alias("_id"), key.alias("_key"))
    return (whole.join(kept, (F.col("_key") == F.col("_kept_key")) & F.col("_id").eqNullSafe(F.col("_kept")), "left_semi")
            .dropDuplicates(["_key", "_id"]).select("row.*"))
