"""Questions that many documents ask about hashed items, answered once for the whole corpus.

Documents are dealt onto shelves of a few megabytes.  A shelf asks about each
distinct hash once, whatever number of its documents or copies hold it, and the
questions travel as packed arrays, dealt by leading hash bits into buckets.  A
bucket sees what all shelves say about its hashes and replies with one array
for each shelf, in the order asked.  As a shelf always asks the same, the reply
needs no hashes.  An item found in every document thus costs one entry for each
shelf, never one for each document.

Every shelf writes one row for every bucket.  Shelves therefore grow with the
square root of the corpus, which keeps these rows in proportion to its size: one
for each ``ROW_BYTES`` of text or fewer (shelves of 160 MB for 100 TB).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHELF_BYTES = 8 << 20  # at least
ROW_BYTES = 256


class Shelved(NamedTuple):
    """Documents with a ``shelf`` column, and the bits that name a bucket (two to that power, at least one for each shelf)."""

    docs: DataFrame
    bits: int


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then all second bytes and so on: small ones compress to little more than a byte."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(parts: list[bytes], kind: str) -> np.ndarray:
    """The numbers of all ``parts`` in order."""
    width = np.dtype(kind).itemsize
    out = np.empty((sum(map(len, parts)) // width, width), np.uint8)
    at = 0
    for part in parts:
        n = len(part) // width
        out[at:at + n] = np.frombuffer(part, np.uint8).reshape(width, n).T
        at += n
    return out.view(kind).ravel()


def put_on_shelves(docs: DataFrame, text: str = "text") -> Shelved:
    """Deal rows by a hash of all their columns; the number of shelves follows the size of the texts."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shelves = int(size // max(SHELF_BYTES, math.isqrt(ROW_BYTES * size))) + 1
    return Shelved(docs.withColumn("shelf", F.pmod(F.xxhash64(*docs.columns), F.lit(shelves)).cast("int")),
                   (shelves - 1).bit_length())


def ask(shelved: Shelved, question: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], replies: DataFrame | None,
        width: int = 8) -> DataFrame:
    """Each shelf's questions: ``question(shelf's rows, earlier replies)`` gives hashes in order, and a value for each.

    ``width`` bytes of a hash are sent beside the bits that name its bucket.  A
    question may return numbers as a third array, which are then sent instead: items
    that a bucket must see together share a hash.
    """
    bits = shelved.bits

    def packed(key, rows: pa.Table, earlier: pa.Table | None = None) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"shelf": [], "bucket": [], "hashes": [], "values": []}, schema=schema)
        hashes, values, *items = question(rows, earlier)
        ends = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange(1, 1 << bits).astype(np.uint64)) if bits else []
        cuts = [0, *ends, len(hashes)]
        short = (items[0] if items else (hashes << np.uint64(bits)) >> np.uint64(64 - 8 * width)).astype(f"u{width}")
        pairs = list(zip(cuts, cuts[1:]))
        return pa.table({"shelf": [rows["shelf"][0].as_py()] * len(pairs), "bucket": range(len(pairs)),
                         "hashes": [_packed(short[a:b]) for a, b in pairs],
                         "values": [_packed(values[a:b]) for a, b in pairs]}, schema=schema)

    schema = pa.schema([("shelf", pa.int32()), ("bucket", pa.int32()), ("hashes", pa.binary()), ("values", pa.binary())])
    spark_schema = "shelf int, bucket int, hashes binary, values binary"
    if replies is None:
        return shelved.docs.groupBy("shelf").applyInArrow(lambda rows: packed(None, rows), spark_schema)
    return shelved.docs.groupBy("shelf").cogroup(replies.groupBy("shelf")).applyInArrow(
        lambda rows, earlier: packed(None, rows, earlier), spark_schema)


def settle(questions: DataFrame, kind: str, answer: Callable, width: int = 8, topic: int = 0, named: bool = False) -> DataFrame:
    """Replies to ``questions``: ``answer(values, starts)`` for entries sorted by hash gives an answer for each entry.

    ``starts`` marks where a new hash begins; ``kind`` is the values' numpy type.
    ``answer`` also returns two numbers about the bucket, which each shelf gets.
    With ``named``, it is also given the distinct hashes, or what was sent instead.
    ``topic`` tells the replies to several rounds of questions apart.
    """
    def run(rows: pa.Table) -> pa.Table:
        hashes = _unpacked(rows["hashes"].to_pylist(), f"u{width}")
        values = _unpacked(rows["values"].to_pylist(), kind)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
        replies, one, two = answer(values[order], starts, *([hashes[starts]] if named else []))
        back = np.empty_like(replies)
        back[order] = replies
        ends = np.cumsum([len(x) // width for x in rows["hashes"].to_pylist()])
        return pa.table({
            "shelf": rows["shelf"], "topic": pa.array([topic] * rows.num_rows, pa.int32()), "bucket": rows["bucket"],
            "answers": pa.array([_packed(back[a:b]) for a, b in zip([0, *ends], ends)], pa.binary()),
            "one": pa.array([int(one)] * rows.num_rows, pa.int64()), "two": pa.array([int(two)] * rows.num_rows, pa.int64())})

    return questions.groupBy("bucket").applyInArrow(
        run, "shelf int, topic int, bucket int, answers binary, one bigint, two bigint")


def spread(starts: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    """A value for each hash, repeated for all its entries."""
    return np.repeat(values, np.diff(np.append(starts, size)))


def answers(replies: pa.Table, topic: int, kind: str) -> np.ndarray:
    """A shelf's answers to its questions of one round, in the order it asked."""
    rows = sorted((b, a) for b, a, t in zip(*(replies[c].to_pylist() for c in ("bucket", "answers", "topic"))) if t == topic)
    return _unpacked([a for _, a in rows], kind)
