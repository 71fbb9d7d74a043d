"""Removal of passages that repeat an earlier document, by fixed-block anchors.

A passage of 13 words that two documents share holds, wherever it starts, one
whole block of 7 words that begins at a multiple of 7 in the earlier document.
So only these non-overlapping blocks are indexed, and every rolling window of 7
words is looked up among them.  Around each hit the match is extended: the
13-word windows that hold the hit are compared by their own hashes, and
neighbouring windows that match add up to the maximal exact repeat.  A window
goes if a document with a smaller id has it too.

Hashes have 64 bits and more, so that windows of different words are taken for
equal with a chance far below one in a billion for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from crawlens.llm import shelves
from crawlens.llm.words import coded_words
from crawlens.session import ensure_python_package

NO_ID = np.iinfo(np.int64).max
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Shelf:
    """Words and window hashes of the documents on one shelf, laid end to end."""

    def __init__(self, rows: pa.Table, window: int):
        self.block = (window + 1) // 2
        self.window = window
        self.ids = rows["doc_id"].to_numpy() if not rows["doc_id"].null_count else np.array(
            [NO_ID if x is None else x for x in rows["doc_id"].to_pylist()], np.int64)
        self.offsets, self.codes, self.words = coded_words(rows["text"])
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words.cast(pa.binary()).to_pylist()), np.uint64, len(self.words))
        self.hashes = hashes[self.codes] if len(self.codes) else hashes
        sizes = np.diff(self.offsets)
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(self.doc)) - self.offsets[self.doc]
        self.left = sizes[self.doc] - self.place  # words from here to the end of the document

    def rolling(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of ``size`` words that lie within one document."""
        total = np.zeros(max(0, len(self.hashes) - size + 1), np.uint64)
        for i in range(size if len(total) else 0):
            total = total * FACTOR + self.hashes[i:i + len(total)]
        starts = np.flatnonzero(self.left[:len(total)] >= size)
        return starts, _mixed(total[starts])

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows of a block's size: starts in order of hash, their groups of equal hash, and each group's hash and flags.

        Flag 1: a block of the index; flag 2: in several documents of the shelf.
        """
        starts, hashes = self.rolling(self.block)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        if not len(first):
            return starts, first, hashes, np.zeros(0, np.uint8)
        docs = self.doc[starts]
        indexed = np.logical_or.reduceat(self.place[starts] % self.block == 0, first)
        several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
        return starts, np.cumsum(new) - 1, hashes[first], indexed.astype(np.uint8) | several.astype(np.uint8) << 1

    def extended(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the whole windows that hold a hit; ``hits`` answers the probes."""
        starts, group, _, _ = self.probes()
        hit = np.zeros(len(self.doc) + 1, np.int64)
        hit[starts[hits[group].astype(bool)] + 1] = 1
        before = np.cumsum(hit)
        starts, hashes = self.rolling(self.window)
        held = before[starts + self.window - self.block + 1] > before[starts]
        return starts[held], hashes[held]


def _owners(shelf: _Shelf, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash then id, where each distinct hash begins, and the ids in that order."""
    ids = shelf.ids[shelf.doc[starts]]
    order = np.lexsort((ids, hashes))
    hashes = hashes[order]
    return order, np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order, ids[order]


def drop_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of each row of ``docs`` (doc_id, text; other columns are ignored).

    A word goes if it lies in a run of ``window`` words that a document with a
    smaller id has too; runs are judged on the texts as given.  ``kept_text``
    joins the words that stay by single spaces.  Null and empty texts have no
    words.  Rows with equal ids do not count against each other, and a null id
    is larger than all others.
    """
    ensure_python_package(docs.sparkSession)
    shelved = shelves.put_on_shelves(docs.select("doc_id", "text"))

    def blocks(rows: pa.Table, _) -> tuple[np.ndarray, np.ndarray]:
        return _Shelf(rows, window).probes()[2:]

    def shared(flags: np.ndarray, starts: np.ndarray):
        """Hashes of an indexed block that occur in two documents or more."""
        if not len(starts):
            return np.zeros(0, np.uint8), 0, 0
        known = np.bitwise_or.reduceat(flags, starts)
        count = np.diff(np.append(starts, len(flags)))
        return shelves.spread(starts, len(flags), ((known & 1 == 1) & ((known & 2 == 2) | (count > 1))).astype(np.uint8)), 0, 0

    def windows(rows: pa.Table, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shelf = _Shelf(rows, window)
        starts, hashes = shelf.extended(shelves.answers(replies, 0, "u1"))
        order, first, ids = _owners(shelf, starts, hashes)
        return hashes[order][first], ids[first]

    def earlier(ids: np.ndarray, starts: np.ndarray):
        """Whether another shelf has the window in a document with a smaller id."""
        if not len(starts):
            return np.zeros(0, np.uint8), 0, 0
        return (ids > shelves.spread(starts, len(ids), np.minimum.reduceat(ids, starts))).astype(np.uint8), 0, 0

    def cleaned(rows: pa.Table, replies: pa.Table) -> pa.Table:
        shelf = _Shelf(rows, window)
        starts, hashes = shelf.extended(shelves.answers(replies, 0, "u1"))
        order, first, ids = _owners(shelf, starts, hashes)
        size = np.diff(np.append(first, len(ids)))
        repeated = np.repeat(shelves.answers(replies, 1, "u1").astype(bool), size) | (ids > np.repeat(ids[first], size))
        edge = np.zeros(len(shelf.doc) + 1, np.int64)
        edge[starts[order][repeated]] += 1
        np.subtract.at(edge, starts[order][repeated] + window, 1)
        gone = np.cumsum(edge)[:-1] > 0
        kept = np.concatenate([[0], np.cumsum(~gone)])[shelf.offsets]
        words = shelf.words.take(pa.array(shelf.codes[~gone]))
        texts = pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), words)
        n_words = np.diff(shelf.offsets)
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(n_words), "n_removed": pa.array(n_words - np.diff(kept)),
                         "kept_text": pa.compute.binary_join(texts, " ").cast(pa.string())})

    hits = shelves.settle(shelves.ask(shelved, blocks, None, width=4), "u1", shared, width=4, topic=0)
    known = shelves.settle(shelves.ask(shelved, windows, hits), "i8", earlier, topic=1)
    return (shelved.docs.groupBy("shelf").cogroup(hits.union(known).groupBy("shelf"))
            .applyInArrow(cleaned, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"))
