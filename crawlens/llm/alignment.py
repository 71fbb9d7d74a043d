"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences are sparse matrices with a row per token and a column per
byte, kept as CSR arrays.  The row products A·Bᵀ give the overlap links.  Where
both sequences end a token at the same byte a new group begins; the products of
the group matrices give the links of tokens that share a group.  Neither
tokenizer reaches from a printed character into the spaces behind it, so texts
are cut there and each distinct part is aligned once.

How many texts link a pair of ids is counted by Spark over the whole table.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlens.llm.frequent import split_frequent
from crawlens.llm.words import chunks
from crawlens.session import ensure_python_package, work_dir

# Characters of distinct parts whose alignment a task remembers before it starts anew.
REMEMBERED = 4 << 20
CHUNK_BYTES = 1 << 20
# A part begins at a space behind a printed character (a last space alone stays with its word).
PART_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
ID_BITS = 24


class Rows(NamedTuple):
    """A sparse matrix by rows: row i has the columns ``cols[ends[i]:ends[i + 1]]``."""

    ends: np.ndarray
    cols: np.ndarray
    values: np.ndarray


def by_rows(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, n_rows: int) -> Rows:
    """The matrix of the given entries; entries of one cell are added."""
    width = int(cols.max()) + 1 if len(cols) else 1
    cells, place = np.unique(rows.astype(np.int64) * width + cols, return_inverse=True)
    total = np.bincount(place, values, len(cells)).astype(np.int64)
    return Rows(np.concatenate([[0], np.cumsum(np.bincount(cells // width, minlength=n_rows))]), cells % width, total)


def product(left: Rows, right: Rows) -> Rows:
    """``left`` times ``right``, row by row: each entry (i, k) adds row k of ``right`` to row i."""
    sizes = np.diff(right.ends)[left.cols]
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(total[-1]) + np.repeat(right.ends[left.cols] - total[:-1], sizes)
    rows = np.repeat(np.repeat(np.arange(len(left.ends) - 1), np.diff(left.ends)), sizes)
    return by_rows(rows, right.cols[at], np.repeat(left.values, sizes) * right.values[at], len(left.ends) - 1)


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, bytes) of all overlapping tokens, in text order; the sizes are those of one byte sequence."""
    n_bytes = int(a_sizes.sum())
    ones = np.ones(n_bytes, np.int64)
    a = Rows(np.concatenate([[0], np.cumsum(a_sizes)]), np.arange(n_bytes), ones)
    b_transposed = Rows(np.arange(n_bytes + 1), np.repeat(np.arange(len(b_sizes)), b_sizes), ones)
    links = product(a, b_transposed)
    return np.repeat(np.arange(len(a_sizes)), np.diff(links.ends)), links.cols, links.values


def groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group of each overlap link: a new one begins where both tokens are new."""
    return np.cumsum((np.diff(a, prepend=-1) > 0) & (np.diff(b, prepend=-1) > 0)) - 1


class Tokenizers:
    """The two tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.a = Tokenizer.from_buffer(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        if (json.loads(byte_file)["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("the first tokenizer must work on bytes")
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as the character of that number
        hidden = [b for b in range(256) if b not in set(shown)]  # the others follow from character 256 on
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["id"] for t in json.loads(byte_file)["added_tokens"]}
        self.a_bytes = [b"" if i in special else bytes(byte_of[c] for c in self.a.id_to_token(i))
                        for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for name in [self.b.id_to_piece(i)]]
        if max(len(self.a_bytes), len(self.b_bytes)) > 1 << ID_BITS:
            raise ValueError("the vocabularies are too large")
        if any(" " in name.lstrip(b" ").decode("latin-1") for name in self.b_bytes):
            raise ValueError("the second tokenizer has pieces that reach over the start of a word")


class Aligner:
    """Aligns texts, remembering the parts it has met."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self._forget()

    def _forget(self) -> None:
        self.codes: defaultdict = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.shown: list[str] = []
        self.size = 0
        self.sums = np.zeros((0, 5), np.int64)  # tokens of A, of B, groups, links, differing bytes
        self.ends, self.pairs, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Align new parts, all at once."""
        t = self.tokenizers
        a_ids = [encoded.ids for encoded in t.a.encode_batch(parts, add_special_tokens=False)]
        b_ids = t.b.encode([part[1:] for part in parts], num_threads=1)  # it puts one space before
        for i, part in enumerate(parts):
            raw = part.encode()
            if b"".join(map(t.a_bytes.__getitem__, a_ids[i])) != raw or b"".join(map(t.b_bytes.__getitem__, b_ids[i])) != raw:
                a_ids[i], b_ids[i] = [], []
        flat = lambda lists: np.fromiter((i for ids in lists for i in ids), np.int64)
        a, b = flat(a_ids), flat(b_ids)
        lengths = lambda names, ids: np.fromiter((len(names[i]) for i in ids), np.int64, len(ids))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(parts)) for ids in (a_ids, b_ids))
        at_a, at_b, _ = overlaps(lengths(t.a_bytes, a), lengths(t.b_bytes, b))
        group = groups(at_a, at_b)
        n_groups = int(group[-1]) + 1 if len(group) else 0
        group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        group_a[at_a], group_b[at_b] = group, group
        part_of = np.zeros(n_groups, np.int64)
        part_of[group_a] = np.repeat(np.arange(len(parts)), n_a)
        # Tokens with the same id in a part are one row, so that long runs of one token stay small.
        rows, row_of = np.unique(part_of[group_a] << ID_BITS | a, return_inverse=True)
        shared = product(by_rows(row_of, group_a, np.ones(len(a)), len(rows)),
                         by_rows(group_b, b, np.ones(len(b)), n_groups))
        row = np.repeat(rows, np.diff(shared.ends))
        links = np.bincount(row >> ID_BITS, shared.values, len(parts)).astype(np.int64)
        self.sums = np.append(self.sums, np.stack([n_a, n_b, np.bincount(part_of, minlength=len(parts)), links, n_a == 0], 1), 0)
        self.pairs = np.append(self.pairs, (row & ((1 << ID_BITS) - 1)) << ID_BITS | shared.cols)
        self.links = np.append(self.links, shared.values)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.bincount(row >> ID_BITS, minlength=len(parts))))
        self._show(a, b, np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups), part_of, len(parts))

    def _show(self, a, b, sizes_a, sizes_b, part_of, n_parts) -> None:
        """``a1,a2|b1;a3|b2,b3`` for each part: the ids of its groups."""
        a, b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        shown: list[list[str]] = [[] for _ in range(n_parts)]
        i = j = 0
        for part, k, m in zip(part_of.tolist(), sizes_a.tolist(), sizes_b.tolist()):
            shown[part].append(f"{','.join(a[i:i + k])}|{','.join(b[j:j + m])}")
            i, j = i + k, j + m
        self.shown += [";".join(found) for found in shown]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The added columns of :func:`align`, for some texts."""
        if self.size > REMEMBERED:
            self._forget()
        old, found = len(self.codes), []
        for text in texts:
            parts = PART_START.split(" " + text) if text else []
            found.append(np.fromiter(map(self.codes.__getitem__, parts), np.int64, len(parts)))
        if len(self.codes) > old:
            new = list(self.codes)[old:]
            self._learn(new)
            self.size += sum(map(len, new))
        differs = np.array([self.sums[codes, 4].any() for codes in found])
        found = [codes[:0] if bad else codes for codes, bad in zip(found, differs)]
        text_of = np.repeat(np.arange(len(texts)), list(map(len, found)))
        codes = np.concatenate([np.zeros(0, np.int64), *found])
        sums = [np.bincount(text_of, self.sums[codes, k], len(texts)).astype(np.int64) for k in range(4)]
        # Links of each text by pair of ids: parts that a text repeats count as often as they occur.
        uses = by_rows(text_of, codes, np.ones(len(codes)), len(texts))
        joined = _per_text(uses, Rows(self.ends, self.pairs, self.links))
        offsets = pa.array(joined.ends, pa.int32())
        shown = [";".join(map(self.shown.__getitem__, codes.tolist())) for codes in found]
        return {"n_a": pa.array(sums[0]), "n_b": pa.array(sums[1]), "n_groups": pa.array(sums[2]), "n_links": pa.array(sums[3]),
                "groups": pa.array(shown, pa.string()), "pairs": pa.ListArray.from_arrays(offsets, pa.array(joined.cols)),
                "links": pa.ListArray.from_arrays(offsets, pa.array(joined.values))}


def _per_text(uses: Rows, linked: Rows) -> Rows:
    """``product`` with the distinct pairs numbered first, as pairs of ids are large numbers."""
    pairs, place = np.unique(linked.cols, return_inverse=True)
    out = product(uses, Rows(linked.ends, place, linked.values))
    return Rows(out.ends, pairs[out.cols] if len(pairs) else out.cols, out.values)


@lru_cache(maxsize=1)
def _tokenizers(byte_file: bytes, piece_file: bytes) -> Tokenizers:
    return Tokenizers(byte_file, piece_file)


ADDED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, links array<bigint>"


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of each whole text, read after one space.

    ``byte_vocabulary`` names a byte-level tokenizers file (A), ``piece_model`` a
    SentencePiece model (B).  Added: ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` between tokens that share a group, ``groups`` with the ids of each
    group (``a1,a2|b1;a3|b2``), and ``links`` for each entry of ``pairs``, which is
    an A id times 2^24 plus a B id.  Null and empty texts, and those that either
    tokenizer changes, have zeros and empty lists.  Columns of these names are
    replaced; all others and repeated rows stay.
    """
    ensure_python_package(docs.sparkSession)
    with open(byte_vocabulary, "rb") as a, open(piece_model, "rb") as b:  # two megabytes, sent along with the tasks
        files = a.read(), b.read()
    added = [field.strip().split(" ")[0] for field in ADDED.split(",")]
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(_tokenizers(*files))
        for batch in chunks(batches, text, CHUNK_BYTES):
            columns = aligner.align(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])

    wanted = docs
    for field in ADDED.split(","):
        name, kind = field.strip().split(" ")
        wanted = wanted.withColumn(name, F.lit(None).cast(kind))
    return docs.mapInArrow(run, wanted.schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of ``pairs`` and ``links``.

    The count of a pair of ids is the number of rows that link it.  ``n_best`` is
    how many of a row's links have the highest count of their A id, ties included;
    ``count_sum`` adds up the counts of its links.  The aligned rows are written
    once, so texts are tokenized once.  Frequent pairs, whose number is bounded, are
    looked up in every task; the others are joined by shuffle.
    """
    spark = aligned.sparkSession
    path = f"{work_dir(spark, 'aligned')}/rows"
    aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select(
        "_row", F.col("l.pairs").alias("pair"), F.col("l.links").alias("links"))
    counted = f"{path}-counts"
    links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).write.parquet(counted)
    counts = spark.read.parquet(counted)
    # One row for each id of A's vocabulary at most.
    first = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("highest"))
    valued = (counts.join(F.broadcast(highest), first == F.col("a"))
              .select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best")))
    common, rest = split_frequent(valued, "n")
    looked_up = links.join(F.broadcast(common), "pair", "left")
    per_row = lambda found: found.groupBy("_row").agg(F.sum(F.col("links") * F.col("best")).alias("n_best"),
                                                      F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    sums = per_row(looked_up.where(F.col("n").isNotNull()))
    rare = looked_up.where(F.col("n").isNull()).select("_row", "pair", "links").join(rest, "pair")
    both = sums.unionByName(per_row(rare)).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    total = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    kept = [F.col(c) for c in rows.columns if c not in ("_row", "pairs", "links")]
    return rows.join(both, "_row", "left").select(*kept, total("n_best"), total("count_sum"))
