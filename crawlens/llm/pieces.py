"""Subword encoding and decoding with a SentencePiece BPE model.

The model file supplies pieces and scores only.  Merging runs on flat numpy
arrays that hold the symbols of many words at once: each round finds the best
pair of every word (highest score), merges it wherever it occurs there, from the
left, and closes the gaps, until no word has a pair left.  Pieces never reach over
the start of a word, so words are independent, and equal words are encoded once.
Nor do they reach over two characters that no piece has side by side, so long
runs without spaces fall into short parts that merge beside each other.  Supports models that leave the text as it is, put one space before it
and fall back to bytes; others are refused.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.llm.words import chunks
from crawlens.session import ensure_python_package

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
NO_PAIR = 1 << 30
# Distinct words whose pieces a task remembers before it starts anew.
REMEMBERED = 300_000


class PieceModel:
    """Pieces and merges of one model file."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "  Ａ ﬁ  "
        if source.decode(source.encode(probe)) != probe or source.is_unknown(source.encode("\x01")[-1]):
            raise ValueError("the model changes texts or has no byte pieces")
        self.size = source.get_piece_size()
        self.end = source.eos_id()
        names = [source.id_to_piece(i) for i in range(self.size)]
        plain = {name: i for i, name in enumerate(names)
                 if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))}
        if any(SPACE in name.lstrip(SPACE) for name in plain):
            raise ValueError("the model has pieces that reach over the start of a word")
        self.byte_ids = np.array([i for i in range(self.size) if source.is_byte(i)], np.int64)
        # What each id stands for in decoded text.
        shown = [name.replace(SPACE, " ").encode() if name in plain else b"" for name in names]
        for value, i in enumerate(self.byte_ids):
            shown[i] = bytes([value])
        self.shown = pa.array(shown, pa.binary())
        # A character without a piece of its own is the symbol size + code point.
        self.symbols = np.arange(0x110000, dtype=np.int64) + self.size
        for name, i in plain.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        symbol = lambda part: int(self.symbols[ord(part)]) if len(part) == 1 else plain.get(part)
        ranks = {score: rank for rank, score in enumerate(sorted({source.get_score(i) for i in plain.values()}, reverse=True))}
        pairs = sorted((left * self.span + right, ranks[source.get_score(i)], i)
                       for name, i in plain.items() for cut in range(1, len(name))
                       if (left := symbol(name[:cut])) is not None and (right := symbol(name[cut:])) is not None)
        self.keys, self.ranks, self.merged = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        # Characters that stand side by side in some piece.
        self.joints = np.unique(np.array([ord(a) << 21 | ord(b) for name in plain for a, b in zip(name, name[1:])], np.int64))

    @property
    def span(self) -> int:
        return self.size + 0x110000

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, ``NO_PAIR`` where the model has none, and its place among the merges."""
        wanted = left * self.span + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR), at

    def _part_starts(self, letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where words begin, or two characters meet that no piece has side by side."""
        first = np.ones(len(letters), bool)
        met = letters[:-1].astype(np.int64) << 21 | letters[1:]
        at = np.minimum(np.searchsorted(self.joints, met), len(self.joints) - 1)
        first[1:] = self.joints[at] != met
        first[begins] = True
        return first

    def _opens_better(self, symbols: np.ndarray, first: np.ndarray, at: np.ndarray, merge: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Whether merging the pair at each place opens one as good as ``rank``, which is then due before the rest."""
        made, right = self.merged[merge[at]], np.minimum(at + 2, len(symbols) - 1)
        before = ~first[at] & (self._pairs(symbols[at - 1], made)[0] <= rank)
        after = ~first[right] & (right == at + 2) & (self._pairs(made, symbols[right])[0] <= rank)
        return before | after | (self._pairs(made, made)[0] <= rank)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes) - sizes
        final = self.symbols[letters]
        # The parts still merging: symbols, their places in `final`, and where parts start.
        symbols, place, first = final.copy(), np.arange(len(final)), self._part_starts(letters, begins)
        rank, merge = self._pairs(symbols, np.append(symbols[1:], 0))
        rank[np.append(np.flatnonzero(first)[1:] - 1, len(rank) - 1)] = NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(first)
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(rank, starts)
            going = best < NO_PAIR
            at = np.flatnonzero(rank == np.repeat(np.where(going, best, -1), lengths))
            if not len(at):
                break
            part = np.cumsum(first)[at] - 1
            leftmost = np.append(True, part[1:] != part[:-1])
            # Of pairs that overlap, every other one is merged, from the left.
            run = np.append(True, np.diff(at) > 1) | leftmost
            nth = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            chosen = nth % 2 == 0
            several = chosen & ~(leftmost & np.append(leftmost[1:], True))
            if several.any():
                waits = np.zeros(len(starts), bool)
                waits[part[several][self._opens_better(symbols, first, at[several], merge, best[part[several]])]] = True
                chosen &= leftmost | ~waits[part]
            at = at[chosen]
            symbols[at] = self.merged[merge[at]]
            final[place[at]] = symbols[at]
            final[place[at + 1]] = -1
            # The pair of the absorbed symbol with its right neighbour moves to the merged one.
            keep = np.repeat(going, lengths)
            keep[at + 1] = False
            now = (np.cumsum(keep) - 1)[at]
            symbols, place, first, rank, merge = (x[keep] for x in (symbols, place, first, rank, merge))
            last = np.append(first[1:], True)
            rank[now[last[now]]] = NO_PAIR
            changed = np.unique(np.concatenate([now[~last[now]], now[~first[now]] - 1]))
            rank[changed], merge[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        counts = np.where(final < 0, 0, 1)
        spelled = final >= self.size
        if spelled.any():
            points = final[spelled] - self.size
            counts[spelled] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(final, counts)
        if spelled.any():
            spelling = "".join(map(chr, points)).encode()
            ids[ids >= self.size] = self.byte_ids[np.frombuffer(spelling, np.uint8)]
        return ids, np.add.reduceat(counts, begins)


class Encoder:
    """Encodes texts, remembering the pieces of words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.codes: defaultdict = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.ids = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def encode(self, texts: list[str | None], end: bool) -> pa.Array:
        if len(self.codes) > REMEMBERED:
            self._forget()
        known, found, lengths = len(self.codes), [], []
        for text in texts:
            words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            found.append(np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words)))
        if len(self.codes) > known:
            ids, sizes = self.model.encode_words(list(self.codes)[known:])
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        starts = np.cumsum(self.sizes) - self.sizes
        rows = []
        for codes in found:
            sizes = self.sizes[codes]
            at = np.arange(sizes.sum()) + np.repeat(starts[codes] - np.cumsum(sizes) + sizes, sizes)
            rows.append(self.ids[at])
            if end:
                rows[-1] = np.append(rows[-1], self.model.end)
            lengths.append(len(rows[-1]))
        flat = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int32)
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat)


@lru_cache(maxsize=2)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids", end: bool = True) -> DataFrame:
    """``docs`` with the column ``ids``: the whole text's piece ids, closed by the end id if ``end``.

    A null or empty text has no pieces.  ``ids`` replaces a column of that name.
    """
    ensure_python_package(docs.sparkSession)
    with open(model_path, "rb") as file:  # half a megabyte, sent along with the tasks
        data = file.read()
    docs = docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_model(data))
        for batch in chunks(batches, text):
            yield _with_column(batch, ids, encoder.encode(batch.column(text).to_pylist(), end))

    return docs.mapInArrow(run, docs.withColumn(ids, F.array(F.lit(0))).schema)


def decode(docs: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the column ``text``: what the piece ids stand for; null ids give an empty text."""
    ensure_python_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        data = file.read()
    docs = docs.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = _model(data).shown
        for batch in batches:
            texts = []
            for row in batch.column(ids):
                spelled = shown.take(row.values) if row.is_valid else shown[:0]
                joined = b"".join(spelled.to_pylist()) if len(spelled) < 64 else _joined(spelled)
                texts.append(joined.removeprefix(b" ").decode("utf-8", "replace"))
            yield _with_column(batch, text, pa.array(texts, pa.string()))

    return docs.mapInArrow(run, docs.withColumn(text, F.lit("")).schema)


def _joined(values: pa.Array) -> bytes:
    """The bytes of a freshly taken binary array lie side by side in its data buffer."""
    size = np.frombuffer(values.buffers()[1], np.int32)[len(values)]
    return values.buffers()[2][:size].to_pybytes() if size else b""
