"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizers file.

Each word is a doubly linked list of symbols.  A priority queue holds the merge
ranks of neighbours; the lowest rank merges first, of equal ones the leftmost,
and entries whose symbols have changed since are skipped.  Texts are cut at
spaces and line ends, which no word reaches over, and each distinct part is
encoded once.  Unicode normal forms and word boundaries are those that the file
names, applied by its library; merging and decoding need only the vocabulary.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlens.llm.words import chunks
from crawlens.session import ensure_python_package

# Characters of distinct parts whose ids a task remembers before it starts anew.
REMEMBERED = 3 << 20
DECODED = 1 << 20  # ids decoded at a time
ID_BITS = 32
NONE = -1
JOINED = 256  # parts normalized and cut into words at a time
LOADED = 2  # vocabularies that a Python worker keeps


class PairModel:
    """Vocabulary, merges and special strings of one file."""

    def __init__(self, data: bytes):
        settings = json.loads(data)
        model = settings["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("unk_token") or settings.get("decoder"):
            raise ValueError("the file must hold a plain byte-pair model without a decoder")
        if model.get("continuing_subword_prefix") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("the file uses prefixes, byte pieces or whole-word entries, which are not supported")
        self.ids: dict[str, int] = model["vocab"]
        self.closing: str = model.get("end_of_word_suffix") or ""
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        pairs = list(pairs)
        self.ranks = {self.ids[a] << ID_BITS | self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [self.ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
               for t in settings["added_tokens"]):
            raise ValueError("special strings must be matched as they are written")
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        library = Tokenizer.from_buffer(data)
        self.normal = library.normalizer.normalize_str if library.normalizer else str
        self.words = library.pre_tokenizer.pre_tokenize_str
        names = {i: name for name, i in (self.ids | self.special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])

    def merged(self, word: str) -> list[int]:
        """Ids of one word (not empty), whose characters stand for its bytes."""
        size, rank_of, joined = len(word), self.ranks.get, self.joined
        symbols = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.closing], NONE]
        # Place -1 is the closing one too: a pair that reaches over either end has no rank.
        after, before = list(range(1, size + 2)), list(range(-1, size))
        ranks = map(rank_of, (left << ID_BITS | right for left, right in zip(symbols, symbols[1:])))
        queue = [rank * size + at for at, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), size)
            right = after[at]
            if rank_of(symbols[at] << ID_BITS | symbols[right]) != rank:
                continue  # one of the two has merged with another neighbour
            symbols[at], symbols[right] = joined[rank], NONE
            after[at] = right = after[right]
            before[right] = at
            for left, right in ((before[at], at), (at, right)):
                new = rank_of(symbols[left] << ID_BITS | symbols[right])
                if new is not None:
                    heappush(queue, new * size + left)
        return [s for s in symbols if s != NONE]

    def encode_parts(self, parts: list[str], known: dict[str, list[int]]) -> list[list[int]]:
        """Ids of parts of texts; ``known`` remembers words."""
        out: list[list[int]] = [[] for _ in parts]

        def add(i: int, word: str) -> None:
            if word not in known:
                known[word] = self.merged(word)
            out[i] += known[word]

        plain = [i for i, part in enumerate(parts) if part.split() == [part] and not (self.cut and self.cut.search(part))]
        for low in range(0, len(plain), JOINED):
            # Neither normal forms nor words reach over a space, so many parts go through the library at once.
            some = plain[low:low + JOINED]
            text = self.normal(" ".join(parts[i] for i in some))
            at, space = 0, text.find(" ")
            for word, (begin, _) in self.words(text):
                while 0 <= space < begin:
                    at, space = at + 1, text.find(" ", space + 1)
                add(some[at], word)
        for i in set(range(len(parts))).difference(plain):
            for k, piece in enumerate(self.cut.split(parts[i]) if self.cut else [parts[i]]):
                if k % 2:
                    out[i].append(self.special[piece])
                elif piece:
                    for word, _ in self.words(self.normal(piece)):
                        add(i, word)
        return out


class PairEncoder:
    """Encodes texts, remembering the ids of the parts it has met."""

    def __init__(self, model: PairModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.codes: defaultdict = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.known: dict[str, list[int]] = {}
        self.ids, self.ends, self.size = np.zeros(0, np.int32), np.zeros(1, np.int64), 0

    def encode(self, texts: list[str | None]) -> pa.Array:
        """One list of ids for each text; a null text has none."""
        if self.size > REMEMBERED:
            self._forget()
        old = len(self.codes)
        # Every kind of white space ends a word, so cutting at these two is safe.
        parts = [(text or "").replace("\n", " ").split(" ") for text in texts]
        found = [np.fromiter(map(self.codes.__getitem__, part), np.int64, len(part)) for part in parts]
        new = list(self.codes)[old:]
        if new:
            encoded = self.model.encode_parts(new, self.known)
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            self.ids = np.append(self.ids, np.fromiter((i for ids in encoded for i in ids), np.int32, sizes.sum()))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
            self.size += sum(map(len, new))
        codes = np.concatenate([np.zeros(0, np.int64), *found])
        sizes = np.diff(self.ends)[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.arange(total[-1]) + np.repeat(self.ends[codes] - total[:-1], sizes)]
        offsets = total[np.concatenate([[0], np.cumsum([len(part) for part in found])]).astype(np.int64)]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


@lru_cache(maxsize=LOADED)
def _model(data: bytes) -> PairModel:
    return PairModel(data)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids``: the ids of the whole text, special strings in it included.

    ``vocabulary`` is the path of a tokenizers file.  Null, empty and blank texts
    have no ids.  ``ids`` replaces a column of that name; all other columns and
    repeated rows stay.
    """
    ensure_python_package(docs.sparkSession)
    with open(vocabulary, "rb") as file:  # one to two megabytes, sent along with the tasks
        data = file.read()
    docs = docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(_model(data))
        for batch in chunks(batches, text):
            yield _with_column(batch, ids, encoder.encode(batch.column(text).to_pylist()))

    return docs.mapInArrow(run, docs.withColumn(ids, F.array(F.lit(0))).schema)


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the column ``text``: the vocabulary's strings of the ids, joined by one space.

    The strings are shown as the file has them, with their marks for bytes and
    word ends, as its library does where a file names no decoder.  Null or empty
    ids give an empty text.
    """
    ensure_python_package(docs.sparkSession)
    with open(vocabulary, "rb") as file:
        data = file.read()
    docs = docs.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _model(data).names
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // DECODED)) + 1), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                rows = batch.slice(low, high - low)
                flat = names.take(rows.column(ids).flatten())
                ends = np.concatenate([[0], np.cumsum(sizes[low:high])]).astype(np.int32)
                yield _with_column(rows, text, pc.binary_join(pa.ListArray.from_arrays(ends, flat), " "))

    return docs.mapInArrow(run, docs.withColumn(text, F.lit("")).schema)
