"""Mining of collocations: word sequences that occur together more than apart.

Phrases are counted a length at a time, and a longer one only where both phrases
that it is made of are frequent, so that the many rare sequences are never held.
Each task counts in a burstable trie: hash containers of phrase endings below
their first word, which split by the next word as they fill up.  When the trie
is full its largest subtrees leave as sorted runs, and Spark merges the runs of
each prefix.  Which phrases are frequent travels to the tasks as a bit set of
bounded size: a false hit is counted in vain, a frequent phrase is never missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlens.llm.frequent import split_frequent
from crawlens.llm.words import chunks
from crawlens.session import ensure_python_package, work_dir

LONGEST = 4
WORD_BITS = 21  # a task's word numbers; three fit in one integer
STEP = 1 << 20  # words numbered at a time
BURST = 1 << 14  # endings in a container before it splits
HELD = 1 << 20  # phrases in a task's trie before subtrees leave
MOST_BITS = 1 << 27  # of the set of frequent phrases: 16 MB
PREFIXES = 1 << 14  # places that prefixes are dealt to
HOT = 10_000  # a word that makes up more than one part in HOT of all words begins phrases in many places
BLOCK_BITS = 15  # one row of Spark's bitmap functions
BREAK = b"."
# Letters A to Z in lower case, tabs as spaces, and every character that ends a piece as a full stop.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t,;:!?\n\v\f\r", bytes(range(97, 123)) + b" " + BREAK * 9)


def mix(codes: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Hash of a longer phrase from that of its beginning and that of its next word."""
    codes = (codes ^ added) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(29))


class Node:
    """Counts of phrase endings: in one container or, once that has burst, below each next word."""

    __slots__ = ("words", "counts", "below")

    def __init__(self, words: int):
        self.words, self.counts, self.below = words, {}, None

    def add(self, endings: list[int], n: list[int]) -> int:
        """Add counts of endings; returns how many are new."""
        if self.below is not None:
            return self._deal(endings, n)
        counts, before = self.counts, len(self.counts)
        for ending, m in zip(endings, n):
            counts[ending] = counts.get(ending, 0) + m
        new = len(counts) - before
        if len(counts) > BURST and self.words > 1:
            self.counts, self.below = {}, {}
            self._deal(list(counts), list(counts.values()))
        return new

    def _deal(self, endings: list[int], n: list[int]) -> int:
        shift, dealt = WORD_BITS * (self.words - 1), defaultdict(lambda: ([], []))
        for ending, m in zip(endings, n):
            below = dealt[ending >> shift]
            below[0].append(ending & ((1 << shift) - 1))
            below[1].append(m)
        return sum((self.below.get(word) or self.below.setdefault(word, Node(self.words - 1))).add(*below)
                   for word, below in dealt.items())

    def collect(self, endings: list[int], n: list[int], before: int = 0) -> None:
        """Append all endings, behind the words ``before`` them, and their counts."""
        if self.below is None:
            endings += [before | ending for ending in self.counts] if before else self.counts
            n += self.counts.values()
            return
        for word, node in self.below.items():
            node.collect(endings, n, before | word << WORD_BITS * (self.words - 1))


class Counter:
    """Counts the phrases of one length in the texts of a task."""

    def __init__(self, length: int, frequent: np.ndarray | None, hot: np.ndarray | None = None):
        self.length, self.frequent, self.endings = length, frequent, max(1, length - 1)
        self.hot = np.zeros(0, np.uint64) if hot is None else hot
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.langs: dict[str, int] = {}
        self.hashes, self.lang_hashes = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.trie: dict[int, Node] = {}
        self.sizes: dict[int, int] = {}

    def _is_frequent(self, codes: np.ndarray) -> np.ndarray:
        at = codes & np.uint64(8 * len(self.frequent) - 1)
        return (self.frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def count(self, texts: list[bytes | None], langs: list[str]) -> Iterator[pa.RecordBatch]:
        words, begins = [], []
        for text in texts:
            begins.append(len(words))
            words += (text or b"").translate(PLAIN).replace(BREAK, b" . ").split()
            words.append(BREAK)
        begins = np.array(begins)
        for low in range(0, len(words), STEP):
            if len(self.numbers) > (1 << WORD_BITS) - STEP - LONGEST:
                yield from self.rest()
            part = words[low:low + STEP + self.length - 1]
            text_of = np.searchsorted(begins, np.arange(low, low + len(part)), "right") - 1
            self._count(part, text_of, langs, min(STEP, len(part) - self.length + 1))
            yield from self._spill(HELD)

    def _count(self, words: list[bytes], text_of: np.ndarray, langs: list[str], starts: int) -> None:
        if starts < 1:
            return
        known = len(self.numbers)
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.hashes = np.append(self.hashes, np.array([xxhash.xxh64_intdigest(w) for w in list(self.numbers)[known:]], np.uint64))
        first, last = int(text_of[0]), int(text_of[-1])
        lang = np.array([self.langs.setdefault(name, len(self.langs)) for name in langs[first:last + 1]])[text_of - first]
        self.lang_hashes = np.array([xxhash.xxh64_intdigest(name, 1) for name in self.langs], np.uint64)
        # Begins of phrases: no break among the words, and both shorter phrases frequent.
        inner = ids != self.numbers.get(BREAK, -1)
        codes, width = mix(self.lang_hashes[lang], self.hashes[ids]), 1
        good = inner.copy()
        while width < self.length - 1:
            codes = mix(codes[:-1], self.hashes[ids[width:]])
            width += 1
            good = good[:-1] & inner[width - 1:]
        if self.length > 1:
            good &= self._is_frequent(codes)
            good = good[:-1] & good[1:]
        at = np.flatnonzero(good[:starts])
        # Below each language and first word; single words lie below their language.
        top = lang[at] << WORD_BITS | (ids[at] if self.length > 1 else 0)
        ending = np.zeros(len(at), np.int64)
        for k in range(self.length - self.endings, self.length):
            ending = ending << WORD_BITS | ids[at + k]
        order = np.lexsort((ending, top))
        top, ending = top[order], ending[order]
        if not len(at):
            return
        new = np.flatnonzero(np.append(True, (np.diff(top) != 0) | (np.diff(ending) != 0)))
        n = np.diff(np.append(new, len(at)))
        top, ending, n = top[new], ending[new].tolist(), n.tolist()
        cuts = np.flatnonzero(np.diff(top, prepend=-1, append=-1)).tolist()
        for key, low, high in zip(top[cuts[:-1]].tolist(), cuts, cuts[1:]):
            node = self.trie.get(key) or self.trie.setdefault(key, Node(self.endings))
            self.sizes[key] = self.sizes.get(key, 0) + node.add(ending[low:high], n[low:high])

    def _spill(self, most: int) -> Iterator[pa.RecordBatch]:
        """The largest subtrees as sorted runs, if more than ``most`` phrases are held, until half are left."""
        held = sum(self.sizes.values())
        if held <= most:
            return
        leaving = []
        for key in sorted(self.sizes, key=self.sizes.__getitem__, reverse=True):
            if held <= most // 2:
                break
            held -= self.sizes.pop(key)
            leaving.append(key)
        names, langs = pa.array(list(self.numbers), pa.binary()), pa.array(list(self.langs), pa.string())
        tops, endings, n = [], [], []
        for key in leaving:
            self.trie.pop(key).collect(endings, n)
            tops += [key] * (len(endings) - len(tops))
            if len(endings) > STEP:
                yield self._rows(np.array(tops), np.array(endings), np.array(n), names, langs)
                tops, endings, n = [], [], []
        if tops:
            yield self._rows(np.array(tops), np.array(endings), np.array(n), names, langs)

    def _rows(self, top: np.ndarray, endings: np.ndarray, n: np.ndarray, names: pa.Array, langs: pa.Array) -> pa.RecordBatch:
        order = np.lexsort((endings, top))
        top, endings, n = top[order], endings[order], n[order]
        mask = (1 << WORD_BITS) - 1
        words = [(endings >> WORD_BITS * k) & mask for k in range(self.endings - 1, -1, -1)]
        if self.length > 1:
            words.insert(0, top & mask)
        first = mix(self.lang_hashes[top >> WORD_BITS], self.hashes[words[0]])
        # A hot word begins a great part of all phrases: they are dealt to 64 prefixes by their last word.
        prefix = first ^ np.where(np.isin(first, self.hot), self.hashes[words[-1]] & np.uint64(63), np.uint64(0))
        prefix = (prefix & np.uint64(PREFIXES - 1)).astype(np.int32)
        lang = top >> WORD_BITS
        order = np.lexsort((lang, prefix))  # stable: the phrases of each run stay in order
        prefix, lang, n = prefix[order], lang[order], n[order]
        phrase = pc.binary_join_element_wise(*[names.take(pa.array(word[order])) for word in words], b" ")
        cuts = np.flatnonzero(np.append(True, (np.diff(prefix) != 0) | (np.diff(lang) != 0)))
        ends = pa.array(np.append(cuts, len(n)), pa.int32())
        runs = pc.binary_join(pa.ListArray.from_arrays(ends, phrase), b"\n").cast(pa.string())
        columns = [pa.array(prefix[cuts]), langs.take(pa.array(lang[cuts])), runs, pa.ListArray.from_arrays(ends, pa.array(n))]
        return pa.RecordBatch.from_arrays(columns, ["prefix", "lang", "run", "counts"])

    def rest(self) -> Iterator[pa.RecordBatch]:
        """All that is held; the counter starts anew."""
        yield from self._spill(0)
        self._forget()


def count_phrases(docs: DataFrame, length: int, frequent=None, hot: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, n) of the phrases of ``length`` words in ``docs`` (lang, text).

    ``frequent`` is a broadcast bit set of the shorter phrases that are worth
    extending; both within a phrase must be in it.  ``hot`` has the codes of words
    that begin very many phrases.  A run travels as one row, its phrases as lines.
    """
    ensure_python_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(length, np.frombuffer(frequent.value, np.uint8) if frequent else None, hot)
        for batch in chunks(batches):
            yield from counter.count(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist())
        yield from counter.rest()

    runs = docs.select("lang", "text").mapInArrow(run, "prefix int, lang string, run string, counts array<bigint>")
    lines = F.explode(F.arrays_zip(F.split("run", "\n").alias("phrase"), F.col("counts").alias("n")))
    return (runs.repartition("prefix").select("prefix", "lang", lines.alias("line"))
            .groupBy("prefix", "lang", F.col("line.phrase").alias("phrase")).agg(F.sum("line.n").alias("n")).drop("prefix"))


def phrase_codes(phrases: DataFrame) -> DataFrame:
    """Column ``code``: the hash by which counters look up each (lang, phrase)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = lambda values, seed: np.array([xxhash.xxh64_intdigest(value, seed) for value in values], np.uint64)
            words = [phrase.split(" ") for phrase in batch.column("phrase").to_pylist()]
            codes = hashed(batch.column("lang").to_pylist(), 1)
            for word in zip(*words):  # all phrases have the same length
                codes = mix(codes, hashed(word, 0))
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64))], ["code"])

    return phrases.select("lang", "phrase").mapInArrow(run, "code bigint")


def bit_set(phrases: DataFrame):
    """Broadcast bit set of the codes of ``phrases``, sized by their number up to ``MOST_BITS``."""
    bits = 1 << BLOCK_BITS
    while bits < min(MOST_BITS, 32 * phrases.count()):
        bits *= 2
    at = F.col("code").bitwiseAND(F.lit(bits - 1))
    blocks = phrase_codes(phrases).groupBy(F.shiftright(at, BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))).alias("set"))
    out = bytearray(bits // 8)
    for row in blocks.toLocalIterator():
        at = row.block << BLOCK_BITS - 3
        out[at:at + len(row.set)] = row.set
    return phrases.sparkSession.sparkContext.broadcast(bytes(out))


def _whole(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000,
                 inside: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language.

    Letters A to Z count in lower case; phrases do not reach over ``. , ; : ! ?``
    or a line end.  ``a`` is how often a phrase of at least ``least`` occurrences
    occurs, ``l`` and ``r`` are the counts of its two parts where it is cut at its
    weakest place, ``score`` is 2,000,000 a / (l + r) there, rounded down, and
    ``n`` counts the words of the language.  A phrase goes if a longer one that
    contains it occurs at least ``inside`` percent as often.  Rows are ranked by
    score, then a, then phrase.  A null text is empty, a null language ``und``;
    repeated rows count as often as they occur, other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    folder = work_dir(spark, "phrases")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written(count_phrases(docs, 1), "words")
    levels = [words.where(F.col("n") >= least)]
    common, _ = split_frequent(words, "n", HOT)
    hot = np.array([row.code for row in phrase_codes(common).collect()], np.int64).view(np.uint64)
    for length in range(2, LONGEST + 1):
        frequent = bit_set(levels[-1])
        found = count_phrases(docs, length, frequent, hot).where(F.col("n") >= least)
        levels.append(written(found, str(length)))
        frequent.destroy()
    scored = _scored(levels, inside)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _scored(levels: list[DataFrame], inside: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases that no longer one stands for."""
    part = lambda begin, size: F.array_join(F.slice("words", begin, size), " ")
    counts, parts, longer = levels[0].select("lang", "phrase", "n"), None, None
    for length, level in enumerate(levels[1:], 2):
        counts = counts.unionByName(level.select("lang", "phrase", "n"))
        split = level.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
        cuts = F.array(*[F.struct(F.lit(2 * cut + side).alias("side"), (part(cut + 1, length - cut) if side else part(1, cut)).alias("part"))
                         for cut in range(1, length) for side in (0, 1)])
        cut = split.select("lang", "phrase", "a", F.inline(cuts))
        parts = cut if parts is None else parts.unionByName(cut)
        shorter = [part(begin, size) for size in range(2, length) for begin in range(1, length - size + 2)]
        if shorter:
            within = split.select("lang", F.explode(F.array(*shorter)).alias("phrase"), "a")
            longer = within if longer is None else longer.unionByName(within)
    # Counts of the parts: a frequent part has many phrases, so those are looked up in every task.
    common, rest = split_frequent(counts.withColumnRenamed("phrase", "part"), "n")
    looked_up = parts.join(F.broadcast(common), ["lang", "part"], "left")
    others = looked_up.where(F.col("n").isNull()).drop("n").join(rest, ["lang", "part"])
    found = looked_up.where(F.col("n").isNotNull()).unionByName(others)
    side = lambda value: F.max(F.when(F.col("side") == value, F.col("n")))
    grouped = found.groupBy("lang", "phrase", "a").agg(*[side(2 * cut + s).alias(f"{'lr'[s]}{cut}") for cut in range(1, LONGEST) for s in (0, 1)])
    score = lambda cut: F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * _whole("a"), _whole(f"l{cut}") + _whole(f"r{cut}"))
    choices = [F.when(F.col(f"l{cut}").isNotNull(), F.struct(score(cut).alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"),
                                                             F.col(f"r{cut}").alias("r"))) for cut in range(1, LONGEST)]
    weakest = grouped.select("lang", "phrase", "a", F.least(*choices).alias("w")).select("lang", "phrase", "a", "w.l", "w.r", "w.score")
    most = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    stands = F.coalesce(_whole("longer") * 100 >= _whole("a") * inside, F.lit(False))
    return weakest.join(most, ["lang", "phrase"], "left").where(~stands).drop("longer")
