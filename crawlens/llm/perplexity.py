"""Quality rules: simple text measures, and perplexity bands for each language.

A byte n-gram model of words with modified Kneser-Ney smoothing is counted over
the whole corpus by Spark, with every n-gram that occurs.  It stays partitioned:
each block of texts asks once for each n-gram in its distinct words, and the
questions go to the partition that holds what their answer needs.  Texts whose
perplexity lies far above or far below what is usual in their language are
rejected: symbol soup, shouting and broken encodings above, endless repetition
below.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlens.llm.words import byte_grams, chunks, coded_words, gram_counts, sums
from crawlens.session import durable, ensure_python_package

ORDER = 5
# A band reaches this many interquartile ranges beyond the quartiles of the
# bits per byte in a language.
REACH = 3.0
# Text of a block, whose documents ask for their n-grams together.
BLOCK_BYTES = 16 << 20
SYMBOLS = r"[^#*$%&|<>]+"
MEASURES = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
            "n_repeat_words": "bigint", "bits": "double"}


class KneserNey:
    """Probabilities of packed n-grams: sorted n-grams with their discounted shares, and what contexts leave over."""

    def __init__(self, rows: pa.Table):
        order, gram, share = (rows[c].to_numpy() for c in ("order", "gram", "share"))
        self.grams, self.shares, self.contexts, self.rest, self.known = {}, {}, {}, {}, {}
        for n in range(1, ORDER + 1):
            at = np.flatnonzero(order == n)
            at = at[np.unique(gram[at], return_index=True)[1]]  # sorted; a task may get an n-gram twice
            self.grams[n], self.shares[n] = gram[at], share[at]
            self.contexts[n], which = np.unique(gram[at] >> 8, return_inverse=True)
            self.rest[n] = 1 - np.bincount(which, share[at], len(self.contexts[n]))
        for n in range(1, ORDER + 1):  # smoothed in full, from the lowest order up
            self.known[n] = self.shares[n] + self._left_over(self.grams[n], n)

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def _left_over(self, grams: np.ndarray, n: int) -> np.ndarray:
        at, seen = self._find(self.contexts[n], grams >> 8)
        rest = np.where(seen, self.rest[n][at], 1.0) if len(self.rest[n]) else np.ones(len(grams))
        return rest * (self.probability(grams & ((1 << 8 * (n - 1)) - 1), n - 1) if n > 1 else 1 / 256)

    def probability(self, grams: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Smoothed probability of each n-gram's last byte after the others."""
        at, seen = self._find(self.grams[n], grams)
        found = self.known[n][at] if len(self.grams[n]) else np.zeros(len(grams))
        if not seen.all():
            found[~seen] = self._left_over(grams[~seen], n)
        return found


def fit(docs: DataFrame, text: str = "text") -> DataFrame:
    """(order, gram, share): the model counted over all of ``docs``, as ``KneserNey`` takes it."""
    top = gram_counts(docs, text, ORDER).select(F.lit(ORDER).alias("order"), "gram", "n")
    orders = [durable(top)]
    for n in range(ORDER - 1, 0, -1):
        # Below the highest order an n-gram counts once for each byte seen before
        # it; one that opens a word keeps its own count.
        first = F.shiftright("gram", 8 * n)
        orders.append(orders[-1].groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("gram"))
                      .agg(F.sum(F.when(first == 0, F.col("n")).otherwise(1)).alias("n"))
                      .select(F.lit(n).alias("order"), "gram", "n"))
    counts = durable(orders[0].union(orders[1]).union(orders[2]).union(orders[3]).union(orders[4]))
    of_counts = [F.sum((F.col("n") == k).cast("bigint")).alias(f"n{k}") for k in range(1, 5)]
    discounts = []
    for row in counts.groupBy("order").agg(*of_counts).collect():  # one row for each order
        n = [row[f"n{k}"] for k in range(1, 5)]
        y = n[0] / max(1, n[0] + 2 * n[1])
        cut = [min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else k / 2 for k in range(1, 4)]
        discounts.append((row["order"], *map(float, cut)))
    cuts = docs.sparkSession.createDataFrame(discounts, "order int, d1 double, d2 double, d3 double")
    context = Window.partitionBy("order", F.shiftright("gram", 8))  # 256 rows at most
    cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    return durable(counts.withColumn("all", F.sum("n").over(context)).join(F.broadcast(cuts), "order")
                   .select("order", "gram", ((F.col("n") - cut) / F.col("all")).alias("share")))


def code_lengths(asked: DataFrame, model: DataFrame) -> DataFrame:
    """(block, gram, bits) for each (block, gram) of ``asked``.

    All that an n-gram's probability needs has the same two bytes before the
    last, or is shorter than three bytes; of the latter there are 2^16 + 2^8 at
    most, and every task gets them.  Where two bytes have more than a task's part of
    the model, several tasks get a copy of it and share the questions.
    """
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    longer = model.where("order > 2")
    pair = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    part = longer.count() / tasks + 1
    common = (longer.groupBy(pair.alias("pair")).agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("copies"))
              .where("copies > 1"))  # fewer rows than tasks
    short = asked.sparkSession.sparkContext.broadcast(model.where("order < 3").select("order", "gram", "share").toArrow())
    copies = F.coalesce("copies", F.lit(1))
    rows = (longer.select("order", "gram", "share", F.lit(0).cast("bigint").alias("block"))
            .union(asked.select(F.lit(0), "gram", F.lit(0.0), "block"))
            .withColumn("pair", pair).join(F.broadcast(common), "pair", "left")
            .withColumn("copy", F.explode(F.when(F.col("order") == 0, F.array(F.pmod(F.hash("block", "gram"), copies)))
                                          .otherwise(F.sequence(F.lit(0), copies - 1)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known = [short.value], None
        for batch in batches:  # the model's rows come first
            question = pc.equal(batch.column("order"), 0)
            if known is None:
                parts.append(pa.Table.from_batches([batch.filter(pc.invert(question))]).drop(["block"]).cast(short.value.schema))
            batch = batch.filter(question)
            if batch.num_rows:
                known = known or KneserNey(pa.concat_tables(parts))
                bits = -np.log2(known.probability(batch.column("gram").to_numpy()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block"), batch.column("gram"), pa.array(bits.astype(np.float32))], ["block", "gram", "bits"])

    return (rows.repartition("pair", "copy").select("order", "gram", "share", "block").sortWithinPartitions(F.col("order") == 0)
            .mapInArrow(run, "block bigint, gram bigint, bits float"))


def _repeated(codes: np.ndarray) -> int:
    """Words that lie in a run of three that occurs twice or more in the text."""
    if len(codes) < 4:
        return 0
    codes = np.unique(codes, return_inverse=True)[1].astype(np.int64)  # below 2^21 unless a text has more distinct words
    if codes.max() >> 21:
        pairs = np.unique(codes[:-1] << 31 | codes[1:], return_inverse=True)[1].astype(np.int64)
        runs = pairs[:-1] << 31 | codes[2:]
    else:
        runs = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs) + 2, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return int((twice | np.roll(twice, 1) | np.roll(twice, 2)).sum())


def _repeated_lines(text: str) -> int:
    if "\n" not in text:
        return 0
    lines = Counter(text.split("\n"))
    return sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(" \t\n\v\f\r"))


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers with all their low bytes first, then the next ones: small numbers compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def measure(docs: DataFrame, model: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with the columns of ``MEASURES`` for each whole text; a null text has no words.

    ``bits`` is the model's code length per byte, null for a text without words.
    """
    ensure_python_package(docs.sparkSession)
    docs = docs.drop(*MEASURES)
    counted = [c for c in MEASURES if c != "bits"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text, BLOCK_BYTES):
            texts = pc.fill_null(batch.column(text), "")
            offsets, codes, words = coded_words(texts)
            chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            values = [np.diff(offsets), sums(chars[codes], offsets),
                      pc.binary_length(pc.replace_substring_regex(texts, SYMBOLS, "")).to_numpy(zero_copy_only=False),
                      np.array([_repeated_lines(x.as_py()) for x in texts], np.int64),
                      np.array([_repeated(codes[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64)]
            others = [c for c in batch.schema.names if c != text]
            rows = pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *(pa.array(v, pa.int64()) for v in values)],
                                              [*others, *counted])
            # Each distinct word of each document, by document and code, and how often it occurs there.
            document = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            uses, times = np.unique(document * len(words) + codes, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([uuid.uuid4().int >> 65], pa.int64()), "rows": [_packed(rows)],
                "uses": [_packed(pa.record_batch({"steps": [_planes(np.diff(uses, prepend=0))], "times": [_planes(times)]}))],
                "words": [_packed(pa.record_batch({"word": words.cast(pa.binary())}))]})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column("block").to_pylist(), batch.column("words")):
                grams = np.unique(byte_grams(_unpacked(words.as_py())["word"].to_pylist(), ORDER)[0])
                yield pa.record_batch({"block": pa.array(np.full(len(grams), block)), "gram": pa.array(grams)})

    def finish(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["gram"].to_numpy())
        known, lengths = answers["gram"].to_numpy()[order], answers["bits"].to_numpy()[order].astype(float)
        done = []
        for block in blocks.to_pylist():
            rows, uses = _unpacked(block["rows"]), _unpacked(block["uses"]).to_pylist()[0]
            grams, sizes = byte_grams(_unpacked(block["words"])["word"].to_pylist(), ORDER)
            bits = np.add.reduceat(lengths[np.searchsorted(known, grams)], np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0)
            document, codes = np.divmod(np.cumsum(_numbers(uses["steps"])), max(1, len(sizes)))
            times = _numbers(uses["times"])
            length = np.bincount(document, times * sizes[codes], rows.num_rows)
            total = np.bincount(document, times * bits[codes], rows.num_rows)
            # Rounded, so that equal texts in different blocks are equal here too.
            per_byte = np.round(total / np.maximum(length, 1), 6)
            done.append(rows.append_column("bits", pa.array(per_byte, mask=length == 0)))
        return pa.concat_tables(done)

    blocks = durable(docs.mapInArrow(pack, "block bigint, rows binary, uses binary, words binary"))
    answers = code_lengths(blocks.select("block", "words").mapInArrow(ask, "block bigint, gram bigint"), model)
    schema = docs.drop(text).withColumns({c: F.lit(None).cast(t) for c, t in MEASURES.items()}).schema
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def base_failed():
    """Too short, or more than half of the words in repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def bands(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """(band_lang, low, high): usual bits per byte in each language, among texts that pass the simple rules.

    Copies of a text count once, so that many of them do not narrow the range.
    """
    quartiles = F.percentile_approx("bits", [0.25, 0.75], 10_000)
    reach = REACH * (F.col("q")[1] - F.col("q")[0])
    return (measured.where(~base_failed()).select(F.col(lang).alias("band_lang"), "bits").distinct().groupBy("band_lang").agg(quartiles.alias("q"))
            .select("band_lang", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high")))


def decide(measured: DataFrame, usual: DataFrame, lang: str = "lang") -> DataFrame:
    """``measured`` with perplexity (of a byte), base_failed and kept."""
    inside = F.col("bits").between(F.col("low"), F.col("high"))
    return (measured.join(usual, F.col(lang).eqNullSafe(F.col("band_lang")), "left")
            .withColumns({"perplexity": F.pow(F.lit(2.0), "bits"), "base_failed": base_failed(),
                          "kept": ~base_failed() & F.coalesce(inside, F.lit(False))})
            .drop("band_lang", "low", "high", "bits"))


def judge(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """Measures and verdict of each row of ``docs``, without its text; null languages form one group."""
    measured = durable(measure(docs, fit(docs, text), text))
    return decide(measured, bands(measured, lang), lang)


def keep_good(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged."""
    key = F.xxhash64(*[docs[c] for c in docs.columns])
    verdicts = judge(docs.select(key.alias("_key"), docs[lang].alias("_lang"), docs[text].alias("_text")), "_lang", "_text")
    good = verdicts.where("kept").select("_key")
    return docs.join(good, key == good["_key"], "left_semi")
