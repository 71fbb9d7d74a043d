"""Words of whole texts, as flat Arrow and numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.session import ensure_python_package

# Text handled at a time inside a task, so that working arrays stay small
# however many long documents one Arrow batch holds.
CHUNK_BYTES = 4 << 20
# Distinct words that a task counts before it passes their counts on.
COUNTED_WORDS = 200_000


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of ``column`` each (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        shelf = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(shelf)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)
    pa.default_memory_pool().release_unused()  # the worker goes on to other tasks


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """All words of ``texts`` in order, and the offset of each text's first word (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return before[offsets - offsets[0]], words.filter(full)


def coded_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Offsets as in ``split_words``, a code for each word, and the distinct words by code."""
    offsets, words = split_words(texts, lower)
    coded = words.dictionary_encode()
    return offsets, coded.indices.to_numpy(), coded.dictionary


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, zero for texts without words."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def count_words(texts: pa.Array, lower: bool = False) -> Counter:
    """How often each word (bytes) occurs in ``texts``."""
    counts: Counter = Counter()
    for text in texts.cast(pa.binary()).to_pylist():
        if text:
            counts.update((text.lower() if lower else text).split())
    return counts


def byte_grams(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte sequences inside words, each packed into an integer, and how many each word has.

    A word is read as a space, its bytes and a closing space.  Every byte after
    the first gives one sequence: itself in the low 8 bits, preceded by the
    ``width - 1`` bytes before it.  Zeros stand before the opening space.
    """
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    flat = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    age = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = flat[1:].astype(np.int64)
    for back in range(1, width):
        byte = np.zeros(len(grams), np.int64)
        byte[back - 1:] = flat[:len(grams) - back + 1]
        grams |= np.where(age >= back - 1, byte, 0) << (8 * back)
    return grams, sizes


def weighted_unique(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, and the sum of each one's ``weights``."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(weights[order], starts)


def gram_counts(docs: DataFrame, text: str, width: int, lower: bool = False) -> DataFrame:
    """(gram, n): how often each byte sequence of ``byte_grams`` occurs in all words of ``docs``."""
    ensure_python_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()

        def counted() -> pa.RecordBatch:
            grams, sizes = byte_grams(list(words), width)
            grams, n = weighted_unique(grams, np.repeat(np.fromiter(words.values(), np.int64, len(words)), sizes))
            return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

        for batch in chunks(batches, text):
            words.update(count_words(batch.column(text), lower))
            if len(words) > COUNTED_WORDS:
                yield counted()
                words.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
