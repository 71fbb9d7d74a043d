"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is a line with the line ends after it, a section up to eight
paragraphs or what ends with a blank line.  Each paragraph has a digest of its
text, each section one of its paragraphs' digests, and the root one of the
sections' digests.  Equal roots mean equal texts; where roots differ, only the
branches that differ need a look to find the edited paragraphs.

Below the paragraphs, a text is cut into leaves of a few bytes wherever a hash of
the last ``WINDOW`` bytes is small.  The cuts depend on nothing but the bytes beside
them, so a word put in early changes the leaves around it and no others.  A
fingerprint is the root followed by a sketch, the smallest hashes of the leaves,
which tells from two fingerprints alone how much of their texts is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens.session import ensure_python_package

SECTION = r"(?:[^\n]++\n?+){1,8}+\n*+|\n++"
PARAGRAPH = r"[^\n]*+\n++|[^\n]++"
WINDOW = 4
CUT_BITS = 2  # a leaf ends after one byte in four
SKETCH = 64  # hashes in a fingerprint; shorter texts have all of theirs
# Bytes of a long text that are hashed in one go.
BLOCK_BYTES = 1 << 20
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _parts(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _joined_digest(digests: Column) -> Column:
    return F.md5(F.array_join(digests, ""))


def tree(text: Column) -> Column:
    """The tree of a whole text: struct(root, sections array of (digest, paragraphs array of digests)).

    Null counts as the empty text, which has no sections.
    """
    sections = F.transform(_parts(F.coalesce(text, F.lit("")), SECTION), lambda section: F.transform(
        _parts(section, PARAGRAPH), F.md5))
    branches = F.transform(sections, lambda leaves: F.struct(
        _joined_digest(leaves).alias("digest"), leaves.alias("paragraphs")))
    return F.transform(F.array(branches), lambda b: F.struct(
        F.sha2(F.array_join(b["digest"], ""), 256).alias("root"), b.alias("sections")))[0]


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Positions (section, paragraph; from 0) in the tree ``new`` of paragraphs that ``old`` lacks.

    Equal roots, and then sections that occur in ``old``, are passed over whole.
    """
    known = F.flatten(old["sections"]["paragraphs"])
    found = F.transform(new["sections"], lambda section, i: F.when(
        F.array_contains(old["sections"]["digest"], section["digest"]), F.array().cast("array<struct<section:int,paragraph:int>>"))
        .otherwise(F.filter(F.transform(section["paragraphs"], lambda leaf, j: F.when(
            ~F.array_contains(known, leaf), F.struct(i.alias("section"), j.alias("paragraph")))), lambda x: x.isNotNull())))
    return F.when(old["root"] == new["root"], F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(F.flatten(found))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * FACTORS[0]
    return (values ^ values >> np.uint64(32)) * FACTORS[1]


def leaf_hashes(text: bytes) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the leaves of a whole text."""
    padded = bytes(WINDOW - 1) + text
    before, sums = np.uint64(0), [np.zeros(0, np.uint64)]
    for low in range(0, len(text), BLOCK_BYTES):
        size = min(BLOCK_BYTES, len(text) - low)
        # One number for each byte, made of the last four; a leaf's hash adds up those of its bytes.
        recent = np.ndarray(size, "<u4", padded, offset=low, strides=(1,)).astype(np.uint64)
        mixed = _mixed(recent)
        ends = mixed >> np.uint64(64 - CUT_BITS) == 0
        ends[-1] |= low + size == len(text)
        running = np.cumsum(mixed) + before
        before = running[-1]
        sums.append(running[ends])
    leaves = np.diff(np.concatenate(sums), prepend=np.uint64(0))
    return np.unique(_mixed(leaves) >> np.uint64(32)).astype(np.uint32)


def _sketches(texts: pa.Array) -> pa.Array:
    smallest = (leaf_hashes(text or b"")[:SKETCH] for text in texts.cast(pa.binary()).to_pylist())
    return pa.array([hashes.astype(">u4").tobytes().hex() for hashes in smallest], pa.string())


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each entry of ``texts`` (new column: text column), and its tree in ``<new column>_tree``.

    A fingerprint is the root, a colon and the sketch in hexadecimal digits.  Null
    counts as the empty text, whose sketch is empty.
    """
    ensure_python_package(docs.sparkSession)
    sketch = F.arrow_udf(_sketches, "string")
    grown = docs.withColumns({f"{name}_tree": tree(docs[text]) for name, text in texts.items()})
    return grown.withColumns({name: F.concat_ws(":", F.col(f"{name}_tree.root"), sketch(F.col(text))) for name, text in texts.items()})


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of leaves that the texts of two fingerprints have in common, 0 to 1.

    Among the smallest hashes of both texts together, those that both have are as
    frequent as common leaves are among all.  Exact for texts of up to ``SKETCH``
    leaves together; two empty texts are alike.
    """
    hashes = lambda fingerprint: F.regexp_extract_all(F.substring_index(fingerprint, ":", -1), F.lit("[0-9a-f]{8}"), F.lit(0))

    def share(both: Column) -> Column:
        smallest = F.slice(F.array_sort(F.array_union(both["one"], both["other"])), 1, SKETCH)
        common = F.size(F.array_intersect(F.array_intersect(both["one"], both["other"]), smallest))
        return 2.0 * common / (F.size(smallest) + common)

    # Taken from an array, so that each sketch is read once.
    return F.when(one == other, 1.0).otherwise(F.transform(F.array(F.struct(hashes(one).alias("one"), hashes(other).alias("other"))), share)[0])
