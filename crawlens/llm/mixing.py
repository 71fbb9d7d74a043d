"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic.  The share of each
cell to keep starts equal and is raked in turn to the target weights of each
column, never above the whole cell, until all three fit; if the cells are too
small for that, fewer tokens are taken in all.  Every document is then kept with
its cell's share as probability.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"
ROUNDS = 500
DRAWS = 1 << 53
# A target counts as met within this part of it; totals are tried down to LEAST of the largest possible.
NEAR, LEAST = 0.002, 1e-3


def tokens(text: Column) -> Column:
    """Tokens of a text, estimated as one for every four bytes."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def topic(text: Column, terms: dict[str, str]) -> Column:
    """The first topic whose pattern occurs in the text, else ``other``."""
    found = F.lit(OTHER)
    for name, pattern in reversed(terms.items()):
        found = F.when(F.regexp_like(text, F.lit(pattern)), name).otherwise(found)
    return found


def weigh(sizes: dict[str, float], weights: dict[str, float]) -> dict[str, float]:
    """The wanted part of the mix for each value found, given the tokens of each.

    Values without a weight of their own share that of ``other``, or keep their
    natural part if it has none.  Each counts by its size, a large one by no
    more than their average, so that none outweighs the others.
    """
    named = {v: w for v, w in weights.items() if v != OTHER and sizes.get(v)}
    free = {v: n for v, n in sizes.items() if n and v not in named and (v == OTHER or v not in weights)}
    average = sum(free.values()) / max(1, len(free))
    capped = {v: min(n, average) for v, n in free.items()}
    total = sum(named.values())
    part = sum(free.values()) / max(1, sum(sizes.values()))
    if OTHER in weights:
        part = weights[OTHER] / max(1e-300, weights[OTHER] + total) if free else 0.0
    elif not total:
        part = 1.0
    return ({v: 0.0 for v in sizes} | {v: (1 - part) * w / total for v, w in named.items() if total}
            | {v: part * n / sum(capped.values()) for v, n in capped.items()})


def _fit(sizes: np.ndarray, targets: list[np.ndarray], share: float) -> tuple[np.ndarray, float]:
    """Shares of the cells for one total, and how far the worst target is missed (0.01 is one part in a hundred)."""
    keep = np.full(sizes.shape, share)
    goal = sizes.sum() * share
    axes = [tuple(i for i in range(sizes.ndim) if i != axis) for axis in range(len(targets))]
    for _ in range(ROUNDS):
        before = keep
        for others, target in zip(axes, targets):
            now = (keep * sizes).sum(others)
            factor = np.divide(goal * target, now, out=np.ones(len(now)), where=now > 0)
            keep = np.minimum(1, keep * np.expand_dims(factor, others))
        if np.abs(keep - before).max(initial=0) < 1e-9 * share:
            break
    missed = [np.abs((keep * sizes).sum(others) - goal * t)[t > 0] / (goal * t[t > 0]) for others, t in zip(axes, targets)]
    return keep, max((m.max(initial=0) for m in missed), default=0.0)


def rake(sizes: np.ndarray, targets: list[np.ndarray], share: float) -> np.ndarray:
    """The share of each cell to keep, given cell sizes (one axis for each target list).

    Together the cells give ``share`` of all tokens in the proportions of
    ``targets``, or the largest part of that for which the sizes suffice.  A
    target without tokens is left out.  Warns if no total meets all targets.
    """
    if not sizes.sum():
        return np.full(sizes.shape, share)
    supply = [sizes.sum(tuple(i for i in range(sizes.ndim) if i != axis)) for axis in range(len(targets))]
    targets = [np.where(s > 0, t, 0) for s, t in zip(supply, targets)]
    targets = [t / max(t.sum(), 1e-300) for t in targets]
    most = min([share, *(float((s[t > 0] / t[t > 0]).min(initial=np.inf) / sizes.sum()) for s, t in zip(supply, targets))])
    best, missed = _fit(sizes, targets, most)
    if missed <= NEAR:
        return best
    low, high = most * LEAST, most
    best, missed = _fit(sizes, targets, low)
    if missed > NEAR:  # some values occur only together, so no total helps
        best, missed = _fit(sizes, targets, most)
        warnings.warn(f"the mix misses a target by {missed:.1%} of it: the values occur together too rarely")
        return best
    while high > 1.005 * low:
        middle = (low * high) ** 0.5
        keep, missed = _fit(sizes, targets, middle)
        if missed <= NEAR:
            low, best = middle, keep
        else:
            high = middle
    return best


def mix(docs: DataFrame, targets: dict[str, dict[str, float]], share: float, size: Column,
        key: list[str], name: str = "probability") -> DataFrame:
    """``docs`` with each document's probability and ``selected``, drawn by a hash of ``key``.

    ``targets`` has relative weights by value for each column; values it does not
    name, nulls among them, are weighed by ``weigh``.  The total falls below
    ``share`` where that is needed to meet all weights.  One row for each source,
    language and topic that occur together comes to the driver.  Equal keys are
    selected together.  ``size`` gives a document's tokens.
    """
    cell = {f"_cell{i}": F.coalesce(docs[column], F.lit(OTHER)) for i, column in enumerate(targets)}
    found = docs.groupBy(*[c.alias(k) for k, c in cell.items()]).agg(F.sum(size).alias("size")).collect()
    places = [{value: at for at, value in enumerate(sorted({row[i] for row in found}))} for i in range(len(targets))]
    sizes = np.zeros([len(p) for p in places])
    at = [tuple(p[row[i]] for i, p in enumerate(places)) for row in found]
    for place, row in zip(at, found):
        sizes[place] = row["size"] or 0
    wanted = []
    for axis, (place, weights) in enumerate(zip(places, targets.values())):
        parts = weigh(dict(zip(place, sizes.sum(tuple(i for i in range(sizes.ndim) if i != axis)))), weights)
        wanted.append(np.array([parts[value] for value in place]))
    keep = rake(sizes, wanted, share)
    chances = docs.sparkSession.createDataFrame(
        [(*row[:len(places)], float(keep[place])) for place, row in zip(at, found)],
        ", ".join(f"{k} string" for k in cell) + f", {name} double")
    draw = F.shiftrightunsigned(F.xxhash64(*key, F.lit("mix")), 11) / F.lit(float(DRAWS))
    return (docs.drop(name, "selected").withColumns(cell).join(F.broadcast(chances), list(cell))
            .drop(*cell).withColumn("selected", draw < F.col(name)))


def sample(docs: DataFrame, weights: dict[str, dict[str, float]], topics: dict[str, str], share: float,
           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` drawn for a mix with these source, lang and topic weights, unchanged."""
    work = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"], docs["lang"],
                       topic(docs[text], topics).alias("topic"), tokens(docs[text]).alias("size"), docs[doc_id].alias("key"))
    return mix(work, weights, share, F.col("size"), ["key"]).where("selected").select("row.*")
