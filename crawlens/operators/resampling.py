"""Interval of a mean by resampling, in one pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.session import ensure_python_package

RESAMPLES = 4000
CELLS = 1 << 20  # weights drawn at a time
# Chances that a row is drawn at most 0, 1, 2 ... times when as many rows are drawn as there are.
DRAWN = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
ODD = np.uint64(0x9E3779B97F4A7C15)


def weights(keys: np.ndarray, resamples: np.ndarray) -> np.ndarray:
    """How often each row (by its hash) is in each resample: fixed by the two, wherever the row lies."""
    x = keys.view(np.uint64)[:, None] + (resamples.astype(np.uint64) + np.uint64(1)) * ODD
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2**53, "right")


def mean_interval(rows: DataFrame, value: str, keys: list[str], resamples: int = RESAMPLES, share: float = 0.95) -> DataFrame:
    """One row: ``n``, the ``mean`` of ``value``, and the bounds ``low`` and ``high`` of its middle ``share`` over resamples.

    Each row gets a Poisson weight for each resample, drawn from the hash of its
    ``keys``, so tasks add up their own rows and Spark adds up the tasks.  Rows with
    equal keys are drawn together.  Null values are left out; without values the
    mean and bounds are null.
    """
    spark = rows.sparkSession
    ensure_python_package(spark)
    numbers = np.arange(resamples)
    step = max(1, CELLS // resamples)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn, total = np.zeros(resamples), np.zeros(resamples)
        for batch in batches:
            key, x = (column.to_numpy() for column in batch.columns)
            for low in range(0, len(key), step):
                w = weights(key[low:low + step], numbers)
                drawn += w.sum(0)
                total += x[low:low + step] @ w
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(drawn), pa.array(total)], ["resample", "drawn", "total"])

    values = rows.where(F.col(value).isNotNull()).select(F.xxhash64(*keys).alias("key"), F.col(value).cast("double").alias("x"))
    stats = values.agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.min("x").alias("least"), F.max("x").alias("most"))
    means = (values.mapInArrow(add, "resample bigint, drawn double, total double").groupBy("resample")
             .agg((F.sum("total") / F.nullif(F.sum("drawn"), F.lit(0.0))).alias("mean")))
    edge = (1 - share) / 2
    bounds = means.agg(F.percentile("mean", F.array(F.lit(edge), F.lit(1 - edge))).alias("b")).first().b or [None, None]
    found = stats.first()
    # A mean lies between the values; rounding must not move it out.
    inside = lambda x: None if x is None else min(max(x, found.least), found.most)
    return spark.createDataFrame([(found.n, found.mean, *map(inside, bounds))], "n bigint, mean double, low double, high double")
