"""Splitting a table of counts into a bounded frequent part and the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of the frequent part.
FREQUENT = 1_000_000


def split_frequent(counts: DataFrame, n: str, limit: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """The rows of ``counts`` that hold more than one part in ``limit`` of the sum of ``n``, and the others.

    At most ``limit`` rows can do so, however large the table is: they may be
    broadcast.  They are also the keys that would be hot in a shuffle.
    """
    total = counts.agg(F.sum(F.col(n).cast("decimal(38,0)"))).first()[0] or 0
    least = int(total) // limit
    return counts.where(F.col(n) > least), counts.where(F.col(n) <= least)
