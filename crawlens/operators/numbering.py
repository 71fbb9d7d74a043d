"""Global row numbering without a single-partition window.

``row_number() over (order by ...)`` without a partition runs in one task.
Here the rows are range-partitioned and sorted by the order columns, each
partition numbers its own rows, and a table with one row per partition
supplies the offsets.  The sorted rows are checkpointed so that both passes
see the same partitioning, and lineage is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlens.session import durable

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str,
                start: int = 1, cast: str = "bigint") -> DataFrame:
    """Add column ``name`` = position of each row in ``order`` (from ``start``).

    ``order`` must be a total order over the rows for the numbering to be
    deterministic.  The result equals ``row_number() over (order by ...) -
    1 + start`` but every step runs in parallel.
    """
    ordered = durable(df.orderBy(*order).withColumn("_row_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_mid"), 33)
    local = F.col("_row_mid").bitwiseAND(F.lit(_LOW_BITS))
    sizes = ordered.groupBy(part.alias("_row_part")).agg(F.count(F.lit(1)).alias("_row_cnt"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_row_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_row_part",
        F.coalesce(F.sum("_row_cnt").over(before), F.lit(0)).alias("_row_off"))
    numbered = (ordered.withColumn("_row_part", part)
                .join(F.broadcast(offsets), "_row_part")
                .withColumn(name, (F.col("_row_off") + local + F.lit(start)).cast(cast))
                .drop("_row_part", "_row_off", "_row_mid"))
    return numbered


def dense_ids(keys: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """Distinct keys with collision-free ids 0..n-1 (int), in key order."""
    distinct = keys.select(*key_cols).distinct()
    return number_rows(distinct, [F.col(c).asc_nulls_last() for c in key_cols],
                       id_col, start=0, cast="int")
