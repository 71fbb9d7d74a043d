"""Text and JSON outputs of the jobs.

Text outputs are written from a global sort, so part files hold the lines in
order: part-00000 has the first lines, and each file continues where the
previous one ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("null"))


def count_line() -> Column:
    """``((site,(word,TYPE)),n)``, a null site written as ``null``."""
    return F.concat(F.lit("(("), _text("site"), F.lit(",("), _text("word"), F.lit(","),
                    _text("entity_type"), F.lit(")),"), F.col("n").cast("string"), F.lit(")"))


def global_count_line() -> Column:
    """``((word,TYPE),n)``."""
    return F.concat(F.lit("(("), _text("word"), F.lit(","), _text("entity_type"),
                    F.lit("),"), F.col("n").cast("string"), F.lit(")"))


def prediction_line() -> Column:
    """``((word,TYPE),site,prediction)``."""
    return F.concat(F.lit("(("), _text("word"), F.lit(","), _text("entity_type"), F.lit("),"),
                    _text("site"), F.lit(","), F.col("prediction").cast("string"), F.lit(")"))


def write_lines(ranked: DataFrame, line: Column, path: str, order: str = "rank",
                presorted: bool = True) -> DataFrame:
    """Write ``line`` for each row, in ``order``, as text part files.

    ``presorted`` rows come from :func:`crawlens.operators.numbering.number_rows`:
    they are range-partitioned by rank already, so sorting within partitions
    keeps the order across part files without another shuffle.  Returns
    ``(line, rank)`` of what was written.
    """
    out = ranked.select(line.alias("line"), F.col(order).alias("rank"))
    ordered = out.sortWithinPartitions("rank") if presorted else out.orderBy("rank")
    ordered.select("line").write.mode("error").text(path)
    return out


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines, written in parallel; nulls are written as JSON null."""
    df.write.mode("error").option("ignoreNullFields", "false").json(path)
