"""Captures behind revisit records, which store an unchanged page without its payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlens.operators.records import RECORD, distinct_records, of_type
from crawlens.functions.http import first_header
from crawlens.session import durable

SPAN = "hour"  # one digest may belong to a great part of all captures, so each hour of it is searched by itself


def digested_captures(records: DataFrame) -> DataFrame:
    """(file_path, record_offset, warc_date, digest) of dated responses with a payload digest."""
    digest = first_header(F.col("warc_headers"), "WARC-Payload-Digest")
    narrow = of_type(records).where(F.col("warc_date").isNotNull()).select(*RECORD, "warc_date", digest.alias("digest"))
    return distinct_records(narrow.where(F.col("digest").isNotNull()))


def resolve_revisits(revisits: DataFrame, captures: DataFrame) -> DataFrame:
    """``revisits`` with the latest capture of their digest that is not dated after them.

    Both have ``digest`` and ``warc_date``; captures also file_path and
    record_offset.  Of captures with one date the least by path, then offset, is
    taken.  Added: ``source_path``, ``source_offset`` and ``source_date``, null
    where there is no such capture (or no digest or date).
    """
    source = F.struct(F.col("file_path").alias("source_path"), F.col("record_offset").alias("source_offset"))
    dated = captures.groupBy("digest", "warc_date").agg(F.min(source).alias("s")).select(
        "digest", "warc_date", F.struct("s.source_path", "s.source_offset", F.col("warc_date").alias("source_date")).alias("source"))
    row = F.struct(*[F.col(c) for c in revisits.columns])
    usable = F.col("digest").isNotNull() & F.col("warc_date").isNotNull()
    events = dated.withColumn("revisit", F.lit(None).cast(revisits.select(row.alias("r")).schema["r"].dataType)).unionByName(
        revisits.where(usable).select("digest", "warc_date", F.lit(None).cast(dated.schema["source"].dataType).alias("source"),
                                      row.alias("revisit")))
    events = durable(events.withColumn("span", F.date_trunc(SPAN, "warc_date")))
    # The last capture of each span, and from them the last one before each span.
    spans = events.groupBy("digest", "span").agg(F.max_by("source", F.when(F.col("source").isNotNull(), F.col("warc_date"))).alias("last"))
    before = Window.partitionBy("digest").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = spans.select("digest", "span", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    # A capture of the same moment counts, so captures come first.
    within = Window.partitionBy("digest", "span").orderBy("warc_date", F.col("revisit").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = (events.withColumn("here", F.last("source", ignorenulls=True).over(within)).where(F.col("revisit").isNotNull())
             .join(earlier, ["digest", "span"])
             .select("revisit.*", F.coalesce("here", "earlier").alias("found")))
    none = revisits.where(~usable).withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    return found.unionByName(none).select(*revisits.columns, "found.source_path", "found.source_offset", "found.source_date")
