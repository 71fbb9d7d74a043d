"""WARC record operators: selection, validation, HTTP parsing, profiles.

A record is identified by ``(file_path, record_offset)``; a record delivered
more than once appears as identical rows.  Operators derive their narrow
columns from ``content`` first (pipelined with the scan) and only then
de-duplicate; only operators that return payloads shuffle message bodies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crawlens.functions import http as H
from crawlens.functions.urls import url_host
from crawlens.operators.partitioning import rebalance
from crawlens.session import ensure_python_package
from crawlens.sources.warc import crawl_folders, select_archives

RECORD = ["file_path", "record_offset"]
WARC_TYPES = ["warcinfo", "response", "resource", "request", "metadata", "revisit",
              "conversion", "continuation"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record key.

    Rows sharing a key are identical copies, so de-duplicating on all
    (narrow) columns is the same as on the key, and lets Spark drop copies
    with a map-side hash aggregate before the shuffle.
    """
    return df.distinct()


def of_type(records: DataFrame, warc_type: str = "response") -> DataFrame:
    """Records whose WARC-Type equals ``warc_type`` exactly (case-sensitive)."""
    return records.where(F.col("warc_type") == F.lit(warc_type))


def response_records(records: DataFrame) -> DataFrame:
    narrow = of_type(records).select(*RECORD, "target_uri", "record_id",
                                     F.length("content").cast("bigint").alias("content_length"))
    return distinct_records(narrow)


def record_checks(records: DataFrame) -> DataFrame:
    """Each record with ``reason`` (null when the record is valid)."""
    declared = H.declared_length(H.last_header(F.col("warc_headers"), "Content-Length"))
    reason = (F.when(F.col("warc_type").isNull(), "missing_type")
              .when(~F.col("warc_type").isin(*WARC_TYPES), "unknown_type")
              .when(F.col("warc_type").isin("request", "response", "metadata")
                    & F.col("target_uri").isNull(), "missing_uri")
              .when(declared.isNull(), "bad_length")
              .when(F.length("content") < declared, "truncated"))
    return records.withColumn("reason", reason)


def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid, quarantined with reason)."""
    checked = record_checks(records)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = distinct_records(checked.where(F.col("reason").isNotNull())
                                   .select(*RECORD, "warc_type", "reason"))
    return valid, quarantined


def duplicate_records(records: DataFrame) -> DataFrame:
    return (records.select(*RECORD, "warc_type", "record_id")
            .groupBy(*RECORD).agg(F.first("warc_type").alias("warc_type"),
                                  F.first("record_id").alias("record_id"),
                                  F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(*RECORD, "warc_type", "record_id", "copies"))


def crawl_of(path: Column, root: str) -> Column:
    """Folder name directly below ``root`` in an archive path."""
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix),
                  F.substring_index(F.substring(path, len(prefix) + 1, 1 << 30), "/", 1))


def late_records(records: DataFrame, windows: dict[str, dt.datetime], days: int,
                 root: str) -> DataFrame:
    """Records dated outside their crawl's window [start, start + days).

    ``windows`` maps crawl folder names to window starts; records of other
    crawls are ignored.  ``days_outside`` is the whole days to the nearer edge.
    """
    day_us = 86400 * 10**6
    starts = F.create_map(*[x for crawl, start in windows.items()
                            for x in (F.lit(crawl), F.lit(start).cast("timestamp"))])
    narrow = (records.select(*RECORD, crawl_of(F.col("file_path"), root).alias("crawl"), "warc_date")
              .where(F.col("crawl").isin(*windows.keys()) & F.col("warc_date").isNotNull())
              .withColumn("_start", F.unix_micros(starts[F.col("crawl")]))
              .withColumn("_t", F.unix_micros("warc_date")))
    start, t = F.col("_start"), F.col("_t")
    end = start + F.lit(days * day_us)
    days_outside = F.when(t < start, F.floor((start - t) / day_us)).otherwise(F.floor((t - end) / day_us))
    out = (narrow.where((t < start) | (t >= end))
           .select(*RECORD, "crawl", "warc_date", days_outside.cast("int").alias("days_outside")))
    return distinct_records(out)


def header_profile(records: DataFrame) -> DataFrame:
    """Per (warc_type, header name): records holding it, entries, empty values."""
    recs = distinct_records(records.select(*RECORD, "warc_type", "warc_headers"))
    # One entry for each name of a record, so that records are counted without a distinct count.
    names = F.array_distinct(F.transform("warc_headers", lambda h: h["name"]))
    empty = lambda h: h["value"].isNull() | (F.regexp_replace(h["value"], r"\s", "") == "")

    def entry(name: Column) -> Column:
        same = F.filter("warc_headers", lambda h: h["name"].eqNullSafe(name))
        return F.struct(name.alias("name"), F.size(same).alias("entries"), F.size(F.filter(same, empty)).alias("empty"))
    return (recs.select("warc_type", F.inline(F.transform(names, entry))).groupBy("warc_type", "name").agg(
        F.count(F.lit(1)).alias("records"), F.sum("entries").alias("occurrences"), F.sum("empty").alias("empty_values")))


def url_sites(records: DataFrame) -> DataFrame:
    return (records.where(F.col("target_uri").isNotNull())
            .select(F.col("target_uri").alias("url")).distinct()
            .select("url", url_host("url").alias("site")))


def _heads(responses: DataFrame, keep: list[str]) -> DataFrame:
    head = H.message_head("content")
    return responses.select(*keep, H.status_code(head).alias("status"),
                            H.header_fields(head).alias("http_headers"))


def unparsable_urls(records: DataFrame) -> DataFrame:
    resp = distinct_records(of_type(records).where(F.col("target_uri").isNotNull())
                            .select(*RECORD, "target_uri"))
    return (resp.where(url_host("target_uri").isNull())
            .groupBy(F.col("target_uri").alias("url")).agg(F.count(F.lit(1)).alias("captures")))


def repeated_captures(records: DataFrame) -> DataFrame:
    resp = distinct_records(of_type(records).where(F.col("target_uri").isNotNull())
                            .select(*RECORD, "target_uri", "warc_date"))
    return (resp.groupBy(F.col("target_uri").alias("url")).agg(
                F.count(F.lit(1)).alias("captures"),
                F.min("warc_date").alias("first_date"),
                F.max("warc_date").alias("last_date"))
            .where(F.col("captures") >= 2))


def status_by_site(records: DataFrame) -> DataFrame:
    narrow = of_type(records).select(*RECORD, url_host("target_uri").alias("site"),
                                     H.status_code(H.message_head("content")).alias("status"))
    return (distinct_records(narrow).groupBy("site", "status")
            .agg(F.count(F.lit(1)).alias("responses")))


def content_type_profile(records: DataFrame) -> DataFrame:
    heads = _heads(of_type(records), RECORD).where(F.col("status").isNotNull())
    ct = H.first_header(F.col("http_headers"), "Content-Type")
    narrow = distinct_records(heads.select(*RECORD, ct.alias("ct")))
    return (narrow.groupBy(H.media_type(F.col("ct")).alias("media_type"),
                           H.charset_param(F.col("ct")).alias("charset"),
                           F.coalesce(F.col("ct").startswith("text/html"), F.lit(False)).alias("is_html"))
            .agg(F.count(F.lit(1)).alias("responses")))


def _flag_count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def ingest_report(records: DataFrame) -> DataFrame:
    """Per archive: records, responses, bad HTTP, HTML, not HTML, repeated rows."""
    head = H.message_head("content")
    is_resp = F.coalesce(F.col("warc_type") == "response", F.lit(False))
    status = H.status_code(head)
    html = F.coalesce(H.first_header(H.header_fields(head), "Content-Type").startswith("text/html"),
                      F.lit(False))
    per_row = records.select(
        *RECORD, is_resp.alias("resp"),
        (is_resp & status.isNull()).alias("bad"),
        (is_resp & status.isNotNull() & html).alias("html"))
    per_record = per_row.groupBy(*RECORD).agg(
        F.count(F.lit(1)).alias("rows"), F.first("resp").alias("resp"),
        F.first("bad").alias("bad"), F.first("html").alias("html"))
    return per_record.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        _flag_count(F.col("resp")).alias("responses"),
        _flag_count(F.col("bad")).alias("bad_http"),
        _flag_count(F.col("html")).alias("html"),
        _flag_count(F.col("resp") & ~F.col("bad") & ~F.col("html")).alias("not_html"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("repeated"))


def _framing(headers: Column) -> tuple[Column, Column]:
    chunked = H.any_header_contains(headers, "Transfer-Encoding", "chunked")
    length = H.declared_length(H.first_header(headers, "Content-Length"))
    return chunked, length


def parse_responses(records: DataFrame) -> DataFrame:
    """Status, content type and de-framed payload digest of each response."""
    ensure_python_package(records.sparkSession)
    heads = _heads(rebalance(of_type(records)), RECORD + ["target_uri", "content"])
    chunked, length = _framing(F.col("http_headers"))
    ok = F.col("status").isNotNull()
    stats = H.payload_stats(F.col("content"), chunked, length)
    parsed = heads.select(
        *RECORD, F.col("target_uri").alias("url"), "status",
        F.when(ok, H.first_header(F.col("http_headers"), "Content-Type")).alias("content_type"),
        F.when(ok, stats).alias("_p"),
        F.when(~ok, F.lit("bad_status_line")).alias("error"))
    out = parsed.select(*RECORD, "url", "status", "content_type",
                        F.col("_p.payload_length").alias("payload_length"),
                        F.col("_p.payload_sha1").alias("payload_sha1"), "error")
    return distinct_records(out)


def http_responses(records: DataFrame) -> DataFrame:
    """Each response as an HTTP message: version, status, reason, headers in
    order, first Content-Type, and the de-framed payload bytes.

    A status line that does not parse gives ``error = 'bad_status_line'`` and
    nulls.  Copies of a record are dropped before the payload is cut out.
    """
    ensure_python_package(records.sparkSession)
    narrow = distinct_records(of_type(records).select(*RECORD, "target_uri", "content"))
    head = H.message_head("content")
    line = H.start_line(head)
    ok = line.rlike(H.STATUS_PARTS)
    parts = rebalance(narrow).select(*RECORD, "target_uri", "content", ok.alias("_ok"),
                                     F.regexp_extract(line, H.STATUS_PARTS, 1).alias("_version"),
                                     F.regexp_extract(line, H.STATUS_PARTS, 2).alias("_status"),
                                     F.regexp_extract(line, H.STATUS_PARTS, 3).alias("_reason"),
                                     H.header_fields(head).alias("http_headers"))
    chunked, length = _framing(F.col("http_headers"))
    okc = F.col("_ok")
    return parts.select(
        *RECORD, F.col("target_uri").alias("url"),
        F.when(okc, F.col("_version")).alias("version"),
        F.when(okc, F.col("_status").cast("int")).alias("status"),
        F.when(okc, F.col("_reason")).alias("reason"),
        F.when(okc, F.col("http_headers")).alias("http_headers"),
        F.when(okc, H.first_header(F.col("http_headers"), "Content-Type")).alias("content_type"),
        F.when(okc, H.payload_bytes(F.col("content"), chunked, length)).alias("payload"),
        F.when(~okc, F.lit("bad_status_line")).alias("error"))


def parse_requests(records: DataFrame) -> DataFrame:
    """Method, target, Host header and body length of each request record."""
    ensure_python_package(records.sparkSession)
    head = H.message_head("content")
    reqs = of_type(records, "request").select(
        *RECORD, "target_uri", "content",
        H.start_line(head).alias("_line"), H.header_fields(head).alias("http_headers"))
    method = F.regexp_extract("_line", H.REQUEST_LINE, 1)
    target = F.regexp_extract("_line", H.REQUEST_LINE, 2)
    ok = F.col("_line").rlike(H.REQUEST_LINE)
    chunked, length = _framing(F.col("http_headers"))
    body = F.when(method.isin(*H.ENTITY_METHODS),
                  H.payload_length(F.col("content"), chunked, length)).otherwise(F.lit(0).cast("bigint"))
    out = reqs.select(
        *RECORD, F.col("target_uri").alias("url"),
        F.when(ok, method).alias("method"), F.when(ok, target).alias("target"),
        F.when(ok, H.first_header(F.col("http_headers"), "Host")).alias("host"),
        F.when(ok, body).alias("payload_length"),
        F.when(~ok, F.lit("bad_request_line")).alias("error"))
    return distinct_records(out)


def html_pages(records: DataFrame, observation: Observation | None = None, copies: bool = True,
               partitions: int | None = None) -> DataFrame:
    """Responses carrying HTML, payload inflated and decoded to text.

    Kept when the first Content-Type starts with ``text/html`` (exactly);
    the status is not checked.  With ``observation``, the numbers of
    responses kept and dropped as not HTML are recorded when the result is
    first computed.

    Copies of a record are dropped before decoding, in the one shuffle that
    also spreads the pages over tasks; only HTML messages travel in it.  Records
    read straight from archives have no copies: with ``copies=False`` they are
    only spread, over ``partitions`` tasks if given.
    """
    ensure_python_package(records.sparkSession)
    heads = _heads(of_type(records), RECORD + ["target_uri", "content"]).where(F.col("status").isNotNull())
    headers = F.col("http_headers")
    ct = H.first_header(headers, "Content-Type")
    is_html = F.coalesce(ct.startswith("text/html"), F.lit(False))
    chunked, length = _framing(headers)
    flagged = heads.select(
        *RECORD, "target_uri", "status", is_html.alias("_html"), F.when(is_html, F.col("content")).alias("_message"),
        chunked.alias("_chunked"), length.alias("_length"),
        H.first_header(headers, "Content-Encoding").alias("_encoding"), H.charset_param(ct).alias("_charset"))
    flagged = distinct_records(flagged) if copies else rebalance(flagged, partitions)
    if observation is not None:
        flagged = flagged.observe(observation,
                                  F.sum(F.when(F.col("_html"), 1).otherwise(0)).alias("html"),
                                  F.sum(F.when(~F.col("_html"), 1).otherwise(0)).alias("not_html"))
    decoded = H.decode_payload("_message", "_chunked", "_length", "_encoding", "_charset")
    return (flagged.where("_html")
            .select(*RECORD, F.col("target_uri").alias("url"), "status", decoded.alias("_d"))
            .select(*RECORD, "url", "status", F.col("_d.charset").alias("charset"), F.col("_d.html").alias("html")))


def damaged_payloads(records: DataFrame) -> DataFrame:
    """Responses whose payload cannot be confirmed by the SHA-1 that the archive recorded.

    ``problem`` is ``no_digest``, ``unknown_digest`` (not SHA-1 in base 32),
    ``bad_http`` or ``mismatch``; for a mismatch, ``actual`` is the digest of
    the payload as captured, de-chunked but not inflated.
    """
    ensure_python_package(records.sparkSession)
    heads = _heads(of_type(records), RECORD + ["content", "warc_headers"])
    chunked, length = _framing(F.col("http_headers"))
    declared = H.first_header(F.col("warc_headers"), "WARC-Payload-Digest")
    known = declared.rlike(r"(?i)^sha1:[a-z2-7]{32}\z")
    early = (F.when(declared.isNull(), "no_digest").when(~known, "unknown_digest")
             .when(F.col("status").isNull(), "bad_http"))
    checked = heads.select(*RECORD, declared.alias("declared"), early.alias("_early"),
                           H.payload_digest("content", chunked, length).alias("_actual"))
    differs = F.col("_early").isNull() & (F.upper("declared") != F.upper("_actual"))
    return distinct_records(
        checked.where(F.col("_early").isNotNull() | differs)
        .select(*RECORD, "declared", F.coalesce("_early", F.lit("mismatch")).alias("problem"),
                F.when(differs, F.col("_actual")).alias("actual")))


INTAKE = ["no_type", "other_type", "no_uri", "bad_http", "not_html", "pages"]


def intake_report(listing: DataFrame, records: DataFrame, root: str, prefix: str = "CC") -> DataFrame:
    """Per crawl folder: archives read, those without records, and what became of each record.

    Every distinct record counts once, in the first of the ``INTAKE`` columns
    that fits it, so these columns add up to ``records``.
    """
    heads = _heads(records, RECORD + ["warc_type", "target_uri"])
    is_html = F.coalesce(H.first_header(F.col("http_headers"), "Content-Type").startswith("text/html"), F.lit(False))
    fate = (F.when(F.col("warc_type").isNull(), "no_type").when(F.col("warc_type") != "response", "other_type")
            .when(F.col("target_uri").isNull(), "no_uri").when(F.col("status").isNull(), "bad_http")
            .when(~is_html, "not_html").otherwise("pages"))
    per_archive = (distinct_records(heads.select(*RECORD, fate.alias("fate"))).groupBy(F.col("file_path").alias("path"))
                   .agg(F.count(F.lit(1)).alias("records"), *[_flag_count(F.col("fate") == c).alias(c) for c in INTAKE]))
    archives = select_archives(listing, root, prefix).select("crawl", "path").distinct()
    per_crawl = archives.join(per_archive, "path", "left").groupBy("crawl").agg(
        F.count(F.lit(1)).alias("archives"), _flag_count(F.col("records").isNull()).alias("empty_archives"),
        *[F.sum(c).alias(c) for c in ["records", *INTAKE]])
    return crawl_folders(listing, root).join(per_crawl, "crawl", "left").na.fill(0)


def _html_captures(records: DataFrame) -> DataFrame:
    """Distinct HTML captures with their URL and time."""
    heads = _heads(of_type(records).where(F.col("target_uri").isNotNull()), RECORD + ["target_uri", "warc_date"])
    is_html = H.first_header(F.col("http_headers"), "Content-Type").startswith("text/html")
    return distinct_records(heads.where(F.col("status").isNotNull() & is_html)
                            .select(*RECORD, "target_uri", "warc_date"))


def _tagged_captures(tokens: DataFrame) -> DataFrame:
    return tokens.select(F.col("page_url").alias("target_uri"), F.col("fetched_at").alias("warc_date")).distinct()


def untagged_pages(records: DataFrame, tokens: DataFrame) -> DataFrame:
    """HTML captures for which ``tokens`` has no row with their URL and time."""
    return (_html_captures(records).join(_tagged_captures(tokens), ["target_uri", "warc_date"], "left_anti")
            .select(*RECORD, "target_uri", "warc_date"))


def tagged_pages(records: DataFrame, tokens: DataFrame) -> DataFrame:
    """HTML captures for which ``tokens`` has rows; of several with one URL and time, the first by file and offset."""
    found = _html_captures(records).join(_tagged_captures(tokens), ["target_uri", "warc_date"], "left_semi")
    return (found.groupBy("target_uri", "warc_date").agg(F.min(F.struct(*RECORD)).alias("first"))
            .select("first.*", "target_uri", "warc_date"))
